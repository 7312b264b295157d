"""Score texts for toxicity with a weighted lexicon, and train the lexicon on labelled documents."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.arrays import is_group_start
from newsledger.llm.folding import TextNormalizer
from newsledger.llm.frames import map_texts, repartition_if_small, sanitized_text
from newsledger.llm.lexicon import STARTER_WEIGHT, Lexicon, LexiconMatcher, logistic
from newsledger.llm.texts import Texts

# Prefixes of these lengths are candidate terms alongside whole words, so a term can match forms unseen in training.
STEM_LENGTHS = (5, 7)

# The spread is the prior's standard deviation: roughly how far training can move a term's weight.
_FIT_STEPS, _WEIGHT_SPREAD = 300, 30.0


def toxicity_score(lexicon: Lexicon) -> Column:
    """Return the toxicity score of the ``text`` column, from 0 to 1."""

    def make_scorer() -> Callable[[Texts], pa.Array]:
        matcher = LexiconMatcher(lexicon)
        return lambda texts: pa.array(matcher.scores(texts))

    return map_texts(make_scorer, "double")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0). Scoring needs no shuffle.

    The score depends only on the text. Null or empty text gets the low baseline score of a text with no matches,
    and long text is never truncated. Rows are scored independently, so null or duplicate ids have no effect. Empty
    input returns no rows. Other columns are preserved unless an output column overwrites them.
    """
    scored_df = repartition_if_small(docs).withColumn("score", toxicity_score(lexicon))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 100_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that predict toxicity, and fit all weights by logistic regression.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled ids are sampled by hash.
    Spark computes document frequencies and selects at most ``max_terms`` terms. Only the lexicon matches are
    collected for fitting.

    Labels with a null field or no matching document are ignored. An id with multiple labels is toxic if any label
    is toxic, and rows with the same id form one training example. Returns ``base_lexicon`` unchanged unless both
    classes are present.
    """
    typed_labels_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col("toxic").cast("int") > 0).alias("toxic"),
    )
    sampled_labels = _sample_labels(typed_labels_df.dropna(), max_examples)
    if len(sampled_labels["toxic"].unique()) < 2:
        return base_lexicon
    sampled_labels_df = F.broadcast(docs.sparkSession.createDataFrame(sampled_labels))
    examples_df = (
        repartition_if_small(docs)
        .select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels_df, "doc_id")
    )
    term_weights = _select_toxic_terms(
        examples_df, pc.mean(sampled_labels["toxic"]).as_py(), max_terms
    )
    lexicon = replace(base_lexicon, weights={**term_weights, **base_lexicon.weights})

    def make_matcher() -> Callable[[Texts], pa.Array]:
        matcher = LexiconMatcher(lexicon)
        return lambda texts: _group_hits_by_text(len(texts), *matcher.hits(texts))

    hits_df = examples_df.withColumn(
        "hits", map_texts(make_matcher, "array<struct<term: int, strength: float>>")
    )
    return _fit_weights(
        lexicon,
        hits_df.groupBy("doc_id", "toxic").agg(F.max("hits").alias("hits")).toArrow(),
    )


def _sample_labels(labels: DataFrame, limit: int) -> pa.Table:
    """Sample the labelled ids with the lowest hashes, pre-filtering to about ``2 * limit`` to bound the final task."""
    n_ids = labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    id_hash = F.xxhash64("doc_id")
    candidates_df = labels.where(id_hash / 2.0**64 + 0.5 <= 2 * limit / max(n_ids, 1))
    return (
        candidates_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(id_hash)
        .limit(limit)
        .toArrow()
    )


def _select_toxic_terms(
    examples_df: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Return the terms most strongly associated with toxic documents, with their initial weights.

    Terms are ranked by the log-likelihood ratio of two hypotheses: documents containing the term are almost
    always toxic, or they are toxic at the base rate.
    """
    partial_counts_df = examples_df.select("text", "toxic").mapInArrow(
        _count_documents, "word string, toxic bigint, total bigint"
    )
    counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    rate_given_toxic_term = 1 - (1 - base_rate) / 20
    n_toxic = F.col("toxic")
    n_clean = F.col("total") - F.col("toxic")
    log_likelihood_ratio = n_toxic * float(
        np.log(rate_given_toxic_term / base_rate)
    ) - n_clean * float(np.log(20))
    scored_df = counts_df.where("toxic > 1").select(
        "word", log_likelihood_ratio.alias("evidence")
    )
    top_terms = (
        scored_df.where("evidence > 0")
        .orderBy(F.desc("evidence"), "word")
        .limit(limit)
        .collect()
    )
    # The prior assumes that about one term in a thousand indicates toxicity.
    return {
        term: STARTER_WEIGHT * float(logistic(log_likelihood_ratio - np.log(1_000)))
        for term, log_likelihood_ratio in top_terms
    }


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch toxic and total document frequencies for each normalized word and stem."""
    normalizer = TextNormalizer()
    for batch in batches:
        normalized, _ = normalizer.of(Texts.of(batch["text"]))
        spans = normalized.words()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        encoded_words = normalized.pieces(spans).dictionary_encode()
        vocabulary = encoded_words.dictionary.cast(pa.string())
        doc_indices, word_ids = _distinct_pairs(
            spans.owners, encoded_words.indices.to_numpy()
        )
        yield _build_term_count_batch(vocabulary, word_ids, is_toxic[doc_indices])
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
            ).dictionary_encode()
            long_enough = pc.utf8_length(vocabulary).to_numpy()[word_ids] >= length
            stem_doc_indices, stem_ids = _distinct_pairs(
                doc_indices[long_enough],
                stems.indices.to_numpy()[word_ids[long_enough]],
            )
            yield _build_term_count_batch(
                stems.dictionary, stem_ids, is_toxic[stem_doc_indices]
            )


def _distinct_pairs(
    doc_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | term_ids)
    pairs = pairs[is_group_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_term_count_batch(
    terms: pa.Array, term_ids: np.ndarray, is_toxic: np.ndarray
) -> pa.RecordBatch:
    toxic_counts, total_counts = (
        np.bincount(ids, minlength=len(terms)) for ids in (term_ids[is_toxic], term_ids)
    )
    return pa.record_batch(
        [terms, toxic_counts, total_counts], ["word", "toxic", "total"]
    ).filter(total_counts > 0)


def _group_hits_by_text(
    n_texts: int, doc_indices: np.ndarray, term_ids: np.ndarray, strengths: np.ndarray
) -> pa.Array:
    hits = pa.StructArray.from_arrays(
        [term_ids, strengths.astype(np.float32)], ["term", "strength"]
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_texts + 1)), hits
    )


def _fit_weights(lexicon: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit a logistic regression with Rprop. Weights are non-negative and L2-regularized toward their initial values.

    Terms that merely co-occur with toxic terms, for example in duplicates of one toxic text, lose their weight.
    """
    examples = examples.sort_by("doc_id")
    is_toxic = examples["toxic"].to_numpy()
    hits = examples["hits"].combine_chunks()
    if is_toxic.all() or not is_toxic.any():
        return lexicon
    doc_indices = pc.list_parent_indices(hits).to_numpy()
    term_ids, strengths = (column.to_numpy() for column in hits.flatten().flatten())
    initial_params = np.array([*lexicon.weights.values(), lexicon.bias])
    prior_stds = np.append(np.full(len(initial_params) - 1, _WEIGHT_SPREAD), 1.0)
    params, step_sizes, prev_signs = (
        initial_params.copy(),
        prior_stds / 20,
        np.zeros(len(initial_params)),
    )
    for _ in range(_FIT_STEPS):
        errors = (
            logistic(
                params[-1]
                + np.bincount(doc_indices, strengths * params[term_ids], len(is_toxic))
            )
            - is_toxic
        )
        gradients = np.append(
            np.bincount(
                term_ids, strengths * errors[doc_indices], len(initial_params) - 1
            ),
            errors.sum(),
        )
        signs = np.sign(gradients + (params - initial_params) / prior_stds**2)
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.1), prior_stds / 20
        )
        params, prev_signs = params - signs * step_sizes, signs
        params[:-1] = np.maximum(params[:-1], 0)
    weights = {
        term: round(weight, 3)
        for term, weight in zip(lexicon.weights, params.tolist())
        if weight > 0
    }
    return replace(lexicon, weights=weights, bias=round(float(params[-1]), 3))
