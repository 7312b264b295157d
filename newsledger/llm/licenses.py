"""Detect licence names and notices with a positional index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. Each template is then indexed by its rarest
words (prefix filtering): just enough that a passage containing none of them cannot reach the minimum score. The
second pass, which needs no shuffle, locates the indexed words in each document. Postings map each occurrence to
a candidate start position for the template. The remaining template words are checked at their relative
positions, and the key phrases must appear in the passage verbatim.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.frames import (
    ascii_lower,
    repartition_if_small,
    sanitized_text,
    with_struct_fields,
)
from newsledger.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

# Lowercase letters, digits and all non-ASCII characters. Java matches this twice as fast as the negated equivalent.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
NAME_ONLY_SCORE = 0.5
# Maximum distance, in words, between a notice word's actual and expected positions.
MAX_POSITION_DRIFT = 3

_INDEX_TYPE = (
    "array<struct<label: string, words: array<string>, shares: array<double>, "
    "postings: map<string, array<int>>, key_phrases: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Add licence detection columns. ASCII letters are lowercased, and ASCII punctuation separates words.

    ``n_base`` counts occurrences of ``names``, ``first_word`` and ``last_word`` are their minimum and maximum
    start positions (null if none), and ``base_labels`` lists their labels. ``notices`` lists the templates for
    which a passage matches at least ``min_score`` of the IDF weight, with that fraction and the start position.
    ``labels`` is the union of both; ``score`` is the best notice score, else ``NAME_ONLY_SCORE`` for a name, else 0.

    Null texts are treated as empty, and long texts are never truncated. Ids are ignored: every row, including
    duplicates, counts as a document and gets a result. Empty input returns no rows. Other columns are preserved
    unless a result column has the same name.
    """
    docs = repartition_if_small(docs)
    words = F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(WORD_PATTERN), 0)
    idf = _inverse_document_frequencies(
        docs,
        words,
        {word for template in templates for word in _tokenize(template.text)},
    )
    entries = [_build_index_entry(template, idf, min_score) for template in templates]
    phrases = [
        {"words": _tokenize(phrase), "label": label} for phrase, label in names.items()
    ]
    search_words = sorted(
        {word for entry in entries for word in entry["postings"]}
        | {p["words"][0] for p in phrases}
    )
    index = _typed_literal(entries, _INDEX_TYPE)
    phrases = _typed_literal(
        phrases, "array<struct<words: array<string>, label: string>>"
    )

    def scan(words: Column) -> Column:
        def find_matches(positions: Column) -> Column:
            notices = _match_license_notices(words, positions, index, min_score)
            return F.struct(
                _match_license_names(words, positions, phrases).alias("named"),
                notices.alias("notices"),
            )

        return _let(
            _let(_find_word_positions(words, search_words), find_matches),
            lambda matches: _build_scan_result(words, matches.named, matches.notices),
        )

    return with_struct_fields(docs, _let(words, scan))


def _tokenize(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return F.transform(F.array(value), func)[0]


def _inverse_document_frequencies(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute IDF, collecting one row per vocabulary word. An empty-string sentinel counts the documents."""
    doc_terms = F.array_append(
        F.array_intersect(words, _typed_literal(sorted(vocabulary), "array<string>")),
        "",
    )
    doc_counts = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p((doc_counts.get("", 0) + 1) / (doc_counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index_entry(
    template: LicenseTemplate, idf: Mapping[str, float], min_score: float
) -> dict:
    words = _tokenize(template.text)
    weights = [idf[word] / sum(map(idf.get, words)) for word in words]
    postings, unindexed_weight = {}, 1.0
    for word in sorted(set(words), key=lambda word: (-idf[word], word)):
        if unindexed_weight < min_score - 1e-6:
            break
        postings[word] = [
            position for position, other in enumerate(words) if other == word
        ]
        unindexed_weight -= sum(weights[position] for position in postings[word])
    key_phrases = [
        f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
    ]
    return {
        "label": template.label,
        "words": words,
        "shares": weights,
        "postings": postings,
        "key_phrases": key_phrases,
    }


def _find_word_positions(words: Column, search_words: list[str]) -> Column:
    """Return the positions of ``search_words``. Most documents have none, so an overlap check short-circuits."""
    positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(search_words), position)
        )
    )
    return F.when(
        F.arrays_overlap(words, _typed_literal(search_words, "array<string>")),
        positions,
    ).otherwise(F.array())


def _slice_words(words: Column, start: Column, length: Column | int) -> Column:
    """Slice ``length`` words from the zero-based ``start``, clipping any part before the beginning of the text."""
    return F.slice(
        words,
        F.greatest(start, F.lit(0)) + 1,
        F.greatest(F.least(start, F.lit(0)) + length, F.lit(0)),
    )


def _match_license_names(words: Column, positions: Column, phrases: Column) -> Column:
    def match_at(position: Column) -> Column:
        matches = F.filter(
            phrases,
            lambda phrase: _slice_words(words, position, F.size(phrase.words))
            == phrase.words,
        )
        return F.transform(
            matches,
            lambda phrase: F.struct(
                position.alias("place"), phrase.label.alias("label")
            ),
        )

    return F.flatten(F.transform(positions, match_at))


def _match_license_notices(
    words: Column, positions: Column, index: Column, min_score: float
) -> Column:
    def find_best_match(template: Column) -> Column:
        def get_candidate_starts(position: Column) -> Column:
            return F.transform(
                F.try_element_at(template.postings, words[position]),
                lambda offset: position - offset,
            )

        def score_candidate(start: Column) -> Column:
            def score_word(word: Column, offset: Column) -> Column:
                window = _slice_words(
                    words,
                    start + offset - MAX_POSITION_DRIFT,
                    2 * MAX_POSITION_DRIFT + 1,
                )
                return F.when(
                    F.array_contains(window, word), template.shares[offset]
                ).otherwise(0.0)

            score = F.round(
                F.aggregate(
                    F.transform(template.words, score_word),
                    F.lit(0.0),
                    lambda acc, x: acc + x,
                ),
                6,
            )
            return F.struct(
                score.alias("score"),
                template.label.alias("label"),
                start.alias("first_word"),
            )

        def is_valid_match(candidate: Column) -> Column:
            passage = _slice_words(
                words,
                candidate.first_word - MAX_POSITION_DRIFT,
                F.size(template.words) + 2 * MAX_POSITION_DRIFT,
            )
            text = F.concat_ws(" ", F.lit(""), passage, F.lit(""))
            return (candidate.score >= min_score) & F.forall(
                template.key_phrases, lambda phrase: text.contains(phrase)
            )

        candidate_starts = F.array_distinct(
            F.flatten(F.array_compact(F.transform(positions, get_candidate_starts)))
        )
        return F.array_max(
            F.filter(F.transform(candidate_starts, score_candidate), is_valid_match)
        )

    matches = F.array_compact(
        F.transform(F.filter(index, lambda _: F.size(positions) > 0), find_best_match)
    )
    return F.transform(
        matches,
        lambda notice: notice.withField(
            "first_word", F.greatest(notice.first_word, F.lit(0))
        ),
    )


def _build_scan_result(words: Column, name_matches: Column, notices: Column) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    score = F.coalesce(
        F.array_max(notices.score),
        F.when(F.size(name_matches) > 0, NAME_ONLY_SCORE),
        F.lit(0.0),
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.place).cast("long").alias("first_word"),
        F.array_max(name_matches.place).cast("long").alias("last_word"),
        format_labels(name_matches.label).alias("base_labels"),
        format_labels(F.concat(name_matches.label, notices.label)).alias("labels"),
        score.alias("score"),
        notices.alias("notices"),
    )
