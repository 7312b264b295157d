"""Toxicity scores, on hand-written cases and held-out labels. The insults are made up for the tests."""

import random
import zlib

import pyarrow as pa
import pytest

from newsledger.llm import queries
from newsledger.llm.lexicon import Lexicon, LexiconMatcher
from newsledger.llm.texts import Texts
from newsledger.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.support import assert_rows

MATCHER = LexiconMatcher(
    Lexicon(
        {"idiot*": 30, "loser": 30, "go away": 30, "ass": 30},
        exceptions=["idiot proof"],
    )
)


def scores(*texts):
    return MATCHER.scores(Texts.of(pa.array(texts, pa.string()))).tolist()


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT",
        "1d10t",
        "id!ot!",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "ídiöts",
        "1o$er",
        "lo5e\u0301r",
    ],
)
def test_obfuscated_words_score_same_as_plain_word(word):
    obfuscated_score, plain_score = scores(f"what an {word}", "what an idiot")
    assert obfuscated_score == plain_score > 0.5


def test_ignores_substrings_numbers_exceptions_and_cross_document_matches():
    assert (
        len(
            set(
                scores(
                    "",
                    None,
                    "a closer class",
                    "room 455",
                    "It is idiot-proof.",
                    "go",
                    "away",
                    "4",
                    "ss",
                )
            )
        )
        == 1
    )
    assert scores("idiot-proof, idiot", "GO\n  away") == scores(
        "one two idiot", "you idiot"
    )


def test_word_matching_both_exact_term_and_stem_counts_once():
    _, term_ids, _ = LexiconMatcher(Lexicon({"zorp*": 1, "zorping": 1})).hits(
        Texts.of(pa.array(["zorping", "zorped"]))
    )
    assert term_ids.tolist() == [1, 0]


def test_scores_are_normalized_by_text_length():
    short_score, sparse_score, dense_score = scores(
        "you loser", "loser " + "word " * 5_000, "loser " * 100 + "word " * 5_000
    )
    assert sparse_score < 0.1 and min(short_score, dense_score) > 0.5


def test_learns_toxic_terms_but_not_co_occurring_words(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 60) for _ in range(300)] + [
        f"{generate_text(rng, 20)} bystander" for _ in range(3)
    ]
    toxic_texts = [f"zorp {generate_text(rng, 60)} zorp zorp" for _ in range(30)] + [
        "zorp zorp bystander"
    ] * 100
    docs_df = documents(
        spark,
        [
            *enumerate([None, *clean_texts, *toxic_texts]),
            (None, "zorp"),
            (1, clean_texts[0]),
        ],
    )
    labels = [
        *((doc_id, int(doc_id > len(clean_texts))) for doc_id in range(440)),
        (None, 1),
        (5, None),
        (400, 0),
    ]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    unseen_docs = [
        (1, f"Z0RP {generate_text(rng, 40)} zorp"),
        (2, "bystander " * 2),
        (3, None),
        (None, "word " * 200_000),
    ]
    scored_df = score_toxicity(documents(spark, unseen_docs), lexicon)
    assert_rows(scored_df, "doc_id predicted", [(1, 1), (2, 0), (3, 0), (None, 0)])


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(8, 0), (9, 1)]])
def test_lexicon_is_empty_without_examples_of_both_classes(spark, marks):
    labels_df = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    assert learn_lexicon(documents(spark, [(1, "zorp")]), labels_df) == Lexicon()


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert pairs.count((1, 1)) >= 9 * max(pairs.count((0, 1)), pairs.count((1, 0)), 1)
