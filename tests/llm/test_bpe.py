"""Test BPE encoding and decoding against the tokenizers library."""

import os
import pickle
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsledger.llm import queries
from newsledger.llm.bpe import Encoder, decode
from newsledger.llm.pretokens import PreTokenizer
from newsledger.llm.texts import Texts
from newsledger.llm.transducer import Transducer, compile_transducer
from newsledger.llm.vocabulary import (
    DEFAULT_VOCAB_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
)
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"'''stmdSlrve  \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\0a9٣½!é\u0301中😀\U0001e4d0\U00016d43",
    "'ll",
    "'re",
    "'ve",
]
SPLITTER = PreTokenizer([])


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCAB_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_pretokenization_matches_reference(library, texts):
    words, _ = SPLITTER.split(Texts.of(pa.array(texts, pa.string())))
    expected = [
        text[start:end]
        for text in texts
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [word.decode() for word in words.to_arrow().to_pylist()] == expected


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    lexicon = {
        stem + b"ing": (i, 7) for i, stem in enumerate([b"walk", b"talk", b"balk"])
    } | {b"wa": (9,)}
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    transducer = Transducer(str(tmp_path / "lexicon"))
    is_known, ids, word_indices = transducer.look_up(
        Texts.of(pa.array([*lexicon, b"walk", b"walkings", b""]))
    )
    assert is_known.tolist() == [True] * 4 + [False] * 3
    assert [tuple(ids[word_indices == i]) for i in range(7)] == [
        *lexicon.values(),
        (),
        (),
        (),
    ]
    assert transducer.n_arcs == len("wtb") + len("alking.") + len("al.")


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encoding_matches_reference_and_round_trips(
    spark, library, vocabulary, lexicon_words
):
    rng = random.Random(1)
    fragments = [*TEXT_FRAGMENTS, "<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    texts += [None, "", "x<|endof", "text|>", "=" * 9_001, " " * 300]
    texts += [generate_text(rng, 40_000), generate_text(rng, 3_000).replace(" ", "")]
    rows = [*enumerate(texts), (None, "It's"), (3, texts[3])]
    docs_df = documents(spark, rows)
    actual = decode(
        Encoder.fit(docs_df, vocabulary, lexicon_words).encode(docs_df), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = np.random.default_rng(2)
    id_lists = [
        rng.integers(0, high, 12).tolist() for high in (256, 60_000) for _ in range(300)
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 64]]], "token_ids array<int>"
    )
    decoded_df = decode(tokens_df, vocabulary)
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_query_hashes_token_ids_and_decoded_text(spark, library, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(
        queries.bpe_round_trip(spark, data_dir),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )


def test_broadcast_vocabulary_does_not_require_newsledger_on_executors(
    spark, vocabulary
):
    encoder = Encoder.fit(documents(spark, []), vocabulary)
    assert b"newsledger" not in pickle.dumps(encoder.vocabulary_fields.value)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )
