"""The corpus pipeline, on planted cases and odd tables. The insults are made up for the test."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from newsledger.llm.bpe import decode
from newsledger.llm.vocabulary import Vocabulary
from newsledger.sources.files import SHARED_FOLDER_SETTING
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import assert_rows

RNG = random.Random(1)
ORIGINAL = generate_text(RNG, 300)
PASSAGE = generate_text(RNG, 55)
ITEM = generate_text(RNG, 20)
CLEAN_DOCS = [(doc_id, generate_text(RNG, 80)) for doc_id in range(40)]
CLEAN_DOCS += [(40, ORIGINAL), (41, None), (42, ""), (None, generate_text(RNG, 30_000))]
DOCS_WITHOUT_PASSAGE = [
    (50, f"{generate_text(RNG, 90)} 1"),
    (51, f"{generate_text(RNG, 90)} 2"),
]
DROPPED_DOCS = [
    *((doc_id, f"zorp {generate_text(RNG, 40)} zorp z0rp") for doc_id in range(60, 72)),
    (40, ORIGINAL),
    (80, ORIGINAL),
    (81, apply_random_edits(RNG, ORIGINAL, 2)),
    (90, f"{generate_text(RNG, 50)} {apply_random_edits(RNG, ITEM, 2).upper()}"),
]
INPUT_DOCS = [
    *CLEAN_DOCS,
    *((doc_id, text + PASSAGE) for doc_id, text in DOCS_WITHOUT_PASSAGE),
    *DROPPED_DOCS,
]
EXTRA_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "n_removed",
    "kept_bytes",
    "contaminated",
    "leaks",
    "token_ids",
    "carried_3",
)


def write_inputs(spark, data_dir, rows) -> str:
    tables = {
        "documents": (
            [
                (doc_id, text, text and len(text) or None, *EXTRA_COLUMNS)
                for doc_id, text in rows
            ],
            "doc_id bigint, text string, n_chars bigint, "
            + ", ".join(f"{name} string" for name in EXTRA_COLUMNS),
        ),
        "labels": (
            [
                (doc_id, int(60 <= doc_id))
                for doc_id, _ in rows
                if doc_id and doc_id < 70
            ],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, ITEM)] if rows else [], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("rows", "left"),
    [(INPUT_DOCS, CLEAN_DOCS + DOCS_WITHOUT_PASSAGE), ([], [])],
    ids=["planted", "empty"],
)
def test_encodes_only_clean_text_and_deletes_intermediate_tables(
    spark, tmp_path, rows, left
):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_dirs = set(shared_dir.glob("*/*"))
    encoded_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, rows))
    assert_rows(
        decode(encoded_df, Vocabulary.load()),
        "doc_id decoded",
        [(doc_id, text or "") for doc_id, text in left],
    )
    new_dirs = {
        path.name.partition("-")[0]: path
        for path in set(shared_dir.glob("*/*")) - existing_dirs
    }
    assert (
        set(new_dirs) == {"pipeline", "lexicon"}
        and len(list(new_dirs["pipeline"].iterdir())) == 1
    )


def test_cleaning_stages_preserve_schema_and_extra_columns(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, INPUT_DOCS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[3:] == EXTRA_COLUMNS and (row.n_chars or 0) == len(row.text or "")
            for row in result_df.collect()
        )
