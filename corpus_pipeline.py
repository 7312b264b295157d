"""Corpus preprocessing: toxicity filtering, fuzzy and substring deduplication, decontamination and tokenization.

Each stage takes the Spark session, the remaining documents and the input table directory. Every stage except the
last preserves the columns of ``documents``, including any extra columns, regardless of their names.

All stages handle null, empty and very long texts, as well as rows with a null id. The near-duplicate stage also
deduplicates rows with the same id and text. An empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.llm.bpe import Encoder
from newsledger.llm.decontamination import find_leaks
from newsledger.llm.near_duplicates import drop_near_duplicates
from newsledger.llm.queries import is_held_out
from newsledger.llm.suffixes import remove_repeated_bytes
from newsledger.llm.tables import read_corpus_table
from newsledger.llm.toxicity import learn_lexicon, score_toxicity
from newsledger.llm.vocabulary import Vocabulary
from newsledger.session import get_or_create_session
from newsledger.sources.files import IterationCheckpointer, scratch_scope

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels outside the holdout set."""
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return _restore_columns(
        score_toxicity(_alias_extra_columns(docs), lexicon).where("predicted = 0"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings at character boundaries. Rows are kept even if left empty."""
    deduped_df = remove_repeated_bytes(
        _alias_extra_columns(docs), length=200, whole_characters=True
    )
    deduped_text = F.col("kept_bytes").cast("string")
    new_values = {"text": deduped_text}
    if "n_chars" in docs.columns:
        new_values[deduped_df.columns[docs.columns.index("n_chars")]] = F.length(
            deduped_text
        )
    is_modified = F.col("n_removed") > 0
    updates = {
        name: F.when(is_modified, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return _restore_columns(deduped_df.withColumns(updates), docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    flagged_df = find_leaks(
        _alias_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.where("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly encode each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    texts_df = docs.select(*_REQUIRED_COLUMNS)
    encoded_df = Encoder.fit(texts_df, Vocabulary.load()).encode(texts_df)
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory.

    After each checkpoint, the stage's intermediate tables and the previous checkpoint are deleted to limit disk usage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark, name):
            docs, metrics = checkpointer.written(
                stage(spark, docs, sf_dir), documents=F.count("*")
            )
        log.info("%s left %d documents", name, metrics["documents"])
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so they cannot collide with an operator's output columns."""
    return docs.toDF(
        *(
            name if name in _REQUIRED_COLUMNS else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.input).write.parquet(arguments.output)
