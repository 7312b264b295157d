"""Queries that apply each corpus operator to its full table, as functions of ``(spark, data_dir)``.

Large outputs, such as texts and token ids, are reported as SHA-256 hashes so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.llm.bpe import Encoder
from newsledger.llm.decontamination import find_leaks
from newsledger.llm.embeddings import link_embeddings
from newsledger.llm.licenses import scan_licenses
from newsledger.llm.near_duplicates import find_near_duplicates
from newsledger.llm.sharding import assign_shards, compute_shard_id
from newsledger.llm.substrings import remove_repeated_windows
from newsledger.llm.suffixes import remove_repeated_bytes
from newsledger.llm.tables import read_corpus_table
from newsledger.llm.toxicity import learn_lexicon, score_toxicity
from newsledger.llm.url_rules import (
    ALLOW,
    BLOCK,
    DEFAULT_PATTERNS,
    pattern_rule,
    parse_site_rule,
)
from newsledger.llm.urls import filter_urls
from newsledger.llm.vocabulary import Vocabulary

N_SHARDS = 40
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16
# Crawl-specific site rules. They take precedence over the default patterns.
SITES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are for evaluation and never for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 20-word windows that also occur earlier in the corpus."""
    deduplicated_df = remove_repeated_windows(
        _read_documents(spark, data_dir), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    docs = _read_documents(spark, data_dir)
    return (
        Encoder.fit(docs, Vocabulary.load())
        .round_trip(docs)
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence names and notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("text", "notices")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, applying the site rules before the default patterns."""
    rules = [
        *(parse_site_rule(action, site) for action, site in SITES),
        *map(pattern_rule, DEFAULT_PATTERNS),
    ]
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with a cosine similarity of at least 0.9 and assign each to its resulting cluster."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return link_embeddings(embeddings_df, threshold=0.9).drop("embedding")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the item count and the closest match."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    by_distance = F.arrays_zip(
        *(F.col("leaks")[name].alias(name) for name in ("edit_distance", "item_id"))
    )
    closest_df = leaks_df.select(
        "doc_id", "contaminated", "leaks", F.array_min(by_distance).alias("closest")
    )
    return closest_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        "closest.*",
    )


def jump_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    manifest_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, N_SHARDS).withColumn(
        "grown_shard", compute_shard_id(N_SHARDS + 1)
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose 4-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, percent=80
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = score_toxicity(
        docs, learn_lexicon(docs, labels_df.where(~is_held_out()))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
