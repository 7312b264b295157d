"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tö", "ré", "ña", "pu", "vex", "dor", "ish"]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_deleted] = [f"x{rng.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int) -> list[Document]:
    """Generate shuffled exact and near duplicates, shared passages of varying length, periodic texts and edge cases."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, n_words) for n_words in (8, 19, 20, 21, 27, 30, 33, 60)
    ]
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {rng.choice(passages)}\n{generate_text(rng, 25)}"
        for _ in range(120)
    ]
    texts += (
        [apply_random_edits(rng, text, 2) for text in texts[40:60]]
        + texts[:8]
        + [passages[-1]] * 30
    )
    texts += [
        None,
        "",
        " \t\r\n",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "la " * 300,
        "\0" * 450,
        "é" * 333,
        "😀 " * 70,
    ]
    texts += [
        "x" * 5_000,
        f"{passages[-1]}\u00a0{passages[-2]}\x0b{passages[-2]}",
        generate_text(rng, 6_000),
    ]
    ids = rng.sample(range(-50, 10**12), len(texts))
    rows = list(zip(ids, texts))
    rows += [
        rows[10],
        rows[10],
        (rows[11][0], generate_text(rng, 50)),
        (None, texts[12]),
        (None, generate_text(rng, 40)),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    ids, texts = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def read_sample_rows(data_dir, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
