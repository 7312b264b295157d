"""Detect benchmark contamination: documents that contain an exact or approximate copy of a benchmark item.

The items are broadcast to every task, so the corpus is scanned once and never shuffled. Each candidate window is
embedded with random walks, keys sampled from the embedding retrieve candidate items, and matches are verified by
exact edit distance. See ``edit_search`` for details.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.edit_search import MAX_EDIT_PERCENT, ItemIndex, WordTokenizer
from newsledger.llm.frames import (
    Stored,
    map_texts,
    repartition_if_small,
    sanitized_text,
)
from newsledger.llm.texts import Texts

_LEAK_FIELDS = ("item_id", "edit_distance", "item_words", "end_word")
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
# Per-item overhead in a block, excluding the item's text.
_ITEM_BYTES = 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 20,
    min_words: int = 4,
    recall: float = 0.995,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items (``item_id``, ``text``) found in each text, and a ``contaminated`` flag.

    Words are case-insensitive alphanumeric runs. A passage matches an item if their word-level edit distance is at
    most ``edit_percent`` of the item's word count. Exact matches are always found, matches at the limit are found
    with probability of about ``recall``, and nothing beyond the limit is reported. Each leak holds the item's ID and
    word count, the minimum edit distance, and the passage's exclusive end word index. Benchmarks larger than
    ``block_bytes`` are searched one block at a time to bound the broadcast size.

    Null text is treated as empty, and text is never truncated. Null items and items with fewer than ``min_words``
    words are skipped, as they are too short to indicate a leak. Items are deduplicated, and those without an ID are
    reported with a null ID. Documents are processed independently, so null, tied or duplicate IDs have no effect.
    An empty benchmark flags nothing, and an empty corpus returns no rows. Other columns are preserved unless
    overwritten by an output column.
    """
    if not (0 <= edit_percent <= MAX_EDIT_PERCENT and 0 < recall < 1):
        raise ValueError(
            f"the edits must lie in 0..{MAX_EDIT_PERCENT} percent and the recall between 0 and 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    n_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0)
        // block_bytes
    )

    def find_block_leaks(block_index: int) -> Column:
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        return map_texts(
            lambda: _build_leak_searcher(
                broadcast_block, edit_percent, min_words, recall
            ),
            _LEAKS_TYPE,
        )

    docs = repartition_if_small(docs).withColumn("leaks", find_block_leaks(0))
    for block_index in range(1, n_blocks):
        docs = Stored.of(docs, "leaks").rows.withColumn(
            "leaks", F.concat("leaks", find_block_leaks(block_index))
        )
    return docs.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _build_leak_searcher(
    items: Broadcast, edit_percent: int, min_words: int, recall: float
) -> Callable[[Texts], pa.Array]:
    tokenizer = WordTokenizer()
    item_ids = items.value["item_id"].to_pylist()
    index = ItemIndex(
        *tokenizer.read(Texts.of(items.value["text"])), edit_percent, min_words, recall
    )

    def search(texts: Texts) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for text_index, item_index, distance, end in index.search(
            *tokenizer.read(texts)
        ):
            leaks[text_index].append(
                (item_ids[item_index], distance, index.lengths[item_index], end)
            )
        return pa.array(
            leaks, pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))
        )

    return search
