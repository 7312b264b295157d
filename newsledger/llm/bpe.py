"""Byte-level BPE encoding and decoding, accelerated by a transducer lexicon of frequent corpus words.

Spark counts words across the corpus. The most frequent ones are encoded once and compiled into a minimal
transducer, which every executor memory-maps. Each task looks up its distinct words in the transducer and falls back
to exact BPE merges on a miss, so the lexicon only affects performance. Encoding and decoding require no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.llm.arrays import lengths_to_offsets
from newsledger.llm.frames import (
    Stored,
    map_texts,
    repartition_if_small,
    iter_text_batches,
    sanitized_text,
    with_struct_fields,
)
from newsledger.llm.pretokens import PreTokenizer
from newsledger.llm.texts import Texts
from newsledger.llm.transducer import Transducer, compile_transducer
from newsledger.llm.vocabulary import Vocabulary
from newsledger.sources.files import Folder, new_shared_path, unique_name

MAX_LEXICON_WORD_BYTES = 32


@dataclass(frozen=True)
class Encoder:
    """BPE encoder backed by a broadcast vocabulary and a compiled lexicon distributed through ``SparkFiles``.

    The vocabulary is broadcast as plain values so executors can unpickle it without this library installed.
    """

    vocabulary_fields: Broadcast
    lexicon_file: str

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(**self.vocabulary_fields.value)

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, max_lexicon_words: int = 100_000
    ) -> "Encoder":
        """Compile up to ``max_lexicon_words`` of the most frequent words in ``docs``. Any text still encodes exactly."""
        spark = docs.sparkSession
        words = Texts.of(
            _find_frequent_words(
                docs, list(vocabulary.special), max_lexicon_words
            ).toArrow()["word"]
        )
        ids = _group_ids_by_word(len(words), *vocabulary.merge(words))
        lexicon = dict(zip(words.to_arrow().to_pylist(), map(tuple, ids.to_pylist())))
        lexicon |= {
            token: (token_id,) for token, token_id in vocabulary.special.items()
        }
        # Executors that join the application later also fetch this file, so it must outlive the job.
        folder = Folder(spark, new_shared_path(spark, "lexicon"))
        file_name = f"lexicon-{unique_name()}.bin"
        folder.write_bytes(file_name, compile_transducer(lexicon))
        spark.sparkContext.addFile(f"{folder.path}/{file_name}")
        return cls(spark.sparkContext.broadcast(vars(vocabulary)), file_name)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column that matches the tokenizers library's output without added special tokens.

        Null text is treated as empty and produces no IDs. Text is never truncated. Special token strings in the
        text encode to their token IDs. Rows are processed independently, so null, tied or duplicate document IDs
        have no effect. Empty input returns no rows. Other columns are preserved; ``token_ids`` is overwritten.
        """
        return repartition_if_small(docs).withColumn(
            "token_ids", map_texts(self._start_task, "array<int>")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` then ``decode`` in one Python worker per task, rather than two that block on each other."""

        def init_task() -> Callable[[Texts], pa.Array]:
            encode = self._start_task()
            to_bytes = _build_decoder(self.vocabulary.tokens)

            def encode_and_decode(texts: Texts) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, to_bytes(ids)], ["token_ids", "decoded"]
                )

            return encode_and_decode

        return with_struct_fields(
            repartition_if_small(docs),
            map_texts(init_task, "struct<token_ids: array<int>, decoded: string>"),
        )

    def _start_task(self) -> Callable[[Texts], pa.Array]:
        vocabulary = self.vocabulary
        pretokenizer = PreTokenizer(vocabulary.special)
        lexicon = Transducer(SparkFiles.get(self.lexicon_file))

        def encode(texts: Texts) -> pa.Array:
            words, text_offsets = pretokenizer.split(texts)
            dict_encoded = words.to_arrow().dictionary_encode()
            in_lexicon, ids, word_indices = lexicon.look_up(
                Texts.of(dict_encoded.dictionary)
            )
            misses = np.flatnonzero(~in_lexicon)
            merged_ids, miss_indices = vocabulary.merge(
                Texts.of(dict_encoded.dictionary.take(misses))
            )
            ids_by_word = _group_ids_by_word(
                len(in_lexicon),
                np.append(ids, merged_ids),
                np.append(word_indices, misses[miss_indices]),
            )
            ordered_ids = ids_by_word.take(dict_encoded.indices)
            return pa.LargeListArray.from_arrays(
                ordered_ids.offsets.take(text_offsets), ordered_ids.values
            )

        return encode


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``token_ids``, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Rows are processed independently. Other columns are preserved; ``decoded`` is overwritten.
    """
    tokens = vocabulary.tokens

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(tokens), batches)

    decoded_bytes = F.arrow_udf(decode_batches, "binary")(
        F.col("token_ids").cast("array<int>")
    )
    return df.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


def _build_decoder(tokens: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes lists of 32-bit token IDs to bytes."""
    token_table = pa.array([*tokens, b""], pa.large_binary())

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32), len(tokens)
        )
        token_bytes = Texts.of(token_table.take(ids))
        row_offsets = token_bytes.offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return Texts(token_bytes.data, row_offsets).to_arrow().cast(pa.binary())

    return to_bytes


def _find_frequent_words(
    docs: DataFrame, special_tokens: list[bytes], limit: int
) -> DataFrame:
    """Return the words in the highest frequency buckets that fit within ``limit``, avoiding a single-task top-k."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = PreTokenizer(special_tokens)
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                yield pa.record_batch(
                    pc.value_counts(pretokenizer.split(texts)[0].to_arrow()).flatten(),
                    ["word", "count"],
                )

    partial_counts = (
        repartition_if_small(docs)
        .select(sanitized_text().alias("text"))
        .mapInArrow(count_words, "word binary, count bigint")
    )
    short_words = partial_counts.where(F.octet_length("word") <= MAX_LEXICON_WORD_BYTES)
    word_counts = (
        short_words.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    bucketed_words = Stored.of(
        word_counts.select("word", F.floor(8 * F.log2("count")).alias("grade")),
        "word-counts",
    ).rows
    bucket_sizes = sorted(
        bucketed_words.groupBy("grade").count().collect(), reverse=True
    )
    top_buckets = [
        bucket
        for (bucket, _), total in zip(
            bucket_sizes, accumulate(size for _, size in bucket_sizes)
        )
        if total <= limit
    ]
    return bucketed_words.where(F.col("grade").isin(top_buckets))


def _group_ids_by_word(
    n_words: int, ids: np.ndarray, word_indices: np.ndarray
) -> pa.Array:
    """Group token IDs into one list per word."""
    offsets = lengths_to_offsets(np.bincount(word_indices, minlength=n_words))
    return pa.LargeListArray.from_arrays(
        offsets, ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    )
