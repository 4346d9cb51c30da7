"""Build a frequency-ordered vocabulary from a corpus and encode texts as sequences of token IDs.

The vocabulary is stored as a table, so it has no size limit. Only the most frequent words, which cover most of any
text, are sent to tasks. The remaining words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    when,
)

from milewright.llm.batches import slice_by_bytes
from milewright.llm.documents import text_or_empty
from milewright.sources.scratch import materialize, scratch_scope, low_disk_usage
from milewright.sources.tables import write_table

# Appended to every text. It cannot collide with a real word because words never contain spaces.
END_TOKEN = "<end of text>"

_SLICE_BYTES = 2**22
_LISTED_COUNTS = 2**17
_LONGEST_SENT_WORD = 32
_PARTIALLY_ENCODED_SCHEMA = (
    "doc_id long, tokens binary, rare array<struct<position long, word string>>"
)


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded word counts: each ID in ``[bounds[i], bounds[i + 1])`` occurs ``counts[i]`` times.

    A corpus of N tokens has at most sqrt(2N) distinct counts, so this stays small for any corpus.
    """

    counts: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the ID used for out-of-vocabulary words."""
        return int(self.bounds[-1])

    @property
    def tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return int(self.counts @ np.diff(self.bounds))

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each token ID."""
        lookup = np.repeat(self.counts, np.diff(self.bounds.clip(max=_LISTED_COUNTS)))
        counts = np.append(lookup, 0).take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(lookup))
        counts[rare_idx] = np.append(self.counts, 0)[
            np.searchsorted(self.bounds[1:], ids[rare_idx], "right")
        ]
        return counts

    def packed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack each text into a byte string of fixed-width IDs. ``offsets`` holds each text's start, then the end."""
        ids = ids.astype(np.min_scalar_type(self.size))
        byte_offsets = (offsets * ids.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )

    def unpacked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack encoded texts into a flat array of token IDs and the offsets of the texts within it."""
        ids = np.frombuffer(b"".join(texts.to_pylist()), np.min_scalar_type(self.size))
        return (
            ids.astype(np.int64),
            np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())] // ids.itemsize,
        )


class Vocabulary:
    """A persisted table of ``word``, ``id`` and ``count``. Words are split on ASCII whitespace, with A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = spark.read.schema("word string, id long, count long").parquet(path)
        is_end_token = col("word") == END_TOKEN
        histogram_df = self.table.groupBy("count").agg(
            count("*"), F.max(when(is_end_token, col("id")))
        )
        counts, num_words, end_ids = (
            histogram_df.toArrow().sort_by([("count", "descending")]).columns
        )
        self.frequencies = WordFrequencies(
            counts.to_numpy(), np.r_[0, np.cumsum(num_words.to_numpy())]
        )
        self.end_id = pc.max(end_ids).as_py() or 0

    @classmethod
    def learn(cls, docs_df: DataFrame, path: str) -> "Vocabulary":
        """Count the words and end tokens in the documents and write the vocabulary to a new path.

        IDs are assigned by descending count, with ties broken by code point order.
        """
        spark = docs_df.sparkSession
        with scratch_scope(spark), low_disk_usage(spark):
            partial_counts_df = docs_df.select(text_or_empty()).mapInArrow(
                _count_words, "word string, count long"
            )
            counts_df = materialize(
                partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
            )
            position_cols = {
                "part": spark_partition_id(),
                "serial": monotonically_increasing_id(),
            }
            ranked_df = materialize(
                counts_df.orderBy(desc("count"), "word").withColumns(position_cols)
            )
            partitions_df = ranked_df.groupBy("part").agg(
                count("*").alias("words"), F.max("serial").alias("last")
            )
            last_id = F.sum("words").over(Window.orderBy("part")) - 1
            offsets_df = broadcast(
                partitions_df.select("part", (last_id - col("last")).alias("shift"))
            )
            word_id = (col("serial") + col("shift")).alias("id")
            write_table(
                ranked_df.join(offsets_df, "part").select("word", word_id, "count"),
                path,
            )
        return cls(spark, path)

    def encode(
        self, docs_df: DataFrame, path: str, sent_words: int = 2**19
    ) -> DataFrame:
        """Encode the documents and write ``doc_id``, a unique ``row`` ID and packed ``tokens`` to a new path.

        The tokens include the end token. ``sent_words`` caps the number of words sent to tasks, at up to 32 bytes
        each, and does not affect the result.
        """
        spark = docs_df.sparkSession
        frequencies = self.frequencies
        is_common = (col("id") < sent_words) & (
            octet_length("word") <= _LONGEST_SENT_WORD
        )
        common = (
            self.table.where(is_common).select("word", "id").toArrow().combine_chunks()
        )
        encode_common = partial(
            _encode_common_words,
            common=common,
            frequencies=frequencies,
            end_id=self.end_id,
        )

        @arrow_udf("binary")
        def fill_rare_ids(texts: pa.Array, matches: pa.Array) -> pa.Array:
            chunks = []
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                ids, offsets = frequencies.unpacked(texts[row_slice])
                positions, rare_ids = (
                    field.to_numpy() for field in matches[row_slice].flatten().flatten()
                )
                ids[
                    offsets[pc.list_parent_indices(matches[row_slice]).to_numpy()]
                    + positions
                ] = rare_ids
                chunks.append(frequencies.packed(ids, offsets))
            return pa.concat_arrays(chunks)

        with scratch_scope(spark), low_disk_usage(spark):
            partial_df = docs_df.select(
                col("doc_id").cast("long"), text_or_empty()
            ).mapInArrow(encode_common, _PARTIALLY_ENCODED_SCHEMA)
            partial_df = materialize(
                partial_df.withColumn("row", monotonically_increasing_id())
            )
            rare_df = partial_df.select("row", inline("rare")).join(
                self.table.where(~is_common), "word"
            )
            matches_df = rare_df.groupBy("row").agg(
                collect_list(struct("position", "id")).alias("found")
            )
            tokens = fill_rare_ids("tokens", "found").alias("tokens")
            return write_table(
                partial_df.join(matches_df, "row", "left").select(
                    "row", "doc_id", tokens
                ),
                path,
            )

    def unigram_scores(self, tokens: Column, pseudo_count: float = 0.1) -> Column:
        """Score packed texts with a unigram model, returning a struct of ``n_tokens``, ``n_known`` and ``base_score``.

        ``base_score`` is the log10 probability of the text under additive smoothing.
        """
        frequencies = self.frequencies
        smoothed_total = frequencies.tokens + pseudo_count * (frequencies.size + 1)

        @arrow_udf("n_tokens long, n_known long, base_score double")
        def score(texts: pa.Array) -> pa.Array:
            scores = []
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                ids, offsets = frequencies.unpacked(texts[row_slice])
                counts = frequencies.of(ids)
                n_known = np.add.reduceat(np.sign(counts), offsets[:-1])
                log_probs = np.add.reduceat(
                    np.log10((counts + pseudo_count) / smoothed_total), offsets[:-1]
                )
                scores.append(
                    pa.record_batch(
                        {
                            "n_tokens": np.diff(offsets),
                            "n_known": n_known,
                            "base_score": log_probs,
                        }
                    )
                )
            return pa.concat_batches(scores).to_struct_array()

        return score(tokens)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and its offsets: each text's start, then the end of the last text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        yield pa.record_batch({"word": [END_TOKEN], "count": [len(texts)]})
        for row_slice in slice_by_bytes(texts, 2 * _SLICE_BYTES):
            yield pa.record_batch(
                _tokenize(texts[row_slice])[0].value_counts().flatten(),
                ["word", "count"],
            )
    pa.default_memory_pool().release_unused()


def _encode_common_words(
    batches: Iterator[pa.RecordBatch],
    common: pa.Table,
    frequencies: WordFrequencies,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Encode common words. Mark the rest as out-of-vocabulary and emit them with their positions for a later lookup."""
    for doc_ids, texts in (batch.columns for batch in batches):
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            words, offsets = _tokenize(texts[row_slice])
            # Hashing the slice's few distinct words is cheaper than hashing all common words for every slice.
            encoded = words.dictionary_encode()
            id_map = np.full(len(encoded.dictionary) + 1, frequencies.size)
            id_map[
                pc.index_in(common["word"], encoded.dictionary).fill_null(-1).to_numpy()
            ] = common["id"].to_numpy()
            ids = id_map[encoded.indices.to_numpy()]
            rare_idx = np.flatnonzero(ids == frequencies.size)
            rare_offsets = np.searchsorted(rare_idx, offsets)
            positions = rare_idx - np.repeat(offsets[:-1], np.diff(rare_offsets))
            rare_words = pa.StructArray.from_arrays(
                [pa.array(positions), words.take(rare_idx)], ["position", "word"]
            )
            tokens = frequencies.packed(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            rare_by_text = pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), rare_words
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[row_slice], "tokens": tokens, "rare": rare_by_text}
            )
    pa.default_memory_pool().release_unused()
