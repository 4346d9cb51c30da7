"""An n-gram language model with Katz backoff (Katz, 1987), trained on every token without pruning.

    P(w | context) = discounted count(context w) / count(context)      if the n-gram was seen
                   = backoff(context) * P(w | shorter context)         otherwise

Counts up to 5 get Good-Turing discounting, and each backoff weight redistributes exactly the leftover probability mass.
At the unigram level, that mass is shared among the out-of-vocabulary words, assumed to number the vocabulary size plus
one, so that gibberish scores low. A context with no leftover mass gets a pseudocount of one, so no text has zero
probability.

The ``counts`` and ``backoffs`` tables store one packed block per order and shard, or per grid row or column (see
``Layout``). They are partitioned into parts that are processed sequentially to limit shuffle disk usage.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, posexplode, sequence

from milewright.llm.batches import slice_by_bytes
from milewright.llm.ngram_blocks import (
    Layout,
    pack_blocks,
    find,
    build_ngrams,
    merge_blocks,
    pack,
    truncate_ngrams,
    sum_by_key,
    unpack_block,
)
from milewright.llm.vocabulary import WordFrequencies, Vocabulary
from milewright.sources.scratch import materialize, scratch_scope, low_disk_usage
from milewright.sources.tables import write_table

MAX_DISCOUNTED_COUNT = 5

_BLOCKS_SCHEMA = "home long, block binary"
_COUNTS_SCHEMA = "home long, order long, block binary, tally array<long>"
_BACKOFFS_SCHEMA = "home long, order long, block binary, weights binary"
_PARTIAL_SUMS_SCHEMA = "row long, contexts array<binary>, sums array<binary>"
# Log probabilities are summed as integer multiples of this unit, so scores do not depend on summation order.
_COST_UNIT = 2.0**-32
_SHARDS_PER_REDUCER = 8
_GROUPS_PER_TASK = 2

# Contexts, and three sums over each context's n-grams: counts, leftover mass, and lower-order discounted counts.
_Sums = tuple[np.ndarray, np.ndarray]


class KatzModel:
    """A Katz backoff model loaded from a folder written by ``KatzModel.train``."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, folder: str):
        self.spark = spark
        self.vocabulary = vocabulary
        self.folder = folder
        settings = spark.read.parquet(f"{folder}/settings").first()
        self.parts = settings.parts
        self.discounts = np.array(settings.discounts)
        self._dealer = _NgramPartitioner(
            vocabulary.frequencies,
            vocabulary.end_id,
            settings.order,
            settings.shard_tokens,
        )

    @classmethod
    def train(
        cls,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        order: int = 3,
        shard_tokens: int | None = None,
        parts: int = 3,
    ) -> "KatzModel":
        """Train on the encoded rows that the vocabulary was built from, and save the model to a new folder.

        ``shard_tokens`` controls memory per task. It defaults to about a million and, for very large corpora, grows
        with the square root of the corpus size so that blocks stay large enough to compress. Neither ``shard_tokens``
        nor ``parts`` affects the probabilities.
        """
        if order < 2:
            raise ValueError("The order must be at least 2.")
        spark = encoded.sparkSession
        frequencies = vocabulary.frequencies
        shard_tokens = shard_tokens or max(2**20, 10 * math.isqrt(frequencies.tokens))
        partitioner = _NgramPartitioner(
            frequencies, vocabulary.end_id, order, shard_tokens
        )
        parts = min(parts, partitioner.layout.plain_shards)
        shard_grid = _build_shard_grid(spark, partitioner.layout, parts)
        with scratch_scope(spark), low_disk_usage(spark):
            counts = write_table(
                _count_ngrams(encoded, partitioner, shard_grid),
                f"{folder}/counts",
                ["part"],
            )
        discounts = _discounts(counts, frequencies, order)
        with low_disk_usage(spark):
            for part in range(parts):
                sharded_counts = _replicate_counts_to_shards(
                    counts.where(col("part") == part), shard_grid.drop("part")
                )
                backoffs = _backoffs(
                    sharded_counts,
                    partitioner,
                    discounts,
                    partitioner.layout.size // parts,
                )
                write_table(backoffs, f"{folder}/backoffs/part={part}")
        settings = {
            "order": order,
            "shard_tokens": shard_tokens,
            "parts": parts,
            "discounts": discounts.tolist(),
        }
        write_table(
            spark.createDataFrame(pa.Table.from_pylist([settings])),
            f"{folder}/settings",
        )
        return cls(spark, vocabulary, folder)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Return the log10 probability, as ``score``, of each ``row`` in a materialized table of encoded texts.

        Each token is shuffled with its context to the shard that stores its backoff chain. A shard that receives far
        more tokens than it was trained on is replicated across several tasks. An empty text is scored as just its end
        token, and a model trained on no data scores every text 0.
        """
        partitioner = self._dealer
        frequencies = self.vocabulary.frequencies
        discounts = self.discounts
        copies = self._copies_needed(encoded)
        first_tasks = np.cumsum(copies) - copies
        num_groups = int(copies.sum()) // self.parts
        num_reducers = math.ceil(num_groups / _SHARDS_PER_REDUCER)
        shard_grid = _build_shard_grid(
            self.spark,
            partitioner.layout,
            self.parts,
            first=first_tasks,
            last=first_tasks + copies - 1,
        )
        tasks = shard_grid.withColumn("task", explode(sequence("first", "last")))

        def score_shard(requests: pa.Table, model: pa.Table) -> pa.Table:
            tables = [unpack_block(block) for block in requests["block"].to_pylist()]
            table = np.hstack([np.empty((partitioner.order + 1, 0), np.int64), *tables])
            probabilities = _Shard(model, frequencies, discounts).probabilities(
                table[:-1]
            )
            row_ids, costs = sum_by_key(
                table[-1:],
                np.rint(np.log10(probabilities) / -_COST_UNIT).astype(np.int64).clip(0),
            )
            return pa.table(
                pack_blocks(row_ids[0] % num_reducers, np.vstack([row_ids, costs]))
            )

        def sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_ids, costs = merge_blocks(batches, 2 * partitioner.shard_tokens)
            yield pa.record_batch({"row": row_ids, "cost": costs})

        partial_costs = []
        for part in range(self.parts):
            in_part = partitioner.layout.cells(self.parts)["part"] == part
            build_requests = partial(
                partitioner.requests, copies=copies * in_part, first_tasks=first_tasks
            )
            requests = encoded.select("tokens", "row").mapInArrow(
                build_requests, _BLOCKS_SCHEMA
            )
            backoffs = self._read("backoffs", _BACKOFFS_SCHEMA, part).join(
                broadcast(tasks), col("home") == col("row")
            )
            model = _replicate_counts_to_shards(
                self._read("counts", _COUNTS_SCHEMA, part), tasks
            ).unionByName(backoffs, True)
            model = model.select(col("task").alias("home"), "order", "block", "weights")
            cogrouped = _group_round_robin(requests, "home", num_groups).cogroup(
                _group_round_robin(model, "home", num_groups)
            )
            costs = cogrouped.applyInArrow(score_shard, _BLOCKS_SCHEMA)
            partial_costs.append(
                materialize(
                    _group_round_robin(costs, "home", num_reducers).applyInArrow(
                        sum_costs, "row long, cost long"
                    )
                )
            )
        return (
            reduce(DataFrame.union, partial_costs)
            .groupBy("row")
            .agg((-F.sum("cost") * _COST_UNIT).alias("score"))
        )

    def _read(self, table: str, schema: str, part: int) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, part long").parquet(
            f"{self.folder}/{table}"
        )
        return df.where(col("part") == part).drop("part")

    def _copies_needed(self, encoded: DataFrame) -> np.ndarray:
        shard_loads = encoded.select("tokens").mapInArrow(
            self._dealer.loads, "shard long, tokens long"
        )
        shards, token_counts = (
            column.to_numpy()
            for column in shard_loads.groupBy("shard").sum("tokens").toArrow().columns
        )
        copies = np.ones(self._dealer.layout.size, np.int64)
        copies[shards] = np.ceil(token_counts / (2 * self._dealer.shard_tokens))
        return copies


class _NgramPartitioner:
    """Splits encoded texts into n-grams and assigns them to shards, about ``shard_tokens`` tokens at a time."""

    def __init__(
        self, frequencies: WordFrequencies, end_id: int, order: int, shard_tokens: int
    ):
        self.frequencies = frequencies
        self.end_id = end_id
        self.order = order
        self.shard_tokens = shard_tokens
        self.layout = Layout.of(frequencies, order, shard_tokens)

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield blocks of distinct n-grams and their counts."""
        for ngrams, _, _ in self._grams(batches):
            distinct_ngrams, counts = sum_by_key(
                ngrams, np.ones(ngrams.shape[1], np.int64)
            )
            yield pack_blocks(
                self.layout.shards_of(distinct_ngrams),
                np.vstack([distinct_ngrams, counts]),
            )

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield token counts per shard."""
        for ngrams, _, _ in self._grams(batches):
            token_counts = np.bincount(self.layout.shards_of(ngrams))
            yield pa.record_batch(
                {
                    "shard": np.flatnonzero(token_counts),
                    "tokens": token_counts[token_counts > 0],
                }
            )

    def requests(
        self,
        batches: Iterator[pa.RecordBatch],
        copies: np.ndarray,
        first_tasks: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of n-grams and their source row ids, distributed across each shard's ``copies`` replicas."""
        for ngrams, batch, lengths in self._grams(batches):
            shards = self.layout.shards_of(ngrams)
            selected = np.flatnonzero(copies[shards])
            shards = shards[selected]
            row_ids = np.repeat(batch["row"].to_numpy(), lengths)[selected]
            yield pack_blocks(
                first_tasks[shards] + row_ids % copies[shards],
                np.vstack([ngrams.take(selected, axis=1), row_ids]),
            )

    def _grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch, np.ndarray]]:
        slice_bytes = (
            self.shard_tokens * np.min_scalar_type(self.frequencies.size).itemsize
        )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["tokens"], slice_bytes):
                token_ids, offsets = self.frequencies.unpacked(
                    batch["tokens"][row_slice]
                )
                yield build_ngrams(token_ids, offsets, self.order, self.end_id), batch[
                    row_slice
                ], np.diff(offsets)


class _Shard:
    """The model blocks assigned to a single task."""

    def __init__(
        self, blocks: pa.Table, frequencies: WordFrequencies, discounts: np.ndarray
    ):
        self._frequencies = frequencies
        self._discounts = discounts
        rows = blocks.to_pylist()
        self._counts = {
            row["order"]: row["block"] for row in rows if not row.get("weights")
        }
        self._backoffs = {
            row["order"]: (row["block"], row["weights"])
            for row in rows
            if row.get("weights")
        }

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's word given its context."""
        order = len(ngrams)
        if order == 1:
            discounted_mass, total_mass = _compute_unigram_mass(
                self._frequencies, self._discounts
            )
            vocab_size = self._frequencies.size
            return (
                np.where(
                    ngrams[0] < vocab_size,
                    self._discounted_counts(ngrams),
                    (total_mass - discounted_mass) / (vocab_size + 1),
                )
                / total_mass
            )
        context_counts, weights = self._contexts(ngrams[:-1])
        probabilities = self._discounted_counts(ngrams) / context_counts
        unseen = np.flatnonzero(probabilities == 0)
        probabilities[unseen] = weights[unseen] * self.probabilities(
            truncate_ngrams(ngrams[:, unseen], order - 1)
        )
        return probabilities

    def context_sums(self) -> Iterator[_Sums]:
        """Yield the per-context sums (see ``_Sums``) for each order from 2 up."""
        for order, block in sorted(self._counts.items()):
            table = unpack_block(block)
            ngrams, counts = table[:-1], table[-1]
            leftover_mass = counts - _apply_discounts(
                counts, self._discounts[order - 1]
            )
            lower_order_counts = self._discounted_counts(
                truncate_ngrams(ngrams, order - 1)
            )
            yield sum_by_key(
                ngrams[:-1], np.stack([counts, leftover_mass, lower_order_counts])
            )

    def _contexts(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each context's count and backoff weight. Both default to 1 for unseen contexts."""
        if len(contexts) + 1 not in self._backoffs:
            return np.ones(contexts.shape[1]), np.ones(contexts.shape[1])
        block, weights = self._backoffs[len(contexts) + 1]
        table = unpack_block(block)
        positions = find(table[:-1], contexts)
        return (
            np.append(table[-1], 1)[positions],
            np.append(np.frombuffer(weights), 1.0)[positions],
        )

    def _discounted_counts(self, ngrams: np.ndarray) -> np.ndarray:
        order = len(ngrams)
        if order == 1:
            counts = self._frequencies.of(ngrams[0])
        elif order in self._counts:
            table = unpack_block(self._counts[order])
            counts = np.append(table[-1], 0)[find(table[:-1], ngrams)]
        else:
            counts = np.zeros(ngrams.shape[1], np.int64)
        return _apply_discounts(counts, self._discounts[order - 1])


def compute_good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz's discount ratio for each count from 0 to 6, given the number of n-grams with that count.

    Ratios not strictly between 0 and 1, which occur in tiny or highly repetitive corpora, are replaced by 1.
    """
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    max_count = MAX_DISCOUNTED_COUNT + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = max_count * counts_of_counts[max_count] / counts_of_counts[1]
        ratios = (
            (count + 1)
            * counts_of_counts[count + 1]
            / (count * counts_of_counts[count])
            - correction
        ) / (1 - correction)
    return np.r_[1.0, np.where((ratios > 0) & (ratios < 1), ratios, 1.0), 1.0]


def _apply_discounts(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return counts * ratios.take(counts, mode="clip")


def _compute_unigram_mass(
    frequencies: WordFrequencies, discounts: np.ndarray
) -> tuple[float, int]:
    """Return the sum of all discounted unigram counts and the count of the empty context."""
    discounted_mass = _apply_discounts(frequencies.counts, discounts[0]) @ np.diff(
        frequencies.bounds
    )
    return discounted_mass, frequencies.tokens + int(
        discounted_mass >= frequencies.tokens
    )


def _build_shard_grid(
    spark: SparkSession, layout: Layout, parts: int, **extra_columns: np.ndarray
) -> DataFrame:
    """Return one row per shard. With the default shard size, N tokens produce fewer than sqrt(N) shards."""
    return spark.createDataFrame(pa.table({**layout.cells(parts), **extra_columns}))


def _count_ngrams(
    encoded: DataFrame, partitioner: _NgramPartitioner, shard_grid: DataFrame
) -> DataFrame:
    """Build the count blocks for all orders from 2 up, each with a histogram of its low counts in ``tally``.

    Bigrams are assigned to the first shard of their grid column.
    """

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id = key[0].as_py()
        table = merge_blocks(batches, 2 * partitioner.shard_tokens)
        for order in range(len(table) - 1, 1, -1):
            table = np.vstack(sum_by_key(truncate_ngrams(table[:-1], order), table[-1]))
            counts_of_counts = np.bincount(
                table[-1, table[-1] <= MAX_DISCOUNTED_COUNT + 1]
            ).tolist() or [0]
            yield pa.record_batch(
                {
                    "home": [shard_id],
                    "order": [order],
                    "block": [pack(table)],
                    "tally": [counts_of_counts],
                }
            )

    partial_counts = encoded.select("tokens").mapInArrow(
        partitioner.counts, _BLOCKS_SCHEMA
    )
    shard_counts = materialize(
        _group_round_robin(
            partial_counts, "home", partitioner.layout.size
        ).applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    join_condition = col("home") == col("shard")
    is_partial = (col("order") == 2) & (col("home") >= partitioner.layout.plain_shards)
    by_column = (
        shard_counts.where(is_partial)
        .join(broadcast(shard_grid), join_condition)
        .groupBy("column")
    )
    merged_counts = shard_counts.where(~is_partial).union(
        by_column.applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    return merged_counts.join(broadcast(shard_grid), join_condition).select(
        *merged_counts.columns, "part"
    )


def _replicate_counts_to_shards(counts: DataFrame, shard_grid: DataFrame) -> DataFrame:
    """Join each count block to every row of ``shard_grid`` whose shard needs it."""
    bigrams = counts.where(col("order") == 2).join(
        broadcast(shard_grid), col("home") == col("column")
    )
    return bigrams.union(
        counts.where(col("order") > 2).join(
            broadcast(shard_grid), col("home") == col("shard")
        )
    )


def _discounts(
    counts: DataFrame, frequencies: WordFrequencies, order: int
) -> np.ndarray:
    """Compute the discount ratios for each order from 1 up."""
    max_count = MAX_DISCOUNTED_COUNT + 1
    histograms = np.zeros((order, max_count + 1))
    is_rare = frequencies.counts <= max_count
    histograms[0, frequencies.counts[is_rare]] = np.diff(frequencies.bounds)[is_rare]
    by_count = counts.select("order", posexplode("tally"))
    for ngram_order, count, num_ngrams in (
        by_count.groupBy("order", "pos").sum("col").collect()
    ):
        histograms[ngram_order - 1, count] = num_ngrams
    return np.array(
        [
            compute_good_turing_discounts(counts_of_counts)
            for counts_of_counts in histograms
        ]
    )


def _backoffs(
    sharded_counts: DataFrame,
    partitioner: _NgramPartitioner,
    discounts: np.ndarray,
    num_shards: int,
) -> DataFrame:
    """Compute each context's count and backoff weight, assigned to the first shard of its grid row."""
    _, unigram_mass = _compute_unigram_mass(partitioner.frequencies, discounts)

    def compute_weights(shard_id: int, sums: Iterable[_Sums]) -> pa.Table:
        records, lower_order_table = [], None
        for order, (contexts, (count, leftover_mass, lower_order_counts)) in enumerate(
            sums, start=2
        ):
            count = count + (leftover_mass == 0)
            leftover_mass = leftover_mass + (leftover_mass == 0)
            lower_order_mass = (
                lower_order_table[-1, find(lower_order_table[:-1], contexts[:-1])]
                if records
                else unigram_mass
            )
            weights = (leftover_mass / count) / (
                (lower_order_mass - lower_order_counts) / lower_order_mass
            )
            lower_order_table = np.vstack([contexts, count.astype(np.int64)])
            records.append(
                {
                    "home": shard_id,
                    "order": order,
                    "block": pack(lower_order_table),
                    "weights": weights.tobytes(),
                }
            )
        return pa.Table.from_pylist(records)

    def compute_plain_shard_weights(blocks: pa.Table) -> pa.Table:
        return compute_weights(
            blocks["row"][0].as_py(),
            _Shard(blocks, partitioner.frequencies, discounts).context_sums(),
        )

    def compute_partial_sums(blocks: pa.Table) -> pa.Table:
        contexts, sums = zip(
            *_Shard(blocks, partitioner.frequencies, discounts).context_sums()
        )
        packed = {
            "contexts": [list(map(pack, contexts))],
            "sums": [[values.tobytes() for values in sums]],
        }
        return pa.table({"row": blocks["row"][:1], **packed})

    def compute_grid_row_weights(partial_sums: pa.Table) -> pa.Table:
        def merge_sums(
            contexts: Iterable[bytes | None], sums: Iterable[bytes | None]
        ) -> _Sums:
            values = np.hstack(
                [np.frombuffer(values).reshape(3, -1) for values in sums if values]
            )
            return sum_by_key(
                np.hstack([unpack_block(block) for block in contexts if block]), values
            )

        by_order = (
            zip_longest(*partial_sums[name].to_pylist())
            for name in ("contexts", "sums")
        )
        return compute_weights(
            partial_sums["row"][0].as_py(), map(merge_sums, *by_order)
        )

    is_plain = col("shard") < partitioner.layout.plain_shards
    plain_backoffs = _group_round_robin(
        sharded_counts.where(is_plain), "shard", num_shards
    ).applyInArrow(compute_plain_shard_weights, _BACKOFFS_SCHEMA)
    grid_sums = _group_round_robin(
        sharded_counts.where(~is_plain), "shard", num_shards
    ).applyInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    return plain_backoffs.union(
        _group_round_robin(grid_sums, "row", num_shards).applyInArrow(
            compute_grid_row_weights, _BACKOFFS_SCHEMA
        )
    )


def _group_round_robin(blocks: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by a sequential id and partition the groups round-robin, since hashing such large groups causes skew."""
    keyed_blocks = blocks.withColumn(id_col, col(id_col).cast("int"))
    return keyed_blocks.repartitionById(
        math.ceil(num_groups / _GROUPS_PER_TASK), id_col
    ).groupBy(id_col)
