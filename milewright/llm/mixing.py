"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those closest in relative entropy to sampling every
document once are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts minimise the
convex dual, whose gradient is the sampled word count minus the target. Its Hessian is diagonal, so one aggregation
performs a Newton step for all sources at once. Sources are never collected to the driver, so ``source`` can be a
high-cardinality column such as the web host.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    struct,
    try_divide,
    when,
)

from milewright.functions.values import total
from milewright.llm.documents import (
    document_key,
    hash_to_uniform,
    text_or_empty,
    word_count,
)
from milewright.llm.groups import compute_budget_cutoffs
from milewright.operators.joins import lookup_join
from milewright.operators.ordered import OrderedScan
from milewright.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_RELATIVE_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Mix:
    """Sampling plan giving the number of copies of each document in a corpus. Create one with ``Mix.balance``."""

    _docs: DataFrame
    _sizes: DataFrame
    _sources: DataFrame
    _max_copies: int
    _seed: int

    @classmethod
    def balance(
        cls,
        docs: DataFrame,
        weights: Weights,
        share: float,
        max_copies: int,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix with ``share`` times the word count of ``docs`` and at most ``max_copies`` copies per document.

        ``weights`` is either a mapping from ``source`` to weight (0 for missing sources) or a sequence that is cycled
        over the sources in code point order. Null is treated as a separate source and sorts last. If a source cannot
        meet its target, the shortfall is redistributed to the others by weight.

        Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997), which is deterministic across runs and
        misses a source's target by at most half a document. Duplicate rows of a document are rounded the same way,
        and documents without words get no copies.
        """
        if (
            share < 0
            or max_copies < 1
            or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        ):
            raise ValueError(
                "The share and the weights must not be negative, and max_copies must be at least 1."
            )
        doc_sizes = materialize(
            docs.select(document_key(), *_source_and_size_columns())
        )
        word_counts = materialize(
            doc_sizes.groupBy("group", "size").agg(F.sum("size").alias("words"))
        )
        sources = word_counts.groupBy("group").agg(
            F.sum("words").alias("source_size"),
            F.min(nullifzero("size")).alias("shortest"),
            F.max(nullifzero("size")).alias("longest"),
            try_divide(F.sum("words"), F.sum(try_divide("words", "size"))).alias(
                "mean"
            ),
        )
        targets = _with_targets(
            materialize(_with_weights(sources, weights)), share, max_copies
        )
        tilts = _with_tilts(targets, word_counts.where(col("size") > 0), max_copies)
        return cls(
            docs,
            doc_sizes,
            materialize(_with_cutoffs(tilts, word_counts, doc_sizes, max_copies, seed)),
            max_copies,
            seed,
        )

    def decisions(self) -> DataFrame:
        """Return each row's word count, source size and target, sampling rate, copy count and sampled word count."""
        return self._with_copies(self._sizes).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "group.source",
            _sampling_rate(self._max_copies).alias("rate"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all input columns preserved."""
        with_copies = self._with_copies(
            self._docs.select(
                document_key(), *_source_and_size_columns(), struct("*").alias("row")
            )
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(True), col("copies")))
        ).select("row.*")

    def _with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        rate = _sampling_rate(self._max_copies)
        rounds_up = coalesce(
            (rate % 1 > 0) & (_sampling_priority(rate, self._seed) <= col("cutoff")),
            lit(False),
        )
        copies = (floor(rate) + rounds_up.cast("int")).cast("int")
        return lookup_join(doc_sizes, self._sources, ["group"]).withColumn(
            "copies", copies
        )


def _source_and_size_columns() -> list[Column]:
    """Return the source and word count columns. The source is wrapped in a struct to make it a null-safe join key."""
    source = col("source").cast("string").alias("source")
    return [struct(source).alias("group"), word_count(text_or_empty()).alias("size")]


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _sampling_priority(rate: Column, seed: int) -> Column:
    """Return the odds ratio of a uniform draw to the rate's fractional part, scaled to lie between 0 and 1."""
    draw = hash_to_uniform(seed, "document")
    fraction = rate % 1
    return draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            struct(lit(source).cast("string"), lit(float(weight)))
            for source, weight in weights.items()
        ]
        matches = F.filter(
            array(*entries), lambda entry: entry["col1"].eqNullSafe(col("group.source"))
        )
        return sources.withColumn("weight", coalesce(get(matches, 0)["col2"], lit(0.0)))
    with_sort_keys = sources.withColumns(
        {"corpus": lit(0), "unnamed": col("group.source").isNull()}
    )
    ranked = (
        OrderedScan.over(with_sort_keys, ["corpus"], ["unnamed", "group"])
        .with_running_sums(rank=lit(1))
        .rows
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add target word counts by water-filling: raise the words per unit weight until no more sources are exhausted."""
    capacity = max_copies * col("source_size")
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity < words_per_weight * col("weight")
        num_exhausted, remaining_words, remaining_weight = sources.agg(
            count_if(is_exhausted),
            share * total(col("source_size")) - total(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if num_exhausted <= prev_num_exhausted or not remaining_weight:
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), words_per_weight * col("weight")),
            )
        words_per_weight = remaining_words / remaining_weight
        prev_num_exhausted = num_exhausted


def _with_tilts(
    targets: DataFrame, word_counts: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual problem for each source's tilt.

    ``word_counts`` has one row per source and document size, so it stays small even for a very large source.

    The tilt is bracketed by the values that would give the shortest and longest documents the source's mean rate. Each
    step narrows the bracket, falling back to bisection if the Newton step would leave it.
    """
    log_rate = log(try_divide("target", "source_size"))
    bounds = (log_rate / col("shortest"), log_rate / col("longest"))
    at_capacity = col("target") >= max_copies * col("source_size")
    initial_tilt = when(at_capacity, math.log(max_copies) + 1).otherwise(
        log_rate / col("mean")
    )
    state = targets.select(
        "group",
        "source_size",
        "target",
        initial_tilt.alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
        (at_capacity | (col("target") == 0)).alias("solved"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if state.where(~col("solved")).isEmpty():
            # Round to single precision to remove summation-order noise, so that reruns give identical results.
            return state.select(
                "group",
                "source_size",
                "target",
                col("tilt").cast("float").cast("double"),
            )
        state = materialize(
            _newton_step(state, word_counts, max_copies).unionByName(
                state.where("solved")
            )
        )
    raise ArithmeticError(
        f"The tilts did not converge in {_MAX_NEWTON_STEPS} Newton steps."
    )


def _newton_step(
    state: DataFrame, word_counts: DataFrame, max_copies: int
) -> DataFrame:
    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    sampled_words = col("taken")
    target = col("target")
    sums = (
        word_counts.join(state.where(~col("solved")), "group")
        .groupBy(*state.columns)
        .agg(
            F.sum(rate * col("words")).alias("taken"),
            F.sum(when(rate < max_copies, rate * col("words") * col("size"))).alias(
                "curvature"
            ),
        )
    )
    low = when(sampled_words < target, tilt).otherwise(col("low"))
    high = when(sampled_words > target, tilt).otherwise(col("high"))
    # Take the step in log space, where the sampled word count is nearly linear in the tilt.
    newton_tilt = tilt - try_divide(
        sampled_words * log(sampled_words / target), "curvature"
    )
    converged = F.abs(sampled_words - target) <= _RELATIVE_TOLERANCE * target
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    return sums.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    ).select(*state.columns)


def _with_cutoffs(
    sources: DataFrame,
    word_counts: DataFrame,
    doc_sizes: DataFrame,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Add each source's priority cutoff for rounding rates up, chosen to cover the shortfall from flooring them."""
    rate = _sampling_rate(max_copies)
    budgets = (
        word_counts.join(sources, "group")
        .groupBy("group", "target", "tilt")
        .agg((col("target") - F.sum(floor(rate) * col("words"))).alias("budget"))
    )
    fractional_docs = lookup_join(doc_sizes, budgets, ["group"]).where(rate % 1 > 0)
    candidates = fractional_docs.select(
        "group",
        "budget",
        col("size").alias("amount"),
        _sampling_priority(rate, seed).alias("priority"),
    )
    return sources.join(
        compute_budget_cutoffs(materialize(candidates)).select("group", "cutoff"),
        "group",
        "left",
    )
