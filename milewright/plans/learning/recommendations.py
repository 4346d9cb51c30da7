"""Recommend destinations by item-to-item collaborative filtering.

Each airport a member has visited contributes a conditional probability: the share of its visitors who also visited
the candidate airport. The score is the mean of these probabilities and a prior, the candidate's share of all members.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence, size

from milewright.operators.cooccurrence import count_cooccurrences
from milewright.operators.joins import lookup_join, pair_join
from milewright.operators.ordered import OrderedScan
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.learning.chances import CUTOFF_DATE
from milewright.plans.programme.routes import (
    collect_visited_airports,
    count_airport_visitors,
)
from milewright.session import get_broadcast_bytes
from milewright.sources.scratch import materialize

# Round scores so that ties are broken by airport rather than by floating-point summation order.
_SCORE_DIGITS = 10


def recommend_airports(history_df: DataFrame, choices: int = 5) -> DataFrame:
    """Return each member's top-scoring airports among those that only other members have visited.

    Uses a broadcast matrix of conditional probabilities if it fits the broadcast threshold, and joins otherwise.
    """
    visited = materialize(collect_visited_airports(history_df))
    airports = materialize(
        count_airport_visitors(visited).withColumn(
            "share", col("visitors") / visited.count()
        )
    )
    pairs = count_cooccurrences(visited, "airports")
    can_broadcast = airports.count() ** 2 * np.float64().nbytes <= get_broadcast_bytes(
        history_df.sparkSession
    )
    return (_score_by_matrix if can_broadcast else _score_by_join)(
        visited, airports, pairs, choices
    )


def destination_recommendations(
    spark: SparkSession, tables_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend five unvisited airports to each member, based on other members' travel history."""
    return recommend_airports(
        read_stored_transactions(spark, tables_dir).where(
            col("transaction_date") < as_of
        )
    )


def _score_by_matrix(
    visited: DataFrame, airports: DataFrame, pairs: DataFrame, choices: int
) -> DataFrame:
    airport_stats = airports.toArrow().sort_by("airport")
    pair_counts = pairs.toArrow()
    idx_a, idx_b = (
        pc.index_in(pair_counts[item_col], airport_stats["airport"]).to_numpy()
        for item_col in ("item_a", "item_b")
    )
    cooccurrences = np.zeros((len(airport_stats), len(airport_stats)))
    cooccurrences[idx_a, idx_b] = cooccurrences[idx_b, idx_a] = pair_counts[
        "baskets"
    ].to_numpy()
    broadcast_model = visited.sparkSession.sparkContext.broadcast(
        (
            airport_stats["airport"].combine_chunks(),
            cooccurrences / airport_stats["visitors"].to_numpy()[:, None],
            airport_stats["share"].to_numpy(),
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        airport_codes, conditional_probs, priors = broadcast_model.value
        for batch in batches:
            airport_lists = batch.column("airports")
            visited_mask = np.zeros((len(batch), len(airport_codes)))
            visited_mask[
                pc.list_parent_indices(airport_lists).to_numpy(),
                pc.index_in(pc.list_flatten(airport_lists), airport_codes).to_numpy(),
            ] = 1
            scores = np.round(
                (visited_mask @ conditional_probs + priors)
                / (visited_mask.sum(axis=1, keepdims=True) + 1),
                _SCORE_DIGITS,
            )
            scores[visited_mask > 0] = -np.inf
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :choices]
            member_idx, rank_idx = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
            )
            yield pa.record_batch(
                {
                    "customer_id": batch.column("customer_id").take(member_idx),
                    "choice_no": (rank_idx + 1).astype(np.int32),
                    "airport": airport_codes.take(top_indices[member_idx, rank_idx]),
                    "score": scores[member_idx, top_indices[member_idx, rank_idx]],
                }
            )

    return visited.mapInArrow(
        score_batches, "customer_id string, choice_no int, airport string, score double"
    )


def _score_by_join(
    visited: DataFrame, airports: DataFrame, pairs: DataFrame, choices: int
) -> DataFrame:
    """Compute the same scores as ``_score_by_matrix`` using joins instead of a dense matrix.

    A candidate that never co-occurs with a member's airports is scored on its prior alone, so only the
    ``visits + choices`` most popular airports need adding: at worst, all of the member's own airports rank first.
    """
    symmetric_pairs_df = pairs.toDF("voter", "airport", "baskets").unionByName(
        pairs.toDF("airport", "voter", "baskets")
    )
    visitor_counts_df = airports.select(col("airport").alias("voter"), "visitors")
    conditional_probs_df = symmetric_pairs_df.join(
        visitor_counts_df, "voter"
    ).withColumn("vote", col("baskets") / col("visitors"))
    members_df = visited.withColumn("visits", size("airports"))
    visits_df = members_df.select(
        "customer_id", "visits", explode("airports").alias("voter")
    )
    contributions_df = pair_join(
        visits_df, materialize(conditional_probs_df), ["voter"]
    ).select("customer_id", "visits", "airport", "vote")

    popularity_df = airports.withColumns(
        {"everyone": lit(0), "rarity": -col("visitors")}
    )
    ranked_df = (
        OrderedScan.over(popularity_df, ["everyone"], ["rarity", "airport"])
        .with_running_sums(place=lit(1))
        .rows
    )
    candidate_ranks_df = members_df.select(
        "*", explode(sequence(lit(1), col("visits") + choices)).alias("place")
    )
    popular_df = lookup_join(
        candidate_ranks_df.drop("airports"),
        ranked_df.select("place", "airport"),
        ["place"],
        "inner",
    )

    candidates_df = (
        contributions_df.unionByName(
            popular_df.drop("place").withColumn("vote", lit(0.0))
        )
        .groupBy("customer_id", "airport")
        .agg(F.sum("vote").alias("votes"), F.max("visits").alias("visits"))
        .join(
            visits_df.withColumnRenamed("voter", "airport"),
            ["customer_id", "airport"],
            "left_anti",
        )
    )
    scored_df = lookup_join(
        materialize(candidates_df), airports, ["airport"], "inner"
    ).withColumn(
        "score",
        F.round((col("votes") + col("share")) / (col("visits") + 1), _SCORE_DIGITS),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "airport")
    top_k_df = scored_df.withColumn("choice_no", row_number().over(rank_window)).where(
        col("choice_no") <= choices
    )
    return top_k_df.select("customer_id", "choice_no", "airport", "score")
