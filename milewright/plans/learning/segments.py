"""Cluster members by flight frequency, points earned and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_diff,
    greatest,
    lit,
    log1p,
)

from milewright.functions.values import has_customer_id
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.members.profiles import SCORING_DAY
from milewright.sources.scratch import materialize

_MEASURES = ("active_days", "points", "recency_days")
_MAX_STARTS = 3
_MIN_SEGMENT_SHARE = 0.01


def segment_members(
    transactions_df: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Aggregate each member's activity before ``as_of`` and assign a k-means ``segment``.

    Features are log-transformed and standardised to reduce the influence of pooled accounts and inflated credits.
    """
    members_df = materialize(
        transactions_df.where(has_customer_id() & (col("transaction_date") < as_of))
        .groupBy("customer_id")
        .agg(
            count_distinct("transaction_date").alias("active_days"),
            greatest(F.sum("earned_points"), lit(0)).alias("points"),
            date_diff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
        )
    )
    if members_df.isEmpty():
        return members_df.withColumn("segment", lit(0))
    vectors_df = members_df.withColumn(
        "logs", array_to_vector(array(*map(log1p, _MEASURES)))
    )
    features_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    return (
        _fit_k_means(features_df, num_segments, seed)
        .transform(features_df)
        .select(*members_df.columns, "segment")
    )


def member_segments(
    spark: SparkSession, tables_dir: str, as_of: date = SCORING_DAY
) -> DataFrame:
    """Cluster members into five segments with similar activity, for targeted marketing."""
    return segment_members(read_stored_transactions(spark, tables_dir), as_of)


def _fit_k_means(features_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Return the lowest-cost k-means model, retrying with a new seed only while a cluster holds just a few outliers."""
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    k_means = KMeans(
        predictionCol="segment", k=num_segments, maxIter=50, tol=0.01, solver="row"
    )
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(k_means.setSeed(seed + attempt).fit(features_df))
        cluster_sizes = models[-1].summary.clusterSizes
        if min(cluster_sizes) >= _MIN_SEGMENT_SHARE * sum(cluster_sizes):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
