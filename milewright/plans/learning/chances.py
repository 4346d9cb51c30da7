"""Predict lapse (churn) risk and promotion propensity from members' transaction history."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log1p,
    when,
)

from milewright.functions import extras
from milewright.functions.values import has_customer_id, all_not_null, total
from milewright.plans.curation.current import read_stored_transactions
from milewright.plans.curation.enrichment import with_extras
from milewright.plans.learning.evaluation import is_held_out, report_evaluation
from milewright.schema import JSON_FEED
from milewright.sources.scratch import materialize

# Features use data before this date; labels use data from this date onward.
CUTOFF_DATE = date(2024, 7, 1)

_LOOKBACK_DAYS = (90, 180, 365)


def build_member_histories(
    df: DataFrame, cutoff: date, months: int, uses_code: Column
) -> DataFrame:
    """Return one row per member who flew before the cutoff, with prior activity and labels for the next ``months``."""
    age = col("age")
    before_cutoff = age > 0
    daily_activity = (
        df.where(
            has_customer_id()
            & (col("transaction_date") < add_months(lit(cutoff), months))
        )
        .groupBy("customer_id", date_diff(lit(cutoff), "transaction_date").alias("age"))
        .agg(
            count_if(col("source_type") == JSON_FEED).alias("json_rows"),
            count_if(uses_code).alias("uses"),
        )
    )
    members = daily_activity.groupBy("customer_id").agg(
        count_if(before_cutoff).alias("active_days"),
        *[
            count_if(age.between(1, days)).alias(f"active_in_{days}")
            for days in _LOOKBACK_DAYS
        ],
        F.min(when(before_cutoff, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        total(when(before_cutoff, col("json_rows"))).alias("json_rows"),
        total(when(before_cutoff, col("uses"))).alias("past_uses"),
        bool_and(before_cutoff).alias("lapsed"),
        bool_or(~before_cutoff & (col("uses") > 0)).alias("responded"),
    )
    return materialize(
        members.where(col("active_days") > 0).withColumn("held_out", is_held_out())
    )


def with_predicted_probability(
    df: DataFrame, features: Mapping[str, Column], label_col: str, score_col: str
) -> DataFrame:
    """Add the predicted probability of ``label_col``, using a logistic regression fitted on the training split.

    If the training split has only one class, no model is fitted and every member gets its smoothed positive rate.
    """
    vectors = df.withColumn("features", array_to_vector(array(*features.values())))
    training = vectors.where(~col("held_out")).withColumn(
        "label", col(label_col).cast("double")
    )
    num_rows, num_positives = training.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return df.withColumn(score_col, lit((num_positives + 1) / (num_rows + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
    return model.transform(vectors).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(score_col)
    )


def compute_brier_scores(
    scored: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute the held-out mean squared error of the model and of a baseline that predicts the training base rate."""
    held_out = col("held_out")
    label = col(label_col).cast("double")
    train_rate = avg(when(~held_out, label))
    held_out_rate = avg(when(held_out, label))
    return scored.agg(
        count_if(held_out).alias("held_out_members"),
        avg(when(held_out, (col(score_col) - label) ** 2)).alias("mean_squared_error"),
        (
            held_out_rate * (1 - train_rate) ** 2 + (1 - held_out_rate) * train_rate**2
        ).alias("baseline_error"),
    )


def predict_lapse_risks(df: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Predict each member's ``risk`` of not flying in the ``months`` from the cutoff, with the ``lapsed`` label."""
    members = build_member_histories(df, cutoff, months, uses_code=lit(False))
    scored = with_predicted_probability(
        members, _build_activity_features(), "lapsed", "risk"
    )
    return scored.select("customer_id", "held_out", "lapsed", "risk")


def predict_promo_propensities(
    df: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict each member's promo ``propensity`` for the ``months`` from the cutoff, with the ``responded`` label."""
    members = build_member_histories(
        with_extras(df, extras.promo_code),
        cutoff,
        months,
        uses_code=all_not_null("promo_code"),
    )
    # Only the JSON feed includes promo codes, so only its rows are opportunities to observe a member using one.
    features = {
        **_build_activity_features(),
        "uses": log1p("past_uses"),
        "opportunities": log1p("json_rows"),
        "use_rate": (col("past_uses") + 0.5) / (col("json_rows") + 2),
    }
    scored = with_predicted_probability(members, features, "responded", "propensity")
    return scored.select(
        "customer_id", "past_uses", "held_out", "responded", "propensity"
    )


def member_lapse_risk(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Predict each member's probability of not flying in the next six months, and report the held-out error."""
    risks = predict_lapse_risks(read_stored_transactions(spark, tables_dir), as_of)
    report_evaluation(
        compute_brier_scores(risks, "lapsed", "risk"), "member_lapse_risk", folder
    )
    return risks


def promo_propensity(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Predict each member's probability of using a promo code in the next six months, and report the held-out error."""
    propensities = predict_promo_propensities(
        read_stored_transactions(spark, tables_dir, spread=True), as_of
    )
    report_evaluation(
        compute_brier_scores(propensities, "responded", "propensity"),
        "promo_propensity",
        folder,
    )
    return propensities


def _build_activity_features() -> dict[str, Column]:
    count_cols = [
        "active_days",
        "recency_days",
        "tenure_days",
        *[f"active_in_{days}" for days in _LOOKBACK_DAYS],
    ]
    return {
        **{name: log1p(name) for name in count_cols},
        "quiet_share": col("recency_days") / col("tenure_days"),
        "usual_gaps_missed": log1p(
            col("recency_days") * col("active_days") / col("tenure_days")
        ),
    }
