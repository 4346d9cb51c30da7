"""Route network analysis of member flights: top routes, ratings, hubs, connections and destination affinity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    row_number,
    sort_array,
    upper,
    when,
)

from milewright.functions import extras
from milewright.functions.values import (
    normalize_route,
    has_customer_id,
    truncate_to_month,
    all_not_null,
    total,
)
from milewright.operators.cooccurrence import count_cooccurrences
from milewright.operators.graphs import compute_hop_counts, page_rank
from milewright.plans.curation.current import (
    get_current_transactions,
    read_current,
    read_stored_transactions,
)
from milewright.plans.curation.enrichment import with_extras
from milewright.plans.members.travel import build_journeys
from milewright.sources.scratch import materialize

_ROUTE_KEY = ("departure", "arrival")
_LOW_RATING = 2


def get_top_routes(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` busiest routes, with their transaction counts for the previous calendar month."""
    current = get_current_transactions(
        transactions, [*_ROUTE_KEY, "transaction_date", "earned_points"]
    )
    legs = current.select(
        truncate_to_month("transaction_date").alias("txn_month"),
        *normalize_route(),
        "earned_points"
    )
    monthly_totals = (
        legs.where(all_not_null("txn_month") & (col("departure") != col("arrival")))
        .groupBy("txn_month", *_ROUTE_KEY)
        .agg(count("*").alias("transactions"), total("earned_points").alias("points"))
    )
    route_window = Window.partitionBy(*_ROUTE_KEY).orderBy("txn_month")
    is_consecutive_month = add_months(lag("txn_month").over(route_window), 1) == col(
        "txn_month"
    )
    previous_count = when(
        is_consecutive_month, lag("transactions").over(route_window)
    ).otherwise(0)
    rank_window = Window.partitionBy("txn_month").orderBy(
        desc("transactions"), *_ROUTE_KEY
    )
    return (
        monthly_totals.withColumn("previous_transactions", previous_count)
        .withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= top_n)
        .select(
            "txn_month",
            "route_rank",
            *_ROUTE_KEY,
            "transactions",
            "points",
            "previous_transactions"
        )
    )


def summarize_route_ratings(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts and ratings (on a five-point scale) by route."""
    legs = get_current_transactions(
        transactions, [*_ROUTE_KEY, "additional_data"]
    ).where(all_not_null(*_ROUTE_KEY))
    return (
        with_extras(legs, extras.rating)
        .groupBy(*normalize_route())
        .agg(
            count("*").alias("transactions"),
            count("rating").alias("ratings"),
            count_if(col("rating") <= _LOW_RATING).alias("low_ratings"),
            avg("rating").alias("mean_rating"),
        )
    )


def build_route_graph(transactions: DataFrame) -> DataFrame:
    """Build a ``src``, ``dst`` edge list of routes with the leg count as ``weight``, excluding self-loops."""
    legs = (
        transactions.select(*normalize_route())
        .toDF("src", "dst")
        .where(col("src") != col("dst"))
    )
    return legs.groupBy("src", "dst").agg(count("*").alias("weight"))


def rank_hubs(transactions: DataFrame) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, weighted by leg count."""
    edges = materialize(build_route_graph(transactions))
    traffic = (
        edges.unpivot("weight", ["src", "dst"], "end", "node")
        .groupBy("node")
        .pivot("end", ["src", "dst"])
        .sum("weight")
        .fillna(0)
    )
    return traffic.join(page_rank(edges), "node").toDF(
        "airport", "departures", "arrivals", "hub_rank"
    )


def find_markets_without_nonstop(transactions: DataFrame) -> DataFrame:
    """Summarize multi-leg journeys for origin-destination pairs with no recorded nonstop leg."""
    markets = (
        build_journeys(transactions)
        .where((col("legs") > 1) & (col("origin") != col("destination")))
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("journeys"),
            count_distinct("customer_id").alias("members"),
            avg("legs").alias("mean_legs"),
            F.sum("points").alias("points"),
        )
    )
    nonstop = build_route_graph(transactions).select(
        col("src").alias("origin"), col("dst").alias("destination")
    )
    return markets.join(nonstop, nonstop.columns, "left_anti")


def collect_visited_airports(transactions: DataFrame) -> DataFrame:
    """Collect each member's distinct arrival ``airports``. Array size is bounded by the network's airport count."""
    visits = transactions.where(has_customer_id() & all_not_null("arrival"))
    distinct_visits = visits.select(
        "customer_id", upper("arrival").alias("airport")
    ).distinct()
    return distinct_visits.groupBy("customer_id").agg(
        sort_array(collect_list("airport")).alias("airports")
    )


def count_airport_visitors(visited: DataFrame) -> DataFrame:
    """Count ``visitors`` per ``airport`` in the output of ``collect_visited_airports``."""
    return (
        visited.select(explode("airports").alias("airport"))
        .groupBy("airport")
        .agg(count("*").alias("visitors"))
    )


def compute_airport_affinities(
    transactions: DataFrame, min_members: int = 5
) -> DataFrame:
    """Compute ``lift`` for airport pairs with at least ``min_members`` visitors in common; 1 means independence."""
    visited = materialize(collect_visited_airports(transactions))
    visitor_counts = count_airport_visitors(visited)
    pairs = count_cooccurrences(visited, "airports").toDF(
        "airport_a", "airport_b", "members_both"
    )
    expected_count = (
        col("members_a").cast("double") * col("members_b") / visited.count()
    )
    return (
        pairs.where(col("members_both") >= min_members)
        .join(visitor_counts.toDF("airport_b", "members_b"), "airport_b")
        .join(visitor_counts.toDF("airport_a", "members_a"), "airport_a")
        .select(
            *pairs.columns,
            "members_a",
            "members_b",
            (col("members_both") / expected_count).alias("lift")
        )
    )


def top_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each month's ten busiest routes and compare them with the previous month."""
    return get_top_routes(read_current(spark, tables_dir))


def route_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize feedback ratings extracted from the logs, by route."""
    return summarize_route_ratings(read_current(spark, tables_dir))


def airport_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank airports by PageRank in the graph of legs flown by members."""
    return rank_hubs(read_stored_transactions(spark, tables_dir))


def airport_fewest_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortest path length, in legs, between airports in the route graph, for award routing."""
    return compute_hop_counts(
        build_route_graph(read_stored_transactions(spark, tables_dir))
    ).toDF("origin", "destination", "legs")


def destination_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find airports that the same members fly to, for cross-selling destinations."""
    return compute_airport_affinities(read_stored_transactions(spark, tables_dir))


def unserved_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find airport pairs that members travel between only via connections, as candidates for nonstop routes."""
    return find_markets_without_nonstop(read_stored_transactions(spark, tables_dir))
