"""Programme-level reports on channels, promotions, perks and routes."""

from milewright.plans.programme.accounting import monthly_restatements, points_liability
from milewright.plans.programme.bundles import frequent_attribute_sets
from milewright.plans.programme.reports import (
    channel_points_rollup,
    fare_points_yield,
    perk_uptake_by_tier,
    promo_code_results,
    tier_movements,
)
from milewright.plans.programme.routes import (
    airport_fewest_legs,
    airport_hub_rank,
    destination_affinity,
    route_feedback,
    top_routes_by_month,
    unserved_markets,
)

__all__ = [
    "airport_fewest_legs",
    "airport_hub_rank",
    "channel_points_rollup",
    "destination_affinity",
    "fare_points_yield",
    "frequent_attribute_sets",
    "monthly_restatements",
    "perk_uptake_by_tier",
    "points_liability",
    "promo_code_results",
    "route_feedback",
    "tier_movements",
    "top_routes_by_month",
    "unserved_markets",
]
