"""Member-level and account-level analytics."""

from milewright.plans.members.balances import (
    member_points_summary,
    member_statement,
    points_expiry,
)
from milewright.plans.members.integrity import (
    double_credit_claims,
    linked_member_accounts,
    shared_account_signals,
)
from milewright.plans.members.profiles import (
    channel_switching,
    cohort_retention,
    member_preferences,
    member_rfm_scores,
)
from milewright.plans.members.redemptions import redeem_oldest_points_first
from milewright.plans.members.travel import member_journeys, travel_companions

__all__ = [
    "channel_switching",
    "cohort_retention",
    "double_credit_claims",
    "linked_member_accounts",
    "member_journeys",
    "member_points_summary",
    "member_preferences",
    "member_rfm_scores",
    "member_statement",
    "points_expiry",
    "redeem_oldest_points_first",
    "shared_account_signals",
    "travel_companions",
]
