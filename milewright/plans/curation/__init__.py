"""Maintain curated tables for analysts: deduplicated, merged, compacted and enriched."""

from milewright.plans.curation.compaction import compact_output_by_month
from milewright.plans.curation.current import dedup_transactions
from milewright.plans.curation.ledger import upsert_landed_files
from milewright.plans.curation.retention import erase_dormant_members
from milewright.plans.curation.tiers import member_tier_history, tier_at_transaction

__all__ = [
    "compact_output_by_month",
    "dedup_transactions",
    "erase_dormant_members",
    "member_tier_history",
    "tier_at_transaction",
    "upsert_landed_files",
]
