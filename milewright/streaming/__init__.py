"""The ingest job and the streaming jobs that incrementally update output tables."""

from milewright.streaming.balances import (
    stream_member_balances,
    stream_points_milestones,
)
from milewright.streaming.redemptions import stream_redemption_decisions
from milewright.streaming.references import (
    stream_cross_feed_match,
    stream_first_seen_refs,
)
from milewright.streaming.sessions import stream_member_sessions, stream_silent_senders
from milewright.streaming.totals import (
    stream_daily_points_late_rows,
    stream_error_rate_alerts,
    stream_hourly_channel_points,
    stream_minute_load,
)

__all__ = [
    "stream_cross_feed_match",
    "stream_daily_points_late_rows",
    "stream_error_rate_alerts",
    "stream_first_seen_refs",
    "stream_hourly_channel_points",
    "stream_member_balances",
    "stream_member_sessions",
    "stream_minute_load",
    "stream_points_milestones",
    "stream_redemption_decisions",
    "stream_silent_senders",
]
