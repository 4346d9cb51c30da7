"""Machine learning jobs for segmentation, propensity scoring, recommendations, forecasts, topics and templates."""

from milewright.plans.learning.chances import member_lapse_risk, promo_propensity
from milewright.plans.learning.forecast import daily_volume_forecast
from milewright.plans.learning.points import estimate_missing_points
from milewright.plans.learning.recommendations import destination_recommendations
from milewright.plans.learning.segments import member_segments
from milewright.plans.learning.templates import learn_log_templates

__all__ = [
    "daily_volume_forecast",
    "destination_recommendations",
    "estimate_missing_points",
    "learn_log_templates",
    "member_lapse_risk",
    "member_segments",
    "promo_propensity",
]
