"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from milewright.plans.sketches.estimates import (
    approx_active_members,
    approx_heavy_hitters,
    approx_known_refs,
    approx_points_quantiles,
)

__all__ = [
    "approx_active_members",
    "approx_heavy_hitters",
    "approx_known_refs",
    "approx_points_quantiles",
]
