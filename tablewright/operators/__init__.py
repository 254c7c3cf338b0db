"""Reusable DataFrame -> DataFrame steps shared by the workloads."""

from tablewright.operators.rows import (
    extreme_rows,
    first_per_group,
    latest_per_key,
    number_within_group,
)
from tablewright.operators.ranks import interpolated_quantiles, kth_smallest, lower_median
from tablewright.operators.layout import write_range_clustered
from tablewright.operators.differences import bag_difference
from tablewright.operators.timeline import latest_before, running_totals

__all__ = [
    "bag_difference",
    "extreme_rows",
    "first_per_group",
    "interpolated_quantiles",
    "kth_smallest",
    "latest_before",
    "latest_per_key",
    "lower_median",
    "number_within_group",
    "running_totals",
    "write_range_clustered",
]
