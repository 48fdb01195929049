"""Column expressions shared by the operators; all of them stay inside Spark's code generation."""

from milpa.functions.columns import (
    REGIONS,
    canonical_region,
    exact_sum,
    format_ts,
    linspace,
    parse_ts,
    ratio,
    round_metric,
    weighted_sum,
)

__all__ = [
    "REGIONS",
    "canonical_region",
    "exact_sum",
    "format_ts",
    "linspace",
    "parse_ts",
    "ratio",
    "round_metric",
    "weighted_sum",
]
