"""Column expressions shared by the operators. All run inside the JVM."""

from roadside.functions.rates import (
    count_false,
    count_true,
    pct,
    pct_units,
    rounded_ratio,
)
from roadside.functions.bands import age_group, quarter_hour, time_of_day
from roadside.functions.text import (
    canonical_plate,
    country_key,
    leading_number,
    strip_space,
)

__all__ = [
    "count_false",
    "count_true",
    "pct_units",
    "pct",
    "rounded_ratio",
    "age_group",
    "quarter_hour",
    "time_of_day",
    "canonical_plate",
    "country_key",
    "leading_number",
    "strip_space",
]
