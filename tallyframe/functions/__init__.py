"""Column-level helpers shared by the operators."""

from tallyframe.functions.calendar import month_boundaries, month_start, year_boundaries
from tallyframe.functions.numeric import (
    percent_label,
    percent_value,
    ratio_percent,
    truncating_div,
    truncating_mean,
)
from tallyframe.functions.bands import band, compare_label, trend_label
from tallyframe.functions.text import (
    blank_to_null,
    html_escape,
    parse_whole_number,
    part_from_right,
    split_at_first,
)

__all__ = [
    "band",
    "blank_to_null",
    "compare_label",
    "html_escape",
    "month_boundaries",
    "month_start",
    "parse_whole_number",
    "part_from_right",
    "percent_label",
    "percent_value",
    "ratio_percent",
    "split_at_first",
    "trend_label",
    "truncating_div",
    "truncating_mean",
    "year_boundaries",
]
