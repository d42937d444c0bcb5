"""Column expressions: bands, dates, numbers and text. All run inside the JVM."""

from tablecraft.functions.bands import (
    age_band, availability_status, class_label, price_band, price_tier, season_of_month,
    stay_band,
)
from tablecraft.functions.dates import month_end, month_start, parse_date_strict, valid_date
from tablecraft.functions.numeric import (
    clip, is_missing, nan_to_null, round_half_up, scale_by_percent, truncate_to_int,
)
from tablecraft.functions.text import concat_label, contains_ignore_case

__all__ = [
    "age_band", "availability_status", "class_label", "price_band", "price_tier",
    "season_of_month", "stay_band", "month_end", "month_start", "parse_date_strict",
    "valid_date", "clip", "is_missing", "nan_to_null", "round_half_up", "scale_by_percent",
    "truncate_to_int", "concat_label", "contains_ignore_case",
]
