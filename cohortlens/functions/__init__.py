"""Column expressions.  Every function returns a native Spark Column."""

from cohortlens.functions.dates import (
    calendar_name, date_parts, days_between, is_weekend, shift_date, weekday_sunday0,
)
from cohortlens.functions.logic import classify
from cohortlens.functions.numeric import (
    bucket_by_thresholds, div_round, exact, int_div, round_half_even, round_half_up, row_mean,
    safe_correlation,
)
from cohortlens.functions.random import random_digits, random_int, uniform_hash
from cohortlens.functions.text import (
    drug_key, fill_blank, group_label, normalize_text, position_of, weeks_days_to_days,
)

__all__ = [
    "bucket_by_thresholds", "div_round", "exact", "calendar_name", "classify", "date_parts", "days_between", "drug_key",
    "fill_blank", "group_label", "int_div", "is_weekend", "normalize_text",
    "position_of", "random_digits", "random_int", "round_half_even", "round_half_up", "row_mean",
    "safe_correlation", "shift_date", "uniform_hash", "weekday_sunday0", "weeks_days_to_days",
]
