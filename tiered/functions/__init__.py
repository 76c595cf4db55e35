"""Column expressions shared by the jobs; all but the text normaliser stay inside the JVM."""

from tiered.functions.measures import device_label, is_valid_minutes, not_nan, strip_ws, valid_minutes
from tiered.functions.text import normal_form, tidy_code
from tiered.functions.time import hour_start, month_start, utc_date, utc_hour

__all__ = [
    "device_label",
    "is_valid_minutes",
    "not_nan",
    "strip_ws",
    "valid_minutes",
    "normal_form",
    "tidy_code",
    "hour_start",
    "month_start",
    "utc_date",
    "utc_hour",
]
