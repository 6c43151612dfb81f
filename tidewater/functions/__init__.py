"""Scalar column functions: splitting, trimming, JVM hashes, rounding, grading and time."""

from tidewater.functions.numbers import (
    exact_decimal,
    grade_band,
    java_double_hash,
    rescale_score,
    round_half_up,
)
from tidewater.functions.strings import (
    control_trim,
    format_record,
    java_split,
    java_string_hash,
    utf16_length,
)
from tidewater.functions.time import (
    epoch_ms_to_timestamp,
    epoch_s_to_timestamp,
    floor_to,
    format_in_zone,
    hour_bucket,
    utc_date_of_ms,
    utc_date_of_s,
)

__all__ = [
    "control_trim", "format_record", "java_split", "java_string_hash", "utf16_length",
    "exact_decimal", "grade_band", "java_double_hash", "rescale_score", "round_half_up",
    "epoch_ms_to_timestamp", "epoch_s_to_timestamp", "floor_to", "format_in_zone",
    "hour_bucket", "utc_date_of_ms", "utc_date_of_s",
]
