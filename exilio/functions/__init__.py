"""Column builders shared by every table: keys, dates, safe ratios, name rules."""

from exilio.functions.columns import (
    any_equals,
    compact_key,
    first_known,
    gap,
    month_number,
    per_100k,
    positive_ratio,
    ratio,
    relative_change,
    slot_key,
    stamp_to_date,
    stamp_to_int,
    zero_if_null,
)
from exilio.functions.names import snake_case, snake_case_columns

__all__ = [
    "any_equals",
    "compact_key",
    "first_known",
    "gap",
    "month_number",
    "per_100k",
    "positive_ratio",
    "ratio",
    "relative_change",
    "slot_key",
    "snake_case",
    "snake_case_columns",
    "stamp_to_date",
    "stamp_to_int",
    "zero_if_null",
]
