"""Column expressions shared by the operators: dates, money and period labels."""

from eventlift.functions.dates import (
    DAY_FIRST_PATTERN,
    day_type,
    is_day_first_date,
    is_weekend,
    month_start,
    parse_day_first,
    week_number,
    weekend_flag,
)
from eventlift.functions.money import (
    amount_overflows,
    canonical_amount,
    mean_decimal,
    mean_double,
    percent_of,
    signed_percent,
    round_money,
    to_double,
)
from eventlift.functions.periods import name_of_order, period_name, period_order

__all__ = [
    "DAY_FIRST_PATTERN",
    "amount_overflows",
    "canonical_amount",
    "day_type",
    "is_day_first_date",
    "is_weekend",
    "mean_decimal",
    "mean_double",
    "month_start",
    "name_of_order",
    "parse_day_first",
    "percent_of",
    "signed_percent",
    "period_name",
    "period_order",
    "round_money",
    "to_double",
    "week_number",
    "weekend_flag",
]
