"""Column expressions shared by every job: text, time, money and statistics."""

from bazaarflow.functions.numeric import MONEY_TYPE, parse_money, round_half_away, round_ratio
from bazaarflow.functions.text import normalize_text, strip_whitespace
from bazaarflow.functions.time import (
    MICROS_PER_DAY,
    days_between,
    micros_between,
    month_label,
    parse_timestamp,
    whole_days_between,
)

__all__ = [
    "MICROS_PER_DAY",
    "MONEY_TYPE",
    "days_between",
    "micros_between",
    "month_label",
    "normalize_text",
    "parse_money",
    "parse_timestamp",
    "round_half_away",
    "round_ratio",
    "strip_whitespace",
    "whole_days_between",
]
