"""Column expressions shared by the operators; all are built-in Spark expressions."""

from rxledger.functions.columns import (
    DECIMAL_SUM_TYPE,
    epoch_micros,
    epoch_millis,
    exact_sum,
    is_invalid,
    is_valid,
    month_start,
    nan_to_null,
    parse_claim_time,
    parse_number_text,
    relative_close,
    round_half_up_10,
    trim_white_space,
    unit_price,
    week_start,
    zero_normalized,
)

__all__ = [
    "DECIMAL_SUM_TYPE",
    "epoch_micros",
    "epoch_millis",
    "exact_sum",
    "is_invalid",
    "is_valid",
    "month_start",
    "nan_to_null",
    "parse_claim_time",
    "parse_number_text",
    "relative_close",
    "round_half_up_10",
    "trim_white_space",
    "unit_price",
    "week_start",
    "zero_normalized",
]
