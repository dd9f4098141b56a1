"""Column expressions used by the operators."""

from salesmart.functions.csvtext import (
    NULL_TOKENS,
    is_null_token,
    is_number_text,
    split_fields,
)
from salesmart.functions.dates import month_key
from salesmart.functions.keys import error_key, folder_of, is_csv_name, ledger_path
from salesmart.functions.money import commission, half_up_ratio, line_total, money

__all__ = [
    "NULL_TOKENS",
    "commission",
    "error_key",
    "folder_of",
    "half_up_ratio",
    "is_csv_name",
    "is_null_token",
    "is_number_text",
    "ledger_path",
    "line_total",
    "money",
    "month_key",
    "split_fields",
]
