"""Column expressions shared by the operators and jobs."""

from backstitch.functions.ids import customer_number, digits_value, is_digits
from backstitch.functions.nulls import NULL_TOKENS, null_if_token, normalize_nulls
from backstitch.functions.text import default_pair_text, row_text, verdict

__all__ = [
    "NULL_TOKENS",
    "customer_number",
    "default_pair_text",
    "digits_value",
    "is_digits",
    "normalize_nulls",
    "null_if_token",
    "row_text",
    "verdict",
]
