"""Column expressions shared by the operators."""

from strata.functions.text import (
    amount_text,
    append_reason,
    int_value,
    is_int_text,
    is_num_text,
    norm,
    ntz,
    procedure_key,
    setting_number,
    to_amount,
)

__all__ = [
    "amount_text",
    "append_reason",
    "int_value",
    "is_int_text",
    "is_num_text",
    "norm",
    "ntz",
    "procedure_key",
    "setting_number",
    "to_amount",
]
