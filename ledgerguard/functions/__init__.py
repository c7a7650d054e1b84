"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ledgerguard.functions.exprs import (
    RESERVED_WORDS,
    amount_sum,
    is_blank,
    line_amount,
    quote_ident,
    trimmed_length,
)

__all__ = ["RESERVED_WORDS", "amount_sum", "is_blank", "line_amount", "quote_ident", "trimmed_length"]
