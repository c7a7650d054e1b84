"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# PostgreSQL key words listed as "reserved" (including those that may name a
# function or type) in the SQL key words appendix of its manual.  An
# identifier that is one of them must be double-quoted in generated SQL.
RESERVED_WORDS = (
    "all", "analyse", "analyze", "and", "any", "array", "as", "asc", "asymmetric",
    "authorization", "binary", "both", "case", "cast", "check", "collate", "collation",
    "column", "concurrently", "constraint", "create", "cross", "current_catalog",
    "current_date", "current_role", "current_schema", "current_time", "current_timestamp",
    "current_user", "default", "deferrable", "desc", "distinct", "do", "else", "end",
    "except", "false", "fetch", "for", "foreign", "freeze", "from", "full", "grant",
    "group", "having", "ilike", "in", "initially", "inner", "intersect", "into", "is",
    "isnull", "join", "lateral", "leading", "left", "like", "limit", "localtime",
    "localtimestamp", "natural", "not", "notnull", "null", "offset", "on", "only", "or",
    "order", "outer", "overlaps", "placing", "primary", "references", "returning", "right",
    "select", "session_user", "similar", "some", "symmetric", "system_user", "table",
    "tablesample", "then", "to", "trailing", "true", "union", "unique", "user", "using",
    "variadic", "verbose", "when", "where", "window", "with",
)

MONEY_SUM = T.DecimalType(38, 2)


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once leading and trailing U+0020 spaces are removed.

    Only the plain space is stripped: a tab or a no-break space makes the
    value non-blank.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters once trailing U+0020 spaces are removed; trailing
    blanks never break a ``VARCHAR(n)`` limit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(F.rtrim(c, F.lit(" ")))


def line_amount(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """``price * quantity`` in exact decimal arithmetic; NULL when a factor is."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity


def amount_sum(amount: Column) -> Column:
    """Exact sum of ``amount`` as DECIMAL(38,2); NULL amounts are skipped."""
    return F.sum(amount).cast(MONEY_SUM)


def quote_ident(c: Column | str, reserved: tuple[str, ...] = RESERVED_WORDS) -> Column:
    """An identifier as generated SQL must spell it.

    A name matching ``^[a-z_][a-z0-9_]*$`` that is not a reserved word stays
    bare; any other name is wrapped in double quotes with inner quotes doubled.
    """
    c = F.col(c) if isinstance(c, str) else c
    bare = c.rlike(r"^[a-z_][a-z0-9_]*\z") & ~c.isin(list(reserved))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(bare, c).otherwise(quoted)
