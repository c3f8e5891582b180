"""Text conventions of the settings data as Column expressions.

Values are stored as text and compared as text. Names and labels match
ignoring case and trailing spaces. Numbers typed into sheets are checked with
explicit patterns before any cast, so bad text fails a rule instead of failing
the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as typed in a sheet: optional sign, then ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A tier amount: an integer optionally followed by a dot and digits.
NUM_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Any decimal literal with ASCII digits, as stored setting values are read.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Lower case without trailing spaces: the matching form of names and labels."""
    return F.lower(F.rtrim(_col(c)))


def procedure_key(code: Column | str) -> Column:
    """Procedure id of a treatment code.

    The code is trimmed; a five-character code gets a leading 9; the result is
    read as a 64-bit integer, and is null unless it is all ASCII digits.
    """
    t = F.trim(_col(code))
    keyed = F.when(F.length(t) == 5, F.concat(F.lit("9"), t)).otherwise(t)
    return F.when(keyed.rlike(r"^[0-9]+$"), keyed.try_cast("bigint"))


def is_int_text(c: Column | str) -> Column:
    """True when the trimmed text is an integer that fits a 32-bit int."""
    t = F.trim(_col(c))
    return t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull()


def int_value(c: Column | str) -> Column:
    """The trimmed text as int when it passes is_int_text, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def is_num_text(c: Column | str) -> Column:
    """True when the trimmed text is a number that fits decimal(18,2)."""
    return to_amount(c).isNotNull()


def to_amount(c: Column | str) -> Column:
    """The trimmed text as decimal(18,2), rounded half up; null if not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUM_PATTERN), t.try_cast(AMOUNT_TYPE))


def amount_text(c: Column | str) -> Column:
    """A decimal amount rendered with two decimals, as amounts are stored in builds."""
    return _col(c).cast(AMOUNT_TYPE).cast("string")


def setting_number(c: Column | str) -> Column:
    """A stored setting value read as decimal(18,2) and truncated to int; null if unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast(AMOUNT_TYPE).try_cast("int"))


def ntz(at) -> Column:
    """A wall-clock time as a timestamp_ntz literal, independent of the session time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def append_reason(old: Column | str, ticket: Column | str) -> Column:
    """Audit trail after a change: 'old; ticket', or whichever of the two exists."""
    o, t = _col(old), _col(ticket)
    return (
        F.when(o.isNotNull() & t.isNotNull(), F.concat(o, F.lit("; "), t))
        .otherwise(F.coalesce(o, t))
    )
