"""Customer ids held as text.

The feed and the export carry customer ids as raw text. Two readings exist:

* as text, where '12', '012' and ' 12' are different buyers (the migration), and
* as a number, where an id is looked up like an unquoted SQL literal, so
  leading zeros, surrounding spaces and an all-zero fraction still name the
  customer (the customer lookup).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id read as a number: digits with an optional all-zero fraction.
NUMERIC_ID_PATTERN = r"^[0-9]+(\.0*)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def strip_blanks(value: Column) -> Column:
    """Remove spaces and tabs at both ends (no other whitespace)."""
    return F.regexp_replace(value, r"^[ \t]+|[ \t]+\z", "")


def customer_number(value: Column) -> Column:
    """The customer id a text names when read as a number, else null.

    '0012', ' 12', '12 ' and '12.0' all name customer 12; '', 'x', 'N/A',
    '12.5' and ids padded with a no-break space name nobody.
    """
    stripped = strip_blanks(value)
    integer_part = F.regexp_extract(stripped, r"^([0-9]+)", 1)
    return F.when(stripped.rlike(NUMERIC_ID_PATTERN), integer_part.try_cast("bigint"))


def is_digits(value: Column) -> Column:
    """True when the text is a run of decimal digits and nothing else."""
    return F.coalesce(value.rlike(DIGITS_PATTERN), F.lit(False))


def digits_value(value: Column) -> Column:
    """The integer value of an all-digit text, else null."""
    return F.when(is_digits(value), value.try_cast("bigint"))
