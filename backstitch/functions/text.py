"""Row texts used by checksums and digests, and text verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def verdict(predicate: Column) -> Column:
    """'True' when the predicate holds, 'False' when it is false or unknown."""
    return F.when(predicate, F.lit("True")).otherwise(F.lit("False"))


def default_pair_text(billing: str = "default_billing", shipping: str = "default_shipping") -> Column:
    """Decimal billing id immediately followed by decimal shipping id.

    Null when either is null, like a SQL concatenation; note that (1, 23) and
    (12, 3) give the same text.
    """
    return F.concat(F.col(billing).cast("string"), F.col(shipping).cast("string"))


def wall_clock_text(ts: Column) -> Column:
    """A ``timestamp_ntz`` as 'YYYY-MM-DD HH:MM:SS.ffffff', independent of the session time zone.

    Casting to string keeps the wall clock but drops trailing zeros of the
    fraction; the fraction is padded back to six digits.
    """
    text = ts.cast("string")
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def value_text(df: DataFrame, name: str) -> Column:
    """A column's value as text: decimal integers, fixed-width timestamps."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return wall_clock_text(col)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def row_text(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Length-prefixed text of a row that keeps ids, nulls and separators apart.

    Each column becomes 'N' when null, else ``<length>:<value>``; the pieces
    are joined by '|'. Two rows give the same text only if they are equal.
    """
    cols = list(cols or df.columns)
    pieces = []
    for name in cols:
        text = value_text(df, name)
        pieces.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N")))
    return F.concat_ws("|", *pieces)
