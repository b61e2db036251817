"""Text rules of the source systems: trailing blanks do not count and blank is missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Right-trim a text value and turn an empty result into NULL."""
    return F.nullif(F.rtrim(_col(c)), F.lit(""))


def cut(c: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters, then drop trailing blanks (fixed-width storage)."""
    return clean_text(F.substring(_col(c), 1, width))


def join_nonblank(sep: str, *cols: Column | str) -> Column:
    """Join the right-trimmed parts with ``sep``, skipping blank or NULL parts; NULL if none remain."""
    parts = [clean_text(c) for c in cols]
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def whole_number_text(c: Column | str) -> Column:
    """A number as text without a fraction when it is whole (120.0 prints as 120)."""
    x = _col(c)
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")).otherwise(x.cast("string"))


def fixed_decimals(c: Column | str, decimals: int = 2) -> Column:
    """A number rounded half up and printed with exactly ``decimals`` decimals; NULL stays NULL.

    The value is rounded with ``floor(x * 10^d + 0.5)`` first so that the printed digits do
    not depend on how the formatter treats binary fractions.
    """
    x = _col(c)
    scale = float(10 ** decimals)
    rounded = F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", rounded))
