"""Lenient text-to-number parsing and attribute lookups as native column expressions.

All helpers return ``Column`` objects built from Spark built-ins, so they
never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three space characters found inside scraped numbers:
# ASCII space, no-break space U+00A0 and narrow no-break space U+202F.
SPACES = " \u00a0\u202f"
SPACE_CLASS = f"[{SPACES}]"

# Optional sign, digits, optional dot and digits; group 1 is the integer part.
_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII, U+00A0 and U+202F spaces at both ends."""
    return F.btrim(col_of(c), F.lit(SPACES))


def strip_spaces(c: Column | str) -> Column:
    """Remove every ASCII, U+00A0 and U+202F space."""
    return F.translate(col_of(c), SPACES, "")


def to_int(c: Column | str, unit: str = "") -> Column:
    """Lenient integer cast.

    Trims spaces; if the rest is an optional sign, digits and an optional
    fraction, returns the integer part, else NULL.  A ``unit`` may follow
    directly, as a pattern without groups.  Values outside the 32-bit
    range are NULL rather than an error, whatever the ANSI setting.
    """
    return F.regexp_extract(trim_spaces(c), rf"{_INTEGER_TEXT}(?:{unit})?\z", 1).try_cast("int")


def attribute(attributes: Column | str, key: str) -> Column:
    """Value of the last ``(key, value)`` pair whose key equals ``key`` exactly.

    Built from ``array_position`` over the reversed key array, which is compiled
    (a lambda-based ``filter`` would be interpreted) and shared by all keys of a row.
    """
    attrs = col_of(attributes)
    from_end = F.array_position(F.reverse(attrs.getField("key")), F.lit(key))
    # A missing key has position 0; the index before it gives NULL.
    return F.get(F.reverse(attrs.getField("value")), from_end - 1)


def is_empty(c: Column, dtype: str) -> Column:
    """True when a value is NULL, an empty string or an empty list."""
    if dtype == "array":
        return c.isNull() | (F.size(c) == 0)
    return c.isNull() | (c == "")


def contains_any(labels: Column | str, wanted: tuple[str, ...]) -> Column:
    """True when the list holds any wanted label, False when not, NULL for a NULL list.

    NULL labels are left out first.  As that takes a lambda, Spark compiles a
    projection with such a column into many small methods instead of one, which for
    a whole cleaning step would be too long for the JIT and run interpreted.
    """
    known = F.array_compact(col_of(labels))
    return reduce(or_, [F.array_contains(known, w) for w in wanted])


def last_per_key(pairs: Column | str) -> Column:
    """Pairs with a repeated key reduced to the last one, kept in page order.

    Done per row with higher-order functions, so no shuffle is needed.
    """
    pairs = col_of(pairs)
    return F.filter(
        pairs,
        lambda p, i: ~F.exists(
            F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(1))),
            lambda q: q["key"].eqNullSafe(p["key"]),
        )
        | (i == F.size(pairs) - 1),
    )
