"""Text rules: plate and country keys, leading numbers, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for Unicode white space (includes the no-break space).
WHITE_SPACE = r"\p{IsWhite_Space}"

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A leading number: optional sign, digits with optional fraction, optional exponent.
LEADING_NUMBER = r"^" + WHITE_SPACE + r"*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only drops ' ')."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def canonical_plate(c: Column | str) -> Column:
    """Upper-cased plate with every white-space character and '-' removed.

    Blank or NULL gives NULL.
    """
    cleaned = F.regexp_replace(F.upper(_col(c)), "[" + WHITE_SPACE + "-]+", "")
    return _blank_to_null(cleaned)


def country_key(c: Column | str) -> Column:
    """Country name trimmed of Unicode white space and upper-cased; blank is NULL."""
    return _blank_to_null(F.upper(strip_space(c)))


def leading_number(c: Column | str) -> Column:
    """The number a text starts with, after leading white space, as double.

    '16-30 Min' is 16, ' 7.5m' 7.5, '-2e1x' -20; non-NULL text without a
    leading number is 0; NULL stays NULL.
    """
    text = _col(c)
    token = F.regexp_extract(text, LEADING_NUMBER, 1)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(token == "", F.lit(0.0))
        .otherwise(token.try_cast("double"))
    )
