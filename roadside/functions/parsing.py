"""Parsing rules for landed CSV text.

Every field that, after trimming white space, is empty or one of the missing
tokens is NULL. Typed fields must follow their rule:

* dates: a real date written yyyy-MM-dd or M/d/yyyy (month and day of one or
  two digits);
* times: H:mm:ss or H:mm, hour 0-23, minute and second 0-59, placed on
  1970-01-01;
* ages: integers, optionally written with '.0';
* flags: true or false in any case, or 1 or 0.

Surrounding white space is ignored. Other text stays unchanged. Each rule
gives a (value, broken) pair of Columns; broken is true only for a present
value that does not follow the rule, never for a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadside.functions.text import strip_space

# Field texts that stand for a missing value, once trimmed.
MISSING_TOKENS: list[str] = ["", "NA", "N/A", "NaN", "NULL", "null", "None"]

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
CLOCK_TIME = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
WHOLE_NUMBER = r"^([+-]?\d+)(?:\.0)?$"
TRUE_TEXTS = ["true", "1"]
FALSE_TEXTS = ["false", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_trimmed(t: Column) -> Column:
    """True when an already trimmed text is NULL or a missing token."""
    return t.isNull() | t.isin(MISSING_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when NULL or a missing token after trimming white space."""
    return is_missing_trimmed(strip_space(_col(c)))


def present_text(c: Column | str) -> Column:
    """The text unchanged, or NULL when it is missing."""
    return F.when(~is_missing(c), _col(c))


# Each rule below takes a field's text already trimmed of white space and
# known to be present (not missing), and returns (value, broken). A rule runs
# one regular-expression test and cheap string steps, so a field costs one
# trim and one match.


def date_rule(t: Column) -> tuple[Column, Column]:
    """(date, broken) for a yyyy-MM-dd or M/d/yyyy text."""
    value = F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")).when(
        t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy")
    )
    return value, value.isNull()


def time_rule(t: Column) -> tuple[Column, Column]:
    """(timestamp_ntz on 1970-01-01, broken) for an H:mm:ss or H:mm text."""
    parts = F.split(t, ":")
    hour = F.get(parts, 0).try_cast("int")
    minute = F.get(parts, 1).try_cast("int")
    second = F.when(F.size(parts) == 3, F.get(parts, 2).try_cast("int")).otherwise(F.lit(0))
    valid = (
        t.rlike(CLOCK_TIME)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    value = F.when(
        valid,
        F.make_timestamp_ntz(
            F.lit(1970), F.lit(1), F.lit(1), hour, minute, second.cast("decimal(8,6)")
        ),
    )
    return value, ~F.coalesce(valid, F.lit(False))


def int_rule(t: Column) -> tuple[Column, Column]:
    """(int, broken) for an integer text, optionally written with '.0'."""
    value = F.when(t.rlike(WHOLE_NUMBER), F.split(t, r"\.")[0].try_cast("int"))
    return value, value.isNull()


def flag_rule(t: Column) -> tuple[Column, Column]:
    """(boolean, broken) for true/false in any case or 1/0."""
    low = F.lower(t)
    value = F.when(low.isin(TRUE_TEXTS), F.lit(True)).when(low.isin(FALSE_TEXTS), F.lit(False))
    return value, value.isNull()


def _on_text(rule):
    """Apply a trimmed-text rule to a raw column: missing is NULL, never broken."""

    def apply(c: Column | str) -> tuple[Column, Column]:
        t = strip_space(_col(c))
        value, broken = rule(t)
        present = ~is_missing_trimmed(t)
        return F.when(present, value), present & broken

    return apply


parse_date = _on_text(date_rule)
parse_time = _on_text(time_rule)
parse_int = _on_text(int_rule)
parse_flag = _on_text(flag_rule)

# Which rule each CSV field follows; fields not listed are plain text.
FIELD_RULES = {
    "stop_date": date_rule,
    "stop_time": time_rule,
    "driver_age_raw": int_rule,
    "driver_age": int_rule,
    "search_conducted": flag_rule,
    "is_arrested": flag_rule,
    "drugs_related_stop": flag_rule,
}
