"""SQL fragments for the DuckDB reference queries that test the operators.

The reference queries read the tables as views under their own names. The
fragments here build the merged stop table and the exact percentage.
"""

from __future__ import annotations

# Both stop-table layouts as one relation in the current 17-column layout.
STOPS_CTE = """WITH stops AS (
  SELECT id, stop_date, stop_time, country_name, driver_gender, driver_age_raw,
         driver_age, driver_race, violation_raw, violation, search_conducted,
         search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop,
         vehicle_number
  FROM stop_log
  UNION ALL
  SELECT id, Stop_date, stop_time, country_name, driver_gender, CAST(NULL AS INTEGER),
         driver_age, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), violation,
         search_conducted, search_type, stop_outcome, is_arrested, stop_duration,
         drugs_related_stop, vehicle_number
  FROM stop_log_v1
)
"""


def pct_sql(n: str, d: str, scale: int = 2) -> str:
    """Exact 100*n/d rounded half up (n >= 0, d > 0) as a DuckDB expression."""
    f = 2 * 10 ** (scale + 2)
    u = 10**scale
    return f"(CASE WHEN ({d}) > 0 THEN ((({f}) * CAST({n} AS HUGEINT) + ({d})) // (2 * CAST({d} AS HUGEINT))) / {u}.0 END)"


def pct_units_sql(n: str, d: str, scale: int = 2) -> str:
    """Exact 100*n/d in units of 10**-scale (integer) as a DuckDB expression."""
    f = 2 * 10 ** (scale + 2)
    return f"((({f}) * CAST({n} AS HUGEINT) + ({d})) // (2 * CAST({d} AS HUGEINT)))"


AGE_GROUP_SQL = """CASE WHEN driver_age < 18 THEN 'Under 18'
  WHEN driver_age BETWEEN 18 AND 25 THEN '18-25'
  WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
  WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
  WHEN driver_age BETWEEN 46 AND 60 THEN '46-60' ELSE '60+' END"""

TIME_OF_DAY_SQL = """CASE WHEN hour(stop_time) BETWEEN 18 AND 23 THEN 'Evening (6 PM - 11 PM)'
  WHEN hour(stop_time) BETWEEN 0 AND 5 THEN 'Night (12 AM - 5 AM)'
  WHEN hour(stop_time) BETWEEN 6 AND 11 THEN 'Morning (6 AM - 11 AM)'
  ELSE 'Afternoon (12 PM - 5 PM)' END"""


# DuckDB's regex classes are ASCII, so the Unicode White_Space characters are
# listed: \s, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_SQL = r"\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def trim_sql(c: str) -> str:
    """Text trimmed of Unicode white space at both ends."""
    return f"regexp_replace({c}, '^[{WHITE_SPACE_SQL}]+|[{WHITE_SPACE_SQL}]+$', '', 'g')"


def plate_sql(c: str) -> str:
    """Canonical plate: upper-cased, white space and '-' removed, blank as NULL."""
    return f"nullif(regexp_replace(upper({c}), '[{WHITE_SPACE_SQL}-]+', '', 'g'), '')"


def country_key_sql(c: str) -> str:
    """Country key: trimmed, upper-cased, blank as NULL."""
    return f"nullif(upper({trim_sql(c)}), '')"
