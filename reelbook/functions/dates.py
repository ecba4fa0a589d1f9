"""Parsing of the date texts found in exports and saved pages.

Both formats are checked by a pattern first and then cast, so the result
does not depend on ANSI mode, the session time zone or parser leniency:
impossible dates such as 30 February give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Current site exports: 2021-01-10 09:00:00; one- or two-digit fields allowed.
SITE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# Old site: 05.02.2018, day and month possibly unpadded.
DOTTED_DATE_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_or_fail(text: Column, year: Column, what: str) -> Column:
    """``year``, read from ``text`` once; the job fails where only the year is null."""
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))
    return F.coalesce(year, F.when(text.isNotNull(), failure)).cast("int")


def site_time(text) -> Column:
    """``yyyy-M-d H:m:s`` text as TIMESTAMP_NTZ, null when invalid."""
    s = _col(text)
    return F.when(s.rlike(SITE_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def site_time_year(text) -> Column:
    """Calendar year of a site time text, null when invalid."""
    return F.year(site_time(text))


def strict_site_time_year(text, what: str = "date_text") -> Column:
    """Year of a site time text; a non-null text that does not parse fails the job."""
    return _year_or_fail(_col(text), site_time_year(text), what)


def dotted_date(text) -> Column:
    """``d.M.yyyy`` text as DATE, null when invalid."""
    s = _col(text)
    return F.when(s.rlike(DOTTED_DATE_PATTERN),
                  F.regexp_replace(s, DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast("date"))


def dotted_date_year(text) -> Column:
    """Year of a ``d.M.yyyy`` text, null when invalid."""
    return F.year(dotted_date(text))


def strict_dotted_date_year(text, what: str = "date_added_kp") -> Column:
    """Year of a ``d.M.yyyy`` text; a non-null text that does not parse fails the job."""
    return _year_or_fail(_col(text), dotted_date_year(text), what)
