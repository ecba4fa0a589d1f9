"""Text rules: year texts, match keys and the old site's item captions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Name of the watchlist ("will watch") on the current site; compared exactly.
WATCHLIST_TITLE = "Буду смотреть"

# A caption's release year: four ASCII digits after '(' and before ')' or
# any Unicode white space (no-break space included).
CAPTION_YEAR_PATTERN = r"(?U)\(([0-9]{4})[)\s]"
# A caption's original title: the line up to its last '('; '.' stops only at '\n'.
CAPTION_TITLE_PATTERN = r"(?Ud).*\s*\("


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(text) -> Column:
    """True when the text is one or more ASCII digits only."""
    return F.coalesce(_col(text).rlike(r"^[0-9]+\z"), F.lit(False))


def digits_to_int(text) -> Column:
    """The integer of an all-digit text, else null (series ranges, blanks)."""
    s = _col(text)
    return F.when(is_ascii_digits(s), s.try_cast("int"))


def match_key(year_text, title) -> Column:
    """``year-title`` key; a missing part makes the whole key missing."""
    return F.concat(_col(year_text), F.lit("-"), _col(title))


def year_range_midpoint(text) -> Column:
    """A plain year as itself; ``YYYY?ZZZZ`` as the truncated mean of both ends.

    Any single separator is accepted and short end years are not expanded,
    so ``2010-15`` gives 1012; an open range such as ``2019-`` gives null.
    """
    s = _col(text)
    first = F.substring(s, 1, 4)
    second = F.substring(s, 6, 1 << 30)
    ranged = (F.length(first) == 4) & first.rlike(r"^[0-9]+\z") & second.rlike(r"^[0-9]+\z")
    total = first.try_cast("bigint") + second.try_cast("bigint")
    return (F.when(is_ascii_digits(s), s.try_cast("int"))
            .when(ranged, F.floor(total / 2).try_cast("int")))


def caption_year(captions) -> Column:
    """First caption year over an array of caption text nodes, else null."""
    found = F.filter(_col(captions), lambda t: t.rlike(CAPTION_YEAR_PATTERN))
    return F.regexp_extract(F.get(found, 0), CAPTION_YEAR_PATTERN, 1)


def caption_original_title(captions) -> Column:
    """Original title from the first caption text node holding '('.

    The text through the last '(' of that line, less its last two
    characters; an empty result is null.
    """
    found = F.filter(_col(captions), lambda t: t.rlike(CAPTION_TITLE_PATTERN))
    m = F.regexp_extract(F.get(found, 0), CAPTION_TITLE_PATTERN, 0)
    cut = F.substring(m, F.lit(1), F.greatest(F.length(m) - 2, F.lit(0)))
    return F.when(F.length(cut) > 0, cut)


def date_prefix(text) -> Column:
    """First ten characters of an item's date text, untrimmed."""
    return F.substring(_col(text), 1, 10)


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalize_title(title) -> Column:
    """Loose form of a title for spotting near misses.

    It is put in Unicode NFC, no-break spaces become spaces, white space is
    trimmed at both ends and letters are lower-cased.
    """
    t = F.regexp_replace(_nfc(_col(title)), "\u00a0", " ")
    return F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))


def normalize_title_key(year_text, title_part) -> Column:
    """Loose form of a ``year-title`` key: the title part is normalized."""
    return match_key(year_text, normalize_title(title_part))
