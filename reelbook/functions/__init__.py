"""Column expressions shared by the jobs; all run inside Spark's codegen."""

from reelbook.functions.dates import (
    dotted_date,
    dotted_date_year,
    site_time,
    site_time_year,
    strict_dotted_date_year,
    strict_site_time_year,
)
from reelbook.functions.text import (
    WATCHLIST_TITLE,
    caption_original_title,
    caption_year,
    date_prefix,
    digits_to_int,
    is_ascii_digits,
    match_key,
    normalize_title,
    normalize_title_key,
    year_range_midpoint,
)

__all__ = [
    "WATCHLIST_TITLE",
    "digits_to_int",
    "dotted_date",
    "dotted_date_year",
    "is_ascii_digits",
    "match_key",
    "normalize_title",
    "normalize_title_key",
    "site_time",
    "site_time_year",
    "strict_dotted_date_year",
    "strict_site_time_year",
    "year_range_midpoint",
]
