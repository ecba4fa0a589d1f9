"""Edge cases of the text and date rules."""

import pytest

from reelbook.functions import (
    caption_original_title,
    caption_year,
    digits_to_int,
    dotted_date_year,
    match_key,
    site_time_year,
    strict_site_time_year,
    year_range_midpoint,
)

CAPTIONS = [
    ("Gamma (2005) 99 мин.", "2005", "Gamma"),
    ("(2006) 90 мин.", "2006", None),
    ("Saga (2010 – 2015)", "2010", "Saga"),
    ("Saga (2010 – 2015)", "2010", "Saga"),
    ("Saga (2010-2015)", None, "Saga"),
    ("A (B) (1999)", "1999", "A (B)"),
    ("Tight(2001)", "2001", "Tigh"),
    ("none", None, None),
]


@pytest.mark.parametrize("caption,year,title", CAPTIONS)
def test_caption_parts(spark, caption, year, title):
    df = spark.createDataFrame([([caption],)], "c array<string>")
    row = df.select(caption_year("c").alias("y"), caption_original_title("c").alias("t")).first()
    assert (row.y, row.t) == (year, title)


def test_caption_uses_first_node_with_a_match(spark):
    df = spark.createDataFrame([(["no year here", "X (1987) 90 мин."],), ([],), (None,)],
                               "c array<string>")
    rows = df.select(caption_year("c").alias("y"), caption_original_title("c").alias("t")).collect()
    assert [(r.y, r.t) for r in rows] == [("1987", "X"), (None, None), (None, None)]


YEARS = [("2015", 2015, 2015), ("2010-2016", None, 2013), ("2010-2015", None, 2012),
         ("2010–2015", None, 2012), ("2010-15", None, 1012), ("2010-", None, None),
         ("0", 0, 0), ("", None, None), ("２０１５", None, None), (" 2015", None, None)]


@pytest.mark.parametrize("text,year,mid", YEARS)
def test_year_texts(spark, text, year, mid):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(digits_to_int("t").alias("y"), year_range_midpoint("t").alias("m")).first()
    assert (row.y, row.m) == (year, mid)


DATES = [("2021-01-10 09:00:00", 2021), ("2014-3-5 1:2:3", 2014), ("2021-02-30 10:00:00", None),
         ("31.12.2020", None), ("", None), ("не указано", None), (None, None),
         ("2021-01-10T09:00:00", None), ("2021-01-10 09:00:00 ", None)]


@pytest.mark.parametrize("text,year", DATES)
def test_site_time_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(site_time_year("t").alias("y")).first().y == year


@pytest.mark.parametrize("text,year", [("05.02.2018", 2018), ("5.2.2018", 2018),
                                       ("30.02.2018", None), ("2018-02-05", None),
                                       ("05.02.18", None)])
def test_dotted_date_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(dotted_date_year("t").alias("y")).first().y == year


def test_strict_year_fails_on_garbage(spark):
    df = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(strict_site_time_year("t")).collect()
    nulls = spark.createDataFrame([(None,)], "t string")
    assert nulls.select(strict_site_time_year("t").alias("y")).first().y is None


def test_match_key_never_skips_a_missing_part(spark):
    df = spark.createDataFrame([("2005", "A"), (None, "A"), ("2005", None), ("", "")],
                               "y string, t string")
    keys = [r.k for r in df.select(match_key("y", "t").alias("k")).collect()]
    assert keys == ["2005-A", None, None, "-"]
