"""History jobs checked against brute-force Python versions on small built inputs."""

import datetime as dt
import random
from collections import Counter

import pytest

from reelbook.plans.history import (
    historical_backlog_snapshots,
    list_file_overlap,
    rating_score_profile,
)

LEDGER_SCHEMA = "user_id bigint, added_year int, title string, release_year int, seen int"


def _brute_history(ledger):
    films, span = {}, {}
    for user, year, title, release, seen in ledger:
        if title is None or year is None:
            continue
        span.setdefault(user, set()).add(year)
        f = films.setdefault((user, title, release), {"listed": None, "rated": None})
        k = "rated" if seen else "listed"
        f[k] = year if f[k] is None else min(f[k], year)
    out = Counter()
    users = {u for u, _, _ in films}
    for user in users:
        mine = {k: v for k, v in films.items() if k[0] == user}
        for as_of in range(min(span[user]), max(span[user]) + 1):
            for (_, _, release), f in mine.items():
                start = min(y for y in f.values() if y is not None)
                if start > as_of:
                    continue
                seen = f["rated"] is not None and f["rated"] <= as_of
                out[(user, as_of, release, "seen" if seen else "unseen")] += 1
    rows = set()
    for (user, as_of, release, _) in out:
        s, u = out[(user, as_of, release, "seen")], out[(user, as_of, release, "unseen")]
        rows.add((user, as_of, release, s + u, s, u))
    return rows


def test_history_hand_cases(spark):
    ledger = [
        (1, 2015, "A", 2000, 0),    # listed 2015, rated 2018: unseen 2015-2017
        (1, 2018, "A", 2000, 1),
        (1, 2019, "A", 2000, 1),    # rated again later: one film, span up to 2019
        (1, 2016, "B", 2000, 1),    # rated 2016, listed afterwards: seen from 2016
        (1, 2017, "B", 2000, 0),
        (1, 2016, "C", 2000, 0),    # listed twice, never rated
        (1, 2017, "C", 2000, 0),
        (1, 2016, None, 0, 0),      # blank row: not a film
        (1, None, "D", 2000, 1),    # rating without a time: not placed
        (2, 2020, "A", 2000, 1),    # another user, same title
    ]
    df = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    got = {tuple(r) for r in historical_backlog_snapshots(df).collect()}
    assert got == _brute_history(ledger)
    assert (1, 2017, 2000, 3, 1, 2) in got
    assert (1, 2019, 2000, 3, 2, 1) in got


def test_history_matches_brute_force(spark):
    rng = random.Random(3)
    ledger = []
    for _ in range(400):
        ledger.append((rng.choice([1, 2, 3, 42]), rng.choice([None] + list(range(2010, 2022))),
                       rng.choice([None, "a", "b", "c", "d", "e", "f"]),
                       rng.choice([1999, 2005, 2010]), rng.choice([0, 1])))
    df = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    assert {tuple(r) for r in historical_backlog_snapshots(df).collect()} == _brute_history(ledger)


FILES_SCHEMA = ("export_id bigint, user_id bigint, kind string, file_name string, "
                "encoding string, exported_at timestamp_ntz, received_at timestamp_ntz")
LIST_SCHEMA = ("export_id bigint, user_id bigint, row_no bigint, list_title string, "
               "date_text string, title string, year_text string")
WATCH = "Буду смотреть"


def _brute_overlap(files, rows):
    lists = [f for f in files if f[2] == "lists"]
    films = {}
    for export_id, _, _, list_title, _, title, year in rows:
        if list_title == WATCH and title is not None and year is not None:
            films.setdefault(export_id, set()).add((title, year))
    out = set()
    for f in lists:
        mine = sorted((g for g in lists if g[1] == f[1]),
                      key=lambda g: (g[5] is None, g[5] or dt.datetime.min, g[0]))
        i = [g[0] for g in mine].index(f[0])
        prev = mine[i - 1][0] if i else None
        cur, old = films.get(f[0], set()), films.get(prev, set())
        out.add((f[1], f[0], f[5], prev, len(cur), len(cur & old), len(cur - old), len(old - cur)))
    return out


def test_file_overlap_matches_brute_force(spark):
    rng = random.Random(8)
    base = dt.datetime(2021, 1, 1)
    files = []
    for i in range(30):
        when = rng.choice([None, base + dt.timedelta(days=rng.randint(0, 9))])
        files.append((i, rng.choice([1, 2, 3]), rng.choice(["lists", "lists", "votes"]), "f.txt",
                      "UTF-16LE", when, base))
    rows = []
    for n in range(500):
        export_id = rng.randrange(32)   # ids 30 and 31 have no file row
        rows.append((export_id, 1, n, rng.choice([WATCH, WATCH, "буду смотреть", WATCH + " "]),
                     "2021-01-01 00:00:00", rng.choice([None, "x", "y", "z", "w", "NA"]),
                     rng.choice([None, "0", "2001", "2002"])))
    rows += rows[:40]                    # a file loaded twice repeats its rows
    got = list_file_overlap(spark.createDataFrame(rows, LIST_SCHEMA),
                            spark.createDataFrame(files, FILES_SCHEMA))
    assert {tuple(r) for r in got.collect()} == _brute_overlap(files, rows)


VOTE_SCHEMA = ("export_id bigint, user_id bigint, row_no bigint, date_text string, "
               "title string, year_text string, score string")


def test_score_profile_odd_scores(spark):
    votes = [
        (1, 7, 0, "2020-01-05 10:00:00", "A", "2001", "8"),
        (2, 7, 0, "2020-01-05 10:00:00", "A", "2001", "8"),   # same rating in an overlapping file
        (1, 7, 1, "2020-02-05 10:00:00", "B", "2001", "10"),
        (1, 7, 2, "2020-03-05 10:00:00", "C", "2001", "0"),   # out of range: unscored
        (1, 7, 3, "2020-03-06 10:00:00", "D", "2001", " 7"),  # padded: unscored
        (1, 7, 4, "2020-03-07 10:00:00", "E", "2001", None),
        (1, 7, 5, "2021-03-07 10:00:00", "F", "2001", "3"),
        (1, 7, 6, "2022-13-07 10:00:00", "G", "2001", "5"),   # no such month: left out
        (1, 7, 7, "2022-03-07 10:00:00", None, "0", "5"),     # blank row: left out
    ]
    got = rating_score_profile(spark.createDataFrame(votes, VOTE_SCHEMA)).orderBy("rated_year")
    rows = [r.asDict() for r in got.collect()]
    assert [(r["rated_year"], r["ratings"], r["scored"]) for r in rows] == [(2020, 5, 2), (2021, 1, 1)]
    assert rows[0]["mean_score"] == pytest.approx(9.0)
    assert rows[0]["mean_change"] is None
    assert rows[1]["mean_change"] == pytest.approx(-6.0)
    assert (rows[0]["score_8"], rows[0]["score_10"], rows[1]["score_3"]) == (1, 1, 1)
    assert sum(rows[0][f"score_{s}"] for s in range(1, 11)) == rows[0]["scored"]
