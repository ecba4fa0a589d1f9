"""Past states of the ledger, its repair, misspelt titles and suggestions.  All rows are made up for the tests unless read from tables."""

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from reelbook.plans import common_taste, plain_sql, repair, sittings, titles, versions
from reelbook.plans.ledger import LEDGER_COLUMNS, build_ledger, write_user_table
from tests.fixtures import LEGACY_SCHEMA, LISTS_SCHEMA, VOTES_SCHEMA, FILES_SCHEMA, W, golden

LEDGER = "user_id long, added_year int, title string, release_year int, seen int"


def _ledgers_at_each_landing(files, votes, lists, legacy):
    """The plain ledger statement, run as if every landing of every user were a user of its own."""
    con = duckdb.connect()
    for name, table in (("f", files), ("v", votes), ("l", lists), ("g", legacy)):
        con.register(name, table)
    con.execute("""CREATE TABLE landing AS SELECT row_number() OVER () AS version, user_id AS owner, received_at AS t
                   FROM (SELECT DISTINCT user_id, received_at FROM f)""")
    landed = "JOIN landing n ON n.owner = r.user_id JOIN f ON f.export_id = r.export_id AND f.received_at <= n.t"
    for name, source in (("vote_rows", "v"), ("list_rows", "l"), ("legacy_rows", "g")):
        con.execute(f"CREATE VIEW {name} AS SELECT r.* REPLACE (n.version AS user_id) FROM {source} r {landed}")
    con.execute("CREATE VIEW export_files AS SELECT * FROM f")
    # Lines are told apart by file and number, so each version gets files of its own.
    sql = plain_sql.BUILD_LEDGER.replace("DISTINCT ON (export_id, row_no)", "DISTINCT ON (user_id, export_id, row_no)")
    out = defaultdict(Counter)
    for owner, t, *row in con.execute(f"""SELECT n.owner, n.t, x.* EXCLUDE (user_id) FROM ({sql}) x
                                          JOIN landing n ON n.version = x.user_id""").fetchall():
        out[owner, t][tuple(row)] += 1
    return out, con.execute("SELECT owner, t FROM landing").fetchall()


def _assert_history(history, files, votes, lists, legacy):
    ledgers, landings = _ledgers_at_each_landing(*(df.toArrow() for df in (files, votes, lists, legacy)))
    rows = defaultdict(list)
    for r in history.collect():
        assert r.copies >= 1 and (r.valid_to is None or r.valid_from < r.valid_to)
        rows[r.user_id].append(r)
    for owner, t in landings:
        held = Counter()
        for r in rows[owner]:
            if r.valid_from <= t and (r.valid_to is None or r.valid_to > t):
                held[r.added_year, r.title, r.release_year, r.seen] += r.copies
        assert held == ledgers[owner, t]
    for (user, *_), same in _by_row(history).items():
        for a, b in zip(same, same[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or a.copies != b.copies


def _by_row(history):
    groups = defaultdict(list)
    for r in sorted(history.collect(), key=lambda r: r.valid_from):
        groups[tuple(r[c] for c in LEDGER_COLUMNS)].append(r)
    return groups


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_history_gives_the_ledger_at_every_landing(spark, request, tables):
    folder = request.getfixturevalue(tables)
    read = [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("export_files", "vote_rows", "list_rows", "legacy_rows")]
    _assert_history(versions.run_ledger_history(spark, folder), *read)


def test_history_with_late_files_and_shared_keys(spark):
    rng = random.Random(4)
    day = lambda n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n)
    kinds = ["votes", "lists", "lists", "legacy", "legacy", "lists", "legacy", "votes"] * 2
    files = [(i, i % 2, kind, "x", "UTF-8", day(rng.randint(0, 9)), day(rng.randint(0, 9))) for i, kind in enumerate(kinds)]
    film = lambda: (rng.choice(["A", "B", "A-x", None]), rng.choice(["2001", "2002", "2001-2005"]))
    votes, lists, legacy = [], [], []
    for i, user, kind, *_ in files:
        for n in range(12):
            (title, year), when = film(), f"20{rng.randint(10, 14)}"
            if kind == "votes":
                votes.append((i, user, n, f"{when}-01-01 00:00:00", title, year, "5"))
            elif kind == "lists":
                lists.append((i, user, n, W, f"{when}-01-01 00:00:00", title, year))
            else:
                legacy.append((i, user, n, title, f"1.1.{when}", year, rng.choice(["x", "y", None, ""]), "1"))
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (files, FILES_SCHEMA), (votes, VOTES_SCHEMA), (lists, LISTS_SCHEMA), (legacy, LEGACY_SCHEMA))]
    history = versions.ledger_history(*tables[1:], tables[0])
    _assert_history(history, *tables)
    last = versions.ledger_as_of(history, F.lit(day(99)))
    assert last.count() == sum(r.copies for r in history.where("valid_to is null").collect())


def test_history_is_dealt_out_by_its_rows(spark, tmp_path, monkeypatch, capsys):
    t = dt.datetime(2021, 1, 1)
    films = [(n, f"f{n}") for n in range(100)]
    tables = {
        "export_files": ([(i, 7, kind, "x", "UTF-8", t, t) for i, kind in enumerate(["votes", "lists", "legacy"])], FILES_SCHEMA),
        "vote_rows": ([(0, 7, n, "2020-01-01 00:00:00", film, "2001", "5") for n, film in films], VOTES_SCHEMA),
        "list_rows": ([(1, 7, n, W, "2020-01-01 00:00:00", film, "2001") for n, film in films], LISTS_SCHEMA),
        "legacy_rows": ([(2, 7, n, film, "1.1.2015", "2001", None, "1") for n, film in films], LEGACY_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 20, raising=False)
    history = versions.run_ledger_history(spark, str(tmp_path))
    history.explain()
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)) == {"15"}
    assert Counter((r.added_year, r.seen, r.copies) for r in history.collect()) == {(2020, 1, 1): 100, (2015, 0, 1): 100}


def test_repair_counts_and_replaces_only_differing_users(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reelbook-repair-"), "ledger")
    row = lambda user, title, year=2001: (user, 2020, title, year, 0)
    true = [row(1, "a"), row(1, "a"), row(1, "a"), row(2, None), row(3, "c"), row(5, "new")]
    kept = [row(1, "a"), row(2, None), row(3, "d"), row(3, "c"), row(4, "gone")]
    write_user_table(spark.createDataFrame(kept, LEDGER), path, buckets=4)
    found = repair.repair_ledger(path, spark.createDataFrame(true, LEDGER), buckets=4)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 2, 0), (3, 2, 1, 0, 1), (4, 1, 0, 0, 1), (5, 0, 1, 1, 0)]
    again = spark.read.parquet(path).where("user_id is not null").select(*LEDGER_COLUMNS)
    assert Counter(map(tuple, again.collect())) == Counter(true)
    assert repair.repair_ledger(path, spark.createDataFrame(true, LEDGER), buckets=4).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            before, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_titles_match_brute_force(spark):
    rng = random.Random(9)
    left = ["".join(rng.choice("абв ") for _ in range(rng.randint(0, 14))) for _ in range(150)] + ["ё" * 300]
    right = left[::3] + ["".join(rng.choice("абв ") for _ in range(rng.randint(0, 14))) for _ in range(100)]
    for i in range(0, 90):
        t = left[i]
        at = rng.randint(0, len(t))
        right.append(t[:at] + rng.choice(["", "г", "аг"]) + t[at + rng.randint(0, 2):])
    a = spark.createDataFrame(list(enumerate(left)), "a int, left_title string").withColumn("user_id", F.lit(1))
    b = spark.createDataFrame(list(enumerate(right)), "b int, right_title string").withColumn("user_id", F.lit(1))
    got = {(r.a, r.b): r.edits for r in titles.similar_titles(a, b, ["user_id"]).collect()}
    expected = {(i, k): e for i, x in enumerate(left) for k, y in enumerate(right) if abs(len(x) - len(y)) <= 2
                for e in [_edits(x, y)] if e <= min(2, min(len(x), len(y)) // 5)}
    assert got == expected and len(got) > 100


def test_few_pieces_of_a_title_are_looked_for(spark):
    title = spark.createDataFrame([("абвгдежзиклмноп",)], "t string")
    sizes = title.select(*[F.size(F.array_compact(titles._pieces("t", str(n)))) for n in range(13, 18)]).first()
    assert tuple(sizes) == (3, 4, 5, 4, 3)


def test_misspelt_title_matches_only_when_clear(spark):
    files = golden(spark)[0]
    rows = [(2, 7, n, W, "2021-01-10 09:00:00", t, "2005") for n, t in enumerate(["Долгая дорога", "Короткий путь", "Короткий пути", "Мост"])]
    old = [(3, 7, n, t, "5.2.2018", "2005", None, "1") for n, t in enumerate(["Долгая дрога", "Короткий пут", "Рост"])]
    got = titles.match_misspelt_titles(spark.createDataFrame(rows, LISTS_SCHEMA), spark.createDataFrame(old, LEGACY_SCHEMA), files)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (2, 0, 3, 0, "Долгая дорога", "Долгая дрога", 1, 2018, 2021)]


def test_sittings_pass_midnight_and_end_after_the_pause(spark):
    t = dt.datetime(2020, 1, 1, 22)
    minutes = [0, 60, 119, 121, 180, 241, 1441 + 241 - 60, 1441 + 241, 4000]
    rows = [(1, "rated", t + dt.timedelta(minutes=m), f"t{m}", "2001") for m in minutes]
    entries = spark.createDataFrame(rows, "user_id long, kind string, at timestamp_ntz, title string, year_text string")
    got = sorted((int((r.started_at - t).total_seconds() // 60), int((r.ended_at - t).total_seconds() // 60), r.entries)
                 for r in sittings.entry_sessions(entries).collect())
    assert got == [(0, 180, 5), (241, 241, 1), (1622, 1682, 2), (4000, 4000, 1)]
    long = sorted(r.entries for r in sittings.entry_sessions(entries, 3000).collect())
    assert long == [9]


def test_suggestions_follow_taste_and_are_new(spark):
    rng = random.Random(6)
    rows = []
    for user in range(600):
        decade = 1980 if user % 2 else 2010
        for film in {int(rng.paretovariate(0.6)) % 60 for _ in range(14)}:
            rows.append((user, rng.randint(2015, 2020), f"f{film}", decade + film % 10, rng.randint(0, 1)))
    rows.append((1000, 2019, None, 0, 1))
    ledger = spark.createDataFrame(rows, LEDGER)
    got = common_taste.suggest_films(ledger, 5).collect()
    held = {(u, t, y) for u, _, t, y, _ in rows}
    ranks = defaultdict(list)
    for r in got:
        assert (r.user_id, r.title, r.release_year) not in held
        ranks[r.user_id].append(r["rank"])
    assert len(ranks) == 601 and all(sorted(x) == [1, 2, 3, 4, 5] for x in ranks.values())
    hits = common_taste.held_out_hits(ledger, 5).first()
    assert hits.year == 2020 and hits.hits > 1.2 * hits.popular_hits > 0


def test_suggestions_hold_up_against_popularity(spark, sf001):
    hits = common_taste.held_out_hits(build_ledger(spark, sf001)).first()
    assert hits.hits >= 0.9 * hits.popular_hits
