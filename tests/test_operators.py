"""Operators checked against brute-force versions on small random inputs."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelbook.operators.components import connected_components
from reelbook.operators.ranking import positions_within
from reelbook.plans.loaders import late_export_files


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"k{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # a long chain needs several rounds
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    all_nodes = sorted(set(nodes) | {x for e in edges for x in e})
    expected = _union_find(all_nodes, edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == expected


def test_late_files_match_pairwise_count(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(60):
        user = rng.choice([1, 2, 3])
        exported = base + dt.timedelta(days=rng.randint(0, 30))
        received = exported + dt.timedelta(days=rng.randint(0, 90), hours=rng.randint(0, 23))
        rows.append((i, user, rng.choice(["votes", "lists"]), "f", "UTF-16LE", exported, received))
    files = spark.createDataFrame(rows, "export_id bigint, user_id bigint, kind string, "
                                  "file_name string, encoding string, exported_at timestamp_ntz, "
                                  "received_at timestamp_ntz")
    expected = {}
    for f in rows:
        newer = sum(1 for g in rows if g[1] == f[1] and g[2] == f[2]
                    and (g[5], g[0]) > (f[5], f[0]) and g[6] < f[6])
        if newer:
            expected[f[0]] = (newer, (f[6] - f[5]).days)
    got = {r.export_id: (r.newer_files, r.delay_days) for r in late_export_files(files).collect()}
    assert got == expected


def test_positions_match_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randint(1990, 1995), rng.randint(2010, 2012),
             rng.choice(["a", "b", None, "c"]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "user_id bigint, release_year int, added_year int, "
                               "title string, seen int")
    fine = [F.col("title").asc_nulls_last(), F.col("seen")]
    got = positions_within(df, ["user_id"], ["release_year", "added_year"], fine)
    w = Window.partitionBy("user_id").orderBy("release_year", "added_year", *fine)
    want = df.withColumn("pos", F.row_number().over(w))
    key = lambda r: (r.user_id, r.pos)
    a = sorted((tuple(r) for r in got.select(want.columns).collect()), key=repr)
    b = sorted((tuple(r) for r in want.collect()), key=repr)
    assert a == b
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
