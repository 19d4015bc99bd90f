"""Operators against brute-force versions on generated rows, and plan checks over every job."""

import contextlib
import datetime as dt
import inspect
import io
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M
from larder.functions.times import epoch_micros
from larder.operators.nearest import best_site_per_key, tied_sites, with_best_site
from larder.operators.numbering import count_strictly_earlier, number_rows
from larder.plans import approx, places
from larder.sources.sinks import merge_latest
from larder.sources.tables import read_table
from tests.conftest import data_dir

START = dt.datetime(2025, 9, 1)


def _events(n_hot=3000, n_groups=40, seed=3):
    """A hot group spanning days plus many small groups, with repeated instants."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_hot):
        rows.append(("hot", START + dt.timedelta(seconds=rng.randrange(0, 5 * 86400, 7)), rng.choice(["a", "b"]), i))
    for g in range(n_groups):
        for i in range(rng.randrange(1, 30)):
            rows.append((f"g{g}", START + dt.timedelta(seconds=rng.randrange(0, 86400, 60)), rng.choice(["a", "b"]), 10_000 + g * 100 + i))
    return rows


@pytest.mark.parametrize("chunk", [100_000, 7])
def test_number_rows_equals_plain_row_number(spark, chunk):
    rows = _events()
    copies = [("hot", START + dt.timedelta(hours=30), "a", 424242)] * 250
    df = spark.createDataFrame(rows + copies, "g string, t timestamp_ntz, kind string, id bigint")
    order = [F.col("t").asc(), F.col("id").asc()]
    bucket = F.floor(epoch_micros(F.col("t")) / F.lit(3_600_000_000)).cast("bigint")
    got = number_rows(df, ["g"], order, bucket, "n", chunk=chunk)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == df.count()
    assert sorted(got.select("g", "id", "n").collect()) == sorted(want.select("g", "id", "n").collect())


def test_count_strictly_earlier_equals_brute_force(spark):
    rows = _events(n_hot=800, n_groups=10)
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, kind string, id bigint").withColumn("us", epoch_micros(F.col("t")))
    bucket = F.floor(F.col("us") / F.lit(3_600_000_000)).cast("bigint")
    got = {r.id: r.n for r in count_strictly_earlier(df, ["g"], "us", F.col("kind") == "a", bucket, "n").collect()}
    for g, t, _, i in rows:
        assert got[i] == sum(1 for g2, t2, k2, _ in rows if g2 == g and k2 == "a" and t2 < t)


def test_count_strictly_earlier_leaves_out_rows_without_a_place_and_counts_copies(spark):
    hour = 3_600_000_000
    rows = [("g", 0, "a"), ("g", 0, "a"), ("g", 5, "b"), ("g", 2 * hour, "b"), ("g", 2 * hour, None), ("h", 1, "b"), (None, 0, "a"), (None, 9, "b"), ("g", None, "a")]
    df = spark.createDataFrame(rows, "g string, us bigint, kind string")
    got = count_strictly_earlier(df, ["g"], "us", F.col("kind") == "a", F.floor(F.col("us") / F.lit(hour)), "n").collect()
    assert sorted((r.g, r.us, r.kind or "", r.n) for r in got) == [("g", 0, "a", 0), ("g", 0, "a", 0), ("g", 5, "b", 2), ("g", 2 * hour, "", 2), ("g", 2 * hour, "b", 2), ("h", 1, "b", 0)]


def _metres(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("farthest", [False, True])
@pytest.mark.parametrize("limit", [1000, 3])
def test_best_site_equals_exhaustive_search(spark, farthest, limit):
    rng = random.Random(11)
    points = [(round(rng.uniform(30, 45), 2), round(rng.uniform(-120, -75), 2)) for _ in range(60)]
    sites = [(i, points[rng.randrange(len(points))] if i % 4 == 0 else (round(rng.uniform(30, 45), 1), round(rng.uniform(-120, -75), 1))) for i in range(25)]
    sites.append((99, None))
    point_df = spark.createDataFrame([(p,) for p in points], "p struct<lat:double,lon:double>")
    site_df = spark.createDataFrame(sites, "site_id bigint, p struct<lat:double,lon:double>")
    got = {tuple(r.p): (r.site_id, r.distance) for r in with_best_site(point_df, "p", site_df, "site_id", "p", "miles", 2, farthest, limit).collect()}
    for p in set(points):
        scored = [(round(_metres(p, s) / 1609, 2), sid) for sid, s in sites if s is not None]
        best = max(scored, key=lambda x: (x[0], -x[1])) if farthest else min(scored)
        assert got[p][0] == best[1] and abs(got[p][1] - best[0]) < 1e-9


@pytest.mark.parametrize("limit", [1000, 1])
def test_tied_sites_and_rows_without_a_site(spark, limit):
    rows = spark.createDataFrame([(1, (0.0, 0.0)), (2, None), (2, None)], "k bigint, p struct<lat:double,lon:double>")
    sites = spark.createDataFrame([(7, (0.0, 1.0)), (5, (0.0, -1.0)), (6, (0.0, 1.0)), (1, (0.0, 2.0)), (0, None)], "s bigint, q struct<lat:double,lon:double>")
    placed = with_best_site(rows, "p", sites, "s", "q", "miles", 2, limit=limit)
    assert sorted(placed.select("k", "s").collect(), key=repr) == [(1, 5), (2, None), (2, None)]
    tied = tied_sites(placed.drop("s"), "p", sites, "s", "q", "miles", 2, limit=limit)
    assert sorted(r.s for r in tied.collect()) == [5, 6, 7]
    assert sorted((r.k, r.s) for r in best_site_per_key(placed, ["k"], "s").collect()) == [(1, 5), (2, None)]


def test_nearest_supplier_neither_pairs_rows_nor_joins_on_points(spark):
    tables = [read_table(spark, data_dir("sf0.001"), name) for name in ("customer_data", "us_cities", "supplier_info")]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        places.nearest_supplier(*tables).explain()
    joins = [line for line in out.getvalue().splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "NestedLoop" in line or "geo_location" in line]


def test_merge_latest_ignores_batch_order_and_replays(spark):
    older = spark.createDataFrame([(1, 1, "old"), (2, 1, "two")], "k bigint, v bigint, s string")
    newer = spark.createDataFrame([(1, 5, "new"), (1, 5, "new")], "k bigint, v bigint, s string")
    one = merge_latest(merge_latest(None, older, ["k"], "v"), newer, ["k"], "v")
    two = merge_latest(merge_latest(None, newer, ["k"], "v"), older, ["k"], "v")
    three = merge_latest(one, newer, ["k"], "v")
    expected = [(1, 5, "new"), (2, 1, "two")]
    for df in (one, two, three):
        assert sorted(tuple(r) for r in df.collect()) == expected


def test_rewritten_table_reads_as_its_newest_version(spark):
    import tempfile

    from larder.session import output_path
    from larder.sources.sinks import read_current, write_table

    spark.conf.set("larder.warehouse.dir", tempfile.mkdtemp(prefix="versions-"))
    try:
        first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, d string")
        second = spark.createDataFrame([(3, "c")], "k bigint, d string")
        write_table(first, spark, "/inputs", "t", partition_by=["d"])
        written = write_table(second, spark, "/inputs", "t", partition_by=["d"])
        assert [tuple(r) for r in written.collect()] == [(3, "c")]
        current = read_current(spark, output_path(spark, "/inputs", "t"))
        assert [tuple(r) for r in current.select("k", "d").collect()] == [(3, "c")]
    finally:
        spark.conf.unset("larder.warehouse.dir")


def test_an_empty_or_stopped_rerun_does_not_bring_back_old_rows(spark, tmp_path):
    from larder.session import output_path
    from larder.sources.sinks import read_current, write_table

    spark.conf.set("larder.warehouse.dir", str(tmp_path))
    try:
        rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, day string")
        for name, layout in (("flat", []), ("folders", ["day"])):
            path = output_path(spark, "/inputs", name)
            write_table(rows, spark, "/inputs", name, layout)
            assert read_current(spark, path).count() == 2
            assert write_table(rows.where("k > 5"), spark, "/inputs", name, layout).count() == 0
            assert read_current(spark, path).count() == 0
            rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=999999999999999-stopped")
            assert read_current(spark, path).count() == 0
    finally:
        spark.conf.unset("larder.warehouse.dir")
