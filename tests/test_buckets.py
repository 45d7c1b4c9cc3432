"""Tables in key buckets: what a small merge leaves alone, and merges that stop or repeat."""

from __future__ import annotations

from pathlib import Path
from ordertrail.streaming.buckets import committed_version, merge_buckets, read_buckets, read_marker, version_dir, write_buckets
from tests.rows import bag

SCHEMA = "k string, n int"


def replace(held, new):
    return held.join(new, "k", "left_anti").unionByName(new.filter("n is not null"))


def test_small_merges_leave_other_buckets_alone(spark, tmp_path):
    table = f"{tmp_path}/t"
    keep = {str(i): i for i in range(500)}
    schema = spark.createDataFrame([], SCHEMA).schema
    write_buckets(spark.createDataFrame(list(keep.items()), SCHEMA), table, ["k"], 0, count=64)
    before = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    merge_buckets(spark.createDataFrame([("7", 70), (None, 1), ("8", None)], SCHEMA), table, schema, ["k"], replace)
    old, new = (read_marker(spark, table, v)["buckets"] for v in (0, 1))
    assert 0 < sum(new[b] != old.get(b) for b in new) <= 3
    assert {p: p.stat().st_mtime_ns for p in before} == before
    rows = [(k, n) for k, n in keep.items() if k not in ("7", "8")] + [("7", 70), (None, 1)]
    assert bag(read_buckets(spark, table, schema).collect()) == bag(rows)
    # A merge that is complete does nothing when it is repeated; no row may be left of a bucket.
    merge_buckets(spark.createDataFrame([("7", 71)], SCHEMA), table, schema, ["k"], replace, version=1)
    assert read_buckets(spark, table, schema).filter("k = '7'").first().n == 70
    everything = spark.createDataFrame([(k, None) for k in keep] + [(None, None)], SCHEMA)
    merge_buckets(everything, table, schema, ["k"], lambda held, _: held.limit(0))
    assert read_buckets(spark, table, schema).count() == 0


def test_a_merge_without_its_marker_is_ignored(spark, tmp_path):
    table = f"{tmp_path}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    write_buckets(rows, table, ["k"], 0)
    rows.write.parquet(f"{version_dir(table, 1)}/stopped")
    assert committed_version(spark, table) == 0
    merge_buckets(spark.createDataFrame([("a", 5)], SCHEMA), table, rows.schema, ["k"], replace)
    assert bag(read_buckets(spark, table, rows.schema).collect()) == bag([("a", 5), ("b", 2)])
