"""Tables in key buckets: a merge rewrites the buckets it touches and leaves the files of others alone.

Rows belong to a bucket by a hash of their key. Each merge writes the buckets that changed to a new
folder under ``v=<version>`` and then a marker that names, for every bucket, the folder that holds
it. Readers follow the newest marker, so they never see half a merge; one that stopped midway is
ignored and can run again. Files are never replaced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of a new table unless its first writer asks for another number, which then stays. A table
#: does best with about one bucket for every 256 MB that it will hold.
BUCKETS = 16
_PREFIX = "v="
_MARKER = "_COMMITTED"
_BUCKET = "_bucket"

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the subfolders called ``<prefix><number>``, ascending."""
    fs, root = file_system(spark, folder)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def committed_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest complete version (below ``before`` if given), or None."""
    for version in reversed(_numbers(spark, table_dir, _PREFIX)):
        fs, marker = file_system(spark, f"{version_dir(table_dir, version)}/{_MARKER}")
        if (before is None or version < before) and fs.exists(marker):
            return version
    return None


def read_marker(spark: SparkSession, table_dir: str, version: int | None) -> dict:
    """What the marker of a version says: the ``count`` of buckets, the folder of each of the
    ``buckets`` that has rows, and the writer's ``notes``."""
    if version is None:
        return {"count": BUCKETS, "buckets": {}, "notes": {}}
    fs, path = file_system(spark, f"{version_dir(table_dir, version)}/{_MARKER}")
    stream = fs.open(path)
    try:
        return json.loads(stream.readLine())
    finally:
        stream.close()


def commit(spark: SparkSession, table_dir: str, version: int, marker: dict) -> None:
    """Make a version the newest one. The marker appears under its name only when it is complete."""
    fs, path = file_system(spark, f"{version_dir(table_dir, version)}/{_MARKER}")
    _, draft = file_system(spark, f"{version_dir(table_dir, version)}/{_MARKER}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeBytes(json.dumps(marker))
    stream.close()
    fs.rename(draft, path)


def bucket(keys: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


def read_buckets(
    spark: SparkSession, table_dir: str, schema: T.StructType | str, before: int | None = None, only: Iterable[int] | None = None
) -> DataFrame:
    """The table's rows (as of the newest version below ``before``; from the buckets in ``only``)."""
    held = read_marker(spark, table_dir, committed_version(spark, table_dir, before))["buckets"]
    wanted = held if only is None else {str(b) for b in only} & set(held)
    paths = [f"{table_dir.rstrip('/')}/{held[b]}/{_BUCKET}={b}" for b in sorted(wanted, key=int)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(
    rows: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    version: int,
    replaced: Iterable[int] | None = None,
    notes: dict | None = None,
    count: int | None = None,
) -> None:
    """Write ``rows`` as a new version in place of the buckets in ``replaced`` (default: of all).

    ``count`` sets the number of buckets when all are replaced.
    """
    spark = rows.sparkSession
    earlier = read_marker(spark, table_dir, committed_version(spark, table_dir, version))
    if replaced is not None or count is None:
        count = earlier["count"]
    folder = f"{_PREFIX}{version:08d}/{uuid.uuid4().hex}"
    target = f"{table_dir.rstrip('/')}/{folder}"
    # A rebalanced shuffle gives each bucket few files and still splits a large one over tasks.
    placed = rows.withColumn(_BUCKET, bucket(keys, count)).hint("rebalance", _BUCKET)
    placed.write.partitionBy(_BUCKET).parquet(target)
    gone = set() if replaced is None else {str(b) for b in replaced}
    held = {} if replaced is None else {b: v for b, v in earlier["buckets"].items() if b not in gone}
    held |= {str(b): folder for b in _numbers(spark, target, f"{_BUCKET}=")}
    commit(spark, table_dir, version, {"count": count, "buckets": held, "notes": notes or {}})


def touched_buckets(changes: DataFrame, table_dir: str, keys: Sequence[str]) -> list[int]:
    """The table's buckets that the keys of ``changes`` belong to."""
    spark = changes.sparkSession
    count = read_marker(spark, table_dir, committed_version(spark, table_dir))["count"]
    return [r[0] for r in changes.select(bucket(keys, count)).distinct().collect()]


def merge_buckets(
    changes: DataFrame, table_dir: str, schema: T.StructType | str, keys: Sequence[str], merge: Merge, version: int | None = None
) -> None:
    """Merge ``changes`` into the table; ``merge`` gets the touched buckets' rows and the changes.

    A merge under a version that is already complete does nothing, so it can be repeated.
    """
    spark = changes.sparkSession
    newest = committed_version(spark, table_dir)
    if newest is None:
        empty = spark.createDataFrame([], schema)
        write_buckets(merge(empty, changes), table_dir, keys, 0 if version is None else version)
        return
    version = newest + 1 if version is None else version
    if version <= newest:
        return
    changes = changes.persist()
    try:
        touched = touched_buckets(changes, table_dir, keys)
        if touched:
            current = read_buckets(spark, table_dir, schema, version, touched)
            write_buckets(merge(current, changes), table_dir, keys, version, touched)
    finally:
        changes.unpersist()
