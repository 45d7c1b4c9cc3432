"""Keeping the fact table current: rebuild only the orders whose inputs changed.

The fact table is kept in key buckets with notes on the raw tables it was made from: each table's
files, and for every key by which its rows refer to orders the number of rows and the sum of their
64-bit hashes. A refresh looks for what is new since then:

- a table with the same files is not read;
- of a table that only gained files, the new files are read: their keys have changed;
- of any other table the keys with another count or hash sum have changed.

Changed keys lead to confirmation numbers (see ``ordertrail.plans.changes``). Those are rebuilt from
just the raw rows they depend on and replace their rows in the table; other rows keep their stamp.
A refresh that stopped midway is ignored and simply runs again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.operators.lines import CN
from ordertrail.plans.changes import REFERENCES, affected_orders, keys_of
from ordertrail.plans.order_facts import order_fact_rows
from ordertrail.session import run_folder
from ordertrail.sources.raw import RawTables
from ordertrail.sources.schemas import SCHEMAS
from ordertrail.streaming.buckets import (
    commit,
    committed_version,
    file_system,
    read_buckets,
    read_marker,
    touched_buckets,
    write_buckets,
)

PRINTS = "kind string, key string, n long, h decimal(38,0)"


def _hash(df: DataFrame) -> F.Column:
    """A hash of a whole row. It skips NULLs, so each column's NULL flag is hashed as well."""
    return F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())]).cast("decimal(20,0)")


def fingerprints(rows: DataFrame, table: str) -> DataFrame:
    """Row count and hash sum per key of a raw table; the sums of two sets of rows add up."""
    keys = keys_of(rows.withColumn("_h", _hash(rows)), table, "_h")
    return keys.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("_h").cast("decimal(38,0)").alias("h"))


def files_of(raw: RawTables, table: str) -> dict[str, list[int]] | None:
    """Size and time of each file of a table by its path; None if the table was not read from files."""
    path = raw.source_path(table)
    if path is None:
        return None
    fs, root = file_system(raw.spark, path)
    found, listed = {}, fs.listFiles(root, True)
    while listed.hasNext():
        f = listed.next()
        if f.getLen() and not f.getPath().getName().startswith(("_", ".")):
            found[f.getPath().toString()] = [f.getLen(), f.getModificationTime()]
    return found


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changed_keys(raw: RawTables, table: str, note: dict | None, folder: str) -> tuple[DataFrame | None, dict]:
    """Keys of a table that changed since ``note`` was taken (None: no key), and the new note.

    A note holds the table's files and the folders whose fingerprints add up to the table's.
    """
    spark, files = raw.spark, files_of(raw, table)
    before = note["files"] if note else None
    if note and files is not None and before == files:
        return None, note
    if note and files and before and before.items() <= files.items():
        rows = spark.read.schema(SCHEMAS[table]).parquet(*sorted(set(files) - set(before)))
        gained = _stored(fingerprints(rows, table), f"{folder}/{table}")
        return gained.select("kind", "key"), {"files": files, "prints": [*note["prints"], f"{folder}/{table}"]}
    current = _stored(fingerprints(raw.table(table), table), f"{folder}/{table}")
    fresh = {"files": files, "prints": [f"{folder}/{table}"]}
    if not note:
        return current.select("kind", "key"), fresh
    earlier = spark.read.schema(PRINTS).parquet(*note["prints"]).withColumns({"n": -F.col("n"), "h": -F.col("h")})
    sums = current.unionByName(earlier).groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return sums.filter((F.col("n") != 0) | (F.col("h") != 0)).select("kind", "key"), fresh


def restrict_to(raw: RawTables, cns: DataFrame) -> RawTables:
    """The raw rows that feed the fact rows of the given confirmation numbers.

    Each set of rows is written before the next one is looked up by it: Spark then knows its size,
    and the fact plan, which reads each table several times, does not repeat the lookups.
    """
    folder = run_folder(raw.spark, "changed_orders")

    def kept(name: str, rows: DataFrame) -> DataFrame:
        return _stored(rows, f"{folder}/{name}")

    orders = kept("move_order", raw.move_order.join(cns, CN, "left_semi"))
    sfids = orders.select("order_sfid").distinct()
    lines = kept("order_product", raw.order_product.join(sfids, "order_sfid", "left_semi"))
    slots = kept("job_slot", _slots_of(raw.job_slot, lines.select("order_product_uuid").distinct(), lines.select("order_product_sfid").distinct()))
    codes = orders.select(F.col("order_code").alias("order_uuid")).distinct()
    return raw.replace(
        move_order=orders,
        order_product=lines,
        job_slot=slots,
        payment_txn=kept("payment_txn", _matching_either(raw.payment_txn, codes, slots.select("job_slot_sfid").distinct())),
        support_case=kept("support_case", raw.support_case.join(sfids, "order_sfid", "left_semi")),
        order_review=kept("order_review", raw.order_review.join(cns.withColumnRenamed(CN, "order_code"), "order_code", "left_semi")),
    )


def _slots_of(job_slot: DataFrame, uuids: DataFrame, line_sfids: DataFrame) -> DataFrame:
    """Slots reachable from the lines by uuid or by sfid, each slot row once."""
    return _matching_either(job_slot, uuids, line_sfids)


def _matching_either(df: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is in ``first`` or else in ``second``, each row once.

    Many rows have a NULL in one of the keys; those are set apart, since a join would gather them.
    """
    (a,), (b,) = first.columns, second.columns
    by_first = df.filter(F.col(a).isNotNull()).join(first, a, "left_semi")
    others = df.filter(F.col(a).isNotNull()).join(first.dropna(), a, "left_anti")
    others = others.unionByName(df.filter(F.col(a).isNull()))
    by_second = others.filter(F.col(b).isNotNull()).join(second, b, "left_semi")
    return by_first.select(*df.columns).unionByName(by_second.select(*df.columns))


def read_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact table as of the newest complete refresh, sorted by confirmation number."""
    version = committed_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed fact table under {table_dir}")
    schema = read_marker(spark, table_dir, version)["notes"]["schema"]
    return read_buckets(spark, table_dir, _schema(schema)).orderBy(CN)


def _schema(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def replace_facts(raw: RawTables, table_dir: str, run_ts: dt.datetime | None = None, inputs: dict | None = None) -> DataFrame:
    """Build the whole fact table and replace the one under ``table_dir``; return it.

    Readers see the previous version until the new one is complete.
    """
    facts = order_fact_rows(raw, run_ts=run_ts)
    version = (committed_version(raw.spark, table_dir) or 0) + 1
    write_buckets(facts, table_dir, [CN], version, notes={"schema": facts.schema.json(), "inputs": inputs or {}})
    return read_facts(raw.spark, table_dir)


def rebuild_orders(raw: RawTables, table_dir: str, orders: DataFrame, run_ts: dt.datetime | None = None, inputs: dict | None = None) -> None:
    """Replace the fact rows of the confirmation numbers in ``orders`` by what ``raw`` gives now."""
    spark = raw.spark
    version = committed_version(spark, table_dir)
    marker = read_marker(spark, table_dir, version)
    notes = marker["notes"]
    notes["inputs"] = inputs or notes["inputs"]
    touched = touched_buckets(orders, table_dir, [CN])
    if not touched:
        commit(spark, table_dir, version + 1, marker)
        return
    rebuilt = order_fact_rows(restrict_to(raw, orders), run_ts=run_ts)
    held = read_buckets(spark, table_dir, _schema(notes["schema"]), only=touched)
    facts = held.join(orders, CN, "left_anti").select(*held.columns).unionByName(rebuilt)
    write_buckets(facts, table_dir, [CN], version + 1, touched, notes)


def refresh_facts(raw: RawTables, table_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bring the fact table under ``table_dir`` up to date with ``raw``; return it.

    Nothing is written to the table when no input has changed. A table that was last replaced as
    a whole is built once more, since it has no notes on its inputs.
    """
    spark = raw.spark
    notes = read_marker(spark, table_dir, committed_version(spark, table_dir))["notes"].get("inputs", {})
    folder = f"{table_dir.rstrip('/')}/inputs/{uuid.uuid4().hex}"
    found = {table: changed_keys(raw, table, notes.get(table), folder) for table in REFERENCES}
    inputs = {table: note for table, (_, note) in found.items()}
    if not notes:
        return replace_facts(raw, table_dir, run_ts, inputs)
    keys = [k for k, _ in found.values() if k is not None]
    if keys:
        orders = changed_orders(raw, reduce(DataFrame.union, keys))
        if not orders.isEmpty() or any(notes[t]["files"] != inputs[t]["files"] for t in inputs):
            rebuild_orders(raw, table_dir, orders, run_ts, inputs)
    return read_facts(spark, table_dir)


def changed_orders(raw: RawTables, keys: DataFrame) -> DataFrame:
    """Confirmation numbers reached by changed keys, written down as they are needed several times."""
    folder = run_folder(raw.spark, "changed_keys")
    return _stored(affected_orders(raw, _stored(keys.distinct(), f"{folder}/keys")), f"{folder}/orders")
