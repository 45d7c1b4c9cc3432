"""Loading raw tables with their declared schemas: validate, quarantine, report.

Each file is read with the types it was written with. Its column names must equal the
declared ones exactly; otherwise the table fails to load and gets no report row. A row is
rejected when a value does not fit its declared type or when its record id (first column) is
NULL. Accepted rows are written as a typed copy per table; rejected rows go to one quarantine
table with the table name, the reason and the row as JSON. Repeated rows are kept.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.sources.raw import table_path
from ordertrail.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("rows_quarantined", T.LongType(), False),
    ]
)


class SchemaMismatch(ValueError):
    """The file's columns differ from the declared ones."""


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_read: int
    rows_loaded: int
    rows_quarantined: int


def checked(source: DataFrame, schema: T.StructType) -> DataFrame:
    """Source rows with typed columns and a ``_reject`` reason (NULL when accepted)."""
    declared = schema.fieldNames()
    if set(source.columns) != set(declared):
        missing = sorted(set(declared) - set(source.columns))
        extra = sorted(set(source.columns) - set(declared))
        raise SchemaMismatch(f"missing columns {missing}, extra columns {extra}")
    typed = []
    bad = []
    for field in schema.fields:
        original = F.col(field.name)
        value = original.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        # A cast that cannot be undone has lost part of the value.
        back = value.try_cast(source.schema[field.name].dataType)
        bad.append(F.when(original.isNotNull() & ~back.eqNullSafe(original), F.lit(field.name)))
    first = schema.fields[0].name
    bad_columns = F.concat_ws(",", *bad)
    reason = (
        F.when(F.col(first).isNull(), F.lit(f"{first} is null"))
        .when(bad_columns != "", F.concat(F.lit("value does not fit type: "), bad_columns))
    )
    row_json = F.to_json(F.struct(*[F.col(c) for c in source.columns]))
    return source.select(*typed, reason.alias("_reject"), row_json.alias("_row"))


def load_table(spark: SparkSession, raw_dir: str, name: str, out_dir: str) -> LoadResult:
    """Validate one raw table, write its typed copy and its rejected rows; return counts."""
    schema = RAW_SCHEMAS[name]
    rows = checked(spark.read.parquet(table_path(raw_dir, name)), schema)
    rows.filter(F.col("_reject").isNull()).drop("_reject", "_row").write.mode("overwrite").parquet(
        f"{out_dir}/tables/{name}"
    )
    rows.filter(F.col("_reject").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reject").alias("reason"), F.col("_row").alias("row_json")
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={name}")
    counts = rows.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.col("_reject").isNotNull()).alias("rejected")
    ).first()
    read, rejected = int(counts["read"]), int(counts["rejected"])
    return LoadResult(name, read, read - rejected, rejected)


def load_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Load all eleven raw tables into ``out_dir``; one report row per table that loaded."""
    results = []
    for name in RAW_SCHEMAS:
        try:
            results.append(load_table(spark, raw_dir, name, out_dir))
        except SchemaMismatch as err:
            log.error("raw table %s not loaded: %s", name, err)
    rows = [(r.table_name, r.rows_read, r.rows_loaded, r.rows_quarantined) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
