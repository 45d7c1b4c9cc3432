"""Reading the raw replicas with their declared schemas.

A raw directory holds one Parquet dataset per table, named ``<table>.parquet``. Reads are lazy:
nothing is scanned until an operator's result is written or collected, so Catalyst pushes the
filters and column selections of every operator down into these scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.sources.schemas import SCHEMAS


def table_path(raw_dir: str, name: str) -> str:
    """Location of one raw table under ``raw_dir``."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(raw_dir, name))


class RawTables:
    """The raw tables of one data set, read on first use.

    Attribute access (``raw.move_order``) returns the table's DataFrame. ``replace`` swaps tables,
    for instance to run the same operators over a streaming micro-batch or a changed subset.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str | None,
        tables: dict[str, DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._raw_dir = raw_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._supplied = frozenset(self._tables)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._tables:
            if self._raw_dir is None:
                raise KeyError(f"raw table {name!r} was not supplied")
            self._tables[name] = read_table(self._spark, self._raw_dir, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> RawTables:
        """A copy with some tables swapped; the others are still read from the same place."""
        supplied = {name: self._tables[name] for name in self._supplied}
        return RawTables(self._spark, self._raw_dir, supplied | tables)

    def source_path(self, name: str) -> str | None:
        """Where a table's files are, or None if the table was supplied as a DataFrame."""
        if name in self._supplied or self._raw_dir is None:
            return None
        return table_path(self._raw_dir, name)


def read_raw(spark: SparkSession, raw_dir: str) -> RawTables:
    """The raw tables under ``raw_dir``; each is read when an operator first asks for it."""
    return RawTables(spark, raw_dir)
