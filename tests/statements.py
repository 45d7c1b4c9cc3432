"""Run a reference SQL statement with DuckDB over a folder of raw tables."""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import DataFrame

from tests.rows import bag


def sql_rows(statement: str, raw_dir: str):
    """Column names and rows of ``statement``."""
    db = duckdb.connect()
    for path in glob.glob(f"{raw_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    found = db.execute(statement)
    return [c[0] for c in found.description], found.fetchall()


def assert_same(result: DataFrame, statement: str, raw_dir: str) -> None:
    """The DataFrame holds the statement's rows, whatever the order of rows and columns."""
    names, rows = sql_rows(statement, raw_dir)
    assert sorted(result.columns) == sorted(names)
    assert rows
    assert bag(result.select(*names).collect()) == bag(rows)
