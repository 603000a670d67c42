"""Helpers for building DataFrames from Python rows and comparing results regardless of row order."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.operators.skew import SINGLE_TASK_ROWS_SETTING
from rowtide.sources.files import BATCH_BYTES_SETTING

# Settings that exercise large-input code paths on small inputs: hot key splitting and multiple micro-batches.
TINY_SLICES = {SINGLE_TASK_ROWS_SETTING: "20"}
ONE_FILE_PER_BATCH = {BATCH_BYTES_SETTING: "1"}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple ``rows`` and a Spark ``schema``."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_parquet_file(directory, rows, schema):
    """Write ``rows`` to a new Parquet file in ``directory``."""
    os.makedirs(directory, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        f"{directory}/{len(os.listdir(directory)):03d}-{uuid.uuid4().hex}.parquet",
    )


def make_change_line(lsn, table, op, **row):
    """Return a (line number, JSON text) pair for a synthetic change event on ``db.app.<table>``."""
    source = {"name": "db", "schema": "app", "table": table, "lsn": lsn}
    return lsn, json.dumps(
        {"before" if op == "d" else "after": row, "source": source, "op": op}
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def bag(rows):
    """Return the rows of a DataFrame, Arrow table or iterable as a multiset for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return Counter(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


@cache
def stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.schema.names == expected.column_names
    assert bag(result) == bag(expected)


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
