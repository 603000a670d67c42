"""Test JDBC snapshots against an in-memory Derby table in Spark's JVM. No database server is required."""

from __future__ import annotations

import uuid

import pytest

from rowtide.model import BIGINT, STRING, SourceTable, envelope_record_schema, struct_of
from rowtide.operators.changelog import current_state
from rowtide.sources.jdbc import JdbcTable, ranges_from_boundaries
from tests.support.frames import add_parquet_file, bag

ITEMS = SourceTable("db.app.items", struct_of(id=BIGINT, label=STRING))
ENVELOPE_RECORD_SCHEMA = envelope_record_schema(struct_of(id=BIGINT), ITEMS.row)


class ConcurrentWriteDatabase:
    """Simulate concurrent writes by applying and logging changes just before and after each log position query."""

    def __init__(self, spark, log_folder):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        self.statement = spark._jvm.java.sql.DriverManager.getConnection(
            url
        ).createStatement()
        self.table = JdbcTable(
            spark, url, "items", "id", "SELECT MAX(lsn) AS lsn FROM wal"
        )
        self.log_folder, self.lsn = log_folder, 0
        self.rows = {key: "first" for key in range(0, 80, 2)}
        self.statement.execute(
            "CREATE TABLE items (id INT PRIMARY KEY, label VARCHAR(20))"
        )
        self.statement.execute("CREATE TABLE wal (lsn BIGINT)")
        self.statement.execute(
            "INSERT INTO items VALUES " + ", ".join(map(repr, self.rows.items()))
        )

    def position(self):
        self.write()
        position = self.table.position()
        self.write()
        return position

    def read(self, ranges):
        return self.table.read(ranges)

    def write(self):
        records = []
        for _ in range(6):
            self.lsn += 1
            key = self.lsn * 37 % 100 - 10
            label = f"write {self.lsn}"
            op = "c" if key not in self.rows else "u" if self.lsn % 3 else "d"
            self.statement.execute(f"DELETE FROM items WHERE id = {key}")
            self.rows.pop(key, None)
            if op != "d":
                self.statement.execute(f"INSERT INTO items VALUES ({key}, '{label}')")
                self.rows[key] = label
            self.statement.execute(f"INSERT INTO wal VALUES ({self.lsn})")
            source = {"name": "db", "schema": "app", "table": "items", "lsn": self.lsn}
            row_image = {
                "before" if op == "d" else "after": {"id": key, "label": label}
            }
            records.append(
                (self.lsn, {"id": key}, {**row_image, "source": source, "op": op})
            )
        add_parquet_file(self.log_folder, records, ENVELOPE_RECORD_SCHEMA)


@pytest.fixture
def database(spark, tmp_path):
    (tmp_path / "log").mkdir()
    return ConcurrentWriteDatabase(spark, str(tmp_path / "log"))


def test_ranges_are_read_in_parallel_and_cover_all_rows(database):
    df = database.table.read(ranges_from_boundaries(database.table.even_cuts(4)))
    assert bag(df) == bag(database.rows.items())
    assert df.selectExpr("spark_partition_id()").distinct().count() == 4
