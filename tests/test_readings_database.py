"""Copying readings to a database, with Spark's own SQL in place of the database."""

import pytest
from pyspark.sql import functions as F

from nimbus.schemas import STORED_READINGS_SCHEMA
from nimbus.sources import tables
from nimbus.sources.append_log import commit, rows_folder
from nimbus.sources.readings_database import ReadingsDatabase, copy_readings, id_ranges
from tests.helpers import rows_of_spark


class Connection:
    """Runs the statements of a transaction at its commit; refuses a name that is listed already."""

    def __init__(self, tables):
        self.tables, self.waiting, self.rows, self.description = tables, [], [], None

    def cursor(self):
        return self

    def execute(self, statement):
        if statement.startswith("SELECT"):
            self.description, self.rows = ["column"], [tuple(r) for r in self.tables.spark.sql(statement).collect()]
        elif "_appends (name) VALUES" in statement and statement.split("'")[1] in self.tables.appended():
            raise RuntimeError("the name is listed already")
        else:
            self.waiting.append(statement)

    def fetchall(self):
        return self.rows

    def commit(self):
        if self.tables.fail_at_commit and any("SELECT DISTINCT" in s for s in self.waiting):
            raise RuntimeError("connection lost")
        for statement in self.waiting:
            if statement.startswith("CREATE"):
                name = statement.split()[5]
                for theirs, ours in [("DOUBLE PRECISION", "DOUBLE"), ("TIMESTAMP", "TIMESTAMP_NTZ"), (", PRIMARY KEY (id)", ""), (", PRIMARY KEY (name)", "")]:
                    statement = statement.replace(theirs, ours)
                statement += f" USING parquet LOCATION '{self.tables.folder}/{name}'"
            self.tables.spark.sql(statement)

    def rollback(self):
        self.waiting = []

    def close(self):
        pass


class SparkTables(ReadingsDatabase):
    """The steps of a database, run on Spark tables in a folder."""

    def __init__(self, spark, folder):
        super().__init__(spark, "", lambda: Connection(self), table="readings_" + folder.rpartition("/")[2])
        self.folder, self.fail_at_commit, self.written = folder, False, []

    def write_rows(self, rows, table):
        # Some rows arrive twice, as from a task that ran again after it had committed.
        again = rows.filter("id % 3 = 0")
        rows.unionByName(again).write.option("path", f"{self.folder}/{table}").saveAsTable(table)
        self.written.append(table)

    def read_ranges(self, conditions):
        parts = [self.spark.table(self.table).filter(c) for c in conditions]
        self.range_sizes = [part.count() for part in parts]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


@pytest.fixture()
def readings_path(spark, data_dir, scratch):
    path = f"{scratch}/weather_readings.parquet"
    tables.readings(spark, f"{data_dir}/sf0.001").write.parquet(path)
    return path


def test_copies_stored_and_streamed_readings_once(spark, scratch, readings_path):
    database = SparkTables(spark, scratch)
    assert copy_readings(spark, readings_path, database, ids_at_once=200) > 1
    assert copy_readings(spark, readings_path, database, ids_at_once=200) == 0
    streamed = tables.readings_at(spark, readings_path).limit(20).withColumn("id", F.col("id") + 2**61 + 1)
    streamed.write.parquet(rows_folder(readings_path, "stream-0"))
    commit(spark, readings_path, "stream-0")
    assert copy_readings(spark, readings_path, database, ids_at_once=200) >= 1
    got = database.read(parts=7)
    assert got.schema == STORED_READINGS_SCHEMA
    assert rows_of_spark(got) == rows_of_spark(tables.readings_at(spark, readings_path))
    assert len(database.range_sizes) == 7 and max(database.range_sizes) - min(database.range_sizes) <= 1
    assert not any(spark.catalog.tableExists(table) for table in database.written)


def test_a_stopped_copy_adds_nothing_and_goes_on(spark, scratch, readings_path):
    database = SparkTables(spark, scratch)
    database.fail_at_commit = True
    with pytest.raises(RuntimeError, match="connection lost"):
        copy_readings(spark, readings_path, database)
    assert database.appended() == set() and database.read(parts=3).count() == 0
    database.fail_at_commit = False
    copy_readings(spark, readings_path, database)
    assert rows_of_spark(database.read(parts=3)) == rows_of_spark(tables.readings_at(spark, readings_path))


def test_a_finished_append_is_not_repeated(spark, scratch, readings_path):
    database = SparkTables(spark, scratch)
    database.create_if_absent()
    rows = tables.readings_at(spark, readings_path)
    assert database.append("all", rows) and not database.append("all", rows)
    assert database.read(parts=2).count() == rows.count()


@pytest.mark.parametrize("starts", [[], [5], [3, 3], [0, 10, 2**62], [-5, -1, 0, 7, 8]])
def test_every_id_is_in_one_range(spark, starts):
    ids = spark.createDataFrame([(i,) for i in [-(2**63), -6, -5, -1, 0, 3, 5, 7, 8, 9, 10, 2**62, 2**63 - 1]], "id bigint")
    hits = sum((F.expr(condition).cast("int") for condition in id_ranges(starts)), F.lit(0))
    assert {row[0] for row in ids.select(hits).collect()} == {1}
