"""The readings table in a database, for dashboards and tools that read from one.

Spark moves the rows through JDBC, many tasks at a time. Each task of Spark's JDBC writer commits
on its own and may run twice, so rows first go to a table of their own. One transaction then
takes each row once into the readings table and notes the name of the append in
``<table>_appends``. An append that stopped anywhere before adds nothing, and one that is repeated adds
nothing again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.schemas import READING_TEXT_LIMITS, STORED_READINGS_SCHEMA
from nimbus.sources.append_log import commits, read_appended
from nimbus.sources.tables import stored_readings_at

_SQL_TYPES = {
    T.LongType(): "BIGINT",
    T.IntegerType(): "INTEGER",
    T.DoubleType(): "DOUBLE PRECISION",
    T.TimestampNTZType(): "TIMESTAMP",
}


def readings_ddl(table: str) -> str:
    """The statement that creates an empty readings table unless there is one."""
    columns = []
    for field in STORED_READINGS_SCHEMA.fields:
        text = f"VARCHAR({READING_TEXT_LIMITS[field.name]})" if field.name in READING_TEXT_LIMITS else None
        columns.append(f"{field.name} {text or _SQL_TYPES[field.dataType]}")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}, PRIMARY KEY (id))"


def id_ranges(starts: list[int]) -> list[str]:
    """Conditions on ``id``, one for each range that begins at one of ``starts``; every id meets exactly one.

    The first range is open below and the last one above.
    """
    edges = sorted(set(starts))[1:]
    if not edges:
        return ["id IS NOT NULL"]
    inner = [f"id >= {low} AND id < {high}" for low, high in zip(edges, edges[1:])]
    return [f"id < {edges[0]}", *inner, f"id >= {edges[-1]}"]


class ReadingsDatabase:
    """The readings table ``table`` of the database at ``url``.

    ``options`` are those of Spark's JDBC source, such as user, password and driver. ``connect`` opens
    a connection of a Python database driver (DB-API) without automatic commits, for example
    ``lambda: psycopg2.connect(...)``; it runs the few statements that belong together.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connect: Callable[[], Any],
        table: str = "weather_readings",
        options: dict[str, str] | None = None,
    ):
        self.spark, self.url, self.connect, self.table = spark, url, connect, table
        self.options = options or {}

    def _run(self, *statements: str) -> list[tuple]:
        """Run statements in one transaction; return the rows of the last one if it is a query."""
        connection = self.connect()
        try:
            cursor = connection.cursor()
            for statement in statements:
                cursor.execute(statement)
            rows = cursor.fetchall() if cursor.description else []
            connection.commit()
            return rows
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def write_rows(self, rows: DataFrame, table: str) -> None:
        """Write rows to a new table through JDBC."""
        rows.write.jdbc(self.url, table, properties=self.options)

    def read_ranges(self, conditions: list[str]) -> DataFrame:
        """Rows of the readings table through JDBC, with one task for each condition."""
        properties = {"preferTimestampNTZ": "true"} | self.options
        return self.spark.read.jdbc(self.url, self.table, predicates=conditions, properties=properties)

    def create_if_absent(self) -> None:
        """Create the readings table, and the one that lists its appends, unless they exist."""
        self._run(
            readings_ddl(self.table),
            f"CREATE TABLE IF NOT EXISTS {self.table}_appends (name VARCHAR(200), PRIMARY KEY (name))",
        )

    def appended(self) -> set[str]:
        """Names of all finished appends."""
        return {row[0] for row in self._run(f"SELECT name FROM {self.table}_appends")}

    def append(self, name: str, rows: DataFrame) -> bool:
        """Add stored readings under a name that stands for them; False if an append of this name is finished.

        ``rows`` must have the same ids each time they are computed, as rows read from a table have.
        Of two appends of one name at the same time, one adds its rows.
        """
        incoming = f"{self.table}_{uuid.uuid4().hex}"
        columns = ", ".join(STORED_READINGS_SCHEMA.names)
        try:
            self.write_rows(rows.select(*STORED_READINGS_SCHEMA.names), incoming)
            return self.finish(name, f"INSERT INTO {self.table} ({columns}) SELECT DISTINCT {columns} FROM {incoming}")
        finally:
            self._run(f"DROP TABLE IF EXISTS {incoming}")

    def finish(self, name: str, *statements: str) -> bool:
        """List an append as finished, together with the statements that make it; False if it is listed already."""
        try:
            self._run(f"INSERT INTO {self.table}_appends (name) VALUES ('{name}')", *statements)
        except Exception:
            if name not in self.appended():
                raise
            return False
        return True

    def read(self, parts: int = 200) -> DataFrame:
        """All readings, split over ``parts`` tasks with equally many rows each.

        Ids have wide gaps between the batches of a stream, so equally wide ranges would leave most
        tasks without rows. The database finds the ranges by walking through its index of ids once.
        """
        numbered = f"SELECT id, ntile({parts}) OVER (ORDER BY id) AS part FROM {self.table}"
        starts = self._run(f"SELECT min(id) FROM ({numbered}) AS numbered GROUP BY part")
        rows = self.read_ranges(id_ranges([start for (start,) in starts]))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_READINGS_SCHEMA.fields])


def copy_readings(spark: SparkSession, path: str, database: ReadingsDatabase, ids_at_once: int = 5_000_000) -> int:
    """Bring the database up to date with the readings table in ``path``; return the number of appends made.

    Copies the table's own files and what streams appended to it, in blocks of at most ``ids_at_once`` rows,
    each in a transaction of its own. A copy that was stopped goes on where it was. Keep ``ids_at_once`` the
    same for one database, and leave the table's own files unchanged once they are copied.
    """
    database.create_if_absent()
    finished = database.appended()
    made = 0
    for source in ["stored", *commits(spark, path)]:
        if source in finished:
            continue
        rows = stored_readings_at(spark, path) if source == "stored" else read_appended(spark, path, STORED_READINGS_SCHEMA, [source])
        first = F.col("id") - F.pmod("id", F.lit(ids_at_once))
        for (low,) in sorted(rows.select(first).distinct().collect()):
            if f"{source}-{low}" not in finished:
                block = rows.filter(F.col("id").between(low, low + ids_at_once - 1))
                made += database.append(f"{source}-{low}", block)
        database.finish(source)
    return made
