"""City CSV files of any size: header skipped, the nine columns bound by position.

A file is read in ranges of bytes, each by a task of its own. Whether a range
begins inside a quoted cell follows from the number of quotes before it, and
the number of its first record from the record ends before it, so a first pass counts
both. The second pass parses each range from its first record on, and beyond its
end where the last record goes on.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.schemas import CITY_TEXT_COLUMNS

RANGE_BYTES = 32_000_000
_QUOTE, _LINE_FEED = 34, 10


def _read(path: str, begin: int, size: int) -> bytes:
    store, name = arrow_fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)
    with store.open_input_file(name) as source:
        return source.read_at(size, begin)


def _record_ends(data: bytes, quoted: int) -> np.ndarray:
    """Places of the line feeds outside quotes; ``quoted`` is 1 if ``data`` begins inside them."""
    values = np.frombuffer(data, np.uint8)
    inside = (np.cumsum(values == _QUOTE) + quoted) % 2
    return np.flatnonzero((values == _LINE_FEED) & (inside == 0))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = []
        for path, begin, size in zip(batch["path"], batch["begin"], batch["size"]):
            data = _read(path, begin, size)
            counts.append((data.count(b'"'), len(_record_ends(data, 0)), len(_record_ends(data, 1))))
        yield batch.assign(**dict(zip(("quotes", "ends", "quoted_ends"), zip(*counts))))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for path, begin, size, quoted, number in batch[["path", "begin", "size", "quoted", "records"]].itertuples(index=False):
            data = _read(path, begin, size)
            ends = _record_ends(data, quoted)
            if begin and not len(ends):
                continue
            first = ends[0] + 1 if begin else 0
            number += bool(begin)
            # The last record that begins here may end in a later range.
            tail, at = data[(ends[-1] + 1 if len(ends) else 0) :], begin + len(data)
            data = data[first : ends[-1] + 1] if len(ends) else b""
            while more := _read(path, at, 1 << 16):
                tail += more
                at += len(more)
                if len(more_ends := _record_ends(tail, 0)):
                    tail = tail[: more_ends[0] + 1]
                    break
            text = (data + tail).decode("utf-8", "replace")
            rows = [(row + [""] * 9)[:9] for row in csv.reader(io.StringIO(text, newline=""))]
            parsed = pd.DataFrame(rows, columns=CITY_TEXT_COLUMNS, dtype=object).replace("", None)
            parsed.insert(0, "line_no", np.arange(number, number + len(parsed)))
            parsed.insert(0, "path", path)
            yield parsed[parsed["line_no"] > 0]


def read_city_csv(spark: SparkSession, paths: str | list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Raw city rows ``(src_file, line_no, <nine cells as text>)``.

    Header names are ignored: cells are bound by position. Quoted cells may
    hold commas, doubled quotes and line breaks, and cells keep their text exactly; empty ones are
    null. Records end with a line feed. ``line_no`` is the 1-based record in file order.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length")
    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select("path", begins.alias("begin"), F.lit(range_bytes).cast("long").alias("size"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = ranges.repartition(tasks, "path", "begin")
    counted = dealt.mapInPandas(_count, "path string, begin long, size long, quotes long, ends long, quoted_ends long")
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    started = counted.withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    own_ends = F.when(F.col("quoted") == 0, F.col("ends")).otherwise(F.col("quoted_ends"))
    placed = started.withColumn("own_ends", own_ends).withColumn("records", F.coalesce(F.sum("own_ends").over(before), F.lit(0)))
    cells = ", ".join(f"{c} string" for c in CITY_TEXT_COLUMNS)
    rows = placed.repartition(tasks, "path", "begin").mapInPandas(_parse, f"path string, line_no long, {cells}")
    return rows.select(F.element_at(F.split("path", "/"), -1).alias("src_file"), "line_no", *CITY_TEXT_COLUMNS)


def city_csv_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record of the files with its number in the file and its cells as text."""
    return read_city_csv(spark, paths).withColumnRenamed("line_no", "record_no")
