"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents.

Each stage takes what the one before wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.decontamination import find_benchmark_passages
from nimbus.llm.mixing import measured, mixed, source_cuts, source_targets
from nimbus.llm.ngram_join import similarity_groups
from nimbus.llm.quality_rules import quality_verdicts
from nimbus.llm.sharding import sharded
from nimbus.llm.text import word_count
from nimbus.session import fresh_dir

#: The columns that stages work with.
USED = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with its other columns under names that no operator adds or replaces."""
    return docs.toDF(*[c if c in USED else f"_column_{i}" for i, c in enumerate(docs.columns)])


def _restored(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """Undo :func:`_set_aside` for ``columns``; those named like an ``added`` one give way to it."""
    names = {c: c if c in USED else f"_column_{i}" for i, c in enumerate(columns) if c not in added}
    return docs.select(*[F.col(name).alias(c) for c, name in names.items()], *added)


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return _restored(quality_verdicts(_set_aside(docs)).filter("kept"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts, once."""
    firsts = similarity_groups(_set_aside(docs)).filter(F.col("component_id").eqNullSafe(F.col("doc_id")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text")).groupBy("doc_id", "text").count()
    if not rows.filter("count > 1").isEmpty():
        firsts = firsts.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return _restored(firsts, docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(_set_aside(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _restored(found.filter(F.size("hit_spans") == 0), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or several times."""
    rows = measured(_set_aside(docs), word_count(F.col("text")))
    path = fresh_dir(spark, "mixing")
    rows.select("source", "size", "mix_key").write.parquet(path)
    sizes = spark.read.parquet(path)
    taken = mixed(rows, source_cuts(sizes, source_targets(sizes))).filter("copies > 0")
    return _restored(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their size and shard."""
    records = sharded(_set_aside(docs), fresh_dir(spark, "sharding"))
    return _restored(records, docs.columns, "size", "virtual_slot", "shard")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root`` and return the last result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "pipeline")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
