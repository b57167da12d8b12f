"""Ready-to-run corpus jobs; each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import classifier, decontamination, line_dedup, mixing, quality_rules, sharding, substring_dedup, token_counts, url_filter, warc
from nimbus.llm.text import word_count
from nimbus.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document."""
    measured = mixing.measured(_table(spark, root, "documents"), word_count(F.col("text")))
    path = fresh_dir(spark, "mixing")
    measured.select("doc_id", "source", "size", "mix_key").write.parquet(path)
    rows = spark.read.parquet(path)
    mix = mixing.mixed(rows, mixing.source_cuts(rows, mixing.source_targets(rows)))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.remove_boilerplate(_table(spark, root, "documents"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the corpus for every context limit that is some document's length."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.length_statistics(
        token_counts.length_histogram(_table(spark, root, "documents"), f"file://{vocabulary}")
    )


def shard_records(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    records = sharding.sharded(docs, fresh_dir(spark, "sharding")).drop("text")
    return sharding.numbered(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    found = decontamination.find_benchmark_passages(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_spans").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records of all pages, as read back from the archives written for them."""
    folder = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).drop("payload", "url")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from a model that never saw a third of the labels."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = classifier.fit_quality(docs, _table(spark, root, "labels").filter(~held_out))
    return classifier.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that occurred earlier."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents"), texts=False).drop("kept")


#: Sections of sites that this corpus takes or leaves, whatever their hosts' links say.
URL_RULES = [
    url_filter.Rule(url_filter.BLOCK, "net"),
    url_filter.Rule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.Rule(url_filter.ALLOW, "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address or the links of its host let a page into the corpus."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
