"""Rule-based quality filter: text statistics and a short-circuit cascade of rules.

Everything is a built-in expression. The statistics are computed for every
document; the rules are tried one after another and the first that rejects a
document ends its evaluation. A small sample decides the order: rules that
reject the most documents per second of work come first. The order changes
only the running time, never a verdict.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.text import BLANKS, restored, set_aside

#: Least number of words, and largest percentage of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule is a condition that is true for documents to reject. ``n_words`` is above zero where they run.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.1 * n_words",
    "duplicate_lines": r"n_dup_lines > 0.6 * size(split(text, '\n'))",
    "word_length": "word_chars / n_words not between 2.5 and 12",
    "exclamations": "regexp_count(text, '!') > 0.5 * n_words",
    "capitals": r"regexp_count(text, '[\\p{Lu}]') > 0.3 * word_chars",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Columns of ``docs`` with one of these names are replaced. A missing or
    blank text has 0 in each.

    * ``word_chars``: characters inside words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines equal to an earlier line of the text
    * ``n_repeat_words``: words inside three-word windows that occur at least
      twice in the text. Windows are compared by a 64-bit hash within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = set_aside(docs, "text").withColumns(
        {
            "_words": F.array_remove(F.split(text, BLANKS), ""),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        }
    )
    n_words = F.size("_words")
    # Words are hashed once; adding shifted copies of the hashes gives one hash for each window.
    word = F.transform("_words", lambda w: F.xxhash64(w))
    pair = F.zip_with("_hashes", F.slice("_hashes", 2, F.greatest(n_words, F.lit(1))), lambda x, y: F.xxhash64(x, y))
    hashes = F.zip_with(pair, F.slice("_hashes", 3, F.greatest(n_words, F.lit(1))), lambda x, y: F.xxhash64(x, y))
    counted = split.withColumn("_hashes", word).withColumns(
        {
            "n_words": n_words.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(n_words >= 3, F.slice(hashes, 1, F.greatest(n_words - 2, F.lit(1)))).otherwise(
                F.array().cast("array<bigint>")
            ),
        }
    ).drop("_words", "_lines", "_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    covered = F.when(repeats, _covered_words(F.col("_windows"))).otherwise(0).cast("long")
    statistics = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))
    # Filters on the statistics stop at a generator; pushed below it they would compute every step again.
    others = [c for c in counted.columns if c not in (*STATISTICS, "_windows")]
    computed = counted.select(*others, F.explode(F.array(statistics)).alias("_statistics"))
    return computed.select(*restored(docs.columns, "text", without=STATISTICS), "_statistics.*")


def _covered_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Each window becomes one number that sorts by hash and carries its position
    as the remainder, so that equal windows end up side by side.
    """
    size = F.size(windows)
    placed = F.sort_array(
        F.transform(windows, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), size) + i)
    )

    def repeated(sorted_windows: Column) -> Column:
        positions = F.transform(sorted_windows, lambda p: F.pmod(p, size).cast("int"))
        same = F.transform(
            F.array(positions),
            lambda at: F.filter(
                at,
                lambda p, i: (F.get(windows, p) == F.get(windows, F.get(at, i - 1)))
                | (F.get(windows, p) == F.get(windows, F.get(at, i + 1))),
            ),
        )
        return same[0]

    # A one-element array binds an intermediate result to a name, so that it is computed once.
    covered = F.transform(
        F.transform(F.array(placed), repeated),
        lambda s: F.size(
            F.array_distinct(F.concat(s, F.transform(s, lambda i: i + 1), F.transform(s, lambda i: i + 2)))
        ),
    )
    return covered[0]


def rule_order(stats: DataFrame, rules: dict[str, str] = RULES, repeats: int = 8) -> list[str]:
    """Names of ``rules``, most rejections per second of work first, as measured on a sample with its statistics.

    Each rule is tried ``repeats`` times on every document, and the time that the same job takes without
    a rule is left out, so that a cheap rule doesn't look as dear as the job that tries it. Measured times vary, which
    may change the order but no verdict. An empty sample keeps the given order.
    """
    sample = stats.cache()
    tried = sample.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def measured(condition: str) -> tuple[int, float]:
        # The first job compiles the condition; the second is timed.
        rejected = tried.agg(F.count_if(F.expr(condition))).first()[0]
        started = time.perf_counter()
        tried.agg(F.count_if(F.expr(condition))).first()
        return rejected, time.perf_counter() - started

    if sample.isEmpty():
        order = list(rules)
    else:
        overhead = measured("n_words < 0")[1]
        figures = {name: measured(rule) for name, rule in rules.items()}
        order = sorted(rules, key=lambda name: -figures[name][0] / max(figures[name][1] - overhead, 1e-4))
    sample.unpersist()
    return order


def quality_verdicts(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = 500) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeated
    phrases (a missing or empty text is too short). ``kept`` is false for those
    and for documents that any rule of the cascade rejects. Repeated rows get
    the same verdict; clashing columns are replaced; an empty table stays empty.
    ``sample_rows`` documents decide the order of the rules, never a verdict.
    """
    stats = text_statistics(docs)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    sample = text_statistics(docs.select("text").limit(sample_rows)).filter(F.col("n_words") > 0)
    order = rule_order(sample, rules)
    cascade = reduce(lambda chain, name: chain.when(F.expr(rules[name]), False), order, F.when(F.col("base_failed"), False))
    return stats.withColumn("base_failed", base_failed).withColumn("kept", cascade.otherwise(True))
