"""Group spelling variants: words one letter apart, and the frequent form that each is a variant of.

All words and all reversed words lie in one trie, stored as a table of edges
(node, letter, child). States (text, position, node, edits) walk it level by
level, one join for each. Of two words one edit apart, one half is the same in
both, so a state starts behind the half of its word and edits only what
follows; the reversed word covers the other half. States that reach the end of their word
with one edit, at a node that ends a word, are neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import fresh_dir

#: Letters of the Latin-1 range.
LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a neighbour that is this many times as frequent.
RATIO = 5
#: Longer words would need as many rounds as they have letters; their shortened copies are joined instead.
LONG = 64


def words_of(docs: DataFrame, letters: int = MIN_LETTERS) -> DataFrame:
    """The columns of ``docs`` but ``text``, and each ``word`` of it that has at least so many ``letters``.

    A word is a run of Latin-1 letters, with A to Z lower-cased.
    """
    word = F.col("_word")
    runs = docs.select("*", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}+"), F.lit(0))).alias("_word"))
    lowered = F.when(word.rlike("[A-Z]"), F.translate(word, CAPITALS, CAPITALS.lower())).otherwise(word)
    return runs.select(*[c for c in docs.columns if c not in ("text", "word")], lowered.alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """Each ``word`` and its number of rows ``n``, without short and rare ones."""
    long = words.filter(F.char_length("word") >= MIN_LETTERS)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _node(length: Column) -> Column:
    """Number of the trie node that the first ``length`` letters of a text lead to."""
    return F.xxhash64("side", F.left("text", length))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of words of up to ``LONG`` letters that one edit turns into each other."""
    short = words.filter(F.char_length("word") <= LONG)
    texts = short.select(F.lit(0).alias("side"), F.col("word").alias("text")).union(short.select(F.lit(1), F.reverse("word")))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    depths = texts.filter(size > MIN_LETTERS // 2).select("*", F.explode(F.sequence(F.lit(MIN_LETTERS // 2), size - 1)).alias("depth"))
    edges = _stored(
        depths.select(
            _node(F.col("depth")).alias("node"),
            F.substring("text", F.col("depth") + 1, F.lit(1)).alias("letter"),
            _node(F.col("depth") + 1).alias("child"),
        ).distinct(),
        "spelling",
    )
    states = texts.select("side", "text", half.alias("position"), _node(half).alias("node"), F.lit(0).alias("edits"))
    letter = F.substring("text", F.col("position") + 1, F.lit(1))
    following = F.substring("text", F.col("position") + 2, F.lit(1))
    ended = []
    while True:
        open_states = states.filter(F.col("position") < size)
        # One word of a pair is the longer one or has the smaller letter, so only it needs to be edited. Of equal
        # letters side by side the last is left out.
        step = F.when(F.col("letter") == letter, F.col("edits")).when(
            (F.col("edits") == 0) & (F.col("letter") > letter), F.lit(1)
        )
        walked = (
            open_states.join(edges, "node")
            .select("side", "text", (F.col("position") + 1).alias("position"), F.col("child").alias("node"), step.alias("edits"))
            .filter("edits is not null")
        )
        shortened = open_states.filter((F.col("edits") == 0) & (following != letter)).select(
            "side", "text", (F.col("position") + 1).alias("position"), "node", F.lit(1).alias("edits")
        )
        states = _stored(walked.union(shortened), "spelling")
        if states.isEmpty():
            break
        ended.append(states.filter((F.col("position") == size) & (F.col("edits") == 1)))
    ends = texts.select(_node(size).alias("node"), F.col("text").alias("other"))
    found = ended[0] if ended else states
    for more in ended[1:]:
        found = found.union(more)
    word = lambda name: F.when(F.col("side") == 0, F.col(name)).otherwise(F.reverse(name))
    return found.join(ends, "node").select(word("text").alias("a"), word("other").alias("b"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) one edit apart with a word of more than ``LONG`` letters.

    They agree once a letter is left out of one or, at the same place, of both.
    At most one word for each letter of the alphabet shares such a place and rest.
    """
    long = words.filter(F.char_length("word") > LONG).select("word")
    rest = lambda i: F.xxhash64(F.concat(F.left("word", i - 1), F.substring("word", i + 1, F.char_length("word"))))
    shorter = long.select("word", F.posexplode(F.transform(F.sequence(F.lit(1), F.char_length("word")), rest)).alias("place", "rest"))
    whole = words.filter(F.char_length("word") >= LONG).select(F.xxhash64("word").alias("rest"), F.col("word").alias("b"))
    replaced = shorter.join(shorter.withColumnRenamed("word", "b"), ["place", "rest"]).filter("word < b")
    return replaced.select(F.col("word").alias("a"), "b").union(shorter.join(whole, "rest").select("word", "b"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two of ``words`` that one inserted, deleted or replaced letter separates, both ways."""
    pairs = _stored(_trie_pairs(words).union(_long_pairs(words)).filter(F.levenshtein("a", "b", 1) == 1), "spelling")
    return pairs.toDF("word", "near").union(pairs.select("b", "a")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to, for each row of ``forms`` (``word``, ``form``).

    Every round doubles the steps taken. Counts grow along a chain, so it has no loop and few steps.
    """
    reached = _stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = _stored(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """The frequent ones of ``words``, as :func:`words_of` gives them, each with the form that it is a spelling variant of.

    Words have at least 6 letters and at least 5 rows, ``n``. ``n_near`` counts the words one edit away.
    ``form`` is the most frequent of these, the first in code-point order of
    equals, if it occurs ``RATIO`` times as often as the word; ``form_n`` is its count. ``root`` is
    where a chain of forms ends, or the word itself. Missing and empty texts
    have no words, repeated rows count, and other columns are ignored. An empty table gives an empty one.
    """
    words = _stored(frequent_words(words), "spelling")
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= RATIO * F.col("n")
    formed = _stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.col1")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
