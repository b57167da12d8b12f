"""Periodic runs, spelling variants and URL verdicts against plain restatements, on small invented rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nimbus.llm import periodic_runs, spelling, url_filter
from nimbus.llm.url_filter import ALLOW, BLOCK, Rule


def _runs(words):
    """All runs by comparing the words with those a period away, and the words that none repeats."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - begin
            if at > begin and length >= max(12, 2 * period):
                found.setdefault((begin, length), period)
            at += at == begin
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_of_random_texts_equal_comparison_of_all_periods():
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 3, 10])]) for _ in range(rng.randint(0, 120))]
        if words and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, 1 + len(words) // 3)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(words)
    found = periodic_runs.collapse_block(["\n ".join(words).encode() for words in texts])
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        assert ([tuple(r) for r in runs.tolist()], collapsed.decode()) == _runs(words)


def test_collapsed_documents_keep_other_columns(spark):
    rows = [(1, "é b\tc " * 8 + "end"), (2, None), (3, ""), (4, " \n"), (1, "é b\tc " * 8 + "end"), (None, "one two"), (5, "x " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("clash"), "n": F.lit(1)})
    found = periodic_runs.collapse_repetitions(docs)
    assert found.columns == ["doc_id", "text", "n", "runs", "collapsed"]
    got = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect())
    assert got == sorted((i or 0, *_runs((t or "").split())) for i, t in rows)
    assert periodic_runs.collapse_repetitions(docs.limit(0)).count() == 0


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_variants_equal_comparison_of_all_words(spark):
    rng = random.Random(3)
    counts = {"running": 300, "runing": 40, "runningg": 6, "unning": 5, "éclaté": 50, "éclate": 5, "éclat": 90, "rarest": 4}
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125}
    for n in (63, 64, 65, 66):  # around the length at which words are joined in another way
        counts |= {"x" * n + "y": 5 + n % 3, "x" * (n - 5) + "z" + "x" * 4 + "y": 40}
    for _ in range(300):
        counts["".join(rng.choice("abÿ") for _ in range(rng.randint(6, 8)))] = rng.randint(3, 60)
    texts = [(i, f"{w.upper() if w.isascii() and i % 2 else w}-") for i, (w, n) in enumerate(counts.items()) for _ in range(n)]
    docs = spark.createDataFrame([*texts, (None, None), (1, ""), (2, "1 2")], "doc_id long, text string").withColumn("word", F.lit("clash"))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if _one_edit(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) if near[w] else None for w in known}
    form = {w: b if b and known[b] >= 5 * known[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(spelling.words_of(docs)).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {
        w: (form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known
    }
    assert len(found) == len(known)
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0


RULES = [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test"), Rule(BLOCK, "good.test", "/ads"), Rule(ALLOW, "ok.bad.test", "/en/")]


def test_rules_and_links_decide(spark):
    link = lambda *hosts: "".join(f'<A HREF = "https://{h}/x">' for h in hosts)
    pages = [
        (1, "https://WWW.Bad.test/a?b#c", None, "bad.test/", BLOCK),
        (2, "http://ok.bad.test/en/1", "", "ok.bad.test/en/", ALLOW),
        (3, "http://good.test/ads/1", "", "good.test/ads", BLOCK),
        (4, "http://good.test/news", link("friend.test", "GOOD.test"), "good.test/", ALLOW),
        (5, "http://notbad.test/", "<a href=/local>", None, ALLOW),
        (6, "https://spam.test/1", link("www.bad.test"), None, BLOCK),
        (7, "https://spam.test/2", link("www.bad.test", "friend.test"), None, BLOCK),
        (8, "https://friend.test", "<a href='//spam.test'>", None, ALLOW),
        (9, None, link("spam.test"), None, ALLOW),
        (10, "no address", None, None, ALLOW),
        (10, "no address", None, None, ALLOW),
    ]
    df = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = url_filter.filter_urls(df.withColumns({"host": F.lit("clash"), "score": F.lit(1)}), RULES).collect()
    assert sorted((r["page_id"], r["rule"], r["verdict"]) for r in found if r["rule"]) == [(p[0], *p[3:]) for p in pages if p[3]]
    assert Counter((r["page_id"], r["verdict"]) for r in found) == Counter((p[0], p[4]) for p in pages)
    assert {(r["host"], r["path"]) for r in found if r["page_id"] in (1, 8, 9)} == {("www.bad.test", "/a"), ("friend.test", ""), ("", "")}
    assert url_filter.filter_urls(df.limit(0), RULES).count() == 0


def test_scores_follow_links(spark):
    seeds = spark.createDataFrame([("a", 1.0)], "host string, weight double")
    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 5)], "source string, target string, pages long")
    found = {r["host"]: r["score"] for r in url_filter.spread(seeds, links).collect()}
    share = url_filter.FOLLOWED
    a = 1 / (1 - share * share * 0.75)
    assert found == pytest.approx({"a": a, "b": 0.75 * share * a, "c": 0.25 * share * a}, abs=0.03)
