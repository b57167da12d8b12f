"""Corpus operators against plain restatements of their rules, on small invented documents with odd rows."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from nimbus.llm import (
    classifier,
    decontamination,
    line_dedup,
    mixing,
    quality_rules,
    sharding,
    substring_dedup,
    token_counts,
    warc,
)
from nimbus.llm.text import word_count
from nimbus.operators import components
from nimbus.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéö") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, repeats, and missing, empty and long ones."""
    base, passage = _prose(1, 120), _prose(2, 40)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.upper().replace("É", "é").replace("Ö", "ö"), None, "", " \n\t", "one two", "ONE two"]
    texts += [f"{_prose(10 + i, 30)} {passage} {_prose(20 + i, 30)}" for i in range(4)]
    texts += ["same line here\n" * 12 + _prose(3, 60), "spam " * 200, _prose(4, 4000), "x" * 150, passage]
    sources = ["b", None, "a", "ä", "b"]
    out = [(i, t, "en", sources[i % 5], None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, _prose(5, 70), None, None, 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _clash(df, *names):
    return df.withColumns({n: F.lit("clash") for n in names})


def test_statistics_and_verdicts(docs, empty):
    found = quality_rules.quality_verdicts(_clash(docs, "n_words", "kept", "n_repeat_words", "_words", "_hashes")).collect()
    assert len(found) == docs.count()
    for row in found:
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_rules_reject_junk_and_order_does_not_matter(spark):
    # Made-up junk: shouting, symbols after words, and ordinary prose.
    prose = _prose(6, 80)
    junk = [prose.upper(), prose.replace(" ", "!! "), prose.replace(" ", "%%% ")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([prose, *junk])], "doc_id long, text string")
    reverse = dict(reversed(quality_rules.RULES.items()))
    for rules in (quality_rules.RULES, reverse):
        kept = quality_rules.quality_verdicts(df, rules).filter("kept").select("doc_id").collect()
        assert [r[0] for r in kept] == [0]


def test_mix_spends_each_budget_exactly(docs, empty):
    sized = mixing.measured(_clash(docs, "taken", "target", "epochs", "cut_key"), word_count(F.col("text")))
    mix = mixing.mixed(sized, mixing.source_cuts(sized, mixing.source_targets(sized)))
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for row in mix.collect():
        assert 0 <= row["taken"] <= 3 * row["size"]
        entry = by_source[row["source"]]
        entry[0] += row["size"]
        entry[1] += row["taken"]
        entry[2] = row["target"]
    assert mix.count() == docs.count()
    assert abs(sum(e[2] for e in by_source.values()) - sum(e[0] for e in by_source.values())) < 1e-6
    for size, taken, target in by_source.values():
        assert target <= 3 * size and abs(taken - target) <= 2  # repeated rows share the cut evenly
    nothing = mixing.measured(empty, word_count(F.col("text")))
    assert mixing.mixed(nothing, mixing.source_cuts(nothing, mixing.source_targets(nothing))).count() == 0


def test_targets_share_excess_by_weight(spark):
    sizes = {"a": 10, "b": 400, "c": 30, "d": 1000, None: 5}
    weights = dict(zip(sizes, (1, 2, 3, 1, 2)))
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    target |= share
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    found = {r["source"]: r["target"] for r in mixing.source_targets(mixing.measured(docs, word_count(F.col("text")))).collect()}
    assert found == pytest.approx(target)


def _similar_groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a is not None and b is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(31)}, 40: 40, 50: 40}


def test_repeated_strings_are_removed_byte_for_byte(docs, rows, empty):
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text, *_ in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = [True] * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(data), sum(gone), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_spans"] == sum(g and not p for g, p in zip(gone, [False, *gone]))
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_benchmark_passages_map_to_the_original(spark, docs, empty, monkeypatch):
    passage = _prose(2, 40)
    items = [(1, passage), (1, passage), (2, "One, TWO!"), (3, None), (4, "?!"), (None, _prose(99, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (16_000_000, 100):  # one scan, then several
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
        found = decontamination.find_benchmark_passages(_clash(docs, "n_words"), benchmark).collect()
        for row in found:
            text = row["text"] or ""
            expected = (["1"] if passage in text else []) + (["2"] if text.lower() == "one two" else [])
            assert row["found_items"] == expected
            words = [text.encode()[a:b].decode() for a, b in row["hit_spans"]]
            assert " ".join(words) == (passage if passage in text else text if expected else "")
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).filter("size(hit_spans) > 0").count() == 0


def test_parts_of_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 40)))) for i in range(12)]
    texts = []
    for i in range(60):
        words = rng.choice(items)[1].split()
        begin = rng.randrange(len(words))
        part = words[begin : begin + rng.randint(1, 20)]
        texts.append((i, "z-" + ", ".join(part).upper() + " z " + rng.choice(items)[1][: rng.randint(0, 30)]))
    windows = {}
    for item, text in items:
        words = text.split()
        for at in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        words = re.findall("[a-z]+", row["text"].lower())
        hit, held = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    held |= windows[tuple(words[at : at + size])]
        assert len(row["hit_spans"]) == len(hit) and row["found_items"] == sorted(held)


def test_lines_on_any_number_of_sites(spark):
    sites = {4: "four", 5: "five", 7: "seven", 8: "eight", 50: "fifty"}
    rows = [(i, "\n".join([f"own {i}", *(line for n, line in sites.items() if i < n), f" own {i}"]), f"s{i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = _clash(docs, "_drop", "_body", "_place", "_removed", "near", "sites")
    for row in line_dedup.remove_boilerplate(docs).collect():
        i = row["doc_id"]
        left = ["four"] if i < 4 else []
        assert row["text"].split("\n") == [f"own {i}", *left, f" own {i}"]
        assert row["n_removed_lines"] == sum(i < n for n in sites if n > 4) and row["_body"] == "clash"


def test_boilerplate_goes_and_copied_texts_stay(spark, empty):
    lines = [(i, f"{_prose(i, 9)}\nAccept all cookies\n{_prose(100 + i, 9)}", f"s{i}") for i in range(6)]
    copies = [(10 + i, "copied everywhere\nto every site", f"s{i}") for i in range(6)]
    odd = [(20, None, None), (21, "", "s1"), (22, "Accept all cookies", None)]
    df = spark.createDataFrame(lines + copies + odd, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(_clash(df, "body", "line", "site", "n_removed_lines")).collect()}
    for doc_id, text, _ in lines:
        assert found[doc_id]["text"] == text.replace("Accept all cookies\n", "") and found[doc_id]["n_removed_lines"] == 1
    assert all(found[i]["text"] == text for i, text, _ in copies)
    assert found[20]["text"] is None and found[21]["text"] == "" and found[22]["text"] == ""
    assert line_dedup.remove_boilerplate(empty).count() == 0


def test_lengths_with_long_blank_runs(spark, empty, scratch):
    # A made-up vocabulary: all bytes and pairs of blanks.
    tokens = [bytes([b]) for b in range(256)] + [b"  ", b"    "]
    ranks = {token: i for i, token in enumerate(tokens)}
    spark.createDataFrame([(f"{base64.b64encode(t).decode()} {i}",) for t, i in ranks.items()], "v string").write.text(scratch)
    plain = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["ab" + " " * n + end for n in (1, 999, 1000, 1001, 3000) for end in ("", "c", "\n", "?")] + ["\n" * 2000, "", None]
    expected = Counter(len(plain.encode_ordinary(t or "")) for t in texts)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in token_counts.length_histogram(docs, scratch).collect()} == expected
    huge = spark.createDataFrame([(" " * 1_000_000 + "a",)], "text string")
    assert token_counts.length_histogram(huge, scratch).first()[0] == 999_999 // 4 + 2 + 2
    assert token_counts.length_histogram(empty, scratch).count() == 0


def test_token_sums_for_every_limit(spark, empty):
    histogram = spark.createDataFrame([(0, 2), (3, 1), (5, 4)], "n_tokens long, documents long")
    statistics = token_counts.length_statistics(histogram)
    lengths = [0, 0, 3, 5, 5, 5, 5]
    for row in statistics.collect():
        n = row["n_tokens"]
        assert row["truncated_tokens"] == sum(min(n, x) for x in lengths)
        assert row["quantile"] == pytest.approx(sum(x <= n for x in lengths) / 7)
    assert [token_counts.truncated_total(statistics, n) for n in range(7)] == [sum(min(n, x) for x in lengths) for n in range(7)]


def test_shards_are_even_and_places_have_no_gaps(spark, docs, empty, scratch):
    records = sharding.numbered(sharding.sharded(_clash(docs, "shard", "size"), scratch, 3))
    places = defaultdict(list)
    for row in records.collect():
        assert row["size"] == len((row["text"] or "").encode()) + 1
        places[row["shard"]].append(row["slot"])
    assert sum(map(len, places.values())) == docs.count()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    even = spark.createDataFrame([(i, "é" * (i % 50)) for i in range(3000)], "doc_id long, text string")
    load = {r["shard"]: r["sum(size)"] for r in sharding.sharded(even, f"{scratch}/even", 3).groupBy("shard").sum("size").collect()}
    assert len(load) == 3 and max(load.values()) - min(load.values()) < 0.02 * sum(load.values())
    assert all(r["text_crc32"] == zlib.crc32((r["text"] or "").encode()) for r in records.collect())
    assert sharding.sharded(empty, f"{scratch}/empty").count() == 0


def test_rebalancing_moves_few_slots(spark, scratch):
    totals = {slot: (100 + slot % 7, 1) for slot in range(sharding.SLOTS)}
    old = sharding.assign_slots(totals, 4)
    new = sharding.rebalance_slots(old, totals, 5)
    load = Counter()
    for slot, shard in enumerate(new):
        load[shard] += totals[slot][0]
    assert max(load.values()) - min(load.values()) <= 107
    assert sum(a != b for a, b in zip(old, new)) <= sharding.SLOTS / 5 + 5
    sharding.write_map(spark, scratch, 1, new, totals)
    stored = sharding.read_map(spark, scratch, 1).orderBy("virtual_slot").collect()
    assert [r["shard"] for r in stored] == new


def test_archives_round_trip(spark, scratch):
    big = "<p>" + _prose(8, 400) + "</p>"
    rows = [(1, "http://a.example/é \r\nX: y", big), (2, None, big), (9, "http://b.example", big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", big), (6, "u", ""), (9, "http://b.example", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    manifest = warc.write_archives(pages, f"{scratch}/a", range_bytes=4000, file_bytes=1500)
    warc.write_archives(pages.repartition(2), f"{scratch}/b", range_bytes=4000, file_bytes=1500)
    assert sorted(manifest.collect()) == sorted(warc.read_manifest(spark, f"{scratch}/b").collect())
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    assert Counter(r["page_id"] for r in found) == Counter(r[0] for r in rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for row in found:
        data = html[row["page_id"]]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == hashlib.sha1(data).hexdigest()
        revisit = row["page_id"] in (1, 2, None)
        assert row["refers_to"] == (9 if revisit else None)
        assert row["payload"] is None if revisit else bytes(row["payload"]) == data
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_classifier_on_held_out_labels(spark, data_dir, docs, empty):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = classifier.fit_quality(documents, labels.filter(~held_out))
    scored = classifier.score_quality(documents, model).join(labels.filter(held_out), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = classifier.score_quality(docs, model)
    assert odd.count() == docs.count() == odd.filter("score between 0 and 1").count()
    untaught = classifier.fit_quality(documents, labels.limit(0))
    assert {r["score"] for r in classifier.score_quality(docs, untaught).collect()} == {0.5}
    assert classifier.score_quality(empty, model).count() == 0


def test_stages_carry_other_columns_through(spark, data_dir, docs, empty):
    root = f"{data_dir}/sf0.001"
    names = ["n_words", "kept", "least", "component_id", "hit_spans", "size", "epochs", "copies", "first", "shard", "a.b"]
    odd = _clash(docs, *names)
    for name, stage in corpus_pipeline.STAGES:
        last = stage is corpus_pipeline.assign_shards
        found = stage(spark, odd, root)
        assert len(set(found.columns)) == len(found.columns) and set(odd.columns) <= set(found.columns), name
        carried = [n for n in names if not (last and n in ("size", "shard"))]
        rows = [r.asDict() for r in found.collect()]
        assert rows and all(r[n] == "clash" for r in rows for n in carried), name
        assert stage(spark, empty, root).count() == 0, name


def test_rules_are_ordered_by_rejections_for_their_work(spark):
    docs = spark.range(200).select(F.repeat(F.lit("some words of a text "), 200).alias("text"))
    stats = quality_rules.text_statistics(docs)
    searches = " + ".join(f"regexp_count(text, '[a-{last}]+ [a-{last}]+ o')" for last in "rstuvwxyz")
    rules = {"never": "n_words < 0", "dear": f"{searches} >= 0", "cheap": "n_words > 0"}
    assert quality_rules.rule_order(stats, rules) == ["cheap", "dear", "never"]
    assert quality_rules.rule_order(stats.limit(0), rules) == list(rules)


def test_groups_pass_no_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], components._stored

    def noted(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return stored(edges)

    monkeypatch.setattr(components, "_stored", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (8, 9)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}
    assert len(plans) > 1 and not [p for p in plans if "Broadcast" in p]
