"""A landing zone of files: names of every kind, empty files, replaced files."""

import datetime as dt

from nimbus.operators.landing import landing_latest
from nimbus.plans.landing import compact_landing_files
from nimbus.sources import tables
from nimbus.sources.landing_files import key_of_path, path_of_key, write_landing_files

# Made-up keys that a file system would refuse, hide or mix up.
KEYS = {
    "landing/M\u00e1laga/2026-01-30T21-15.json": ("M\u00e1laga", dt.datetime(2026, 1, 30, 21, 15)),
    "landing/Ma\u0301laga/2026-02-30T21-15.json": ("Ma\u0301laga", None),
    "landing/ A%20b + \n/.hidden.json": (" A%20b + \n", None),
    "landing/_x/../2026-01-30T21-15.json/_y": ("_x/../2026-01-30T21-15.json", None),
    "landing/_x/../2026-01-30T21-15.json": ("_x/..", dt.datetime(2026, 1, 30, 21, 15)),
    "landing//x.json": ("", None),
    "landing/": (None, None),
    "landing": (None, None),
    "top.json": (None, None),
    "landing/" + "\u00e1" * 150 + "/x.json": ("\u00e1" * 150, None),
    "": (None, None),
}


def test_keys_survive_as_paths():
    paths = {path_of_key(k) for k in KEYS}
    assert len(paths) == len(KEYS)
    assert {key_of_path(p) for p in paths} == set(KEYS)


def test_compaction_follows_the_tree(spark, scratch):
    tree, table = f"{scratch}/tree", f"{scratch}/table"
    payloads = {k: ["", "{\r\n}\n", "not json"][i % 3] for i, k in enumerate(KEYS)}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "object_key string, payload string")
    assert write_landing_files(frame(payloads), tree) == len(KEYS)
    for replaced in ({}, {"top.json": "new", "added.json": ""}):
        payloads |= replaced
        write_landing_files(frame(replaced or payloads), tree)
        rows = compact_landing_files(spark, tree, table).collect()
        assert {r.object_key: r.payload for r in rows} == payloads and len(rows) == len(payloads)
    for r in rows:
        city, observed = KEYS.get(r.object_key, (None, None))
        assert (r.city, r.observed_at, r.obs_date) == (city, observed, observed and observed.date())


def test_compaction_of_stored_documents(spark, data_dir, scratch):
    current = landing_latest(tables.landing_writes(spark, f"{data_dir}/odd")).select("object_key", "payload")
    write_landing_files(current, scratch)
    compacted = compact_landing_files(spark, scratch).select("object_key", "payload")
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, current.collect()))
