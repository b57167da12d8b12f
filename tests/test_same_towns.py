"""Groups of city entries, compared with links found between all pairs."""

from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

import pytest

from nimbus.operators.same_towns import ENTRY, plain_text, same_town_groups
from nimbus.plans import cities as plans
from nimbus.sources import tables

SCHEMA = "city string, country string, lat decimal(9,6), lng decimal(9,6)"


def _distance(a, b):
    la, oa, lb, ob = (radians(float(v)) for v in (*a[2:], *b[2:]))
    return 12742.0 * asin(min(1.0, sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((ob - oa) / 2) ** 2)))


def _expected(entries):
    entries = sorted({tuple(e) for e in entries if None not in tuple(e)[2:]}, key=lambda e: (e[0].encode(), e[1].encode(), *e[2:]))
    plain = [(plain_text(e[0]), plain_text(e[1])) for e in entries]
    seen, out = set(), []
    for start in range(len(entries)):
        if start in seen:
            continue
        group, waiting = {start}, [start]
        while waiting:
            i = waiting.pop()
            near = {j for j in range(len(entries)) if plain[j] == plain[i] and _distance(entries[i], entries[j]) <= 5} - group
            group |= near
            waiting += near
        seen |= group
        if len({entries[i][:2] for i in group}) > 1:
            out += [(*entries[i], *entries[start], len(group)) for i in group]
    return sorted(out)


def test_plain_text():
    assert plain_text("  San  Sebastián ") == plain_text("SAN SEBASTIÁN") == "san sebastian"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_links_between_all_pairs(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    entries = tables.stored_cities(spark, root).select(*ENTRY).union(plans.conform_cities(spark, root).select(*ENTRY))
    assert sorted(map(tuple, plans.same_town_groups(spark, root).collect())) == _expected(entries.collect())


def test_chains_poles_and_the_date_line(spark):
    # Made-up towns: a chain with steps of about 4.4 km, both sides of the date line, and two near the pole.
    rows = [("Lío" if i % 2 else "Lio", "X", Decimal(i * 4) / 100, Decimal(10)) for i in range(30)]
    rows += [("Date", "X", Decimal("1"), Decimal("179.99")), ("date", "X", Decimal("1"), Decimal("-179.99"))]
    rows += [("Pole", "X", Decimal("89.99"), Decimal("0")), ("pole", "X", Decimal("89.99"), Decimal("180"))]
    rows += [("Far", "X", Decimal("0"), Decimal("0")), ("far", "X", Decimal("0.046"), Decimal("0"))]
    rows += [("None", "X", None, Decimal("1")), ("none", "X", Decimal("1"), None), ("Same", "X", Decimal("5"), Decimal("5"))] * 2
    got = sorted(map(tuple, same_town_groups(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == _expected(rows)
    assert len(got) == 34
    assert same_town_groups(spark.createDataFrame([], SCHEMA)).count() == 0
