"""Merging deliveries, keeping and removing versions, and frequent crash patterns."""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import chain, combinations
from pathlib import Path

import pytest

from roadlens.plans.delivery import COUNTS
from roadlens.plans.patterns import fatal_crash_patterns


def store_name() -> str:
    return f"t_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def crashes(spark):
    def tables(rows: dict[str, list[tuple]]):
        return {t: spark.createDataFrame(
            rows.get(t, []), "crash_id long, note string" + (", prsn_injry_sev_id string" if t == "crash_persons" else ""))
            for t in COUNTS}
    return tables


def test_patterns_equal_a_count_of_all_subsets(spark):
    names = {1: ("CAR", ["A", "B"]), 2: ("CAR", ["A", "NA"]), 3: ("VAN", ["A", "B"]), 4: (None, []), 5: ("CAR", ["B"])}
    rows = [(c % 50, *(lambda s, f: (s, *(f + [None] * 3)[:3]))(*names[c % 5 + 1])) for c in range(120)]
    rows += [(7, "TANK", "A", "C", "UNKNOWN"), (7, "TANK", "A", "C", "UNKNOWN")]
    units = spark.createDataFrame(rows, "crash_id long, veh_body_styl_id string, contrib_factr_1_id string, "
                                        "contrib_factr_2_id string, contrib_factr_p1_id string")
    persons = spark.createDataFrame([(c, "KILLED") for c in (1, 1, 2, 7, 999)] + [(3, "UNKNOWN")],
                                    "crash_id long, prsn_injry_sev_id string")
    baskets: dict[int, set[str]] = {}
    for crash, style, *factors in rows:
        baskets.setdefault(crash, set()).update(
            [f"STYLE: {style}"] * (style is not None), [f"FACTOR: {f}" for f in factors if f not in (None, "NA", "UNKNOWN")])
    expected: dict[tuple, list[int]] = {}
    for crash, items in baskets.items():
        for items_ in chain.from_iterable(combinations(sorted(items), n) for n in range(1, len(items) + 1)):
            count = expected.setdefault(items_, [0, 0])
            count[0] += 1
            count[1] += crash in (1, 2, 7)
    for percent in (1, 10):
        found = {tuple(r["items"]): (r["n_crashes"], r["n_fatal"], r["lift"])
                 for r in fatal_crash_patterns(units, persons, percent).collect()}
        assert found == {i: (n, hits, pytest.approx(hits / n / (3 / 50)))
                         for i, (n, hits) in expected.items() if 100 * n >= percent * 50}
    none = fatal_crash_patterns(units, persons.where("crash_id = 3")).select("lift").distinct().collect()
    assert [r["lift"] for r in none] == [None]
    assert fatal_crash_patterns(units.limit(0), persons).count() == 0
