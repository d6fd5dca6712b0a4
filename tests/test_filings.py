"""Groups of crashes with largely the same vehicles against a comparison of all pairs."""

from __future__ import annotations

import random

from roadlens.plans import filings
from roadlens.plans.filings import double_reported_crashes


def brute_force(crashes: dict[int, set[str]]) -> set[tuple[int, int, int]]:
    group = {c: c for c in crashes}

    def root(c: int) -> int:
        return c if group[c] == c else root(group[c])

    for a in crashes:
        for b in crashes:
            if a < b and 2 * len(crashes[a] & crashes[b]) >= len(crashes[a] | crashes[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    roots = [root(c) for c in crashes]
    return {(c, root(c), len(vins)) for c, vins in crashes.items() if roots.count(root(c)) > 1}


def test_same_groups_as_all_pairs(spark):
    draw = random.Random(5)
    for vehicles in (40, 150):
        crashes = {}
        for crash in range(1, 160):
            # Crashes with up to 14 vehicles, some of them a placeholder that very many crashes share.
            vins = {f"V{draw.randrange(vehicles)}" for _ in range(draw.choice([1, 2, 2, 3, 4, 6, 7, 9, 14]))}
            crashes[crash] = vins | set(draw.sample(["UNKNOWN", "0"], draw.choice([0, 0, 1, 2])))
            if crash > 9 and draw.random() < 0.4:
                near = set(crashes[draw.randrange(1, crash)])
                near.discard(draw.choice(sorted(near)))
                crashes[crash] = near | ({f"W{crash}"} if draw.random() < 0.5 or not near else set())
        rows = [(c, draw.choice([vin, f" {vin.lower()} "])) for c, vins in crashes.items() for vin in [*vins, *vins]]
        rows += [(1000, None), (1001, ""), (1002, "  ")]
        found = double_reported_crashes(spark.createDataFrame(rows, "crash_id long, vin string"))
        assert set(map(tuple, found.collect())) == brute_force(crashes)


def test_no_crashes(spark):
    assert double_reported_crashes(spark.createDataFrame([], "crash_id long, vin string")).isEmpty()


def test_only_combinations_of_several_crashes_are_joined(spark, monkeypatch):
    joined, split = [], filings.split_by_keys

    def counted(*args):
        parts = split(*args)
        joined.append((parts[0].count(), parts[1].count()))
        return parts

    monkeypatch.setattr(filings, "split_by_keys", counted)
    rows = [(c, f"V{c}") for c in range(50)] + [(50, "V7"), (50, "W")]
    found = double_reported_crashes(spark.createDataFrame(rows, "crash_id long, vin string"))
    assert set(map(tuple, found.collect())) == {(7, 7, 1), (50, 7, 2)}
    assert joined[0][1] == 2 and joined[0][0] > 50
