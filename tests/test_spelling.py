"""One spelling per label: replaced values, untouched rows and a second run that finds nothing."""

from __future__ import annotations

from collections import Counter

from roadlens.operators.spelling import respelled, spelling_changes

SCHEMA = "id int, style string, note string"
ROWS = [(1, "Car", "b"), (2, "CAR", "B"), (3, "CAR", None), (3, "CAR", None), (4, " car ", "a  b"), (5, None, "a b"),
        (6, "VAN", "straße"), (7, "", "STRASSE"), (8, " ", "x\ty"), (9, "BUS", "X\tY")]


def test_commonest_spelling_wins(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    changes = spelling_changes({"t": table, "other": table.select("id")
                                .selectExpr("id", "CAST(NULL AS STRING) AS style")}).persist()
    assert set(map(tuple, changes.collect())) == {
        ("t", "style", "Car", "CAR", 1, 5), ("t", "style", " car ", "CAR", 1, 5), ("t", "style", " ", "", 1, 2),
        ("t", "note", "b", "B", 1, 2), ("t", "note", "a b", "a  b", 1, 2), ("t", "note", "straße", "STRASSE", 1, 2),
        ("t", "note", "x\ty", "X\tY", 1, 2)}
    new = {(column, old): value for _, column, old, value, _, _ in changes.collect()}
    after = respelled(table, "t", changes)
    assert after.schema == table.schema
    assert Counter(map(tuple, after.collect())) == Counter(
        (i, new.get(("style", s), s), new.get(("note", n), n)) for i, s, n in ROWS)
    assert spelling_changes({"t": after}).isEmpty()
