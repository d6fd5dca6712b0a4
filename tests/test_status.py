"""Status merging against a one-event-at-a-time replay, and the batch-number rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from row_checks import assert_same_rows
from roadlens.plans import status as ST
from roadlens.sources.tables import STATUS_SCHEMA, read_table

EVENT_SCHEMA = ("seq long, stage string, parent_process string, process string, batch_id int, "
                "status string, error string, event_time timestamp")


def replay(log_rows, event_rows):
    """Apply events one at a time in seq order, the way a row-by-row logger would."""
    table = {(r[1], r[2], r[3]): list(r) for r in log_rows}
    seen = set()
    for seq, stage, pp, proc, batch, status, error, when in sorted(event_rows, key=lambda e: e[0]):
        if (seq, stage, pp, proc, batch, status, error, when) in seen:
            continue
        seen.add((seq, stage, pp, proc, batch, status, error, when))
        key = (pp, proc, batch)
        if key in table:
            row = table[key]
            row[4], row[5], row[7] = status, error, when
        else:
            table[key] = [stage, pp, proc, batch, status, error, when,
                          None if status == "started" else when]
    return [tuple(r) for r in table.values()]


def t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m)


def test_hand_built_events(spark):
    log = [("1", "p", "A", 1, "failed", "boom", t(1), t(2)),
           ("2", "p", "B", 1, "started", None, t(3), None),
           ("3", "p", "C", 1, "completed", None, t(4), t(5))]
    events = [
        (10, "1", "p", "A", 1, "started", None, t(6)),      # retried start keeps an end time
        (11, "1", "p", "A", 1, "completed", None, t(7)),    # NULL error clears the old one
        (11, "1", "p", "A", 1, "completed", None, t(7)),    # repeated delivery applies once
        (12, "9", "p", "D", 2, "started", None, t(8)),      # new key, still open
        (14, "9", "p", "E", 2, "completed", None, t(9, 30)),  # new key, order by seq not time
        (13, "8", "p", "E", 2, "started", None, t(9, 45)),
        (15, "7", "p", "F", 2, "failed", "x\ny", t(10)),
    ]
    got = ST.status_upsert(spark.createDataFrame(log, STATUS_SCHEMA),
                           spark.createDataFrame(events, EVENT_SCHEMA)).collect()
    assert_same_rows(got, replay(log, events))
    by_key = {(r.process, r.batch_id): r for r in got}
    assert by_key[("A", 1)].end_time == t(7) and by_key[("A", 1)].error is None
    assert by_key[("D", 2)].end_time is None
    assert by_key[("E", 2)].stage == "8" and by_key[("E", 2)].status == "completed"
    assert by_key[("C", 1)].end_time == t(5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_matches_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    log, events = read_table(spark, base, "run_log"), read_table(spark, base, "run_events")
    got = ST.status_upsert(log, events).collect()
    assert_same_rows(got, replay(log.collect(), events.collect()))


def test_chunks_equal_all_at_once(spark, sf001):
    log, events = read_table(spark, sf001, "run_log"), read_table(spark, sf001, "run_events")
    cut = events.approxQuantile("seq", [0.5], 0.0)[0]
    first = ST.status_upsert(log, events.where(events.seq <= cut))
    chunked = ST.status_upsert(first, events.where(events.seq > cut))
    assert_same_rows(chunked.collect(), ST.status_upsert(log, events).collect())


def test_next_batch_and_pending(spark):
    steps = spark.createDataFrame(
        [("new", "A", 1), ("new", "B", 2), ("done", "A", 1), ("done", "B", 2),
         ("half", "A", 1), ("half", "B", 2), ("other name", "A", 1)],
        "parent_process string, process string, step_order int")
    log = spark.createDataFrame(
        [("1", "done", "A", 3, "completed", None, t(1), t(2)),
         ("2", "done", "B", 3, "completed", None, t(1), t(2)),
         ("1", "half", "A", 2, "completed", None, t(1), t(2)),
         ("2", "half", "B", 2, "failed", "e", t(1), t(2)),
         ("1", "half", "A", 1, "completed", None, t(1), t(2)),
         ("1", "only in log", "A", 5, "completed", None, t(1), t(2))], STATUS_SCHEMA)
    nb = {r.parent_process: r.batch_id for r in ST.next_batch_ids(log, steps).collect()}
    assert nb == {"new": 1, "done": 4, "half": 2, "other name": 1}
    pending = sorted(tuple(r) for r in ST.pending_steps(log, steps).collect())
    assert pending == [("done", "A", 4), ("done", "B", 4), ("half", "B", 2), ("new", "A", 1),
                       ("new", "B", 1), ("other name", "A", 1)]


def test_late_events_blocks_do_not_change_answer(spark, sf001):
    events = read_table(spark, sf001, "run_events")
    small_blocks = ST.late_events(events, block_size=7).collect()
    one_block = ST.late_events(events, block_size=1 << 40).collect()
    assert_same_rows(small_blocks, one_block)
    assert len(one_block) > 0


@st.composite
def status_cases(draw):
    """A random small status table and random events over a few keys, with repeated deliveries."""
    keys = [("p", proc, b) for proc in ("A", "B", "C") for b in (1, 2)]
    log_keys = draw(st.lists(st.sampled_from(keys), unique=True, max_size=4))
    log_rows = [(str(i), pp, proc, b, draw(st.sampled_from(["started", "completed", "failed"])),
                 draw(st.sampled_from([None, "old error"])), t(1, i),
                 draw(st.sampled_from([None, t(2, i)])))
                for i, (pp, proc, b) in enumerate(log_keys)]
    seqs = draw(st.lists(st.integers(min_value=1, max_value=50), unique=True, max_size=8))
    events = []
    for seq in seqs:
        pp, proc, b = draw(st.sampled_from(keys))
        events.append((seq, str(seq % 7), pp, proc, b,
                       draw(st.sampled_from(["started", "completed", "failed"])),
                       draw(st.sampled_from([None, "boom"])), t(3 + seq % 5, seq % 60)))
    if events:
        events += draw(st.lists(st.sampled_from(events), max_size=3))
    return log_rows, events


def test_random_event_orders_match_replay(spark):
    @settings(max_examples=12, deadline=None)
    @given(status_cases())
    def check(case):
        log_rows, events = case
        got = ST.status_upsert(spark.createDataFrame(log_rows, STATUS_SCHEMA),
                               spark.createDataFrame(events, EVENT_SCHEMA)).collect()
        assert_same_rows(got, replay(log_rows, events))

    check()
