"""The status table of report batches: merging status events, choosing batch numbers, finding
pending steps, and summaries of batch history.

The status table holds one row per (parent_process, process, batch_id).  Status changes arrive as
events with an emission number ``seq``.  Instead of rewriting the table once per event, events
are merged as a set: per key, the first event (smallest seq) and the last one (largest seq)
decide the result, so any number of events is applied with one aggregation and one join, and
applying them all at once or in seq-ordered chunks gives the same table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.sources.tables import STATUS_COLUMNS, STATUS_KEY
from roadlens.sources.versions import read_record, read_version

PP = "parent_process"


def distinct_events(events: DataFrame) -> DataFrame:
    """Remove repeated deliveries (identical rows)."""
    return events.dropDuplicates()


def event_state(events: DataFrame) -> DataFrame:
    """Per status key: the first and the last event by seq.

    ``first`` holds (seq, stage, event_time); ``last`` holds (seq, status, error, event_time).
    Both are ``min_by``/``max_by`` aggregates with a map-side partial step.  A repeated delivery
    is an identical row with the same seq, so it cannot change either end: no separate
    de-duplication (and no extra shuffle) is needed, and the same aggregate serves as streaming
    state, where copies may arrive in different micro-batches.
    """
    return (events.groupBy(*STATUS_KEY)
            .agg(F.min_by(F.struct("seq", "stage", "event_time"), F.col("seq")).alias("first"),
                 F.max_by(F.struct("seq", "status", "error", "event_time"), F.col("seq"))
                 .alias("last")))


def apply_event_state(log: DataFrame, state: DataFrame) -> DataFrame:
    """Merge per-key event state into the status table.

    * Keys already in the table keep ``stage`` and ``start_time``; ``status``, ``error`` and
      ``end_time`` come from the last event (a NULL error clears the old one).
    * New keys take ``stage`` and ``start_time`` from their first event.  Their ``end_time`` is
      the last event's time, except a key whose only event is ``started``, which stays open.
    * Keys without events are unchanged.
    """
    left = log.select(*STATUS_COLUMNS).withColumn("_in_log", F.lit(True))
    right = state.withColumn("_has_events", F.lit(True))
    j = left.join(right, on=list(STATUS_KEY), how="full_outer")
    in_log = F.coalesce(F.col("_in_log"), F.lit(False))
    has_events = F.coalesce(F.col("_has_events"), F.lit(False))
    single_started = ((F.col("first.seq") == F.col("last.seq"))
                      & (F.col("last.status") == L.STARTED))
    new_end = F.when(in_log | ~single_started, F.col("last.event_time"))
    return j.select(
        F.when(in_log, F.col("stage")).otherwise(F.col("first.stage")).alias("stage"),
        *STATUS_KEY,
        F.when(has_events, F.col("last.status")).otherwise(F.col("status")).alias("status"),
        F.when(has_events, F.col("last.error")).otherwise(F.col("error")).alias("error"),
        F.when(in_log, F.col("start_time")).otherwise(F.col("first.event_time")).alias("start_time"),
        F.when(has_events, new_end).otherwise(F.col("end_time")).alias("end_time"),
    )


def status_upsert(log: DataFrame, events: DataFrame) -> DataFrame:
    """The status table after applying ``events`` in ascending seq."""
    return apply_event_state(log, event_state(events))


def version_summary(spark: SparkSession, name: str) -> DataFrame:
    """Per kept version of the status table ``name``: when it was written, its rows, and how many of
    these are completed, failed and started."""
    def counts(version: int, written_at: dt.datetime) -> DataFrame:
        return read_version(spark, name, version=version).agg(
            F.lit(written_at).alias("written_at"), F.count("*").alias("n_rows"),
            *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in (L.COMPLETED, L.FAILED, L.STARTED)])

    return reduce(DataFrame.unionByName, [counts(r["version"], r["written_at"]) for r in read_record(spark, name)])


def _latest_batches(log: DataFrame) -> DataFrame:
    """Per batch name: the largest batch number and how many of its rows are completed."""
    per_batch = (log.groupBy(PP, "batch_id")
                 .agg(F.count_if(F.col("status") == L.COMPLETED).alias("done")))
    return (per_batch.groupBy(PP)
            .agg(F.max("batch_id").alias("latest_batch_id"),
                 F.max_by("done", "batch_id").alias("latest_done")))


def step_totals(steps: DataFrame) -> DataFrame:
    """Per batch name, its number of configured steps."""
    return steps.groupBy(PP).agg(F.count(F.lit(1)).alias("n_steps"))


def next_batch_ids(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per batch name of ``steps``: 1 without history, the latest batch + 1 when it completed
    every step, otherwise the latest batch again."""
    j = step_totals(steps).join(_latest_batches(log), on=PP, how="left")
    batch = (F.when(F.col("latest_batch_id").isNull(), F.lit(1))
             .when(F.col("latest_done") == F.col("n_steps"), F.col("latest_batch_id") + 1)
             .otherwise(F.col("latest_batch_id")))
    return j.select(PP, batch.cast("int").alias("batch_id"))


def completed_keys(log: DataFrame) -> DataFrame:
    return log.where(F.col("status") == L.COMPLETED).select(*STATUS_KEY)


def pending_steps(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Steps with no completed row in their batch name's next batch."""
    planned = steps.select(PP, "process").join(next_batch_ids(log, steps), on=PP, how="inner")
    return planned.join(completed_keys(log), on=list(STATUS_KEY), how="left_anti")


def latest_batch_per_name(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per batch name of ``steps``, its largest recorded batch number (NULL without history)."""
    latest = log.groupBy(PP).agg(F.max("batch_id").alias("latest_batch_id"))
    return steps.select(PP).distinct().join(latest, on=PP, how="left")


def step_done_in_latest_batch(log: DataFrame, steps: DataFrame) -> DataFrame:
    """For each configured step: the latest batch of its name and whether the step completed in it."""
    latest = log.groupBy(PP).agg(F.max("batch_id").alias("latest_batch_id"))
    done = (completed_keys(log).withColumnRenamed("batch_id", "latest_batch_id")
            .withColumn("_done", F.lit(True)))
    return (steps.select(PP, "process").join(latest, on=PP, how="left")
            .join(done, on=[PP, "process", "latest_batch_id"], how="left")
            .select(PP, "process", "latest_batch_id",
                    F.coalesce(F.col("_done"), F.lit(False)).alias("done")))


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def step_durations(log: DataFrame) -> DataFrame:
    """Run time in seconds of completed steps, summarised per step name."""
    done = (log.where((F.col("status") == L.COMPLETED) & F.col("start_time").isNotNull()
                      & F.col("end_time").isNotNull())
            .select("process", _seconds_between(F.col("start_time"), F.col("end_time")).alias("s")))
    return done.groupBy("process").agg(
        F.count(F.lit(1)).alias("n_completed"),
        F.avg("s").alias("avg_seconds"),
        F.max("s").cast("double").alias("max_seconds"),
        F.sum("s").cast("double").alias("total_seconds"))


def failed_steps(status: DataFrame) -> DataFrame:
    """Keys whose current status is failed, with the error text and the failure time."""
    return (status.where(F.col("status") == L.FAILED)
            .select(*STATUS_KEY, "error", F.col("end_time").alias("failed_at")))


def batch_completion_summary(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per (batch name, batch number) of the log: configured steps and status counts."""
    per_batch = log.groupBy(PP, "batch_id").agg(
        F.count_if(F.col("status") == L.COMPLETED).alias("n_completed"),
        F.count_if(F.col("status") == L.FAILED).alias("n_failed"),
        F.count_if(F.col("status") == L.STARTED).alias("n_started"))
    j = per_batch.join(step_totals(steps), on=PP, how="left")
    n_steps = F.coalesce(F.col("n_steps"), F.lit(0)).cast("bigint")
    return j.select(PP, "batch_id", n_steps.alias("n_steps"), "n_completed", "n_failed",
                    "n_started", ((n_steps > 0) & (F.col("n_completed") == n_steps))
                    .alias("is_complete"))


def run_history_per_batch_name(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per batch name of ``steps``: batches run, batches complete, and the activity span."""
    totals = step_totals(steps)
    per_batch = (log.groupBy(PP, "batch_id")
                 .agg(F.count_if(F.col("status") == L.COMPLETED).alias("done"),
                      F.min("start_time").alias("first_start"),
                      F.max("end_time").alias("last_end"))
                 .join(totals, on=PP, how="inner"))
    per_name = per_batch.groupBy(PP).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("done") >= F.col("n_steps")).alias("n_complete"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"))
    return (totals.select(PP).join(per_name, on=PP, how="left")
            .select(PP, F.coalesce("n_batches", F.lit(0)).cast("bigint").alias("n_batches"),
                    F.coalesce("n_complete", F.lit(0)).cast("bigint").alias("n_complete"),
                    "first_start", "last_end"))


def _epoch_seconds(when: dt.datetime) -> int:
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return int(when.timestamp())


def stale_started_steps(status: DataFrame, as_of: dt.datetime, max_hours: int = 24) -> DataFrame:
    """Keys still ``started`` whose start is more than ``max_hours`` before ``as_of`` (naive
    datetimes are UTC), with whole hours open, rounded down."""
    as_of_us = _epoch_seconds(as_of) * 1_000_000
    open_us = F.lit(as_of_us) - F.unix_micros(F.col("start_time"))
    return (status.where((F.col("status") == L.STARTED) & (open_us > max_hours * 3_600_000_000))
            .select(*STATUS_KEY, "start_time",
                    F.floor(open_us / 3_600_000_000).cast("bigint").alias("hours_open")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def daily_status_counts(events: DataFrame) -> DataFrame:
    """Distinct events per UTC calendar day of their event time and status."""
    return (distinct_events(events).groupBy(utc_day(F.col("event_time")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_events")))


def validate_events(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Reasons events cannot be applied: one row per (seq, reason).

    The first failing check of ``status`` (not a known status), ``step`` (not a configured step)
    and ``batch`` (missing or below 1) gives an event's reason; in addition every seq shared by
    two different events is reported with reason ``seq``.
    """
    ev = distinct_events(events)
    known = steps.select(PP, "process").distinct().withColumn("_known", F.lit(True))
    checked = ev.join(known, on=[PP, "process"], how="left")
    reason = (F.when(~F.coalesce(F.col("status").isin(list(L.STATUSES)), F.lit(False)), "status")
              .when(F.col("_known").isNull(), "step")
              .when(F.col("batch_id").isNull() | (F.col("batch_id") < 1), "batch"))
    per_event = checked.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())
    shared = (ev.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("seq", F.lit("seq").alias("reason")))
    return per_event.unionByName(shared).distinct()


def valid_events(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Events that pass :func:`validate_events` (repeated deliveries removed)."""
    bad = validate_events(events, steps).select("seq").distinct()
    return distinct_events(events).join(bad, on="seq", how="left_anti")


def late_events(events: DataFrame, block_size: int = 65536) -> DataFrame:
    """Events stamped earlier than an event of the same batch name with a smaller seq.

    ``lag_seconds`` is the largest earlier time minus the event's own, rounded down.  The
    running maximum is computed in two levels so that no batch name, however many events it
    has, is gathered into one task: seq numbers are cut into blocks of ``block_size``; each
    block's maximum time is an aggregate, the maximum over earlier blocks is a running max over
    those few block rows, and only the rows of one block meet in one window partition.
    """
    ev = distinct_events(events).select("seq", PP, "event_time").withColumn(
        "_block", F.floor(F.col("seq") / block_size))
    blocks = ev.groupBy(PP, "_block").agg(F.max("event_time").alias("_block_max"))
    before_block = blocks.withColumn(
        "_prior_blocks_max",
        F.max("_block_max").over(Window.partitionBy(PP).orderBy("_block")
                                 .rowsBetween(Window.unboundedPreceding, -1))).drop("_block_max")
    within = Window.partitionBy(PP, "_block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prior = (ev.withColumn("_prior_in_block", F.max("event_time").over(within))
                  .join(before_block, on=[PP, "_block"], how="inner"))
    prior = F.greatest("_prior_in_block", "_prior_blocks_max")
    return (with_prior.where(F.col("event_time") < prior)
            .select("seq", PP, "event_time",
                    F.floor(_seconds_between(F.col("event_time"), prior)).cast("bigint")
                    .alias("lag_seconds")))


def step_start_counts(events: DataFrame) -> DataFrame:
    """Per status key: how many distinct ``started`` events it received, the retries that
    implies (starts beyond the first), and its status after its last event by seq."""
    ev = distinct_events(events)
    return (ev.groupBy(*STATUS_KEY)
            .agg(F.count_if(F.col("status") == L.STARTED).alias("n_starts"),
                 F.max_by("status", "seq").alias("final_status"))
            .withColumn("n_retries", F.greatest(F.col("n_starts") - 1, F.lit(0)))
            .select(*STATUS_KEY, "n_starts", "n_retries", "final_status"))


# ---------------------------------------------------------------------------------------------
# The same queries in plain SQL over the stored tables (an independent statement of each result,
# used by the tests against a second engine).  Event merging is written with window functions
# that pick each key's first and last event row.
# ---------------------------------------------------------------------------------------------

STATUS_UPSERT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
r AS (SELECT *,
        row_number() OVER (PARTITION BY parent_process, process, batch_id ORDER BY seq) AS rn_first,
        row_number() OVER (PARTITION BY parent_process, process, batch_id ORDER BY seq DESC) AS rn_last,
        count(*) OVER (PARTITION BY parent_process, process, batch_id) AS n_events
      FROM ev),
st AS (SELECT f.parent_process, f.process, f.batch_id, f.stage AS f_stage, f.event_time AS f_time,
              l.status AS l_status, l.error AS l_error, l.event_time AS l_time, f.n_events
       FROM (SELECT * FROM r WHERE rn_first = 1) f
       JOIN (SELECT * FROM r WHERE rn_last = 1) l USING (parent_process, process, batch_id))
SELECT CASE WHEN g.parent_process IS NOT NULL THEN g.stage ELSE s.f_stage END AS stage,
       coalesce(g.parent_process, s.parent_process) AS parent_process,
       coalesce(g.process, s.process) AS process,
       coalesce(g.batch_id, s.batch_id) AS batch_id,
       CASE WHEN s.parent_process IS NOT NULL THEN s.l_status ELSE g.status END AS status,
       CASE WHEN s.parent_process IS NOT NULL THEN s.l_error ELSE g.error END AS error,
       CASE WHEN g.parent_process IS NOT NULL THEN g.start_time ELSE s.f_time END AS start_time,
       CASE WHEN s.parent_process IS NULL THEN g.end_time
            WHEN g.parent_process IS NOT NULL THEN s.l_time
            WHEN s.n_events = 1 AND s.l_status = 'started' THEN NULL
            ELSE s.l_time END AS end_time
FROM run_log g FULL OUTER JOIN st s
  ON g.parent_process = s.parent_process AND g.process = s.process AND g.batch_id = s.batch_id
"""

NEXT_BATCH_IDS_SQL = """
WITH totals AS (SELECT parent_process, count(*) AS total FROM run_steps GROUP BY 1),
     latest AS (SELECT parent_process, max(batch_id) AS l FROM run_log GROUP BY 1),
     done AS (SELECT g.parent_process, count(*) AS d FROM run_log g JOIN latest USING (parent_process)
              WHERE g.batch_id = latest.l AND g.status = 'completed' GROUP BY 1)
SELECT t.parent_process,
       CAST(CASE WHEN latest.l IS NULL THEN 1
                 WHEN coalesce(done.d, 0) = t.total THEN latest.l + 1
                 ELSE latest.l END AS INTEGER) AS batch_id
FROM totals t LEFT JOIN latest USING (parent_process) LEFT JOIN done USING (parent_process)
"""

PENDING_STEPS_SQL = """
WITH nb AS (""" + NEXT_BATCH_IDS_SQL + """)
SELECT s.parent_process, s.process, nb.batch_id FROM run_steps s JOIN nb USING (parent_process)
WHERE NOT EXISTS (SELECT 1 FROM run_log g WHERE g.parent_process = s.parent_process
                  AND g.process = s.process AND g.batch_id = nb.batch_id AND g.status = 'completed')
"""

STEP_DURATIONS_SQL = """
SELECT process, CAST(count(*) AS BIGINT) AS n_completed,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS avg_seconds,
       CAST(max((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS DOUBLE) AS max_seconds,
       CAST(sum((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS DOUBLE) AS total_seconds
FROM run_log WHERE status = 'completed' AND start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY process
"""

FAILED_STEPS_REPORT_SQL = """
SELECT parent_process, process, batch_id, error, end_time AS failed_at
FROM (""" + STATUS_UPSERT_SQL + """) m WHERE status = 'failed'
"""

BATCH_COMPLETION_SUMMARY_SQL = """
WITH totals AS (SELECT parent_process, count(*) AS n_steps FROM run_steps GROUP BY 1),
     b AS (SELECT parent_process, batch_id,
                  count(*) FILTER (WHERE status = 'completed') AS n_completed,
                  count(*) FILTER (WHERE status = 'failed') AS n_failed,
                  count(*) FILTER (WHERE status = 'started') AS n_started
           FROM run_log GROUP BY 1, 2)
SELECT b.parent_process, b.batch_id, CAST(coalesce(t.n_steps, 0) AS BIGINT) AS n_steps,
       CAST(n_completed AS BIGINT), CAST(n_failed AS BIGINT), CAST(n_started AS BIGINT),
       coalesce(t.n_steps, 0) > 0 AND n_completed = coalesce(t.n_steps, 0) AS is_complete
FROM b LEFT JOIN totals t USING (parent_process)
"""

RUN_HISTORY_PER_BATCH_NAME_SQL = """
WITH totals AS (SELECT parent_process, count(*) AS n_steps FROM run_steps GROUP BY 1),
     b AS (SELECT parent_process, batch_id, count(*) FILTER (WHERE status = 'completed') AS done
           FROM run_log GROUP BY 1, 2)
SELECT t.parent_process,
       CAST((SELECT count(*) FROM b WHERE b.parent_process = t.parent_process) AS BIGINT) AS n_batches,
       CAST((SELECT count(*) FROM b WHERE b.parent_process = t.parent_process AND b.done >= t.n_steps) AS BIGINT) AS n_complete,
       (SELECT min(start_time) FROM run_log g WHERE g.parent_process = t.parent_process) AS first_start,
       (SELECT max(end_time) FROM run_log g WHERE g.parent_process = t.parent_process) AS last_end
FROM totals t
"""

LATEST_BATCH_PER_NAME_SQL = """
SELECT s.parent_process, (SELECT max(batch_id) FROM run_log g WHERE g.parent_process = s.parent_process) AS latest_batch_id
FROM (SELECT DISTINCT parent_process FROM run_steps) s
"""

STEP_DONE_IN_LATEST_BATCH_SQL = """
WITH latest AS (SELECT parent_process, max(batch_id) AS latest_batch_id FROM run_log GROUP BY 1)
SELECT s.parent_process, s.process, l.latest_batch_id,
       EXISTS (SELECT 1 FROM run_log g WHERE g.parent_process = s.parent_process AND g.process = s.process
               AND g.batch_id = l.latest_batch_id AND g.status = 'completed') AS done
FROM run_steps s LEFT JOIN latest l USING (parent_process)
"""

STALE_STARTED_STEPS_SQL = """
SELECT parent_process, process, batch_id, start_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(start_time)) / 3600000000) AS BIGINT) AS hours_open
FROM (""" + STATUS_UPSERT_SQL + """) m
WHERE status = 'started'
  AND epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(start_time) > 24 * 3600000000
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS n_events
FROM (SELECT DISTINCT * FROM run_events) e GROUP BY 1, 2
"""

STATUS_EVENT_VALIDATION_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
     checked AS (
       SELECT seq, CASE
         WHEN status IS NULL OR status NOT IN ('started', 'completed', 'failed') THEN 'status'
         WHEN NOT EXISTS (SELECT 1 FROM run_steps s WHERE s.parent_process = ev.parent_process
                          AND s.process = ev.process) THEN 'step'
         WHEN batch_id IS NULL OR batch_id < 1 THEN 'batch' END AS reason
       FROM ev)
SELECT DISTINCT seq, reason FROM checked WHERE reason IS NOT NULL
UNION
SELECT seq, 'seq' FROM ev GROUP BY seq HAVING count(*) > 1
"""

LATE_STATUS_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT seq, parent_process, event_time FROM run_events),
     w AS (SELECT *, max(event_time) OVER (PARTITION BY parent_process ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM ev)
SELECT seq, parent_process, event_time,
       CAST(floor((epoch_us(prior) - epoch_us(event_time)) / 1e6) AS BIGINT) AS lag_seconds
FROM w WHERE event_time < prior
"""

STEP_START_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
     last AS (SELECT parent_process, process, batch_id, status,
                     row_number() OVER (PARTITION BY parent_process, process, batch_id ORDER BY seq DESC) AS rn
              FROM ev)
SELECT e.parent_process, e.process, e.batch_id,
       CAST(count(*) FILTER (WHERE e.status = 'started') AS BIGINT) AS n_starts,
       CAST(greatest(count(*) FILTER (WHERE e.status = 'started') - 1, 0) AS BIGINT) AS n_retries,
       any_value(l.status) AS final_status
FROM ev e JOIN last l ON l.parent_process = e.parent_process AND l.process = e.process
  AND l.batch_id = e.batch_id AND l.rn = 1
GROUP BY e.parent_process, e.process, e.batch_id
"""
