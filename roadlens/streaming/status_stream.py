"""Streaming jobs over status events: keep the status table current, alert on failures, and
count events per hour.

Status events may arrive in any order and more than once (the same ``seq`` delivered again,
possibly in a later micro-batch or after a restart).  The jobs are built so that neither matters:

* The status merge keeps, per key, the first and last event by seq as a streaming aggregation
  (:func:`roadlens.plans.status.event_state`).
  ``min_by``/``max_by`` give the same state whatever the arrival order and however often an
  event repeats, and the state lives in the checkpoint, so a restart resumes it.
* Alerts and hourly counts de-duplicate on seq with streaming state, so a repeated delivery is
  never counted or alerted twice.

No watermark is used: late events (early event times) must still be applied and counted, so
no state is dropped; the state grows with the number of keys, seqs and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import labels as L
from roadlens.plans import status as ST
from roadlens.sources.tables import STATUS_KEY, STATUS_SCHEMA
from roadlens.streaming.common import keyed_table, merge_keyed_rows, start

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_events", T.LongType()),
])


def start_status_upsert(spark: SparkSession, events: DataFrame, base_log: DataFrame,
                        table: str, location: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Merge a stream of status events into status table ``table``.

    The table starts as ``base_log``.  Each micro-batch carries the updated cumulative state of
    the keys it touched; their rows are recomputed from ``base_log`` and that state
    (:func:`roadlens.plans.status.apply_event_state`) and replace the old rows.  Replaying a
    micro-batch rewrites the same rows, so the merge is idempotent.
    """
    target = keyed_table(spark, table, location, STATUS_SCHEMA, STATUS_KEY)
    if target.version() is None:
        target.replace_all({table: base_log})

    def merge(batch: DataFrame, epoch_id: int) -> None:
        base_rows = base_log.join(batch.select(*STATUS_KEY), on=list(STATUS_KEY), how="left_semi")
        rows = ST.apply_event_state(base_rows, batch)
        merge_keyed_rows(target, rows)

    writer = (ST.event_state(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return start(writer, trigger)


def start_failure_alerts(events: DataFrame, alerts_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append one alert row per distinct failed event to a Parquet folder.

    The file sink commits each micro-batch once through its own log, and the seq state in the
    checkpoint drops repeated deliveries, so a restart neither loses nor repeats alerts.
    """
    alerts = (events.where(F.col("status") == L.FAILED)
              .dropDuplicates(["seq"])
              .select("seq", "parent_process", "process", "batch_id", "error", "event_time"))
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", alerts_path).option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def start_hourly_status_counts(spark: SparkSession, events: DataFrame, table: str, location: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain counts of distinct events per UTC hour of event time and status in ``table``."""
    counts = (events.dropDuplicates(["seq"])
              .groupBy(F.window("event_time", "1 hour").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select(F.col("w.start").alias("window_start"), "status", "n_events"))

    target = keyed_table(spark, table, location, HOURLY_SCHEMA, ("window_start", "status"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_keyed_rows(target, batch)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return start(writer, trigger)


# What the streams leave behind once every event has been consumed, in plain SQL over the stored
# tables (the status merge's final table equals the batch merge's SQL in plans.status).

FAILURE_ALERTS_SQL = """
SELECT DISTINCT seq, parent_process, process, batch_id, error, event_time
FROM run_events WHERE status = 'failed'
"""

HOURLY_STATUS_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, status,
       CAST(count(*) AS BIGINT) AS n_events
FROM (SELECT DISTINCT * FROM run_events) e GROUP BY 1, 2
"""
