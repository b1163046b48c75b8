"""The streaming jobs.

Inside ``foreachBatch`` a micro-batch that feeds several writes is persisted
for the duration of the batch (the usual idiom), so it is read and parsed
once; a micro-batch is bounded by ``files_per_batch``.

Each ``*_stream`` function starts a query over a folder of Parquet files,
processes what is there (``trigger(availableNow=True)``) and returns the
final result as read from the newest state snapshot.  Run on a schedule, or
with another trigger, the same functions keep the outputs current.

* merge: the state is the newest lease per MAC seen so far (top-1 by lease
  time, then lowest seq), which is associative, so any split of the stream
  and any restart give the batch result.  A MAC gets the uid of its device when
  it is first seen and keeps it, so memberships added between two batches stay
  valid.  Devices are re-merged from the stored table each batch; no watermark
  is used, because reservations carry 1970 lease times and late entries must
  still count.
* live counts and sessions: exact copies are dropped with
  ``dropDuplicatesWithinWatermark`` on a 10-day event-time watermark, so
  entries up to 10 days late are counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.config import DEFAULT_AS_OF
from leaselens.functions.columns import fold
from leaselens.operators import ingest, mappings, status, timeline, vendors
from leaselens.operators.history import SESSION_GAP_SECONDS, hour_window, not_blank
from leaselens.operators.keys import assign_new_keys, max_key
from leaselens.operators.sequences import sessions
from leaselens.plans.sync import export_documents
from leaselens.sources.responses import (
    ARRIVAL,
    parse_lease_responses,
    read_system_responses,
    response_leases,
    system_response_faults,
)
from leaselens.sources.tables import DEVICES, SCHEMAS
from leaselens.streaming.state import ChangeLog, SnapshotState

# a little above the ten days that entries may be late, so that the last moment counts
LATE_TOLERANCE = "11 days"

NEWEST_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("ip_num", T.LongType()), T.StructField("hostname", T.StringType()),
    T.StructField("lease_time", T.TimestampNTZType()), T.StructField("interface", T.StringType()),
    T.StructField("firewall_id", T.LongType()), T.StructField("uid", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("event_hour", T.TimestampType()),
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("interface", T.StringType()),
    T.StructField("mac", T.StringType()), T.StructField("entries", T.LongType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("observations", T.LongType()),
    T.StructField("interfaces", T.ArrayType(T.StringType())),
])
ADDRESS_REPORT_SCHEMA = T.StructType([
    T.StructField("firewall_id", T.LongType()), T.StructField("ip_num", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()), T.StructField("lease", T.StructType([
        T.StructField("lease_time", T.TimestampNTZType()), T.StructField("order", T.LongType()),
        T.StructField("mac", T.StringType()), T.StructField("hostname", T.StringType())])),
])
STATUS_SCHEMA = SCHEMAS["firewall_status"]
REPORT_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("firewall_id", T.LongType()),
     T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(f.name, T.StringType()) for f in STATUS_SCHEMA.fields[2:]])


def _start(spark: SparkSession, writer, state_partitions: int | None = None):
    """Start a query whose state has ``state_partitions`` partitions.

    A streaming query runs on a copy of the session taken when it starts, and
    its stateful operators keep the shuffle-partition count of that moment
    (recorded in the checkpoint, so a restart keeps it).  The count defaults
    to the cluster's parallelism instead of the session's batch setting; the
    session's own setting is restored right after the start.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    writer = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    _start(stream.sparkSession, writer).awaitTermination()


def _read_stream(spark: SparkSession, source: str, schema: T.StructType,
                 files_per_batch: int | None) -> DataFrame:
    """A file stream; without ``files_per_batch`` a micro-batch takes every new file.

    Streams with a watermark need that: files of one arrival range are in no
    order, and the watermark of one must not drop the rows of the next.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _once_per_seq(rows: DataFrame, keep_event_time: bool = False) -> DataFrame:
    """Drop copies of an entry that arrive within the late tolerance.

    Watermarks need a zoned timestamp, so the event time is ``polled_at``
    read in the session zone (UTC for the service).
    """
    out = (rows.withColumn("_event_time", F.col("polled_at").cast("timestamp"))
           .withWatermark("_event_time", LATE_TOLERANCE)
           .dropDuplicatesWithinWatermark(["seq"]))
    return out if keep_event_time else out.drop("_event_time")


def _own_uids(prev: DataFrame, devices: DataFrame) -> DataFrame:
    """mac and uid of ``prev`` without the uids that ``devices`` has given to another MAC.

    The stored table may gain devices between two runs of a stream, under uids
    that the stream had given to MACs of its own.
    """
    owners = devices.select("uid", fold("mac").alias("_owner"))
    return (prev.select("mac", "uid").join(owners, "uid", "left")
            .where(F.col("_owner").isNull() | (F.col("_owner") == F.col("mac"))).select("mac", "uid"))


def _newest_so_far(prev: DataFrame, leases: DataFrame, base: int, devices: DataFrame) -> DataFrame:
    """The newest lease per MAC, with the uid its device has or will have if it is new.

    A MAC of an earlier batch keeps its uid unless another device holds it by
    now; the others get uids above every one given so far.
    """
    held = _own_uids(prev, devices)
    newest = ingest.newest_lease_per_mac(
        prev.drop("uid").unionByName(leases.select(*prev.drop("uid").columns))).join(held, "mac", "left")
    numbered = assign_new_keys(newest, max(base, max_key((prev, "uid"))),
                               [F.col("uid").isNotNull(), "seq", "mac"], key="_uid")
    return numbered.withColumn("uid", F.coalesce("uid", "_uid")).drop("_uid")


def merge_leases_stream(spark: SparkSession, source: str, devices: DataFrame,
                        members: DataFrame, work_dir: str, checkpoint: str,
                        files_per_batch: int = 1, as_of=DEFAULT_AS_OF,
                        device_groups: DataFrame | None = None) -> DataFrame:
    """Merge a lease-log file stream into ``devices``; returns the final devices.

    Per batch: rejects are quarantined, the newest-lease state is advanced,
    devices are re-merged and written.  With ``device_groups`` an update
    document is also written per batch.
    """
    newest_state = SnapshotState(spark, f"{work_dir}/newest", NEWEST_SCHEMA)
    device_state = SnapshotState(spark, f"{work_dir}/devices", DEVICES)
    base = max_key((devices, "uid"), (members, "device_uid"))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = ingest.newest_and_rejected(ingest.classified_rows(df)).persist()
        leases, rejects = ingest.split_classified(rows)
        rejects.write.parquet(f"{work_dir}/quarantine/batch={batch_id}/{_attempt()}")
        newest = newest_state.write(
            _newest_so_far(newest_state.read_before(batch_id), leases, base, devices), batch_id)
        rows.unpersist()
        merged = device_state.write(ingest.merge_leases(devices, newest), batch_id)
        if device_groups is not None:
            docs = export_documents(merged, device_groups, members, as_of)
            docs.select("document").write.text(
                f"{work_dir}/documents/batch={batch_id}/{_attempt()}")

    _run(_read_stream(spark, source, SCHEMAS["lease_log"], files_per_batch), batch, checkpoint)
    return device_state.read_latest()


def login_mappings_stream(spark: SparkSession, source: str, devices: DataFrame,
                          members: DataFrame, device_groups: DataFrame, work_dir: str,
                          checkpoint: str, files_per_batch: int = 1,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep devices merged and write an update document per batch; final mappings."""
    final = merge_leases_stream(spark, source, devices, members, work_dir, checkpoint,
                                files_per_batch, as_of, device_groups)
    return mappings.login_mappings(final, as_of)


def _attempt() -> str:
    return uuid.uuid4().hex


RESPONSE_NEWEST_SCHEMA = T.StructType([
    T.StructField(f.name, ARRIVAL if f.name == "seq" else f.dataType) for f in NEWEST_SCHEMA.fields])


def sync_responses_stream(spark: SparkSession, source: str, devices: DataFrame,
                          members: DataFrame, registry: DataFrame, work_dir: str,
                          checkpoint: str, device_groups: DataFrame | None = None,
                          files_per_batch: int = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Continuous collection from saved poll responses; returns the final devices.

    Per batch: malformed or failed responses and bad entries are quarantined,
    the newest-lease state advances, devices are re-merged from the stored
    table, vendors are filled, and a devices snapshot and an update document
    are written.
    """
    newest_state = SnapshotState(spark, f"{work_dir}/newest", RESPONSE_NEWEST_SCHEMA)
    device_state = SnapshotState(spark, f"{work_dir}/devices", DEVICES)
    base = max_key((devices, "uid"), (members, "device_uid"))

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_lease_responses(df)
        parsed.where(F.col("fault").isNotNull()).select("response_id", "fault").write.parquet(
            f"{work_dir}/quarantine/responses/batch={batch_id}/{_attempt()}")
        rows = ingest.newest_and_rejected(ingest.classified_rows(response_leases(df))).persist()
        leases, rejects = ingest.split_classified(rows)
        rejects.write.parquet(f"{work_dir}/quarantine/entries/batch={batch_id}/{_attempt()}")
        newest = newest_state.write(
            _newest_so_far(newest_state.read_before(batch_id), leases, base, devices), batch_id)
        rows.unpersist()
        merged = ingest.merge_leases(devices, newest)
        out = device_state.write(vendors.enrich_vendors(merged, registry), batch_id)
        if device_groups is not None:
            export_documents(out, device_groups, members, as_of).select("document").write.text(
                f"{work_dir}/documents/batch={batch_id}/{_attempt()}")

    _run(_read_stream(spark, source, SCHEMAS["lease_responses"], files_per_batch), batch,
         checkpoint)
    return device_state.read_latest()


def active_devices_hourly_stream(spark: SparkSession, source: str, work_dir: str,
                                 checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Live hourly distinct devices per interface; returns the final counts.

    Spark's state store keeps the row count per (hour, interface, MAC) of a
    windowed aggregation with a 10-day watermark; in update mode each batch
    emits only the counts it changed, which are appended to a change log.
    """
    changes = ChangeLog(spark, f"{work_dir}/hourly_changes", HOURLY_SCHEMA,
                        ["event_hour", "window_start", "interface", "mac"])
    rows = ingest.typed_leases(_read_stream(spark, source, SCHEMAS["lease_log"], files_per_batch))
    # The event-time window lets the state store evict old hours; the
    # wall-clock hour (no time zone) is what the counts are reported by.
    counts = (
        _once_per_seq(rows, keep_event_time=True)
        .groupBy(F.window("_event_time", "1 hour"), hour_window().alias("window_start"),
                 "interface", "mac")
        .agg(F.count("*").alias("entries"))
        .select(F.col("window.start").alias("event_hour"), "window_start",
                "interface", "mac", "entries")
    )
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: changes.write(df, batch_id))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    _start(spark, writer).awaitTermination()
    # a key has one row per batch, so its latest count needs no join
    latest = changes.rows().groupBy(*changes.key).agg(F.max_by("entries", "_batch").alias("entries"))
    per_mac = latest.groupBy("window_start", "interface", "mac").agg(F.sum("entries").alias("entries"))
    return per_mac.groupBy("window_start", "interface").agg(
        F.count(F.when(not_blank(), 1)).alias("macs"), F.sum("entries").alias("entries"))


def merge_sessions(sess: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge overlapping or close (gap <= ``gap_seconds``) sessions of each MAC."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    w = Window.partitionBy("mac").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("session_start") > reach + gap), 1).otherwise(0)
    grouped = sess.withColumn("_s", starts).withColumn(
        "_g", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("mac", "_g").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("observations").alias("observations"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("interfaces")))).alias("interfaces"),
    ).drop("_g")


def presence_sessions_stream(spark: SparkSession, source: str, work_dir: str,
                             checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Live presence sessions per MAC; a batch writes only the sessions of the MACs it saw."""
    log = ChangeLog(spark, f"{work_dir}/session_changes", SESSION_SCHEMA, ["mac"])
    rows = ingest.typed_leases(_read_stream(spark, source, SCHEMAS["lease_log"], files_per_batch))
    deduped = _once_per_seq(rows.where(not_blank()))

    def batch(df: DataFrame, batch_id: int) -> None:
        new = sessions(df, "mac", SESSION_GAP_SECONDS, collect="interface").select(
            "mac", "session_start", "session_end", "observations",
            F.col("distinct_interface").alias("interfaces")).persist()
        before = log.current(batch_id).join(new.select("mac").distinct(), "mac", "left_semi")
        log.write(merge_sessions(before.unionByName(new)), batch_id)
        new.unpersist()

    _run(deduped, batch, checkpoint)
    return log.current().select(
        "mac", "session_start", "session_end", "observations",
        F.size("interfaces").alias("interfaces"))


def identity_timeline_stream(spark: SparkSession, source: str, devices: DataFrame, work_dir: str,
                             checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Follow which name each firewall held for an address; returns the timeline so far.

    A batch adds the reports of its own polls.  Late entries count at the time
    of their poll, so the timeline is drawn from all reports when it is read.
    """
    log = ChangeLog(spark, f"{work_dir}/address_reports", ADDRESS_REPORT_SCHEMA, ["firewall_id", "ip_num", "polled_at"])

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(timeline.address_reports(ingest.typed_leases(df)), batch_id)

    _run(_read_stream(spark, source, SCHEMAS["lease_log"], files_per_batch), batch, checkpoint)
    reports = log.rows().groupBy("firewall_id", "ip_num", "polled_at").agg(F.max("lease").alias("lease"))
    return timeline.identity_timeline(reports, devices)


def firewall_status_stream(spark: SparkSession, source: str, firewall_status: DataFrame,
                           work_dir: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep stored status current from a stream of system reports."""
    state = SnapshotState(spark, f"{work_dir}/latest_reports", REPORT_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        saved = df.persist()
        system_response_faults(saved).write.parquet(
            f"{work_dir}/quarantine/batch={batch_id}/{_attempt()}")
        reports = read_system_responses(saved)
        state.write(status.latest_report(state.read_before(batch_id).unionByName(reports)),
                    batch_id)
        saved.unpersist()

    _run(_read_stream(spark, source, SCHEMAS["system_responses"], files_per_batch), batch,
         checkpoint)
    return status.refresh_firewall_status(firewall_status, state.read_latest())
