"""Explicit schemas of the service's tables, and typed Parquet I/O.

Tables are always read with an explicit schema: no inference, no schema
drift.  A table that is absent loads empty, so a first run starts from
nothing.  Writes go to new folders (snapshots); a snapshot is never
overwritten in place, because Spark cannot overwrite a path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS, _I = T.StringType(), T.LongType(), T.TimestampNTZType(), T.IntegerType()

STATUS_FIELDS = [
    "hostname", "uptime", "model", "serial", "swversion", "appversion",
    "avversion", "threatversion", "wildfireversion", "appdate", "avdate",
    "threatdate", "wildfiredate",
]


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICES = _struct(
    ("uid", _L), ("mac", _S), ("vendor", _S), ("ip_num", _L), ("hostname", _S),
    ("display_name", _S), ("lease_time", _TS), ("source", _S),
)
DEVICE_COLUMNS = [f.name for f in DEVICES.fields]

SCHEMAS: dict[str, T.StructType] = {
    "lease_log": _struct(
        ("seq", _L), ("poll_id", _L), ("firewall_id", _L), ("polled_at", _TS),
        ("interface", _S), ("ip", _S), ("mac", _S), ("hostname", _S),
        ("leasetime", _S),
    ),
    "lease_responses": _struct(
        ("response_id", _L), ("firewall_id", _L), ("received_at", _TS),
        ("interface", _S), ("body", _S),
    ),
    "devices": DEVICES,
    "device_groups": _struct(("uid", _L), ("group_name", _S), ("description", _S)),
    "group_members": _struct(("uid", _L), ("device_uid", _L), ("group_uid", _L)),
    "device_changes": _struct(
        ("seq", _L), ("action", _S), ("uid", _L), ("display_name", _S), ("ip", _S),
        ("hostname", _S), ("submitted_at", _TS),
    ),
    "group_changes": _struct(
        ("seq", _L), ("action", _S), ("uid", _L), ("group_name", _S),
        ("description", _S), ("submitted_at", _TS),
    ),
    "member_changes": _struct(
        ("seq", _L), ("action", _S), ("uid", _L), ("group_uid", _L),
        ("device_uid", _L), ("submitted_at", _TS),
    ),
    "system_responses": _struct(
        ("report_id", _L), ("firewall_id", _L), ("received_at", _TS), ("body", _S),
    ),
    "firewall_status": _struct(
        ("uid", _L), ("firewall_id", _L), *[(f, _S) for f in STATUS_FIELDS]
    ),
    "oui_registry": _struct(("prefix", _S), ("vendor", _S)),
    "interface_pools": _struct(
        ("pool_id", _L), ("firewall_id", _L), ("interface", _S), ("first_ip", _S), ("last_ip", _S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema; an absent table loads empty."""
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {n: read_table(spark, tables_dir, n) for n in (names or SCHEMAS)}


def write_table(df: DataFrame, path: str) -> str:
    """Write a snapshot to a new folder; fails rather than overwrite."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write several snapshots under one folder, one sub-folder per table."""
    return {n: write_table(df, table_path(out_dir, n)) for n, df in tables.items()}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan has fewer partitions than cores.

    A small table stored in a few large row groups is scanned by a few tasks,
    and the CPU-heavy parsing that follows would run on those few cores.  A
    large table already has many splits and is returned unchanged, so this
    never adds a shuffle at scale.  Hash partitioning (not round-robin) keeps
    the result deterministic without a sort.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
