"""Constants and session settings shared by every job."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Lease time stored for entries that carry no lease time (firewall-side
# reservations).  It must survive exactly, so it is kept as TIMESTAMP_NTZ.
SENTINEL = "1970-01-01 00:00:01"

# Default clock for the export and retention jobs.  Time is always an explicit
# argument so that a rerun over the same tables gives the same answer.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# Freshness window of the export, and the two retention tiers, in the units the
# service uses (days, calendar months).
FRESH_DAYS = 7
SHORT_TIER_MONTHS = 1
LONG_TIER_MONTHS = 6


def as_of_text(as_of) -> str:
    """Normalise an ``as_of`` argument (text or datetime) to SQL literal text."""
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    return str(as_of)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for snapshots and lineage cuts.

    This is the folder named by ``spark.checkpoint.dir`` (or the one set on the
    SparkContext).  Only a local-mode session (tests, a laptop) without one
    gets a fresh temporary folder; on a cluster a machine-local folder would
    not be visible to other executors, so the setting is required there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx = spark.sparkContext
    ctx_dir = ctx.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if ctx.master.startswith("local"):
        ctx.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return ctx.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/leaselens/{job}/{uuid.uuid4().hex}"
