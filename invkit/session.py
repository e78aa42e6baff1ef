"""Session helpers: building a session, choosing output folders, run times."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Settings the jobs rely on. Duplicate JSON keys resolve to the last one, as
#: Python's json module does; timestamps render in UTC.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Rows and bytes handed to a Python task at a time. Objects and documents vary
#: from nothing to megabytes, so a batch is bounded by both.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    BATCH_BYTES_KEY: 16 * 1024 * 1024,
}

#: Conf key naming the folder where jobs write their tables when no path is given.
WAREHOUSE_KEY = "invkit.warehouse.dir"
#: Conf key holding the run time (UTC, "YYYY-MM-DD HH:MM:SS") of registered jobs.
RUN_TS_KEY = "invkit.run_ts"
#: Run time used when none is configured, so that reruns give identical tables.
PINNED_RUN_TS = "2024-02-01 00:00:00"


def build_session(master: str | None = None, shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName("invkit")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode every task runs inside the driver JVM.
            builder = builder.config("spark.driver.memory", conf.pop("driver_memory", "8g"))
    merged = {**DEFAULT_CONF, **REQUIRED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    merged.update(conf)
    for k, v in merged.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings every job depends on to an existing session."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def bound_batches(spark: SparkSession, most_bytes: int = BATCH_CONF[BATCH_BYTES_KEY]) -> None:
    """Lower the session's Arrow batch limits to values that long texts fit in."""
    ensure_conf(spark)
    for key, most in {**BATCH_CONF, BATCH_BYTES_KEY: most_bytes}.items():
        current = spark.conf.get(key, None)
        if current is None or not current.isdigit() or not 0 < int(current) <= most:
            spark.conf.set(key, str(most))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. Where a local session has none, a fresh
    folder is made and registered. On a cluster that is an error: executors
    would each write to a disk of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="invkit-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their layers when no path is passed."""
    configured = spark.conf.get(WAREHOUSE_KEY, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_root(spark).rstrip("/"), "invkit-warehouse")
    spark.conf.set(WAREHOUSE_KEY, root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the warehouse for one run of a job."""
    return f"{warehouse_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def run_ts_of(spark: SparkSession) -> str:
    """Run time for registered jobs: the configured one, else the pinned one."""
    return spark.conf.get(RUN_TS_KEY, None) or PINNED_RUN_TS


def to_utc_datetime(run_ts) -> _dt.datetime:
    if run_ts is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    if isinstance(run_ts, _dt.datetime):
        return run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=_dt.timezone.utc)
    text = str(run_ts).strip().replace("T", " ").rstrip("Z")
    return _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)


def ts_literal(run_ts) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    when = to_utc_datetime(run_ts)
    micros = int(when.timestamp()) * 1_000_000 + when.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC") if spark else "UTC"
    if zone in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, zone))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)
