"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Streaming state (record ids awaiting de-duplication, running sums per stay) lives in RocksDB
# on local disk instead of the executor heap, without a look-up per write to count its rows.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast of small shuffle outputs, skew-join splitting, partition
# coalescing), disk-backed streaming state and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
}

# Optional session setting naming the folder job outputs go to.
OUTPUT_DIR_CONF = "wardflow.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wardflow") -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, whatever the session's own settings."""
    own = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in own.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster must name one in spark.checkpoint.dir. Only a local session
    without one gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="wardflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: wardflow.output.dir, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/wardflow-output"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job writes to: `out_dir` when given, else one under the output root."""
    return out_dir.rstrip("/") if out_dir else f"{output_root(spark)}/{job}"


def new_version() -> str:
    """A sortable, unique version name: UTC time to the millisecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")[:-3]
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
