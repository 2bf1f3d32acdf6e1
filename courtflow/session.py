"""Spark session settings and the shared work folder.

Jobs that write intermediate or stored tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Library code never invents a
machine-local folder; callers that run without a cluster setting (tests, a
laptop) choose one and pass it in through :func:`ensure_work_dir`.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions and coalesces tiny shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # A union of equally hash-partitioned inputs must not be reported as
    # keeping that partitioning: it has twice the partitions, and an
    # aggregate placed on top of it would see a key in two tasks.
    "spark.sql.unionOutputPartitioning": "false",
    # Joins keyed by (game_id, ...) reuse the events' game_id partitioning
    # instead of reshuffling the large side on the full key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app_name: str = "courtflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings above to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_work_dir(spark: SparkSession, fallback: str) -> str:
    """Return the shared work folder, setting ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared work folder for one job's output."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; call ensure_work_dir first")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def work_root(spark: SparkSession) -> str:
    """The folder jobs write their tables under.

    On a cluster this is ``spark.checkpoint.dir`` and must be set.  A local
    session without it gets a fresh folder of its own (one per session).
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    return ensure_work_dir(spark, tempfile.mkdtemp(prefix="courtflow-"))


@contextmanager
def fixed_partitioning(spark: SparkSession):
    """Plan the enclosed steps without adaptive execution.

    An adaptive plan reports no output partitioning until it has run, so a
    checkpoint or cache made under it forgets that its rows are already
    hash-partitioned and every later join re-shuffles them.  Planned without
    it, the stored frame keeps its partitioning.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# Compressed input bytes per partition of the per-game pipeline.  Exploding
# plays into player rows multiplies the data about tenfold after the shuffle,
# so partitions are sized from the input rather than merged adaptively.  The sorts and
# windows over player rows hold 300 to 500 times these bytes in a task's memory.
INPUT_BYTES_PER_PARTITION = 4 * 1024 * 1024


def input_bytes(df) -> int:
    """Total size of the files ``df`` scans (file listing only, no data read)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def partitions_for(df, share: float = 1.0, bytes_per_partition: int = INPUT_BYTES_PER_PARTITION) -> int:
    """Partitions for per-game work over a ``share`` of ``df``: one per
    ``bytes_per_partition`` of input, and never fewer than
    ``spark.sql.shuffle.partitions``."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, ceil(share * input_bytes(df) / bytes_per_partition))
