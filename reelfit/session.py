"""Spark session helpers and the shared folder that jobs write to.

Jobs that materialise intermediate tables (effect tables, split tables,
streaming progress) write below the shared folder named by the session setting
``spark.checkpoint.dir``; on a cluster this must be a distributed file system
that every executor can reach.  A fresh sub-folder is taken for every run, so
a run never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
# Shuffle partitions of a local session when none is given.
LOCAL_SHUFFLE_PARTITIONS = 8


def build_session(
    master: str = "local[*]",
    app_name: str = "reelfit",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive query execution re-plans joins and shuffle partition counts from
    runtime sizes and splits skewed join partitions; the jobs rely on it for
    hot items and hot users.  Shuffles start from ``shuffle_partitions`` and
    are coalesced towards ``ADVISORY_PARTITION_BYTES`` per partition; on a
    cluster leave it unset to keep the cluster's setting, which should be
    sized to the largest shuffle (about its bytes / 256 MiB).  A local
    master without a value gets ``LOCAL_SHUFFLE_PARTITIONS``.
    ``checkpoint_dir`` is applied only when the environment does not
    already name one.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = LOCAL_SHUFFLE_PARTITIONS
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Archive contents cross to Python in Arrow batches; bound them by bytes.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder_or_none(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for materialised tables.

    On a cluster it must be set (``spark.checkpoint.dir``).  A session with a
    local master and no setting gets a new folder of its own, since all its
    executors share the one machine.
    """
    folder = shared_folder_or_none(spark)
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reelfit-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = shared_folder_or_none(spark)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/reelfit-runs/{job_name}-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later stages start from the written files
    instead of recomputing the plan, and survive the loss of executors.  The
    table is read with the schema it was written with, so partition columns
    keep their types and an empty table reads back.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.select(*df.columns) if partition_by else table


def write_observed(df: DataFrame, path: str, **metrics) -> tuple[DataFrame, dict]:
    """Write ``df`` as :func:`write_table` does, computing aggregate ``metrics`` in the same job.

    ``metrics`` maps names to aggregate columns; they are observed while the
    rows are written, so they cost no extra pass.  Returns the table read
    back and the metric values.
    """
    observation = Observation(f"metrics-{uuid.uuid4().hex}")
    observed = df.observe(observation, *[column.alias(name) for name, column in metrics.items()])
    table = write_table(observed, path)
    return table, dict(observation.get)


def write_measured(
    df: DataFrame, path: str, text_columns: tuple[str, ...] = ()
) -> tuple[DataFrame, int, int]:
    """Write ``df`` as :func:`write_table` does and measure it in the same job.

    Returns the table read back, its row count and the UTF-8 bytes of
    ``text_columns``.
    """
    text = F.lit(0).cast("long")
    for c in text_columns:
        text = text + F.coalesce(F.octet_length(c), F.lit(0))
    table, measures = write_observed(df, path, rows=F.count(F.lit(1)), text=F.sum(text))
    return table, int(measures["rows"] or 0), int(measures["text"] or 0)
