"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "reelrank") -> SparkSession:
    """Create (or reuse) a session with AQE on, the UI off and UTC timestamps.

    On a cluster the launcher normally sets `spark.checkpoint.dir` to a shared folder;
    `checkpoint_dir` is only applied when that setting is absent.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (de-duplication keys) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        try:
            path = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            path = None
    return path or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the SparkContext.

    The folder comes from the session setting `spark.checkpoint.dir` (or one already
    registered on the SparkContext); jobs that cut lineage or keep streaming state
    write only below it. A local-mode session without one gets a fresh temporary
    folder; on a cluster the setting is required, since executors must share it.
    """
    path = _configured_dir(spark)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        import tempfile
        path = tempfile.mkdtemp(prefix="reelrank-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of `job`."""
    ensure_checkpoint_dir(spark)
    base = (spark.sparkContext.getCheckpointDir() or ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write `df` once as a Parquet table in a fresh folder below the shared
    checkpoint folder and return a DataFrame reading it back.

    Used to cut lineage or to share one result between several branches of a plan:
    unlike `checkpoint()`, the rows are computed once (no second pass to write
    them), and the written table is columnar and survives executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
