"""Session helpers: a tuned local or cluster session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Row count from which a device id counts as a hot key in joins (see operators.skew).
HOT_KEY_ROWS_CONF = "hearthscope.skew.hotKeyRows"
HOT_KEY_ROWS_DEFAULT = 200_000
# Share of rows sampled to find hot keys; a key is hot when its sampled count reaches
# hotKeyRows x this share.
HOT_KEY_SAMPLE_CONF = "hearthscope.skew.sampleFraction"
HOT_KEY_SAMPLE_DEFAULT = 0.01
# Number of salt buckets a hot key's rows are spread over.
SALT_BUCKETS_CONF = "hearthscope.skew.saltBuckets"
SALT_BUCKETS_DEFAULT = 32


def build_session(master: str | None = None, app_name: str = "hearthscope", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with adaptive execution, skew-join splitting and UTC time.

    On a cluster leave ``master`` as None so the launcher decides. ``shuffle_partitions`` is
    only a starting width: adaptive execution coalesces small shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is configured.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a local-mode session
    without one gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthscope-ckpt-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables of one run, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh work folder and read back: each later use reads only
    the columns it needs and repeats none of the work behind them."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` with all rows of a ``key`` in one partition.

    Tables kept this way are joined and summed up per ``key`` without another shuffle. Spark remembers
    how a checkpoint is partitioned only when it is planned without adaptive execution, which is
    therefore off while this one is written.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def int_conf(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer setting from the session configuration."""
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def float_conf(spark: SparkSession, key: str, default: float) -> float:
    """Read a decimal setting from the session configuration."""
    value = spark.conf.get(key, None)
    return float(value) if value not in (None, "") else default
