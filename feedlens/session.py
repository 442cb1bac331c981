"""Session settings and shared storage locations.

Jobs never read the wall clock and never pick a machine-local folder: every
output location is either passed in or derived from settings the cluster already
shares (``spark.checkpoint.dir`` for lineage cuts and stream checkpoints,
``spark.sql.warehouse.dir`` for output tables).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Settings a session for these jobs should carry.  AQE re-plans joins from
#: runtime sizes (broadcasting only sides that turn out small) and splits skewed
#: shuffle partitions, which the feed log needs: one bot account holds about a
#: tenth of all rows and one pinned post about 7%.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "feedlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads.

    Other errors, such as a store that can't be reached, are raised.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder; raises if there is nothing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse, the shared home of managed output tables."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  Only when it is unset is a
    folder under the warehouse chosen and registered, so that ``checkpoint()``
    and stream checkpoints still land on shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    fallback = _join(warehouse_dir(spark), "_checkpoints")
    if fallback.startswith(("file:", "/")) and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def source_tag(*sources: str) -> str:
    """Short stable tag naming a set of input locations.

    Output tables and stream checkpoints default to a folder per input, so runs
    over different logs never mix their state.
    """
    digest = hashlib.sha1("\n".join(sources).encode("utf-8")).hexdigest()
    return digest[:12]


def default_output_dir(spark: SparkSession, job: str, *sources: str) -> str:
    """Default output folder of ``job`` for the given inputs, under the warehouse."""
    return _join(warehouse_dir(spark), "feedlens", source_tag(*sources), job)
