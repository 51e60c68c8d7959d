"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and partition
# counts from measured stage sizes, splits skewed partitions, and turns a join into a
# broadcast only when the materialized side is actually small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "bakeline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only when the
    session has none, as in a local test session, a fresh local folder is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="bakeline-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def list_in_few_tasks(spark: SparkSession) -> None:
    """From now on, let the session list many files in a few tasks for each core. By default Spark
    starts a task for each file named, up to 10,000, which takes longer than the listing."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(key, str(min(int(spark.conf.get(key, "10000")), 4 * spark.sparkContext.defaultParallelism)))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (as ``--py-files`` would) so Python
    helpers such as the header-cleaning UDF can run there. Done once per context."""
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="bakeline-pyfiles-"), "bakeline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _SHIPPED.add(app)
