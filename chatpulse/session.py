"""Session settings the jobs rely on, and the shared work folder for checkpoints.

Every job works in UTC (dates and hour buckets are UTC by definition) and parses
JSON with "last duplicate key wins", the way the chat producers' JSON libraries
behave. ``prepare`` applies both to an existing session without replacing it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job depends on to ``spark`` and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def arrow_batches(spark: SparkSession, size: str) -> Iterator[None]:
    """Jobs that run inside this block hand rows to Python functions in batches of about ``size``.

    Spark's own limit is a number of rows that suits narrow columns. Wide ones make
    batches of many megabytes, for which an executor needs memory outside its heap.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def filtered_joins(spark: SparkSession, keys: int) -> Iterator[None]:
    """Joins planned inside this block drop rows that match nothing before they shuffle them.

    Where one side of a join has a filter of its own, Spark can make a Bloom filter of that
    side's keys for the other one. By default it does so only for the largest scans. The filter
    takes 10 bits for each of ``keys`` expected keys, and 8 MB at most. Beyond that more
    rows pass it; the join's result is always the same. No side is broadcast, whatever its size.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter"
    keys = max(keys, 1)
    wanted = {f"{name}.enabled": "true", f"{name}.applicationSideScanSizeThreshold": "0",
              f"{name}.creationSideThreshold": str(2 ** 62), f"{name}.expectedNumItems": str(keys),
              f"{name}.maxNumItems": str(keys), f"{name}.numBits": str(10 * keys), f"{name}.maxNumBits": str(2 ** 26),
              "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def build_session(master: str = "local[*]", app: str = "chatpulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session for command-line runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; the
    jobs refuse to invent one. In local mode (tests, single-machine runs) an
    unset value is replaced by a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        sc = None
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="chatpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/chatpulse/{job}-{uuid.uuid4().hex[:12]}"
