"""Session helpers: building a session for scripts, and finding the shared work folder.

Intermediate tables (staged merges, stream checkpoints, scratch stores) live
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  A folder of our own is only created when that setting is
unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "marginlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings this library is tuned for; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs locally, a fresh local folder is created and
    registered; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="marginlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside delete their shuffle files as they end, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, over as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark would merge tasks up to a compressed size, which says little about the memory
    that sums by key need.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    Used before iterative work (model fitting) and before overwriting a table
    that ``df`` was read from.  The files survive executor loss, so what was
    shuffled for them is deleted at once.
    """
    checkpoint_root(df.sparkSession)
    with _shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)
