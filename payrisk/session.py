"""Session settings and the shared storage root for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Temporary storage roots of local sessions that name none, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "payrisk", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the pipelines assume: UTC clock, adaptive execution, no UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root
    return spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be configured, since a machine-local folder is not
    visible to every executor.  Only a local-mode session without the setting
    gets a fresh folder of its own, the same one for as long as it runs.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="payrisk-")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared storage root when no folder is set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(spark)}/rdd-checkpoints")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/{purpose}/{uuid.uuid4().hex}"
