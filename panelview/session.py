"""Session settings and the shared folder for stored tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from real sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelview") -> SparkSession:
    """A local session for tests and trials, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables: ``spark.checkpoint.dir``.

    When the setting is unset on a local master (tests, trials) a fresh
    folder is made and set; on a cluster an unset setting is an error, since
    a machine-local folder would be lost with its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelview-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Layout version of stored tables; a change of layout starts new stores beside the old ones.
STORE_LAYOUT = "v2"


def store_path(spark: SparkSession, kind: str, source: str, root: str | None = None) -> str:
    """Folder of a stored table of ``kind`` built from the feeds at ``source``.

    Stores live under ``root`` when given, else in the shared folder.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = root.rstrip("/") if root else f"{shared_folder(spark)}/panelview"
    return f"{base}/{STORE_LAYOUT}/{kind}/{tag}"
