"""Session helpers: the shared work folder and input spreading."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    jobs that write intermediate tables fail loudly when neither is set rather
    than fall back to a machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and work tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/vitrine/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared checkpoint folder and
    read it back, so later stages start from the written files.

    A written table survives lost executors (unlike cached or locally
    checkpointed blocks) and gives the reader fresh file splits."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None, like: DataFrame | None = None) -> DataFrame:
    """Give a Python pass enough tasks.

    Small inputs arrive as one file with one row group, which Spark reads as one
    task; those are spread round-robin.  Large inputs already have many splits and
    are left alone, so the wide HTML column is never shuffled at scale.  ``like``
    names the plain table scan whose splits ``df`` keeps (e.g. through a
    broadcast semi-join); counting its splits lists files only, while counting
    those of ``df`` itself would run the broadcast side first."""
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if (like if like is not None else df).rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, once per application.

    Python functions that run in tasks are found by module name, so workers that
    have no copy installed need one; Spark serves the archive to every executor,
    including those that join later."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="package-")).resolve() / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
