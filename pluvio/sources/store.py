"""Where jobs write their tables, and the shared folder for checkpoints.

Output tables live under a base folder taken, in order, from an explicit
argument, the session setting ``pluvio.output.dir`` or the session's
``spark.sql.warehouse.dir``. Each input folder gets its own namespace below the
base, so jobs over different datasets never read each other's tables.
Stream checkpoints and lineage cuts go to the folder named by
``spark.checkpoint.dir``; only when a session leaves it unset is a folder under
the output base used instead.
"""

from __future__ import annotations

import hashlib
import posixpath

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

OUTPUT_DIR_CONF = "pluvio.output.dir"


def _strip(uri: str) -> str:
    return uri.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for an input folder: its base name and a path hash."""
    norm = _strip(data_dir)
    base = posixpath.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def output_base(spark: SparkSession, out_dir: str | None = None) -> str:
    if out_dir:
        return _strip(out_dir)
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return _strip(conf)
    return posixpath.join(_strip(spark.conf.get("spark.sql.warehouse.dir")), "pluvio")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set for the session if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip(current)
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = posixpath.join(output_base(spark), "_checkpoints")
    sc.setCheckpointDir(conf)
    return _strip(sc.getCheckpointDir() or conf)


class Outputs:
    """Table locations of one job run over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.root = posixpath.join(output_base(spark, out_dir), dataset_tag(data_dir))

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def stream_state(self, name: str) -> str:
        """Folder for a stream's checkpoint; kept beside its output tables."""
        return posixpath.join(self.root, "_streams", name)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when a finished (non-partition-overwrite) Spark write is present at `path`."""
    p, fs = _fs_path(spark, posixpath.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing an earlier run's table at `path`."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_or_none(spark: SparkSession, path: str, require_success: bool = False) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is none.

    Tables maintained by partition overwrites carry no ``_SUCCESS`` marker, so
    by default any readable table counts; Spark's commit protocol only exposes
    files of committed writes. With `require_success`, only a table whose last
    full write finished counts.
    """
    if require_success:
        if not exists(spark, path):
            return None
    else:
        p, fs = _fs_path(spark, path)
        if not fs.exists(p):
            return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The finished table at `path` if there is one; otherwise `build()` it, write it there and read it back.

    A materialised summary: later runs reuse it unchanged instead of rebuilding.
    """
    existing = read_or_none(spark, path, require_success=True)
    if existing is not None:
        return existing
    write_table(build(), path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and continue from those files.

    For jobs that derive several outputs from the same expensive input (a
    de-duplicated archive): the shuffle runs once, later steps read the files,
    and a lost executor is recovered from shared storage, not by recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
