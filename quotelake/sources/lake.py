"""Lake tables addressed by path: ``<root>/<layer>/<name>``.

Tables are Parquet directories by default, or Delta when the Delta package is installed and
asked for (there is no silent fallback from Delta to Parquet). Writes go through Spark's own
writers:

* ``overwrite_table`` - replace a whole table (``mode('overwrite')``);
* ``append_table`` - add rows, earlier files untouched;
* ``overwrite_partitions`` - dynamic partition overwrite: only partitions present in the new
  rows are rewritten;
* ``replace_table`` - write a complete new version beside the table, check it, then swap it in
  with two renames, so readers never see a half-written table and a failed write leaves the old
  version in place. The replaced version is kept under ``<layer>/_previous/``. Delta tables are
  replaced by one overwrite commit instead.

The lake root comes from the session: ``quotelake.lake.root`` if set, else a folder under the
cluster's ``spark.checkpoint.dir``. Only when neither is set (a local run) is a scratch folder
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import importlib.util
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "quotelake.lake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a local scratch one only when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.getCheckpointDir() and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="quotelake-checkpoints-"))
    return (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake for this session."""
    return (spark.conf.get(LAKE_ROOT_CONF, None) or f"{checkpoint_dir(spark)}/quotelake-lake").rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the lake root for one run, so concurrent runs never share tables."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _check_format(fmt: str) -> None:
    if fmt == "delta" and importlib.util.find_spec("delta") is None:
        raise RuntimeError("format 'delta' was requested but the Delta package is not installed")


def _writer(df: DataFrame, fmt: str, mode: str, partition_by: Sequence[str]):
    """A writer for ``df``; partitioned writes are rebalanced on the partition columns first.

    The rebalance hint lets adaptive execution gather each partition value into few files and
    split a value that is too large for one task, instead of every task writing a file per value.
    """
    _check_format(fmt)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode(mode)
    return w.partitionBy(*partition_by) if partition_by else w


def overwrite_table(
    df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` to ``<root>/<layer>/<name>``, replacing whatever was there; returns the path."""
    path = table_path(root, layer, name)
    _writer(df, fmt, "overwrite", partition_by).save(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Append ``df`` to the table at ``path``; earlier rows are untouched."""
    _writer(df, fmt, "append", partition_by).save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> str:
    """Rewrite only the partitions of ``path`` that occur in ``df``; all others stay as they are."""
    _writer(df, fmt, "overwrite", partition_by).option("partitionOverwriteMode", "dynamic").save(path)
    return path


def read_table(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table at ``<root>/<layer>/<name>``."""
    return read_path(spark, table_path(root, layer, name), fmt)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()} if fs.exists(hpath) else set()


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created itself earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _parent_and_name(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write ``df`` as a complete new version and swap it in place of the table at ``path``.

    ``validate`` gets the written version before the swap and may raise to abandon it; the table
    is then unchanged. ``df`` may read the table at ``path``: the new version is written
    elsewhere first, so the plan never reads what it overwrites.
    """
    spark = df.sparkSession
    if fmt == "delta":
        # Delta commits an overwrite atomically through its log and reads a snapshot, so the new
        # version is checked first and then written in one commit.
        if validate is not None:
            validate(df)
        _writer(df, fmt, "overwrite", partition_by).save(path)
        return path
    parent, name = _parent_and_name(path)
    tag = uuid.uuid4().hex[:12]
    staging = f"{parent}/_staging/{name}-{tag}"
    _writer(df, fmt, "errorifexists", partition_by).save(staging)
    if validate is not None:
        try:
            validate(read_path(spark, staging, fmt))
        except Exception:
            remove_staging(spark, staging)
            raise
    fs, target = _fs(spark, path)
    _, staged = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    previous = None
    if fs.exists(target):
        previous = jvm.org.apache.hadoop.fs.Path(f"{parent}/_previous/{name}-{tag}")
        fs.mkdirs(previous.getParent())
        if not fs.rename(target, previous):
            raise RuntimeError(f"could not move the current version of {path} aside")
    else:
        fs.mkdirs(target.getParent())
    if not fs.rename(staged, target):
        if previous is not None:
            fs.rename(previous, target)
        raise RuntimeError(f"could not publish the new version of {path}; the table is left as it was")
    return path


def require_rows(what: str) -> Callable[[DataFrame], None]:
    """A ``validate`` hook that refuses an empty new version."""

    def check(df: DataFrame) -> None:
        if df.limit(1).count() == 0:
            raise RuntimeError(f"{what}: nothing to write, the table is left unchanged")

    return check
