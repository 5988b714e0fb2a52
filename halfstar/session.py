"""Session settings and the workspace that holds derived tables.

Derived tables (clean ratings, splits, folds, fitted effects, tuning curves)
are written once under the session's checkpoint directory and read back by
every later job that needs them.  Writing them cuts the logical plan, makes a
lost executor cost a recomputation of one stage instead of the whole lineage,
and lets a stopped job resume: a table whose write finished is reused.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bump when the meaning of any derived table changes, so stale tables are not reused.
TABLE_FORMAT_VERSION = "3"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for: AQE with skew handling, UTC, no UI."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and derived tables.

    It is the folder of the setting itself, not the subfolder that Spark makes
    anew for each application, so a later application finds finished tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not root and own:
        root = own.rstrip("/").rpartition("/")[0]  # set by a call: the folder that the call named
    if not root:
        # Unset: use a folder under the SQL warehouse, if a cluster shares that.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not own:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _jfs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _jfs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jfs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jfs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, hpath = _jfs(spark, path)
    fs.delete(hpath, True)


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> list:
    """Number of files under each path and a checksum of their names, sizes and times, summed by Spark without reading the files."""
    out = []
    for p in paths:
        if path_exists(spark, p):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
            each = F.xxhash64("path", "length", "modificationTime")
            out.append([p, *files.agg(F.count("path"), F.bit_xor(each)).first()])
        else:
            out.append([p, None])
    return out


def _rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; False if the target is there already."""
    from py4j.protocol import Py4JJavaError

    fs, hpath = _jfs(spark, source)
    jvm = spark._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(hpath), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), options)
        return True
    except Py4JJavaError:
        if path_exists(spark, target):
            return False
        raise


@dataclass(frozen=True)
class Buckets:
    """Rows dealt to files by the hash of a key, so joins and sums by that key need no shuffle."""

    key: str
    count: int


def _new_table_name() -> str:
    """Spark keeps the layout of buckets in its catalog alone, so a table has a name there while it is opened."""
    return f"halfstar_{uuid.uuid4().hex}"


def read_buckets(spark: SparkSession, path: str, buckets: Buckets) -> DataFrame:
    """The table under ``path``, which was written with these buckets."""
    name, place = _new_table_name(), path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{c}` {kind}" for c, kind in spark.read.parquet(path).dtypes)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({buckets.key}) INTO {buckets.count} BUCKETS LOCATION '{place}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the files stay, as the table does not own them


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None, buckets: Buckets | None = None) -> bool:
    """Write ``df`` under a name of its own, then give it its final name, so
    ``path`` never holds half a table.  False if ``path`` was there already,
    which is then left as it is."""
    own = f"{path}-{uuid.uuid4().hex}"
    w = df.write.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if buckets:
        name = _new_table_name()
        w.bucketBy(buckets.count, buckets.key).format("parquet").option("path", own).saveAsTable(name)
        df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay, as the table does not own them
    else:
        w.parquet(own)
    return _rename_new(df.sparkSession, own, path)


class Workspace:
    """Named derived tables stored as Parquet under one folder.

    A table name is combined with a digest of the inputs it was built from and
    the parameters used, so a table is reused only for the same inputs.
    """

    def __init__(self, spark: SparkSession, inputs: Iterable[str] = (), root: str | None = None):
        self.spark = spark
        self.inputs = list(inputs)
        base = root or f"{checkpoint_root(spark)}/halfstar-tables"
        digest = hashlib.sha1(
            json.dumps([TABLE_FORMAT_VERSION, input_fingerprint(spark, self.inputs)]).encode()
        ).hexdigest()[:16]
        self.root = f"{base}/{digest}"

    def path(self, name: str, **params) -> str:
        if params:
            tag = hashlib.sha1(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:12]
            name = f"{name}-{tag}"
        return f"{self.root}/{name}"

    def is_complete(self, name: str, **params) -> bool:
        return path_exists(self.spark, self.path(name, **params) + "/_SUCCESS")

    def read(self, name: str, **params) -> DataFrame:
        path, buckets = self.path(name, **params), params.get("buckets")
        return read_buckets(self.spark, path, buckets) if buckets else self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, **params) -> DataFrame:
        """Write ``df`` and read it back.  Where another job has finished the same table meanwhile, that one is read."""
        write_new(df, self.path(name, **params), partition_by, params.get("buckets"))
        return self.read(name, **params)

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None,
              **params) -> DataFrame:
        """Reuse a finished table, or build, write and read it back.  The parameter ``buckets`` also sets its layout."""
        if self.is_complete(name, **params):
            return self.read(name, **params)
        return self.write(build(), name, partition_by=partition_by, **params)
