"""Comma-separated text outputs, their read-back, and run folders.

Outputs are folders of part files. Every run writes into a folder of its
own, so a plan never overwrites a path it is still reading.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make text output round-trip: quotes escaped by doubling,
# empty strings kept apart from nulls, leading/trailing spaces preserved.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


# Session setting that picks the codec of written text; gzip when unset.
COMPRESSION_CONF = "spark.tagflow.csv.compression"


def csv_compression(spark: SparkSession) -> str:
    """The codec for written text: the session's `spark.tagflow.csv.compression`,
    else gzip.

    gzip part files (`part-*.csv.gz`) open in any CSV tool; customer tables
    repeat most values, so they take about a sixth of the plain bytes. lz4
    (`part-*.csv.lz4`, Hadoop block framing) compresses about 2.5 times
    faster and reads back about twice as fast at roughly twice gzip's size,
    the better choice where only Spark or Hadoop tools read the output.
    "none" writes plain files."""
    return spark.conf.get(COMPRESSION_CONF, "gzip") or "gzip"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> str:
    """Write `df` as comma-separated text with a header.

    The codec is `compression` when given, else the session's setting (see
    `csv_compression`)."""
    codec = compression or csv_compression(df.sparkSession)
    writer = df.write.mode(mode).option("compression", codec)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


# Reading maps an unquoted empty field (a written null) to this marker and
# then to null, and a quoted empty field ("") to the empty string, so nulls
# and empty text stay apart. The marker holds NUL characters, which
# attribute text never carries.
_READ_NULL_MARKER = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by `write_csv` back with a declared schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    reader = reader.option("nullValue", _READ_NULL_MARKER).option("emptyValue", "")
    return reader.option("mode", "FAILFAST").option("enforceSchema", "false").csv(path)


def shared_dir(spark: SparkSession) -> str:
    """Folder the cluster shares for checkpoints and staged tables.

    Taken from the session (`spark.checkpoint.dir`). Only a local session
    without one gets a fresh folder of its own; a cluster session must name
    a shared folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="tagflow-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/tagflow-runs/{name}-{uuid.uuid4().hex[:12]}"


# Folders staged inside each open `passing_stages` block, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the tables staged inside the block at its end, but for those from
    `stage_last`; these go with the enclosing block, if there is one.

    For steps whose result is written inside the block: nothing may read the other
    tables afterwards.
    """
    made: list[str] = []
    before = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(before)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def stage(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and read it back.

    Cuts the lineage so a lost executor recomputes from the staged table, not
    from the raw extracts.
    """
    return _stage(df, spark, name, partition_by, _passing.get())


def stage_last(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Like `stage`, for a table that outlives the `passing_stages` block around it."""
    return _stage(df, spark, name, None, _passing.get()[:-1])


def _stage(df: DataFrame, spark: SparkSession, name: str, partition_by, blocks: tuple[list[str], ...]) -> DataFrame:
    path = new_run_dir(spark, name)
    if blocks:
        blocks[-1].append(path)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()) if fs.exists(root) else []


def new_version(place: str) -> str:
    """A folder for new content of the output kept at `place`.

    Each write has a folder of its own there; readers take the newest complete
    one (`latest_version`), so a write that stops halfway changes nothing."""
    return f"{place.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, place: str, last_part: str = "") -> str | None:
    """The newest complete folder that `new_version` named at `place`, if any.

    Content of several parts is complete when the part written last is."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    marker = f"{last_part}/_SUCCESS" if last_part else "_SUCCESS"
    versions = sorted((st.getPath().toString() for st in fs.listStatus(root)), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{v}/{marker}")), None)


def replace_table(df: DataFrame, place: str) -> DataFrame:
    """Write `df` as the new content of the table at `place` and read back what was
    written, also if another job replaces it meanwhile."""
    version = new_version(place)
    df.write.mode("error").parquet(version)
    return df.sparkSession.read.parquet(version)


def read_latest(spark: SparkSession, place: str) -> DataFrame:
    """The newest complete content of a table that `replace_table` writes."""
    version = latest_version(spark, place)
    if version is None:
        raise FileNotFoundError(f"no complete table at {place}")
    return spark.read.parquet(version)
