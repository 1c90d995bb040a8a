"""Project tables: names, schemas, reading and writing.

Tables are folders of Parquet files.  The enriched table is partitioned by the
UTC calendar month of its events (``event_month``, the month's first day), so
a merge or a delete can skip months it does not concern; readers drop that
column again.  Months rather than days keep the file count low: late events
arrive up to months after they happened, so an incremental batch touches many
days but few months.

Parquet folders have no transactions; ``sources.rewrite`` replaces rows in a
way that survives a stop.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENRICHED_COLUMNS = [
    "ip_address",
    "gamer_name",
    "game_event_name",
    "game_event_utc",
    "city",
    "region",
    "country",
    "gamer_ltz_name",
    "game_event_ltz",
    "dow_name",
    "tod_name",
]

ENRICHED_SCHEMA = (
    "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, "
    "city string, region string, country string, gamer_ltz_name string, "
    "game_event_ltz timestamp_ntz, dow_name string, tod_name string"
)

LANDING_COLUMNS = [
    "log_file_name",
    "log_file_row_id",
    "load_ltz",
    "datetime_iso8601",
    "user_event",
    "user_login",
    "ip_address",
]

LANDING_SCHEMA = (
    "log_file_name string, log_file_row_id bigint, load_ltz timestamp, "
    "datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string"
)

STAGE_LINE_SCHEMA = "file_name string, file_row bigint, file_modified timestamp, raw_log string"

# The event key of the enriched table and its counterpart in the landing table.
EVENT_KEY = ["gamer_name", "game_event_utc", "game_event_name"]
LANDING_EVENT_KEY = ["user_login", "datetime_iso8601", "user_event"]

PARTITION_COLUMN = "event_month"
# Second partition level: which write produced the rows ('base' for a full
# rewrite).  A streaming batch writes under its own id with dynamic partition
# overwrite, so replaying the batch replaces its own rows instead of adding
# them again.
LOAD_COLUMN = "load_id"
BASE_LOAD = "base"
# The name that Spark gives to the partition folder of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no checkpoint folder configured, a temporary one is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/logloom/{purpose}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (its ``_SUCCESS`` marker or files)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of the ``column=value`` folders directly under ``path`` that hold data files.

    Reads the folder listing only (the same listing Spark makes to read the
    table); it never opens a data file.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    prefix = f"{column}="
    values = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            files = fs.listStatus(status.getPath())
            if any(f.isFile() and not f.getPath().getName().startswith(("_", ".")) for f in files):
                values.add(unquote(name[len(prefix):]))
    return values


START_MARK = "_started-"


def mark_start(spark: SparkSession, path: str, load_id: str) -> None:
    """Leave an empty file under ``path`` that says that a load began; readers skip it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{START_MARK}{load_id}")
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()


def marked_starts(spark: SparkSession, path: str) -> set[str]:
    """Ids of the loads that ``mark_start`` noted under ``path``."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return {name[len(START_MARK) :] for name in names if name.startswith(START_MARK)}


def finished_writes(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of the ``column=value`` folders under ``path`` whose write ran to its end."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{column}=*/_SUCCESS")
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath)
    return {unquote(status.getPath().getParent().getName().partition("=")[2]) for status in found or []}


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging copies)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def with_event_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.trunc(F.to_date("game_event_utc"), "month"))


def write_enriched(df: DataFrame, path: str, mode: str, load_id: str = BASE_LOAD, replace_load: bool = False) -> None:
    """Write enriched rows partitioned by UTC event month and load id.

    ``replace_load=True`` overwrites only the partitions of ``load_id``
    (dynamic partition overwrite), which makes rewriting one load idempotent.
    The rebalance hint lets adaptive execution split a busy month over several
    tasks and merge quiet ones, instead of one task per month.
    """
    w = (
        with_event_month(df.select(*ENRICHED_COLUMNS))
        .withColumn(LOAD_COLUMN, F.lit(load_id))
        .hint("rebalance", PARTITION_COLUMN)
        .write
    )
    if replace_load:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode(mode)
    w.partitionBy(PARTITION_COLUMN, LOAD_COLUMN).parquet(path)


def read_enriched(
    spark: SparkSession, path: str, exclude_load: str | None = None, with_month: bool = False
) -> DataFrame:
    """The enriched rows at ``path``; ``exclude_load`` leaves out one load's rows.

    ``with_month=True`` keeps the ``event_month`` partition column, so joins on
    it can prune months.
    """
    df = spark.read.schema(ENRICHED_SCHEMA + ", event_month date, load_id string").parquet(path)
    if exclude_load is not None:
        df = df.where(F.col(LOAD_COLUMN) != F.lit(exclude_load))
    return df.select(*ENRICHED_COLUMNS, *([PARTITION_COLUMN] if with_month else []))


def event_month(df: DataFrame) -> Column:
    """The partition value (first day of the UTC month) of each enriched row."""
    return F.trunc(F.to_date(df["game_event_utc"]), "month")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The enriched rows at ``path`` with the partition columns ``event_month`` and ``load_id``."""
    return spark.read.schema(f"{ENRICHED_SCHEMA}, {PARTITION_COLUMN} date, {LOAD_COLUMN} string").parquet(path)


def copy_enriched(spark: SparkSession, source: DataFrame, path: str) -> None:
    """Create a new enriched table at ``path``; fail if it already exists."""
    write_enriched(source, path, "errorifexists")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_COLUMNS)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger inputs are left to the planner, which then shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
