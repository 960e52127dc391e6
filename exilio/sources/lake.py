"""Bronze, silver and gold storage on Parquet.

* Bronze: append-only snapshot history per dataset, one ``intakeDate``
  partition per intake stamp. A rerun of a stamp replaces only that partition's
  folder, so replays never double rows.
* Silver: one standardised snapshot per dataset, replaced whole.
* Gold: one KPI table per name, replaced whole.

Silver and gold tables are kept in versions: a table's folder has ``versions``,
one folder each, and ``current``, a record of which one readers get.

Row counts are observed during the write that consumes a table, so auditing
costs no extra job.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from exilio.functions.columns import stamp_to_int
from exilio.sources.datasets import Dataset

STAMP_COLUMN = "intakeDate"

log = logging.getLogger(__name__)


class SnapshotMissing(LookupError):
    """The requested intake stamp is not in a dataset's bronze history."""


class TableMissing(LookupError):
    """No complete version of a table has been stored."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A single-machine ``local`` session without one gets a fresh folder of its
    own; a cluster session without one is an error, since executors need a
    folder they all share.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as a reliable checkpoint in the shared folder and read it from there.

    Cuts lineage (a lost executor does not recompute the whole chain) and fixes
    the rows of a plan that would otherwise be evaluated more than once.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's lake, under the shared folder."""
    return f"{shared_folder(spark)}/exilio/{label}-{uuid.uuid4().hex[:12]}"


def bronze_path(bronze_root: str, dataset: Dataset) -> str:
    """One dataset's snapshot history under the bronze layer's root."""
    return f"{bronze_root}/{dataset.provider}/{dataset.entity}"


def silver_path(silver_root: str, dataset: Dataset) -> str:
    """One dataset's silver table under the silver layer's root."""
    return f"{silver_root}/{dataset.provider}_{dataset.entity}"


def gold_path(gold_root: str, name: str) -> str:
    """One KPI table under the gold layer's root."""
    return f"{gold_root}/{name}"


def stamp_rows(df: DataFrame, stamp: str | int) -> DataFrame:
    """Add the constant ``intakeDate`` stamp column."""
    return df.withColumn(STAMP_COLUMN, F.lit(stamp_to_int(stamp)).cast("int"))


def write_snapshot(df: DataFrame, path: str, stamp: str | int) -> None:
    """Add the rows of ``df`` to a bronze history as snapshot ``stamp``.

    The stamp's own folder is replaced whole, so an extract without rows leaves
    an empty snapshot, and other stamps are not touched.
    """
    (df.drop(STAMP_COLUMN).write.mode("overwrite")
       .parquet(f"{path}/{STAMP_COLUMN}={stamp_to_int(stamp)}"))


def read_snapshot(spark: SparkSession, path: str, stamp: str | int) -> DataFrame:
    """Exactly one bronze snapshot, selected by stamp equality.

    Only that partition's folder is listed, so other stamps are never scanned.
    An unknown stamp raises :class:`SnapshotMissing` here, before any downstream
    write could replace a table with an empty one.
    """
    value = stamp_to_int(stamp)
    try:
        return (spark.read.option("basePath", path)
                .parquet(f"{path}/{STAMP_COLUMN}={value}"))
    except AnalysisException as exc:
        raise SnapshotMissing(f"no snapshot {value} under {path}") from exc


def stored_stamps(spark: SparkSession, path: str) -> list[int]:
    """Intake stamps of a bronze history's complete snapshots, ascending, empty ones included.

    Looks at folder names and Spark's success markers alone. An intake that
    stopped halfway has no marker, so nothing goes on from it.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{STAMP_COLUMN}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or [])


def bronze_stamps(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per stamp of one bronze history: ``(intake_date, rows)``."""
    return (spark.read.parquet(path)
            .groupBy(F.col(STAMP_COLUMN).cast("int").alias("intake_date"))
            .agg(F.count(F.lit(1)).alias("rows")))


def new_version(root: str) -> str:
    """A folder of its own for the next version of what ``root`` holds."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("number long, folder string").json(f"{root}/current")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """From now on readers of ``root`` get ``version``, which must be complete.

    Adds one small file, which appears whole or not at all. Readers that have
    begun keep the version they started with.
    """
    before = _versions(spark, root)
    number = 1 if before is None else (before.agg(F.max("number")).first()[0] or 0) + 1
    entry = spark.range(1).select(F.lit(number).alias("number"), F.lit(version.rsplit("/", 1)[-1]).alias("folder"))
    entry.coalesce(1).write.mode("append").json(f"{root}/current")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the version that is current; raises :class:`TableMissing` if none is complete."""
    versions = _versions(spark, root)
    latest = None if versions is None else versions.agg(F.max_by("folder", F.struct("number", "folder"))).first()[0]
    if not latest:
        raise TableMissing(f"nothing has been stored under {root}")
    return f"{root}/versions/{latest}"


def replace_table(df: DataFrame, path: str) -> str:
    """Replace a silver or gold table whole, unpartitioned; returns the new version's folder.

    The new version is written beside the old one and becomes current when it
    is complete, so a write that fails halfway leaves the old table as it was.
    ``df`` may read the table itself. Old versions stay until they are cleaned up.
    """
    version = new_version(path)
    df.write.parquet(version)
    make_current(df.sparkSession, path, version)
    return version


def remove_version(spark: SparkSession, version: str) -> None:
    """Remove a version's folder. For versions that the same run has written and replaced."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    return spark.read.parquet(current_version(spark, path))


def observed(df: DataFrame, name: str, **others: Column) -> tuple[DataFrame, Observation]:
    """Attach a row counter, and ``others`` by name, that fill in when an action consumes ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in others.items()]), obs


def observed_rows(obs: Observation, name: str | None = None) -> int:
    """The observed row count, logged under ``name`` once the consuming action has run."""
    rows = int(obs.get["rows"])
    if name:
        log.info("%s: %d rows", name, rows)
    return rows
