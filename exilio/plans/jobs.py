"""Runnable jobs: landed extracts to silver, silver to gold, gold to the serving database.

Each job takes the folder of landed extracts and writes into a lake folder (by
default a fresh one under the session's shared ``spark.checkpoint.dir``).
Tables that a job must write are written whole and read back, so the returned
DataFrame and anything published come from the stored table, never from a
recomputation. Independent writes run as concurrent Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from exilio.operators.standardize import standardise
from exilio.plans import kpi
from exilio.sources import jdbc, lake
from exilio.sources.datasets import DEFAULT_POPULATION_YEARS, Dataset, by_table
from exilio.sources.landed import read_landed_table

#: Intake stamp used when a job is not given one (yyyyMMddHH).
DEFAULT_STAMP = "2026011509"


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from driver threads; results by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


#: A cleaning step that a caller applies to a dataset's snapshot before it is standardised.
Hook = Callable[[DataFrame], DataFrame]


def landed_silver(spark: SparkSession, folder: str, table: str, stamp: str | int = DEFAULT_STAMP,
                  population_years: Sequence[int] = DEFAULT_POPULATION_YEARS, hook: Hook | None = None) -> DataFrame:
    """Silver rows of a landed Parquet extract taken as one snapshot (not written)."""
    ds = by_table(table)
    snapshot = read_landed_table(spark, folder, ds)
    if len(str(stamp)) == 10 and str(stamp).isdigit():
        # a day (yyyy-MM-dd) is not an intake hour, so its rows carry no stamp
        snapshot = lake.stamp_rows(snapshot, stamp)
    return standardise(snapshot, ds, stamp, population_years, hook)


def write_silver(spark: SparkSession, silver: DataFrame, silver_root: str, dataset: Dataset) -> DataFrame:
    path = lake.silver_path(silver_root, dataset)
    lake.replace_table(silver, path)
    return lake.read_table(spark, path)


def standardise_extract(spark: SparkSession, folder: str, table: str,
                        stamp: str | int = DEFAULT_STAMP, root: str | None = None, hook: Hook | None = None) -> DataFrame:
    """Standardise one landed extract and replace its silver table; returns the stored table.

    ``root`` is the lake folder (silver goes to ``<root>/silver``); by default
    a fresh folder under the shared checkpoint folder. ``hook`` cleans the
    extract first.
    """
    ds = by_table(table)
    root = root or lake.new_run_folder(spark, f"silver-{ds.entity}")
    return write_silver(spark, landed_silver(spark, folder, table, stamp, hook=hook), f"{root}/silver", ds)


def standardise_asylum_applications(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "asylum_applications")


def standardise_asylum_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "asylum_decisions")


def standardise_displaced_population(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "displaced_population")


def standardise_idp_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "idp_stocks")


def standardise_idp_returns(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "idp_returns")


def standardise_refugee_returns(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "refugee_returns")


def standardise_naturalisations(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "naturalisations")


def standardise_resettlement_needs(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "resettlement_needs")


def standardise_resettlement_requests(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "resettlement_requests")


def standardise_resettlement_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "resettlement_submissions")


def standardise_resettlement_departures(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "resettlement_departures")


def standardise_country_population(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "country_indicators")


def standardise_nowcasting(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "nowcasting")


def standardise_palestine_refugees(spark: SparkSession, folder: str) -> DataFrame:
    return standardise_extract(spark, folder, "palestine_refugees")


# --- gold -----------------------------------------------------------------

#: Silver inputs of each KPI table, by landed table name, in argument order.
KPI_INPUTS: dict[str, tuple[str, ...]] = {
    "asylum_requests_kpi": ("asylum_applications", "country_indicators"),
    "asylum_decisions_kpi": ("asylum_decisions",),
    "idp_displacement_kpi": ("idp_stocks", "country_indicators"),
    "idp_returnees_kpi": ("idp_returns", "refugee_returns"),
    "refugee_naturalization_kpi": ("naturalisations",),
    "resettlements_summary_kpi": ("resettlement_requests", "resettlement_departures",
                                  "resettlement_needs", "resettlement_submissions"),
}

#: Session setting with the JDBC URL that KPI tables are published to.
DATABASE_SETTING = "spark.exilio.database.url"

_KPI_FUNCTIONS: dict[str, Callable[..., DataFrame]] = {
    "asylum_requests_kpi": kpi.asylum_requests_kpi,
    "asylum_decisions_kpi": kpi.asylum_decisions_kpi,
    "idp_displacement_kpi": kpi.idp_displacement_kpi,
    "idp_returnees_kpi": kpi.idp_returnees_kpi,
    "refugee_naturalization_kpi": kpi.refugee_naturalization_kpi,
    "resettlements_summary_kpi": kpi.resettlements_summary_kpi,
}


def compute_kpi(name: str, silver: Mapping[str, DataFrame]) -> DataFrame:
    """One of the six base KPI tables from silver tables keyed by landed table name."""
    return _KPI_FUNCTIONS[name](*[silver[t] for t in KPI_INPUTS[name]])


def write_gold(spark: SparkSession, df: DataFrame, gold_root: str, name: str) -> DataFrame:
    path = lake.gold_path(gold_root, name)
    lake.replace_table(df, path)
    return lake.read_table(spark, path)


def publish(written: Mapping[str, DataFrame], url: str, cascade: bool = False,
            properties: Mapping[str, str] | None = None) -> None:
    """Publish written gold tables to same-named database tables, as concurrent jobs."""
    run_concurrently({name: (lambda name=name, df=df: jdbc.publish_jdbc(
        df, url, name, properties=properties, cascade=cascade)) for name, df in written.items()})


def serving_url(root: str) -> str:
    """URL of an embedded serving database stored in ``<root>/serving``."""
    return jdbc.derby_url(f"{root}/serving")


def database_url(spark: SparkSession) -> str:
    """Where KPI tables are published: the session's ``spark.exilio.database.url``.

    A session in one process may do without: it gets an embedded database in the
    shared folder. Executors in other processes cannot open one, so a cluster
    session without the setting is an error.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if url:
        return url
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"{DATABASE_SETTING} is not set; point it at the database for KPI tables")
    # an embedded database belongs to one process, so each application has its own
    return serving_url(f"{lake.shared_folder(spark)}/exilio/{spark.sparkContext.applicationId}")


def refresh_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str,
                 names: Sequence[str] = kpi.KPI_NAMES, publish_url: str | None = None) -> dict[str, DataFrame]:
    """Recompute KPI tables from silver into ``gold_root``, the dashboard last from the six as written.

    Returns each written table read back. With ``publish_url`` the written
    tables are also published to the database.
    """
    if "dashboard_summary_kpi" in names:
        base = list(_KPI_FUNCTIONS)
    else:
        base = list(names)
    written = run_concurrently(
        {n: (lambda n=n: write_gold(spark, compute_kpi(n, silver), gold_root, n)) for n in base})
    if "dashboard_summary_kpi" in names:
        dashboard = kpi.dashboard_summary_kpi(*[written[n] for n in _KPI_FUNCTIONS])
        written["dashboard_summary_kpi"] = write_gold(spark, dashboard, gold_root, "dashboard_summary_kpi")
    out = {n: written[n] for n in names}
    if publish_url:
        publish(out, publish_url)
    return out


def release_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str,
                 publish_url: str | None = None) -> dict[str, DataFrame]:
    """Recompute all seven KPI tables and show them to readers together.

    Until the last one is written, :func:`read_released` returns the tables of
    the release before, so readers never see a mixture, and a run that fails
    leaves nothing to clean up.
    """
    release = lake.new_version(gold_root)
    written = refresh_gold(spark, silver, release, publish_url=publish_url)
    lake.make_current(spark, gold_root, release)
    return written


def read_released(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """All KPI tables of the last complete release, by name."""
    release = lake.current_version(spark, gold_root)
    return {name: lake.read_table(spark, lake.gold_path(release, name)) for name in kpi.KPI_NAMES}


def kpi_job(spark: SparkSession, folder: str, name: str, stamp: str | int = DEFAULT_STAMP,
            root: str | None = None, publish_url: str | None = None) -> DataFrame:
    """Compute one KPI table from landed extracts, write it whole and publish it.

    The silver inputs are standardised in the same plan; the dashboard first
    writes the six tables it reads. Publishing goes to ``publish_url``, by
    default that of :func:`database_url`, where each run replaces the table's
    rows.
    """
    url = publish_url or database_url(spark)
    root = root or lake.new_run_folder(spark, name)
    tables = sorted({t for n in KPI_INPUTS for t in KPI_INPUTS[n]}) if name == "dashboard_summary_kpi" \
        else KPI_INPUTS[name]
    silver = {t: landed_silver(spark, folder, t, stamp) for t in tables}
    return refresh_gold(spark, silver, f"{root}/gold", names=(name,), publish_url=url)[name]


def asylum_requests_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "asylum_requests_kpi")


def asylum_decisions_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "asylum_decisions_kpi")


def idp_displacement_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "idp_displacement_kpi")


def idp_returnees_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "idp_returnees_kpi")


def refugee_naturalization_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "refugee_naturalization_kpi")


def resettlements_summary_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "resettlements_summary_kpi")


def dashboard_summary_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_job(spark, folder, "dashboard_summary_kpi")
