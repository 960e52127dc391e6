"""Properties of the standardise step and KPI tables on the smallest landed extracts."""

import os

import pytest
from pyspark.sql import functions as F

from exilio.plans import jobs
from exilio.sources.datasets import LANDED


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("ds", LANDED, ids=lambda d: d.entity)
def test_standardise_keeps_every_row(spark, folder, ds):
    source = spark.read.parquet(f"{folder}/{ds.table}.parquet").count()
    silver = jobs.landed_silver(spark, folder, ds.table)
    factor = 11 if ds.is_wide_population else 1
    assert silver.count() == source * factor
    assert silver.columns[-1] == "by_date"


def test_dashboard_sums_its_inputs(spark, folder):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/properties"
    silver = {t: jobs.landed_silver(spark, folder, t) for t in
              {x for v in jobs.KPI_INPUTS.values() for x in v}}
    written = jobs.refresh_gold(spark, silver, root)
    g7 = written["dashboard_summary_kpi"]
    assert g7.agg(F.sum("total_applied")).collect()[0][0] == \
        written["asylum_requests_kpi"].agg(F.sum("applied")).collect()[0][0]
    first_rows = g7.count()
    rerun = jobs.refresh_gold(spark, silver, root)
    assert rerun["dashboard_summary_kpi"].count() == first_rows
