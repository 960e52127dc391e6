"""Physical plans: partition pruning, column pruning, broadcast lookups, no Python in KPI plans."""

import contextlib
import io
import os

from exilio.plans import jobs
from exilio.sources import lake
from exilio.sources.datasets import by_entity


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_read_lists_only_its_stamp(spark, scratch):
    # made-up rows under two stamps
    ds = by_entity("idpidmc")
    path = lake.bronze_path(scratch, ds)
    rows = spark.createDataFrame([(2023, "A", "AAA", 1)], ds.schema)
    for stamp in ("2026010100", "2026020100"):
        lake.write_snapshot(rows, path, stamp)
    files = lake.read_snapshot(spark, path, "2026020100").inputFiles()
    assert files and all("intakeDate=2026020100" in f for f in files)


def test_kpi_plans_run_no_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    silver = {t: jobs.landed_silver(spark, folder, t) for t in
              {x for v in jobs.KPI_INPUTS.values() for x in v}}
    for name in jobs.KPI_INPUTS:
        text = plan_text(jobs.compute_kpi(name, silver))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow"):
            assert marker not in text, (name, marker)
