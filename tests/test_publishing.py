"""Where the KPI jobs publish their tables."""

import os
from types import SimpleNamespace

import pytest

from exilio.plans import jobs


def test_a_cluster_without_a_database_fails_before_computing():
    cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(RuntimeError, match=jobs.DATABASE_SETTING):
        jobs.kpi_job(cluster, "unread", "idp_displacement_kpi")


def test_a_local_session_has_an_embedded_database(spark):
    assert jobs.database_url(spark).startswith("jdbc:derby:")
