"""Tables that are replaced while others read them, and figures that two runs disagree on."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from exilio.sources import lake


def test_a_write_that_fails_halfway_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(lake.TableMissing):
        lake.read_table(spark, path)
    lake.replace_table(spark.range(5), path)
    old = lake.read_table(spark, path)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        lake.replace_table(broken, path)
    assert lake.read_table(spark, path).count() == 5
    lake.replace_table(lake.read_table(spark, path).where("id > 2"), path)
    assert lake.read_table(spark, path).count() == 2 and old.count() == 5


def test_the_newest_version_is_current_whatever_its_name(spark, scratch):
    for n in range(12):
        lake.replace_table(spark.range(n), f"{scratch}/table")
    assert lake.read_table(spark, f"{scratch}/table").count() == 11
