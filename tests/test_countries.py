"""One name and one code per country over several made-up extracts."""

from pyspark.sql import functions as F

from exilio.plans import countries
from exilio.sources import lake
from exilio.sources.datasets import by_table


def extracts(spark):
    stocks = [(2023, "Aland", "AAA", 1), (2023, "Aland", "AAA", 1), (2023, "ALAND", "AAA", 2), (2023, None, "AAA", 3),
              (2023, "Bland", "BBB", 4), (2023, "bland ", None, 5), (2023, "Cland", None, 6), (2023, None, "DDD", 7), (2023, " ", None, 8)]
    returns = [(2023, "ALAND", "AAA", 1), (2023, "B-land", "BBB", 1), (2023, "Áland", "EEE", 1), (2023, "ÁLAND ", None, 1),
               (2023, "Twice", "FFF", 1), (2023, "Twice", "GGG", 1), (2023, "Twice", None, 1)]
    frames = {"idp_stocks": stocks, "idp_returns": returns}
    return {t: lake.stamp_rows(spark.createDataFrame(rows, by_table(t).schema), 2026011509) for t, rows in frames.items()}


def silver(spark, root):
    return {t: lake.read_table(spark, lake.silver_path(root, by_table(t))) for t in ("idp_stocks", "idp_returns")}


def test_names_are_chosen_once_over_all_extracts(spark, scratch):
    found = countries.harmonise_country_names(spark, extracts(spark), f"{scratch}/one", 2026011509)
    rows = {r.country_iso: tuple(r)[1:] for r in found.collect()}
    assert rows["AAA"] == ("ALAND", 2, 3) and rows["BBB"] == ("B-land", 2, 1) and "DDD" not in rows
    tables = silver(spark, f"{scratch}/one")
    assert {r[0] for r in tables["idp_stocks"].where("country_of_origin_iso = 'AAA'").select("country_of_origin").collect()} == {"ALAND"}
    assert tables["idp_stocks"].count() == 9 and tables["idp_stocks"].where("country_of_origin = 'Cland'").count() == 1
    again = countries.harmonise_country_names(spark, {t: df.drop(by_table(t).key_column, "by_date") for t, df in tables.items()},
                                              f"{scratch}/two", 2026011509)
    assert again.agg(F.sum("cells_changed")).first()[0] == 0
    for table, before in tables.items():
        after = silver(spark, f"{scratch}/two")[table]
        assert after.exceptAll(before).count() == before.exceptAll(after).count() == 0


def test_a_callers_own_cleaning_comes_first(spark, scratch):
    upper = lambda df: df.withColumn("country_of_origin", F.upper("country_of_origin"))
    found = countries.harmonise_country_names(spark, extracts(spark), f"{scratch}/one", 2026011509, {"idp_stocks": upper})
    assert {r.country_iso: r.spellings for r in found.collect()}["AAA"] == 1


def test_missing_codes_are_recovered_where_they_are_certain(spark, scratch):
    found = countries.fill_missing_country_codes(spark, extracts(spark), f"{scratch}/one", 2026011509)
    assert {tuple(r) for r in found.collect()} == {
        ("bland", 1, 1, "BBB"), ("cland", 1, 0, None), ("áland", 1, 1, "EEE"), ("twice", 1, 2, None)}
    tables = silver(spark, f"{scratch}/one")
    filled = tables["idp_stocks"].where("total = 5").first()
    assert (filled.country_of_origin, filled.country_of_origin_iso, filled.id_idpidmc) == ("bland ", "BBB", "2023_BBB")
    again = countries.fill_missing_country_codes(spark, {t: df.drop(by_table(t).key_column, "by_date") for t, df in tables.items()},
                                                 f"{scratch}/two", 2026011509)
    assert again.where("country_iso IS NOT NULL").count() == 0
