"""Country profiles and estimates of sex and age on small made-up extracts."""

import pytest

from exilio.plans import profiles
from exilio.sources.datasets import by_table


def frame(spark, table, rows):
    ds = by_table(table)
    return spark.createDataFrame([tuple(r.get(c) for c in ds.column_names) for r in rows], ds.schema)


def displaced(year, host, origin, total=None, **counts):
    return {"year": year, "country_of_asylum_iso": host, "country_of_origin_iso": origin, "total": total,
            "country_of_asylum": host and host.title(), "country_of_origin": origin and origin.title(), **counts}


def test_profile_of_a_country(spark):
    stock = frame(spark, "displaced_population", [
        displaced(2022, "AAA", "BBB", 50), displaced(2023, "AAA", "BBB", 5), displaced(2023, "AAA", "BBB", 2),
        displaced(2023, "AAA", "CCC", 7), displaced(2023, "AAA", None, 7), displaced(2023, "AAA", "DDD"),
        displaced(None, "EEE", "AAA", 9), displaced(2021, "BBB", "AAA", 3)])
    inside = frame(spark, "idp_stocks", [{"year": 2020, "country_of_origin": "Aland", "country_of_origin_iso": "AAA", "total": None}])
    applied = frame(spark, "asylum_applications", [
        {"year": 2023, "country_of_asylum": "Ffff", "country_of_asylum_iso": "FFF", "applied": 4}])
    found = {r.country_iso: r for r in profiles.country_profiles(stock, inside, applied).collect()}
    assert set(found) == {"AAA", "BBB", "CCC", "DDD", "FFF"}
    a = found["AAA"]
    assert a.name == "Aaa"
    assert [tuple(y) for y in a.years] == [(2020, None, None, None, None), (2021, None, 3, None, None),
                                           (2022, 50, None, None, None), (2023, 21, None, None, None)]
    assert [tuple(p) for p in a.origins] == [(None, 7), ("BBB", 7), ("CCC", 7), ("DDD", 0)]
    assert [tuple(p) for p in a.hosts] == [("BBB", 3)]
    assert (found["FFF"].origins, found["FFF"].hosts, found["FFF"].years[0].applied) == ([], [], 4)


def test_new_profiles_replace_the_stored_ones(spark, scratch):
    empty = [frame(spark, t, []) for t in ("idp_stocks", "asylum_applications")]
    for code in ("AAA", "BBB"):
        stock = frame(spark, "displaced_population", [displaced(2023, code, code, 1)])
        stored = profiles.write_country_profiles(spark, profiles.country_profiles(stock, *empty), scratch)
    assert [r.country_iso for r in stored.collect()] == ["BBB"]


def test_unknown_sex_and_age_follow_the_same_origin(spark):
    rows = frame(spark, "displaced_population", [
        displaced(2023, "AAA", "OOO", 40, female_0_4=6, female_18_59=2, female_total=8, male_5_11=12, male_total=12),
        # ten women of unknown age, and people of unknown sex
        displaced(2023, "BBB", "OOO", 30, female_total=10, male_total=-5),
        # nothing is known of this origin, so the year's groups decide
        displaced(2023, "BBB", "PPP", 20),
        # nor of this year
        displaced(None, None, None, 10, male_total=20)])
    found = {(r.year, r.country_of_asylum_iso, r.country_of_origin_iso, r.sex, r.age_group): (r.reported, r.estimated)
             for r in profiles.estimate_age_and_sex(rows).collect()}
    assert len(found) == 40

    def people(*key):
        return pytest.approx({k[3:]: v[1] for k, v in found.items() if k[:3] == key and v[1]})

    assert {("female", "0_4"): 12, ("female", "18_59"): 4, ("male", "5_11"): 24} == people(2023, "AAA", "OOO")
    assert {("female", "0_4"): 13.5, ("female", "18_59"): 4.5, ("male", "5_11"): 12} == people(2023, "BBB", "OOO")
    assert {("female", "0_4"): 6, ("female", "18_59"): 2, ("male", "5_11"): 12} == people(2023, "BBB", "PPP")
    assert {("male", age): 4 for age in profiles.AGES} == people(None, None, None)
    assert found[2023, "AAA", "OOO", "male", "5_11"][0] == 12
