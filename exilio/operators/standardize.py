"""Bronze snapshot to silver table (the standardise step).

One projection per dataset: normalised column names, the stamp, the composite
key and the snapshot day. The resident-population extract is additionally
reshaped from one wide row per country to one row per country and year.
No shuffle: every silver table is a narrow transformation of its snapshot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exilio.functions.columns import slot_key, stamp_day, stamp_to_date, stamp_to_int
from exilio.functions.names import snake_case, snake_case_columns
from exilio.sources.datasets import DEFAULT_POPULATION_YEARS, Dataset

_YEAR_HEADER = re.compile(r"(?:yr)?(\d{4})(?:[_ ]\[yr\d{4}\])?", re.IGNORECASE)


def year_columns(columns: Sequence[str]) -> dict[int, str]:
    """Map a year to its wide column: ``yr2015``, ``2015``, ``2015 [YR2015]`` or ``2015_[yr2015]``."""
    out: dict[int, str] = {}
    for c in columns:
        m = _YEAR_HEADER.fullmatch(c)
        if m:
            out[int(m.group(1))] = c
    return out


def year_headers(df: DataFrame) -> DataFrame:
    """Rename wide year columns (``2015 [YR2015]``, ``2015_[yr2015]``, ``2015``) to ``yr2015``."""
    renames = {c: f"yr{y}" for y, c in year_columns(df.columns).items() if c != f"yr{y}"}
    return df.withColumnsRenamed(renames) if renames else df


def unpivot_years(df: DataFrame, ids: Sequence[str], years: Sequence[int],
                  value: str = "population") -> DataFrame:
    """Wide to long: one ``(year, value)`` row per listed year column.

    NULL cells stay as rows; the year is an int taken from the column header.
    """
    wide = year_columns(df.columns)
    missing = [y for y in years if y not in wide]
    if missing:
        raise ValueError(f"no column for years {missing}; have {sorted(wide)}")
    cells = F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"), F.col(wide[y]).cast("long").alias(value))
        for y in years
    ])
    return df.select(*ids, F.inline(cells))


def standardise(snapshot: DataFrame, dataset: Dataset, stamp: str | int | None,
                population_years: Sequence[int] = DEFAULT_POPULATION_YEARS,
                hook: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Silver table of one snapshot.

    Output: the snake-cased source columns in stored order, ``intake_date``, the
    key ``id_<entity>`` (NULL parts keep empty slots) and ``by_date``. For the
    resident-population extract: ``country_code``, ``country_name``,
    ``intake_date``, ``year``, ``population``, ``by_date``, eleven rows per
    input row by default. ``hook`` is an optional per-dataset transformation
    applied to the snapshot first. Without a ``stamp``, rows may come from
    several snapshots, and each gets the day of its own ``intakeDate``.
    """
    day = stamp_day("intake_date") if stamp is None else F.lit(stamp_to_date(stamp))
    df = snapshot if hook is None else snapshot.transform(hook)
    df = snake_case_columns(df)
    if "intake_date" not in df.columns:
        # a yyyy-MM-dd stamp defines the day only; the hour stamp stays NULL
        value = stamp_to_int(stamp) if str(stamp).isdigit() else None
        df = df.withColumn("intake_date", F.lit(value).cast("int"))
    df = df.withColumn("intake_date", F.col("intake_date").cast("int"))
    by_date = day.alias("by_date")
    if dataset.is_wide_population:
        long = unpivot_years(year_headers(df), ["country_code", "country_name", "intake_date"],
                             population_years)
        return long.select("country_code", "country_name", "intake_date", "year", "population", by_date)
    sources = [c for c in df.columns if c != "intake_date"]
    key = slot_key(*[snake_case(p) for p in dataset.key_parts]).alias(dataset.key_column)
    return df.select(*sources, "intake_date", key, by_date)
