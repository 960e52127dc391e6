"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exilio.sources.lake import materialize

_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_characters: int) -> pd.DataFrame:
    """``(text, label)`` of about ``per_label`` distinct texts of each label, all if there are fewer.

    Texts are chosen by their hash, so equal input gives an equal sample, and
    copies of a text count once. Texts longer than ``max_characters`` are left
    out of the sample, never cut. The sample is what bounds the driver's
    memory: at most ``1.2 * per_label + 50`` rows of each label.
    """
    fit = rows.where(f"text IS NOT NULL AND `{label}` IS NOT NULL").select("text", label).where(
        F.length("text") <= max_characters).withColumn("_hash", F.xxhash64("text"))
    counts = {r[0]: r[1] for r in fit.select(label, "_hash").distinct().groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], label: []})
    place, taken = F.pmod("_hash", F.lit(_STEPS)), F.lit(False)
    for value, n in sorted(counts.items()):
        taken = taken | ((F.col(label) == F.lit(value)) & (place < int(_STEPS * min(1.0, per_label / n))))
    chosen = fit.where(taken).select("text", label, place.alias("_place")).distinct()
    ranked = materialize(chosen).withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_place", "text")))
    sample = ranked.where(F.col("_rank") <= int(1.2 * per_label + 50)).drop("_rank").toPandas()
    return sample.sort_values(["_place", "text", label], ignore_index=True)[["text", label]]
