"""First in, first out matching of people who enter and leave a queue, known only as counts.

People aren't followed, so each one who leaves is taken to be the one who has
waited longest. Counts are turned into ranges of running totals: the n-th to
enter is the n-th to leave. Ranges that overlap give the matches, without one
row a person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_in_first_out(entries: DataFrame, exits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, entered, left, people)``: how many entered at one time and left at another.

    Both inputs have ``keys`` (NULL is a value like any other), a whole number
    ``time`` and ``people``, above 0. Whoever leaves takes the earliest entry
    not yet taken and not later than the exit; without one, ``entered`` is NULL.
    ``left`` is NULL for those who stay. Rows of one queue and time are added
    up first, so a queue never has more rows than there are times.
    """
    steps = (entries.select(*keys, "time", F.col("people").alias("came"), F.lit(0).cast("long").alias("went"))
             .unionByName(exits.select(*keys, "time", F.lit(0).cast("long").alias("came"), F.col("people").alias("went")))
             .groupBy(*keys, "time").agg(F.sum("came").alias("came"), F.sum("went").alias("went")))
    so_far = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.withColumns({"all_came": F.sum("came").over(so_far), "all_went": F.sum("went").over(so_far)})
    # exits beyond those who had come by then find nobody: the deepest shortfall so far stays unmatched
    short = F.least(F.lit(0), F.min(F.col("all_came") - F.col("all_went")).over(so_far))
    matched = totals.withColumn("served", F.col("all_went") + short)
    before = F.lag("served", 1, 0).over(Window.partitionBy(*keys).orderBy("time"))
    matched = matched.withColumn("alone", F.col("went") - (F.col("served") - before))

    # each range ends at a running total; between two ends, entry and exit are those of the next end of their kind
    ends = matched.select(*keys, F.inline(F.array(
        F.struct(F.col("all_came").alias("place"), F.when(F.col("came") > 0, F.col("time")).alias("entered"),
                 F.lit(None).cast("long").alias("left")),
        F.struct(F.col("served").alias("place"), F.lit(None).cast("long").alias("entered"),
                 F.when(F.col("went") > F.col("alone"), F.col("time")).alias("left")))))
    ends = (ends.where("entered IS NOT NULL OR left IS NOT NULL")
            .groupBy(*keys, "place").agg(F.min("entered").alias("entered"), F.min("left").alias("left")))
    order = Window.partitionBy(*keys).orderBy("place")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    pairs = ends.select(*keys, F.first("entered", ignorenulls=True).over(onwards).alias("entered"),
                        F.first("left", ignorenulls=True).over(onwards).alias("left"),
                        (F.col("place") - F.lag("place", 1, 0).over(order)).alias("people"))
    unserved = matched.where("alone > 0").select(*keys, F.lit(None).cast("long").alias("entered"), F.col("time").alias("left"),
                                                 F.col("alone").alias("people"))
    return pairs.unionByName(unserved)
