"""Running totals over extract files that keep landing, with Structured Streaming.

New Parquet files in a landing folder are read as a stream. A grouped
aggregation keeps the running totals in Spark's checkpointed state store; no
watermark is set, so a late row (an earlier year arriving after later ones)
still counts in full. After every micro-batch the complete, current result is
written to a Parquet sink beside the previous one and takes its place once
complete, so readers always find a whole result and a replayed batch is harmless. A stopped query restarted on the same checkpoint resumes after
the last committed batch, so no row counts twice or never.

State holds one row per group (countries x years x months), not per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from exilio.sources import lake
from exilio.sources.datasets import ASYLUM_ISO, RESETTLEMENT_ISO, by_table


def running_totals(stream: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Grouped sums (NULL if all NULL) and a row count; NULL keys are group values."""
    aggs: list[Column] = [F.sum(c).alias(c) for c in sums]
    return stream.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("rows"))


#: Results of this many last batches stay, so that readers who have begun can finish.
KEPT_RESULTS = 3


def _replace_sink(sink: str):
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(lake.replace_table(batch, sink))
        if len(written) > KEPT_RESULTS:
            lake.remove_version(batch.sparkSession, written.pop(0))
    return write


def start_totals(spark: SparkSession, source: str, schema: StructType, keys: Sequence[str],
                 sums: Sequence[str], checkpoint: str, sink: str,
                 files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Start a running-totals query from Parquet files landing in ``source``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running until stopped.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (running_totals(stream, keys, sums).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_replace_sink(sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def application_totals_stream(spark: SparkSession, source: str, checkpoint: str,
                              sink: str, files_per_batch: int = 64) -> StreamingQuery:
    """National applications per (year, host code): ``applied`` and ``rows``."""
    return start_totals(spark, source, by_table("asylum_applications").schema,
                        ["year", ASYLUM_ISO], ["applied"], checkpoint, sink, files_per_batch)


def requests_by_month_stream(spark: SparkSession, source: str, checkpoint: str,
                             sink: str, files_per_batch: int = 64) -> StreamingQuery:
    """Resettlement requests per (year, month, resettlement code): cases, persons, rows."""
    return start_totals(spark, source, by_table("resettlement_requests").schema,
                        ["year", "month", RESETTLEMENT_ISO], ["cases", "persons"],
                        checkpoint, sink, files_per_batch)


def read_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest complete result a totals query has written."""
    return lake.read_table(spark, sink)
