"""Turns a table of documents into packed training sequences.

Stages run in the order of ``STAGES``. Each takes what the one before kept, and
its result is written and read again before the next starts, so a lost executor
costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.llm import language, packing, simhash, substring_dedup, tokens, toxicity
from exilio.sources.lake import new_run_folder


#: Rows that a Python worker gets at a time. Texts may be long, and Spark's own limit of 10,000 rows has no regard to that.
BATCH_ROWS = 1000


def _in_small_batches(spark: SparkSession) -> None:
    """Make the session hand rows to Python in batches of ``BATCH_ROWS`` from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without an identifiable language: those whose text is null or has no letter.

    Every other document is in one of the labelled languages as far as the
    model can tell, so no score is too low; without labels all of them stay.
    """
    _in_small_batches(spark)
    return language.identified(docs, language.language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model of those that ``<folder>/labels.parquet`` covers."""
    _in_small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _in_small_batches(spark)
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    _in_small_batches(spark)
    name = "_".join(docs.columns) + "_cut"  # no other column can have this name
    cut = substring_dedup.without_repeated_passages(docs, name=name)
    kept, removed = cut[name]["kept"], cut[name]["n_removed"]
    changed = {"text": kept, "n_chars": F.length(kept).cast("long")}
    return cut.where((removed == 0) | (kept != "")).select(
        *[changed[c].alias(c) if c in changed else c for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    _in_small_batches(spark)
    return packing.packed_documents(docs, tokens.tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; results go to a new folder in ``spark.checkpoint.dir``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
