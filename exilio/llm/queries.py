"""The text operators applied to landed tables: ``<folder>/<table>.parquet``.

Each function reads whole tables and returns one row per input row. Rows that a
model may learn from are chosen by a checksum of the document's id; the others
are held out, so that predictions on them can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.llm import (fingerprints, html_text, language, packing, quality_rules, simhash, substring_dedup, token_files,
                        tokens, top_matches, toxicity, vectors, word_table)
from exilio.sources.lake import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, which: int) -> Column:
    """Is the CRC-32 of the document's id, as text, ``which`` modulo ``parts``? Never so for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == which, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the held-out third."""
    docs, unseen = _table(spark, folder, "documents"), held_out(3, 1)
    model = toxicity.toxicity_model(docs.where(~unseen), _table(spark, folder, "labels"))
    scored = docs.select("doc_id", unseen.alias("held_out"), toxicity.toxicity_column(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    found = substring_dedup.without_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                                      with_text=False)
    return found.select("doc_id", "dedup.n_words", "dedup.n_removed", "dedup.kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page and its length."""
    return html_text.extracted_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return what the files hold."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokens.tokenizer_definition("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they and the next document's are."""
    found = fingerprints.compared_with_next(_table(spark, folder, "documents"))
    own, edited, following = (found[f"{x}fingerprint"] for x in ("", "edited_", "next_"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"), fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.likeness(own, edited).alias("near_edited"), fingerprints.likeness(own, following).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"), tokens.tokenizer_definition("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out quarter."""
    docs, unseen = _table(spark, folder, "documents"), held_out(4, 2)
    model = language.language_model(docs.where(~unseen).select("text", "lang"))
    found = docs.select("doc_id", unseen.alias("held_out"), language.language_column(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's quality, and whether it is kept."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return word_table.encoded_and_decoded(_table(spark, folder, "documents"), tokens.tokenizer_definition(
        "word_bpe_49k.json")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each vector whose id is divisible by 20."""
    every = vectors.integer_vectors(_table(spark, folder, "embeddings"), 64)
    return top_matches.top_matches(every, every.where("vec_id % 20 = 0"), k=20)
