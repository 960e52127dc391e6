"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of the document's shingles. Two documents are linked if their
fingerprints differ in ``max_distance`` bits or fewer. To find such pairs
without comparing all, a fingerprint is cut into two halves. Of up to three
differing bits, one half holds at most one. So each half is indexed under 32
variants, each with one bit left out: two fingerprints within the distance
share a variant, and an equality join finds them.

Equal fingerprints are one node of the graph. Nodes under one variant are first
linked to the smallest of them; only nodes that are still in different groups
are then compared with each other, so thousands of near copies don't multiply.

All joins shuffle and merge. One run has dozens of them, and broadcasts of up to
the planner's limit each would add up in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exilio.llm.links import linked_groups
from exilio.llm.memory import tidy
from exilio.sources.lake import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text; 0 if it has no words.

    A-Z are lower-cased, nothing else. Shingles are counted with repeats and
    hashed with XXH64 (seed 42); a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        set_in += np.unpackbits(hashes[i:i + (1 << 15)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers with the same bits."""
    @F.pandas_udf("long")
    @tidy
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _within(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _variants(nodes: DataFrame) -> DataFrame:
    """``(key, fp)``: the 64 variants of a fingerprint, each one half with one bit left out."""
    def variant(place: Column) -> Column:
        bit = F.expr("1L").cast("long")
        half = F.when(place < 32, F.shiftrightunsigned("fp", 32)).otherwise(F.col("fp").bitwiseAND(0xFFFFFFFF))
        dropped = half.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", bit, F.pmod(place, F.lit(32)).cast("int"))))
        return F.call_function("shiftleft", place.cast("long"), F.lit(32)).bitwiseOR(dropped)

    return nodes.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(63)), variant)).alias("key"), "fp")


def _sharing(nodes: DataFrame) -> DataFrame:
    """``(key, fp, hub)``: the variants that several fingerprints have, with the smallest of these as ``hub``.

    Spark takes the variants to be as small as the fingerprints they are made
    from, 64 times too small, and would broadcast them. The hint has them
    shuffled and merged instead, so none go through the driver's memory.
    """
    keys = _variants(nodes)
    shared = keys.groupBy("key").agg(F.min("fp").alias("hub"), F.max("fp").alias("top")).where("hub != top")
    return keys.hint("merge").join(shared.select("key", "hub"), "key")


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(node, root)`` for the values of column ``fp`` that have a neighbour within the distance."""
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one free bit cover distances up to 3")
    near = materialize(_sharing(fingerprints.select("fp").where("fp IS NOT NULL").distinct()))

    first = near.where("fp != hub").where(_within("fp", "hub", max_distance)).select(
        F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()
    groups = linked_groups(first)
    rooted = (near.select("key", "fp").hint("merge").join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .select("key", "fp", F.coalesce("root", "fp").alias("root")))
    split = rooted.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi")
    rooted = materialize(rooted.hint("merge").join(split.select("key"), "key", "left_semi"))
    other = rooted.select("key", F.col("fp").alias("fp2"), F.col("root").alias("root2"))
    second = (rooted.hint("merge").join(other, (rooted["key"] == other["key"]) & (F.col("root") < F.col("root2"))
                          & _within("fp", "fp2", max_distance))
              .select(F.col("root").alias("a"), F.col("root2").alias("b")).distinct())
    return linked_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(second))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included. Texts without words, null ones too, have fingerprint zero and
    are linked like any other. A null ``doc_id`` never names a component unless
    it is alone in it. Repeated rows come back repeated. Other columns of
    ``docs`` are not read.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column(docs["text"], shingle_words).alias("fp")))
    groups = fingerprint_groups(marked, max_distance).withColumnRenamed("node", "fp")
    classes = (marked.groupBy("fp").agg(F.min("doc_id").alias("first")).hint("merge").join(groups, "fp", "left")
               .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    named = classes.hint("merge").join(classes.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (marked.hint("merge").join(named.select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one document of each component: that with the smallest id.

    Repeated rows of it leave one; rows without an id stay unless they repeat.
    """
    dropped = (near_duplicates(docs, shingle_words, max_distance)
               .where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
