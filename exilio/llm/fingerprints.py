"""Document fingerprints by winnowing.

Every run of ``K_GRAM`` bytes of a text is hashed. From each window of
``WINDOW`` consecutive hashes the smallest is chosen, the rightmost of equal
ones, and kept with its position. So any passage of ``K_GRAM + WINDOW - 1``
bytes that two texts share gives them a common entry, wherever it stands.
Everything is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exilio.llm.order import with_rank
from exilio.llm.quality_rules import bound

K_GRAM = 12
#: A power of two, since the minimum of a window is built from those of its halves.
WINDOW = 32
_LOW = (1 << 32) - 1
#: Documents that are held together to find each one's successor.
_GROUP = 1000


def selected(text: Column) -> Column:
    """Array of ``(hash, position)`` chosen from a text, in order; positions count bytes from 0.

    A text shorter than a k-gram is hashed whole; one with fewer hashes than a
    window is one window. A null text counts as empty.
    """
    def halved(step: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step)))

    def minima(values: Column) -> Column:
        count = F.size(values) - WINDOW + 1
        for power in range(WINDOW.bit_length() - 1):
            values = bound(values, halved(1 << power))
        return F.array_distinct(F.slice(values, 1, F.greatest(F.lit(1), count)))

    def hashes(raw: Column) -> Column:
        # the hash above, the position counted down below: the minimum is the rightmost of equal hashes
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(raw) - K_GRAM + 1)), lambda i:
                           F.shiftleft(F.xxhash64(F.substring(raw, i, F.lit(K_GRAM))).bitwiseAND(0x7FFFFFFF), 32)
                           .bitwiseOR(F.lit(_LOW) - i))

    chosen = bound(bound(F.coalesce(text, F.lit("")).cast("binary"), hashes), minima)
    return F.transform(chosen, lambda x: F.struct(
        F.shiftright(x, 32).cast("int").alias("hash"), (F.lit(_LOW - 1) - x.bitwiseAND(_LOW)).alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, from 0 to 1."""
    def share(x: Column, y: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))

    return bound(F.array_distinct(a["hash"]), lambda x: bound(F.array_distinct(b["hash"]), lambda y: share(x, y)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each chosen hash, in order."""
    return F.array_join(F.transform(fingerprint["hash"], lambda h: F.hex(h.cast("long") + (1 << 31))), "")


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document, of the next one by ``doc_id``, and of a mixture of both.

    The mixture ends in the first characters of the next document in place of
    as many of its own, a quarter. Returns ``doc_id, text, edited, fingerprint,
    edited_fingerprint, next_fingerprint``. After the last document comes the
    first. A null text counts as empty; a null id comes first; rows with equal
    ids follow each other in the order of their texts.
    """
    ranked, count = with_rank(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    groups = max(1, -(-count // _GROUP))
    # the first document of a group also ends the group before, where it is only looked at
    own = F.struct((F.col("rank") / _GROUP).cast("long").alias("group"), F.col("rank").alias("place"), F.lit(True).alias("own"))
    before = F.struct(F.when(F.col("rank") == 0, groups - 1).otherwise(F.col("rank") / _GROUP - 1).cast("long").alias("group"),
                      F.when(F.col("rank") == 0, count).otherwise(F.col("rank")).alias("place"), F.lit(False).alias("own"))
    placed = ranked.select("doc_id", "text", F.inline(
        F.when(F.col("rank") % _GROUP == 0, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("group").orderBy("place", "text")
    quarter = (F.length("text") / 4).cast("int")
    edited = placed.withColumn("_next", F.coalesce(F.lead("text").over(order), F.lit(""))).withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"),
                           F.substring(F.col("_next"), F.lit(1), quarter)))
    marked = edited.withColumn("fingerprint", selected(F.col("text")))
    return (marked.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("own")
            .withColumn("edited_fingerprint", selected(F.col("edited")))
            .select("doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"))
