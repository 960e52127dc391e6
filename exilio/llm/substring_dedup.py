"""Remove passages that an earlier document already has.

A window is a run of ``width`` words. A word is removed if any window over it
also starts in a document with a smaller id, whatever else is removed. Most
windows occur once, so they are sieved before anything is shuffled:

1. Each task counts the windows it reads in a count-min sketch. The sketches
   are merged, which gives for every cell whether two or more windows fell into
   it. A window that occurs twice always finds all its cells marked.
2. The windows that find them marked are grouped exactly, by 95 bits of hash,
   for the smallest document they start in, and joined back to the other
   documents they start in.

The sketch has about two cells a window and row, up to ``MAX_CELLS``. On more
windows it lets more of them through to the exact step, and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exilio.llm.hashing import pieces, window_hashes
from exilio.llm.memory import tidy
from exilio.sources.lake import materialize

WINDOW_WORDS = 13
SKETCH_ROWS = 2
#: Cells of a row of the sketch: 2^29 take 64 MB a row in each Python worker.
MAX_CELLS = 1 << 29
_SEGMENT = 1 << 20
_HELD_WINDOWS = 1 << 21
_PARTIAL = pa.schema({"part": pa.int32(), "often": pa.bool_(), "size": pa.int32(), "gaps": pa.binary()})
_MERGED = pa.schema({"part": pa.int32(), "bits": pa.binary()})
#: Removed stretches are sent to all tasks up to this size; beyond it they are joined by shuffle.
BROADCAST_BYTES = 32 << 20


def _cells(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    return ((hashes >> np.uint64(32 * row)) & np.uint64(cells - 1)).astype(np.int64)


def _sketch_cells(docs: DataFrame, cells: int) -> int:
    """Cells a row for the size of the texts, taking six characters a word."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(MAX_CELLS, max(_SEGMENT, 1 << int(characters / 3).bit_length())) if not cells else cells


def repeated_cells(docs: DataFrame, width: int, cells: int) -> np.ndarray:
    """Bits of the merged sketch, ``SKETCH_ROWS`` rows of ``cells``: did two or more windows fall there?"""
    @tidy
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(held)
            held.clear()
            for row in range(SKETCH_ROWS):
                found, times = np.unique(_cells(hashes, row, cells), return_counts=True)
                for often, at in ((False, found), (True, found[times > 1])):
                    segment = at // _SEGMENT
                    for own in np.split(at, np.flatnonzero(np.diff(segment)) + 1) if len(at) else []:
                        gaps = np.diff(own % _SEGMENT, prepend=0).astype(np.uint32).tobytes()
                        part = int(own[0] // _SEGMENT + row * (cells // _SEGMENT))
                        yield pa.RecordBatch.from_pylist([{
                            "part": part, "often": often, "size": len(own),
                            "gaps": pa.compress(gaps, "zstd", asbytes=True)}], _PARTIAL)

        for batch in batches:
            for _, texts in pieces(batch.column(0).to_pylist()):
                held.append(window_hashes(texts, width)[0])
                if sum(map(len, held)) >= _HELD_WINDOWS:
                    yield from flush()
        if held:
            yield from flush()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for x in batch.to_pylist():
                at = np.cumsum(np.frombuffer(pa.decompress(x["gaps"], 4 * x["size"], "zstd"), np.uint32))
                part = counts.setdefault(x["part"], np.zeros(_SEGMENT, np.uint8))
                part[at] = 2 if x["often"] else np.minimum(part[at] + 1, 2)
        for part, count in counts.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "bits": np.packbits(count > 1).tobytes()}], _MERGED)

    out = np.zeros((SKETCH_ROWS * cells // _SEGMENT, _SEGMENT // 8), np.uint8)
    sketches = docs.select("text").mapInArrow(partial, "part int, often boolean, size int, gaps binary")
    for x in sketches.repartition("part").mapInArrow(merged, "part int, bits binary").collect():
        out[x["part"]] = np.frombuffer(x["bits"], np.uint8)
    return out.reshape(SKETCH_ROWS, -1)


def _repeated_windows(docs: DataFrame, width: int, shared: Broadcast) -> DataFrame:
    """``(hash, sum, doc_id, at)`` of each window that the sketch holds for repeated.

    ``at`` is the first word, and in the bits from 40 up the version of the text.
    """
    cells = shared.value.shape[1] * 8

    @tidy
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, texts in pieces(batch.column(2).to_pylist()):
                hashes, sums, text, at = window_hashes(texts, width)
                kept = np.ones(len(hashes), bool)
                for row in range(SKETCH_ROWS):
                    cell = _cells(hashes, row, cells)
                    kept &= (shared.value[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                text = text[kept] + first
                yield pa.RecordBatch.from_pydict({
                    "hash": hashes[kept].view(np.int64), "sum": sums[kept], "doc_id": ids[text].astype(np.int64),
                    "at": versions[text].astype(np.int64) << 40 | at[kept]})

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", _version(docs["text"]), "text")
            .mapInArrow(windows, "hash long, sum int, doc_id long, at long"))


def _version(text: Column) -> Column:
    """Tells apart different texts under one id."""
    return F.pmod(F.xxhash64(text), F.lit(32768)).cast("int").alias("version")


def _stretches(width: int) -> Callable[[Column], Column]:
    @F.pandas_udf("binary")
    def of(starts: pd.Series) -> pd.Series:
        def one(at: np.ndarray) -> bytes:
            at = np.sort(np.asarray(at, np.int32))
            new = np.flatnonzero(np.diff(at) > width) + 1
            firsts, lasts = at[np.r_[0, new]], at[np.r_[new - 1, len(at) - 1]] + width
            return np.stack([firsts, lasts], 1).astype(np.int32).tobytes()
        return starts.map(one)

    return of


def repeated_stretches(docs: DataFrame, width: int = WINDOW_WORDS, cells: int = 0) -> DataFrame:
    """``(doc_id, version, stretches)``: word ranges covered by windows of documents with smaller ids.

    ``stretches`` holds pairs of 32-bit numbers, first word and the word after
    the last. One row for each document that has any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, width, _sketch_cells(docs, cells)))
    windows = _repeated_windows(docs, width, shared)
    first = F.min("doc_id").over(Window.partitionBy("hash", "sum"))
    later = windows.withColumn("first", first).where("doc_id > first").select(
        "doc_id", F.shiftright("at", 40).cast("int").alias("version"), F.col("at").bitwiseAND((1 << 40) - 1).cast("int").alias("at"))
    found = materialize(later.groupBy("doc_id", "version").agg(F.collect_list("at").alias("at")).select(
        "doc_id", "version", _stretches(width)("at").alias("stretches")))
    shared.unpersist()
    return found


def _kept_text(as_words: bool) -> Callable[[Column, Column], Column]:
    @F.pandas_udf("kept string, n_words long, n_removed long, kept_sha256 string")
    def of(texts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        def one(text: str | None, removed: bytes | None) -> tuple[str | None, int, int, str]:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            kept, at = [], 0
            for first, end in np.frombuffer(removed or b"", np.int32).reshape(-1, 2).tolist():
                kept += words[at:first]
                at = end
            kept += words[at:]
            raw = b" ".join(kept)
            out = text if as_words and len(kept) == len(words) else raw.decode("utf-8", "surrogatepass")
            return out if as_words else None, len(words), len(words) - len(kept), hashlib.sha256(raw).hexdigest()
        return pd.DataFrame([one(*x) for x in zip(texts, stretches, strict=True)],
                            columns=["kept", "n_words", "n_removed", "kept_sha256"])

    return of


def without_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, cells: int = 0,
                              with_text: bool = True, name: str = "dedup") -> DataFrame:
    """``docs`` with a further struct column ``name`` (``kept, n_words, n_removed, kept_sha256``).

    ``kept`` is the text unchanged where nothing is removed, else the remaining
    words joined by single spaces; null without ``with_text``. ``kept_sha256``
    is always that of the joined words. A null text has no words. A row without
    id is left whole and takes nothing from others. Repeated rows have equal
    ids, so they keep their words and come back repeated. ``cells`` sets the
    size of the sketch, a power of two from 2^20; 0 fits it to the texts.
    """
    removed = repeated_stretches(docs, width, cells)
    size = removed.agg(F.sum(F.length("stretches") + 32)).first()[0] or 0
    removed = removed.select(F.col("doc_id").alias("_of"), F.col("version").alias("_version"), "stretches")
    texts = docs.select(F.struct(*docs.columns).alias("_row"), _version(docs["text"]))
    joined = texts.join(F.broadcast(removed) if size <= BROADCAST_BYTES else removed,
                        (F.col("_row.doc_id") == F.col("_of")) & (F.col("version") == F.col("_version")), "left")
    return joined.select(*[F.col("_row")[c].alias(c) for c in docs.columns],
                         _kept_text(with_text)(F.col("_row.text"), F.col("stretches")).alias(name))
