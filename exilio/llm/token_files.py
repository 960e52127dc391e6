"""Token ids in compressed files that many readers can decode in parallel.

Documents are written in ascending order of their ids, in shards of one row a
block. All blocks of a shard share one frequency table, and each carries a packed
copy of it, so a reader can start at any block. A block is coded by a range asymmetric numeral system:
its ids are dealt out to interleaved lanes, each with a state of its own, so
that one vector operation codes a token of every lane. The states are saved at
checkpoints, from which decoding can start without what comes before. Every
stretch between checkpoints has a checksum of its ids.

The files are Parquet, so they live wherever Spark can write, and a task that
is run again replaces its own part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exilio.llm.memory import tidy
from exilio.llm.order import with_rank
from exilio.llm.tokens import text_encoder

END_ID = 2
#: Frequencies of a table add up to this power of two.
TABLE_BITS = 22
LANES = 4096
#: Tokens of each lane between two checkpoints, and stretches in a block.
STRETCH_STEPS = 128
BLOCK_TOKENS = 1 << 20
SHARD_DOCUMENTS = 4000
#: Words whose ids a task keeps, about 200 bytes each.
KEPT_WORDS = 1_000_000
_LOWEST = np.uint64(1 << 31)
_BLOCKS = ("shard long, shard_ids long, before long, doc_ids array<long>, lengths array<int>, table binary, "
           "words binary, states binary, word_ends binary, checksums binary")
_BLOCK_TYPES = pa.schema({"shard": pa.int64(), "shard_ids": pa.int64(), "before": pa.int64(), "doc_ids": pa.list_(pa.int64()),
                          "lengths": pa.list_(pa.int32()), **{k: pa.binary() for k in (
                              "table", "words", "states", "word_ends", "checksums")}})


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 each, scaled to ``2 ** TABLE_BITS``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << TABLE_BITS
    if len(symbols) > total:
        raise ValueError("more distinct ids than the table has places")
    scaled = np.maximum(1, counts * (total - len(symbols)) // max(len(ids), 1)).astype(np.int64)
    scaled[scaled.argmax()] += total - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> dict[str, bytes]:
    """Code ``ids``; every stretch ends (for the decoder: starts) at saved lane states."""
    freq = frequencies.astype(np.uint64)
    by_id = np.zeros((2, int(symbols[-1]) + 1), np.uint64)
    by_id[:, symbols] = freq, np.cumsum(freq) - freq
    f, c = by_id[:, ids]
    stretch = LANES * STRETCH_STEPS
    words, states, ends, checksums, size = [], [], [], [], 0
    for start in range(0, len(ids), stretch):
        end = min(start + stretch, len(ids))
        state, out = np.full(LANES, _LOWEST), []
        for low in range(start + (end - start - 1) // LANES * LANES, start - 1, -LANES):
            high = min(low + LANES, end)
            own, fs = state[:high - low], f[low:high]
            full = own >= fs << np.uint64(63 - TABLE_BITS)
            out.append(own[full].astype(np.uint32)[::-1])
            own[full] >>= np.uint64(32)
            times = own // fs
            own += times * ((np.uint64(1) << np.uint64(TABLE_BITS)) - fs) + c[low:high]
        # the decoder meets the words in the reverse order
        coded = np.concatenate(out)[::-1]
        words.append(coded)
        size += len(coded)
        states.append(state)
        ends.append(size)
        checksums.append(zlib.crc32(ids[start:end].astype("<u4").tobytes()))
    return {"words": np.concatenate(words).astype("<u4").tobytes(), "states": np.concatenate(states).astype("<u8").tobytes(),
            "word_ends": np.array(ends, "<u8").tobytes(), "checksums": np.array(checksums, "<u4").tobytes()}


def packed_table(symbols: np.ndarray, frequencies: np.ndarray) -> bytes:
    gaps = np.diff(symbols, prepend=np.uint32(0)).astype("<u4")
    return len(gaps).to_bytes(4, "little") + pa.compress(gaps.tobytes() + frequencies.astype("<u4").tobytes(), "zstd", asbytes=True)


class BlockDecoder:
    """Decodes blocks that share a frequency table."""

    def __init__(self, table: bytes) -> None:
        count = int.from_bytes(table[:4], "little")
        gaps, frequencies = np.frombuffer(pa.decompress(table[4:], 8 * count, "zstd", asbytes=True), "<u4").reshape(2, -1)
        self.symbols = np.cumsum(gaps, dtype=np.uint32)
        self.frequencies = frequencies.astype(np.uint64)
        self.first = np.cumsum(self.frequencies) - self.frequencies
        self.owner = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.frequencies.astype(np.int64))

    def stretch(self, block: dict, number: int, count: int) -> np.ndarray:
        """The ``count`` ids after checkpoint ``number``; raises if they do not match their checksum."""
        ends = np.frombuffer(block["word_ends"], "<u8")
        at, end = int(ends[number - 1]) if number else 0, int(ends[number])
        words = np.frombuffer(block["words"], "<u4")[at:end]
        state = np.frombuffer(block["states"], "<u8")[number * LANES:(number + 1) * LANES].copy()
        out, used, mask = np.empty(count, np.uint32), 0, np.uint64((1 << TABLE_BITS) - 1)
        for low in range(0, count, LANES):
            own = state[:min(LANES, count - low)]
            place = own & mask
            symbol = self.owner[place]
            out[low:low + len(own)] = symbol
            own[:] = self.frequencies[symbol] * (own >> np.uint64(TABLE_BITS)) + place - self.first[symbol]
            empty = np.flatnonzero(own < _LOWEST)
            own[empty] = own[empty] << np.uint64(32) | words[used:used + len(empty)]
            used += len(empty)
        ids = self.symbols[out]
        if zlib.crc32(ids.tobytes()) != np.frombuffer(block["checksums"], "<u4")[number]:
            raise ValueError("token ids do not match their checksum")
        return ids

    def ids(self, block: dict) -> np.ndarray:
        total, stretch = sum(block["lengths"]), LANES * STRETCH_STEPS
        return np.concatenate([np.zeros(0, np.uint32), *(
            self.stretch(block, i, min(stretch, total - at)) for i, at in enumerate(range(0, total, stretch)))])


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every row of ``docs``, each with ``end_id`` after it, to a new folder ``path``.

    A null text counts as empty. Rows follow each other by ``doc_id``, null
    first, and rows with equal ids by text; files follow each other by name.
    """
    def shard(number: int, rows: list[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
        ids = np.frombuffer(b"".join(x for _, x in rows), "<u4")
        symbols, frequencies = frequency_table(ids)
        lengths, table = [len(x) // 4 for _, x in rows], packed_table(symbols, frequencies)
        first = at = size = 0
        for i, length in enumerate(lengths):
            size += length
            if size >= BLOCK_TOKENS or i == len(rows) - 1:
                yield pa.RecordBatch.from_pylist([{
                    "shard": number, "shard_ids": len(ids), "before": at, "doc_ids": [x for x, _ in rows[first:i + 1]],
                    "lengths": lengths[first:i + 1], "table": table,
                    **encode_block(ids[at:at + size], symbols, frequencies)}], _BLOCK_TYPES)
                first, at, size = i + 1, at + size, 0

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, held = text_encoder(definition, KEPT_WORDS), None, []
        for batch in batches:
            shards, doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for own, doc_id, ids in zip(shards, doc_ids, encoder.encode(texts), strict=True):
                if own != number and held:
                    yield from shard(number, held)
                    held = []
                number = own
                held.append((doc_id, ids + end))
        if held:
            yield from shard(number, held)

    end = np.array([end_id], "<u4").tobytes()
    ranked, count = with_rank(docs.select("doc_id", "text"), "doc_id")
    (ranked.withColumn("shard", (F.col("rank") / SHARD_DOCUMENTS).cast("long"))
     .repartitionById(max(1, -(-count // SHARD_DOCUMENTS)), F.col("shard").cast("int")).sortWithinPartitions("shard", "rank", "text")
     .select("shard", "doc_id", "text").mapInArrow(encode, _BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files, decoded and checked.

    ``start`` is the number of ids of all documents before it.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    shards = blocks.select("shard", "shard_ids").distinct()
    before = shards.select("shard", (F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, decoder = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                if block["table"] != table:
                    table, decoder = block["table"], BlockDecoder(block["table"])
                ids, lengths = decoder.ids(block), np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(lengths), block["shard"])), "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": pa.array(block["before"] + ends - lengths), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)],
                                          pa.int64())})

    found = blocks.mapInArrow(decode, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
