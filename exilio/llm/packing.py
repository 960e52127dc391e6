"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only documents longer than a sequence are cut. The rest are placed by the
sum-of-squares rule: of all open sequences with room, a document goes into the one
that makes the sum over all gaps of (open sequences with that gap) squared
smallest. That keeps many different gaps open, so that a later document finds
one it fills. A new sequence is opened only where no open one has room. Documents are placed longest first, in groups of about
``GROUP_PIECES`` that are packed independently of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exilio.llm.memory import tidy
from exilio.llm.tokens import text_encoder
from exilio.sources.lake import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed together in one task; each needs about 100 bytes.
GROUP_PIECES = 200_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_TYPES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                          "ids_crc32": pa.int64()})


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each length by the sum-of-squares rule, in the given order.

    A new sequence is opened only where no open one has room. Ties go to the smallest gap.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(count[length:capacity]) + length
        if len(gaps):
            # by how much the sum changes, less two: a sequence leaves its gap and, unless it is full now, joins another
            change = 2 * (count[gaps - length] - count[gaps]) - (gaps == length)
            gap = int(gaps[change.argmin()])
            at = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, at = capacity, made
            made += 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > length:
            open_at[gap - length].append(at)
            count[gap - length] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and end id, cut at ``capacity``."""
    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _PIECE_TYPES, strict=True)],
                                             schema=_PIECE_TYPES)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Repeated rows are placed one by one. Sequence numbers are unique but have gaps.
    """
    stored = materialize(pieces.withColumn("_order", F.monotonically_increasing_id()))
    groups = stored.count() // GROUP_PIECES + 1

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("_order", "ascending")])
        sequence, offset = place(group["length"].to_numpy(), capacity)
        number = (group["_group"][0].as_py() << 32) + sequence
        return group.drop_columns(["_order", "_group"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (stored.withColumn("_group", F.pmod(F.xxhash64("_order"), F.lit(groups))).groupBy("_group")
            .applyInArrow(fill, f"{fields}, sequence_id long, offset long"))


def packed_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID) -> DataFrame:
    """One row for each piece of each row of ``docs`` with its place in the packed sequences.

    A null or empty text is a piece of one token, the end id. Rows without an
    id are packed like any other. Other columns of ``docs`` are not read.
    """
    return packed(token_pieces(docs, definition, capacity, end_id), capacity)
