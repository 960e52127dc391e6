"""Encode and decode texts through a table of distinct words.

Texts are read in blocks. A block's texts become lists of word numbers; its
distinct words go, dealt out by hash, to the tasks that build the table. There
each distinct word is encoded once, however many blocks hold it, and the ids
travel back to the place that the word has in its block. A block then turns its
lists of word numbers into ids, and the ids into pieces by the tokenizer's
table. What is shuffled are distinct words and packed numbers, not texts.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exilio.llm.tokens import CLOSING, CaseFolder, TextEncoder
from exilio.sources.lake import materialize

#: Characters of text in a block.
BLOCK_CHARACTERS = 24 << 20
_FIELDS = "block long, part int, size int, body binary"
_TYPES = pa.schema({"block": pa.int64(), "part": pa.int32(), "size": pa.int32(), "body": pa.binary()})
_TEXTS = -1
_STOP = re.compile(f"(?<=[a-zß-öø-ÿ])([{re.escape(CLOSING)}]+)(?= )")


def _row(block: int, part: int, body: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"block": block, "part": part, "size": len(body),
                                        "body": pa.compress(body, "zstd", asbytes=True)}], _TYPES)


def _body(row: dict) -> bytes:
    return pa.decompress(row["body"], row["size"], "zstd", asbytes=True)


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all 32-bit numbers, then the second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(body: bytes, count: int, at: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(body, np.uint8, 4 * count, at).reshape(4, -1).T).view(np.uint32).ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _word_blocks(docs: DataFrame, definition: str, parts: int) -> DataFrame:
    """For each block a row with its texts as word numbers and a row for each part of its distinct words."""
    fold = CaseFolder(definition)

    def words(text: str) -> list[str]:
        # a space before closing punctuation makes no difference to these ids, nor does one in place of a line break
        return _STOP.sub(r" \1", fold(text).replace("\n", " ")).split(" ")

    def block(number: int, ids: list[int | None], texts: list[str]) -> Iterator[pa.RecordBatch]:
        split = [words(t) for t in texts]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        total = sum(map(len, split))
        flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.uint32, total)
        home = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) % parts for w in numbers), np.int32, len(numbers))
        listed = np.array(list(numbers), object)
        # words are numbered by how often they occur: small numbers take little room
        rank = np.argsort(-np.bincount(flat, minlength=len(numbers)), kind="stable")
        number_of = np.empty(len(rank), np.uint32)
        number_of[rank] = np.arange(len(rank))
        home, listed = home[rank], listed[rank]
        sizes = np.array([len(w) for w in split], np.uint32)
        head = json.dumps([ids, len(sizes), total]).encode()
        yield _row(number, _TEXTS, len(head).to_bytes(4, "little") + head + sizes.tobytes() + _planes(number_of[flat])
                   + _planes(home.astype(np.uint32)))
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(parts + 1))
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            # words hold no spaces
            own = " ".join(listed[order[bounds[part]:bounds[part + 1]]])
            yield _row(number, part, own.encode("utf-8", "surrogatepass"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARACTERS:
                    yield from block(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield from block(number, ids, texts)

    return docs.select("doc_id", "text").mapInArrow(cut, _FIELDS)


def _encoded_words(words: DataFrame, definition: str) -> DataFrame:
    """The rows with ids in place of words: the number of ids of each word, then all ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, table = TextEncoder(definition), None, {}
        for row in _rows(batches):
            if row["part"] != part:
                part, table = row["part"], {}
            own = _body(row).decode("utf-8", "surrogatepass").split(" ")
            new = [w for w in own if w not in table]
            table.update(zip(new, encoder.encode_words(new), strict=True))
            found = [table[w] for w in own]
            counts = np.fromiter((len(x) // 4 for x in found), np.uint32, len(found))
            yield _row(row["block"], part, len(found).to_bytes(4, "little") + counts.tobytes() + b"".join(found))

    return words.repartition("part").sortWithinPartitions("part", "block").mapInArrow(encode, _FIELDS)


def encoded_and_decoded(docs: DataFrame, definition: str, with_values: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded)`` for every row of ``docs``.

    ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded`` are null
    without ``with_values``. For tokenizers that drop white space and decode to
    pieces joined by spaces. A null text counts as empty: no ids and an empty
    decoded text. Repeated rows and rows without an id come back as they are.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(_word_blocks(docs, definition, parts))
    words = _encoded_words(blocks.where(F.col("part") != _TEXTS), definition)
    out = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(),
                     "decoded_sha256": pa.string(), "ids": pa.binary(), "decoded": pa.string()})

    def texts(body: bytes, counts: list[np.ndarray], ids: list[bytes], pieces: list[str]) -> pa.RecordBatch:
        length = int.from_bytes(body[:4], "little")
        doc_ids, texts, total = json.loads(body[4:4 + length])
        sizes = np.frombuffer(body, np.uint32, texts, 4 + length)
        raw, ends = b"".join(ids), 4 * np.cumsum(np.concatenate(counts, dtype=np.int64))
        at = 4 + length + 4 * texts
        # the ids have come part by part
        place = np.empty(len(ends), np.uint32)
        place[np.argsort(_from_planes(body, len(ends), at + 4 * total), kind="stable")] = np.arange(len(ends))
        numbers = place[_from_planes(body, total, at)]
        starts = [0, *ends[:-1].tolist()]
        by_word = [raw[a:b] for a, b in zip(starts, ends.tolist(), strict=True)]
        named = list(map(pieces.__getitem__, np.frombuffer(raw, "<u4").tolist()))
        said = ["".join(named[a // 4:b // 4]) for a, b in zip(starts, ends.tolist(), strict=True)]
        rows, at = [], 0
        for doc_id, size in zip(doc_ids, sizes.tolist(), strict=True):
            own = numbers[at:at + size].tolist()
            at += size
            code, text = b"".join(map(by_word.__getitem__, own)), "".join(map(said.__getitem__, own))[:-1]
            rows.append({"doc_id": doc_id, "n_tokens": len(code) // 4, "ids_sha256": hashlib.sha256(code).hexdigest(),
                         "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
                         "ids": code if with_values else None, "decoded": text if with_values else None})
        return pa.RecordBatch.from_pylist(rows, out)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        pieces = [(tokenizer.id_to_token(i) or "") + " " for i in range(tokenizer.get_vocab_size())]
        block, body, counts, ids = None, b"", [], []
        for row in _rows(batches):
            if row["part"] == _TEXTS:
                if block is not None:
                    yield texts(body, counts, ids, pieces)
                block, body, counts, ids = row["block"], _body(row), [], []
                continue
            found = _body(row)
            size = int.from_bytes(found[:4], "little")
            counts.append(np.frombuffer(found, np.uint32, size, 4))
            ids.append(found[4 + 4 * size:])
        if block is not None:
            yield texts(body, counts, ids, pieces)

    return (blocks.where(F.col("part") == _TEXTS).unionByName(words).repartition("block")
            .sortWithinPartitions("block", "part")
            .mapInArrow(join, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary, decoded string"))
