"""Token ids of whole texts, by a tokenizer of the ``tokenizers`` library.

Most words of a text occur again and again. A text is cut before spaces, each
distinct stretch is encoded once and its ids are kept, so a text costs a lookup
a word instead of a run of the tokenizer. Arrow cuts many texts at a time, finds
their distinct words and puts the ids together.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: About as many words' ids are kept by a worker; beyond it, those are dropped that did not occur lately.
_KEPT_WORDS = 300_000
#: Different runs of closing marks whose ids a worker keeps.
_KEPT_CLOSINGS = 10_000
#: Characters of the texts that are cut at a time.
_PIECE_CHARS = 8 << 20
#: Words that the tokenizer gets in one call where only letters matter.
_LINE_WORDS = 200
#: Characters after the last letter of a word that are always tokens of their own.
CLOSING = ".,;:!?#$%&*"
#: Latin letters, perhaps after a line break: the model needs neither patterns nor normalisation to cut such a word.
_PLAIN = re.compile("\n?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: From here on, lower case may depend on the letters around or take several characters.
_FAR = re.compile("[\u0130-\U0010ffff]")
#: A space with something other than white space on both sides: no token reaches over its left edge.
_CUT = re.compile(r" (?<=\S )(?=\S)")
_WIDE = re.compile(r"\s\s")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, which defaults to the variable ``TOKENIZER_DIR``.

    It is read on the driver and sent along with the tasks, so executors need no copy.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def lower_cases(definition: str) -> bool:
    """Does the tokenizer compose characters, merge white space and lower-case, and nothing else?"""
    steps = (json.loads(definition).get("normalizer") or {}).get("normalizers", [])
    return [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase"]


class CaseFolder:
    """Lower-cases texts where that is sure to change none of the tokenizer's ids."""

    def __init__(self, definition: str) -> None:
        self.lowers = lower_cases(definition)
        self.special = [x["content"] for x in json.loads(definition)["added_tokens"]]

    def __call__(self, text: str) -> str:
        if not self.lowers or _FAR.search(text):
            return text
        low = text.lower()
        return text if any(x in low for x in self.special) else low


@lru_cache(maxsize=1)
def text_encoder(definition: str, kept_words: int | None = None) -> TextEncoder:
    """The encoder of this Python worker: what it has learned serves the worker's later tasks too."""
    return TextEncoder(definition, kept_words)


def _byte_names() -> str:
    """The printable character that byte-level tokenizers write for each byte, but the space, which stays.

    Bytes without a printable Latin-1 character of their own are numbered from U+0100.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    names = [chr(b if b in printable else next(others)) for b in range(256)]
    names[32] = " "
    return "".join(names)


def _sliced(ids: np.ndarray, bounds: list[int]) -> list[bytes]:
    raw = ids.astype("<u4").tobytes()
    return [raw[4 * a:4 * b] for a, b in pairwise(bounds)]


class TextEncoder:
    """Encodes texts as the tokenizer itself does without special tokens, truncation and padding.

    For byte-level tokenizers whose tokens hold at most the space before a word.
    They may drop white space.
    """

    def __init__(self, definition: str, kept_words: int | None = None) -> None:
        self.kept_words = kept_words or _KEPT_WORDS
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        for tokenizer in (self.tokenizer, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.space = " " if self._ids(["a a"])[0] != b"".join(self._ids(["a", "a"])) else ""
        #: Bytes of the ids of the line break that :meth:`_cut` puts before each text.
        self.start = len(self._ids(["\n"])[0]) if self.space else 0
        self.fold = CaseFolder(definition)
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()
        self.names = _byte_names()
        # U+0120 stands for the space before a word
        self.mark, suffix = "\u0120" if self.space else "", json.loads(definition)["model"]["end_of_word_suffix"] or ""
        vocabulary = self.plain.get_vocab()
        self.edges = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edges[[i for x, i in vocabulary.items() if (
            x.startswith(self.mark) or x == self.names[10] if self.space else x.endswith(suffix))]] = True
        #: Ids of words that occurred lately, and of those before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.closings: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = list(accumulate(map(len, found), initial=0))
        return _sliced(np.fromiter(chain.from_iterable(found), np.uint32, ends[-1]), ends)

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters, many at a time: the tokens themselves tell where a word starts or ends."""
        lines = []
        for i in range(0, len(words), _LINE_WORDS):
            line = " ".join(words[i:i + _LINE_WORDS])
            if self.fold.lowers:
                line = line.lower()
            if not line.isascii():
                line = charmap_decode(line.encode(), "strict", self.names)[0]
            if self.mark:
                # a line break takes the place of the space
                line = (self.mark + line.replace(" ", " " + self.mark)).replace("\n", self.names[10])
                line = line.replace(self.mark + self.names[10], self.names[10] + " ")
            lines.append(line)
        ids = np.fromiter(chain.from_iterable(
            x.ids for x in self.plain.encode_batch_fast(lines, add_special_tokens=False)), np.uint32)
        edges = np.flatnonzero(self.edges[ids])
        return _sliced(ids, [*edges.tolist(), len(ids)] if self.space else [0, *(edges + 1).tolist()])

    def _closing_ids(self, marks: str) -> bytes:
        if marks not in self.closings:
            if len(self.closings) >= _KEPT_CLOSINGS:
                self.closings.clear()
            self.closings[marks] = np.array(self.plain.encode(marks, add_special_tokens=False).ids, "<u4").tobytes()
        return self.closings[marks]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of many different words; those that are new become known, without their closing marks.

        Where spaces count, there is one before each word, unless it starts with a line break or, as a mark, a space.
        """
        ids = list(map(self.known.get, words))
        missing = [i for i, x in enumerate(ids) if x is None]
        stems, new = [], {}
        for i in missing:
            stem = words[i].rstrip(CLOSING)
            plain = _PLAIN(stem) is not None
            if not plain:
                stem = words[i]
            stems.append(stem)
            if stem not in self.known:
                new[stem] = plain
        again = [stem for stem in new if stem in self.older]
        for stem in again:
            self.known[stem] = self.older[stem]
            del new[stem]
        plain, other = [w for w, x in new.items() if x], [w for w, x in new.items() if not x]
        self.known.update(zip(plain, self._plain_ids(plain), strict=True))
        texts = [w if w[:1] == "\n" else w[1:] if w[:1] == " " else " " + w for w in other] if self.space else other
        self.known.update(zip(other, self._ids(texts), strict=True))
        for i, stem in zip(missing, stems, strict=True):
            marks = words[i][len(stem):]
            ids[i] = self.known[stem] + self._closing_ids(marks) if marks else self.known[stem]
        if len(self.known) > self.kept_words // 2:
            self.known, self.older = {}, self.known
        return ids

    def _cut(self, texts: Sequence[str]) -> pa.ListArray:
        """Each text's words as keys of ``known``; where spaces count, after a line break that is not in the text."""
        if not self.space:
            return pc.split_pattern(pa.array([self.fold(x).replace("\n", " ") for x in texts], pa.large_string()), " ")
        # a single line break is a token, and the word after it has no space before it
        wide = np.fromiter((_WIDE.search("\n" + x) is not None for x in texts), bool, len(texts))
        cut = pc.split_pattern(pa.array(["\n" + x.replace("\n", " \n") for x in compress(texts, ~wide)], pa.large_string()), " ")
        if not wide.any():
            return cut
        others = pa.array([["\n", *_CUT.split(" " + x)] for x in compress(texts, wide)], cut.type)
        return pa.concat_arrays([cut, others]).take(pa.array(np.argsort(np.argsort(wide, kind="stable"))))

    def _few(self, texts: Sequence[str]) -> list[bytes]:
        cut = self._cut(texts)
        coded = cut.flatten().dictionary_encode()
        ids = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        found = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, ends, raw = found.buffers()
        bounds = np.frombuffer(ends, np.int64)[cut.value_lengths().to_numpy().cumsum()].tolist() if len(found) else []
        raw = memoryview(raw or b"")
        return [bytes(raw[a + self.start:b]) for a, b in pairwise([0, *bounds])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of many different words, which are not kept."""
        self.known, self.older = {}, {}
        return self._look_up(words)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for a null text."""
        out: list[bytes] = []
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > _PIECE_CHARS:
                out += self._few(held)
                held, size = [], 0
        return out + self._few(held)
