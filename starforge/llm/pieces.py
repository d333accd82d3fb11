"""SentencePiece encoding and decoding with an Aho-Corasick automaton and single-pass Viterbi.

The automaton over all pieces reports, for every position of a text, the pieces that end there: it
follows its output links from the longest match to shorter ones. Each of them relaxes the best score
of that position, so one pass from left to right finds the best-scoring segmentation.

No piece of a vocabulary goes on from a word into the next word's leading space mark. The best
segmentation of a text is therefore that of its words put together, and tasks remember words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starforge.llm.memo import Memo

#: Stands for a space in pieces.
MARK = "▁"

_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_CROSSING = re.compile(f"[^{MARK}]{MARK}")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_score: float

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            found.add_word(piece, (i, len(piece), score))
        found.make_automaton()
        return found

    def segment(self, marked: str) -> list[int]:
        """Ids of the best-scoring segmentation. Characters outside the vocabulary become bytes."""
        n, unknown = len(marked), self.unknown_score
        best, came = [0.0] + [-1e300] * n, [(-1, 0)] * (n + 1)
        settled = 0
        for last, (piece, length, score) in self._automaton.iter(marked):
            while settled < last:  # nothing ends at these positions any more
                settled += 1
                if best[settled] <= (s := best[settled - 1] + unknown):
                    best[settled], came[settled] = s, (-1, settled - 1)
            start = last + 1 - length
            if (s := best[start] + score) > best[last + 1]:
                best[last + 1], came[last + 1] = s, (piece, start)
        while settled < n:
            settled += 1
            if best[settled] <= (s := best[settled - 1] + unknown):
                best[settled], came[settled] = s, (-1, settled - 1)
        out: list[int] = []
        at = n
        while at:
            piece, start = came[at]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(marked[start:at].encode())]
            at = start
        return out[::-1]

    @cached_property
    def _words(self) -> Memo:
        return Memo(lambda rest: np.array(self.segment(MARK + rest), np.int32).tobytes(), 100_000)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers. A space mark in the text itself is encoded by its bytes."""
        if not text:
            return b""
        if MARK in text:
            first, *others = text.split(MARK)
            mark = np.array([self.byte_ids[b] for b in MARK.encode()], np.int32).tobytes()
            start = self.encode(first) if first else b""
            return start + b"".join(mark + self._inner(x.replace(" ", MARK)) for x in others)
        if "  " in text:
            return self._inner(MARK + text.replace(" ", MARK))
        return b"".join(map(self._words.__getitem__, text.split(" ")))

    def _inner(self, marked: str) -> bytes:
        return b"".join(self._words[w[1:]] if w[0] == MARK else np.array(self.segment(w), np.int32).tobytes()
                        for w in _WORD.findall(marked))

    @cached_property
    def _spelled(self) -> dict[int, bytes]:
        return {i: p.replace(MARK, " ").encode() for p, (i, _) in self.pieces.items()} | {
            i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def decode(self, ids: list[int]) -> str:
        """The text of ids; ids of control pieces have none."""
        spelled = self._spelled
        data = b"".join([spelled.get(i, b"") for i in ids])
        return (data[1:] if data[:1] == b" " else data).decode("utf-8", "replace")


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces.

    Unigram models hold log-probabilities, which are used as they are. Models made by merging pairs
    hold ranks instead, recognisable as whole numbers; there the piece of rank r gets the probability
    that Zipf's law gives it, in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = len(model)
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        total = np.log(np.log(len(plain) + 1) + np.euler_gamma)
        top = max(scores.values())
        scores = {i: float(-np.log(top - s + 1) - total) for i, s in scores.items()}
    pieces = {model.id_to_piece(i): (i, scores[i]) for i in plain}
    byte_ids = tuple(i for i in range(n) if model.is_byte(i))
    if len(byte_ids) != 256 or any(map(_CROSSING.search, pieces)):
        raise ValueError("the model needs 256 byte pieces, and no piece that goes on into the next word")
    return Vocabulary(pieces, byte_ids, min(scores.values()) - 10)


def encoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[str | Column], Column]:
    """A column function from a text to its ids; null gives null, and an empty text no ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = shared.value
        for texts in batches:
            found = [None if t is None else words.encode(t) for t in texts.to_pylist()]
            ends = np.cumsum([0] + [len(x or b"") // 4 for x in found]).tolist()
            offsets = pa.array([None if x is None else e for x, e in zip(found, ends)] + ends[-1:], pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(filter(None, found)), np.int32)))

    return encode


def decoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[str | Column], Column]:
    """A column function from ids to their text; null gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            ids = lists.flatten().fill_null(-1).to_numpy()
            texts, at = [], 0
            for n in lists.value_lengths().to_pylist():
                texts.append(None if n is None else shared.value.decode(ids[at:at + n].tolist()))  # one text's numbers at a time
                at += n or 0
            yield pa.array(texts, pa.string())

    return decode
