"""Encode texts with the vocabulary of a SentencePiece model, and decode them again.

The encoder is a streaming Viterbi search. For every place in a text it keeps the
last piece of the best way to write the text up to there, and looks back no
further than the longest piece. In a BPE vocabulary a way is best if no merge
would join any two neighbouring pieces otherwise; exactly one piece ends each
best way. Once the ways to all places of the window pass one boundary, the pieces
before it are final and leave the window. Where no piece can reach over a space,
the text is cut there at once, and words met before are looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SPACE = "▁"
WORD_CACHE = 1_500_000
#: Last characters of the window by which the pieces that may end there are looked up.
TAIL = 4


class PieceVocabulary:
    """Pieces and byte pieces of a model file, and the search over them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids))
        self.written = [b""] * len(every)
        for piece, i in self.ids.items():
            self.written[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.cuts_at_space = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self._longer: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > TAIL:
                self._longer.setdefault(piece[-TAIL:], set()).add(len(piece))
        self._endings: dict[str, list[tuple[int, str | None]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are when they stand side by side."""
        pair = left, right
        if pair not in self._apart:
            self._apart[pair] = self._merged(left + right) == [left, right]
        return self._apart[pair]

    def _ending(self, tail: str) -> list[tuple[int, str | None]]:
        """Lengths of the pieces that may end in these last characters, longest first, with those that lie within them."""
        if len(self._endings) >= WORD_CACHE:
            self._endings.clear()
        found = [(n, None) for n in sorted(self._longer.get(tail, ()), reverse=True)]
        found += [(n, tail[-n:]) for n in range(len(tail), 0, -1) if n == 1 or tail[-n:] in self.ids]
        self._endings[tail] = found
        return found

    def stream(self, text: Iterable[str]) -> Iterator[str]:
        """The pieces of a text that comes character by character; unknown characters come as themselves."""
        known, longest, endings, apart = self.ids, self.longest, self._endings, self._apart
        window, last, back, end = "", [""], [0], 0
        for character in text:
            window += character
            end += 1
            tail = window[-TAIL:]
            for length, piece in endings.get(tail) or self._ending(tail):
                if piece is None:
                    piece = window[-length:]
                    if length > end or piece not in known:
                        continue
                before = last[end - length]
                fits = not before or apart.get((before, piece))
                if fits or (fits is None and self._neighbours(before, piece)):
                    last.append(piece)
                    back.append(end - length)
                    break
            if end > 8 * longest:
                ways = set(range(end - longest + 1, end + 1))
                while len(ways) > 1:
                    furthest = max(ways)
                    ways.remove(furthest)
                    ways.add(back[furthest])
                boundary = ways.pop()
                yield from self._way(last, back, boundary)
                if boundary:
                    window = window[boundary:]
                    last = last[boundary:]
                    back = [max(b - boundary, 0) for b in back[boundary:]]
                    end = len(window)
        yield from self._way(last, back, end)

    @staticmethod
    def _way(last: list[str], back: list[int], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end = back[end]
        return pieces[::-1]

    def _encode_part(self, text: str) -> bytes:
        ids, known = array("I"), self.ids
        for piece in self.stream(text):
            if piece in known:
                ids.append(known[piece])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode())
            else:
                ids.append(self.unknown)
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers. A space goes before the text."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if not self.cuts_at_space:
            return self._encode_part(text)
        words, out = self._words, []
        for word in _WORDS.findall(text):
            ids = words.get(word)
            if ids is None:
                ids = self._encode_part(word)
                if len(word) <= 64:
                    if len(words) >= WORD_CACHE:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space before it; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, memoryview(ids).cast("I")))
        return text.removeprefix(b" ").decode(errors="replace")


_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
_VOCABULARIES: dict[str, PieceVocabulary] = {}


def vocabulary(path: str) -> PieceVocabulary:
    """One vocabulary per worker process, so that its words stay known from task to task."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = PieceVocabulary(path)
    return _VOCABULARIES[path]


def encode(text: Column, model: str) -> Column:
    """Ids of a text column (binary, little-endian unsigned 32-bit); null for null, empty for an empty text."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        known = vocabulary(model)
        return pa.array([None if t is None else known.encode(t) for t in texts.to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text of a column of ids as ``encode`` returns them; null for null."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        known = vocabulary(model)
        return pa.array([None if x is None else known.decode(x) for x in column.to_pylist()], pa.string())

    return text(ids)
