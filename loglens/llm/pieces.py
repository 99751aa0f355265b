"""Encodes texts with a SentencePiece BPE model and decodes them again, exactly as the library does.

The encoder doesn't replay all merges. It takes the longest piece at each place (found with an
Aho-Corasick automaton) and keeps it if it and the piece before it are what the merges make of the two
together; else it tries shorter pieces and steps back, remembering the places from which it failed.
Texts are cut before each space and around line breaks, which no piece spans, and each worker keeps the
ids of the parts that it has seen.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Entries of a worker's caches of parts and of pairs of pieces, and the longest part that it keeps.
CACHE_PARTS, CACHE_PAIRS, CACHE_LENGTH = 200_000, 300_000, 48
_PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def text_parts(text: str) -> list[str]:
    """The text as the model sees it (a space in front, spaces as U+2581), cut where no piece reaches over."""
    if not text:
        return []
    text = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in text:
        return _PARTS.findall(text)
    return [x for x in text.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ") if x]


class PieceEncoder:
    """A BPE model with byte fallback whose normaliser changes nothing but spaces."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        special = {i for i in range(n) if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in range(n) if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in range(n) if i not in special and not library.is_byte(i)}
        if len(self.bytes) < 256 or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the model needs all byte pieces and no piece that spans words or lines")
        if library.normalize("Ａ  a") != f"{SPACE}Ａ{SPACE}{SPACE}a":
            raise ValueError("the model's normaliser changes texts")
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.letters = {p for p in self.ids if len(p) == 1}
        made = {p for p in self.ids if self.merged(p) == [p]}
        #: For each piece the longest other one that it starts with, or "".
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in made), "") for p in made}
        self.automaton = ahocorasick.Automaton()
        for piece in made:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.raw = [b"" if i in special else library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.unknown = library.unk_id()
        self.raw[self.unknown] = " ⁇ ".encode()

    def merged(self, text: str) -> list[str]:
        """What the model's merges make of a short text: the best-scored neighbours join first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [a + b for a, b in pairwise(parts)]
            best = max(range(len(joined)), key=lambda i: self.scores.get(joined[i], -np.inf))
            if joined[best] not in self.scores:
                break
            parts[best : best + 2] = [joined[best]]
        return parts

    def fits(self, a: str, b: str) -> bool:
        """Whether the merges leave the two neighbouring pieces as they are."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= CACHE_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merged(a + b) == [a, b]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text all of whose characters are pieces."""
        longest, shorter, known = self.automaton.iter_long, self.shorter, self.pairs.get
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        start, last, piece = 0, "", next(longest(text))[1]
        while True:
            while piece:
                end = start + len(piece)
                if not failed[end]:
                    fits = known((last, piece)) if last else True
                    if fits or fits is None and self.fits(last, piece):
                        break
                piece = shorter[piece]
            if piece:
                found.append(piece)
                if end == len(text):
                    return found
                start, last, piece = end, piece, next(longest(text, end))[1]
            else:
                failed[start] = 1
                start, piece = start - len(last), shorter[found.pop()]
                last = found[-1] if found else ""

    def encode_part(self, part: str) -> bytes:
        """The ids of one part, as 32-bit integers in a row; characters without a piece become bytes."""
        ids: list[int] = []
        if self.letters.issuperset(part):
            ids = [self.ids[p] for p in self.pieces(part)]
        else:
            for known, run in groupby(part, self.letters.__contains__):
                if known:
                    ids += [self.ids[p] for p in self.pieces("".join(run))]
                else:
                    ids += [self.bytes[b] for c in run for b in c.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = text_parts(text)
        found = list(map(self.cache.get, parts))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    found[i] = ids = self.cache.get(part) or self.encode_part(part)
                    if len(part) <= CACHE_LENGTH:
                        if len(self.cache) >= CACHE_PARTS:
                            self.cache.clear()
                        self.cache[part] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: without the space in front, with U+FFFD for bytes that aren't UTF-8."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist()))
        if text[:1] == b" " and ids[0] != self.unknown:
            text = text[1:]
        return text.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder, with its cache, serves all tasks of a worker."""
    return PieceEncoder(model)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """The ids of a text, without begin or end, and the text that they decode to; a null text counts as empty.

    One function does both, so that a task needs a single worker with a single encoder.
    """

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in batches:
            ids = [encoder.encode(x.as_py() or "") for x in texts]
            decoded = pa.array([encoder.decode(x) if len(x) else "" for x in ids], pa.string())
            splits = pa.array(np.fromiter(chain([0], map(len, ids)), np.int64).cumsum(), pa.int32())
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(splits, flat), decoded], ["ids", "decoded"])

    return F.arrow_udf(convert, "ids array<int>, decoded string")(text)


def round_trip(docs: DataFrame, model: bytes, *, text: str = "text") -> DataFrame:
    """Adds the ids of each text and the text decoded from them; they replace columns ids and decoded."""
    both = encode_and_decode(F.col(text), model)
    return docs.withColumns({"ids": both["ids"], "decoded": both["decoded"]})
