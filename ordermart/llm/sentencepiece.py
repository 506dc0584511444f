"""Encoding and decoding with the pieces of a SentencePiece model, many words at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.llm.text import kept, mix

SPACE = "▁"
_PENALTY = 10.0  # how far a character that only its bytes can spell scores below the lowest piece
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LITERAL, _PADDING = 0x110000, 0x110001  # a U+2581 of the text, and no character at all: neither is in any piece
_SHORT = 24  # characters of a word that is not worth cutting
_CELLS = 1 << 20  # characters of the words that advance together


class Pieces:
    """The pieces of a model file as sorted keys, with their ids and scores."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_of = {int(i): b for b, i in enumerate(self.byte_ids)}
        # Texts are cut before each run of spaces, so a piece with a space after other characters never fits.
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                 and SPACE not in self.text[i].lstrip(SPACE)]
        keys = np.array([_key(self.text[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.scores = np.array([model.get_score(int(i)) for i in self.ids], np.float64)
        self.unknown = self.scores.min() - _PENALTY
        self.longest = max(len(self.text[i]) for i in plain)
        self.neighbours = np.unique(np.array([ord(a) << 21 | ord(b) for i in plain for a, b in pairwise(self.text[i])], np.int64))
        self._spelled: dict[int, list[int]] = {}

    def spelled(self, point: int) -> list[int]:
        """The ids of the bytes of a character as it stands in the text."""
        if point not in self._spelled:
            letter = {ord(SPACE): " ", _LITERAL: SPACE}.get(point) or chr(point)
            self._spelled[point] = self.byte_ids[list(letter.encode())].tolist()
        return self._spelled[point]


def _key(piece: str) -> int:
    key = np.zeros(1, np.uint64)
    for c in piece:
        key = (key + np.uint64(ord(c) + 1)) * _FACTOR
    return int(mix(key)[0])


def pieces(path: str) -> Pieces:
    return kept(f"pieces {path}", lambda: Pieces(path))


def best_paths(words: np.ndarray, lengths: np.ndarray, model: Pieces) -> list[list[int]]:
    """The ids of the best-scoring split of each column: a word of the given length in code points, padded to the longest.

    All words advance together: for every end, the digests of the substrings that
    end there are looked up among the sorted keys, and the best start is kept. An
    id of -1 - c stands for the character c that no piece holds.
    """
    longest, count = words.shape
    best = np.full((longest + 1, count), -np.inf)
    best[0] = 0
    came = np.zeros((longest + 1, count), np.int32)
    piece = np.zeros((longest + 1, count), np.int32)
    running = np.zeros((longest, count), np.uint64)  # the key of the substring from each start to the current end
    every = np.arange(count)
    for end in range(1, longest + 1):
        first = max(0, end - model.longest)
        keys = running[first:end]
        keys += words[end - 1].astype(np.uint64) + np.uint64(1)
        keys *= _FACTOR
        keys = mix(keys)
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        score = np.where(model.keys[at] == keys, best[first:end] + model.scores[at], -np.inf)
        top = score.argmax(axis=0)
        best[end], came[end], piece[end] = score[top, every], first + top, model.ids[at[top, every]]
        alone = best[end - 1] + model.unknown > best[end]
        best[end, alone], came[end, alone], piece[end, alone] = best[end - 1, alone] + model.unknown, end - 1, -1 - words[end - 1, alone]
    # Follow the backpointers of all words at once.
    out: list[list[int]] = [[] for _ in range(count)]
    at, rows = lengths, every
    while len(rows):
        for row, i in zip(rows.tolist(), piece[at, rows].tolist(), strict=True):
            out[row].append(i)
        at = came[at, rows]
        rows, at = rows[at > 0], at[at > 0]
    return [x[::-1] for x in out]


def encode_words(words: list[str], model: Pieces) -> list[list[int]]:
    """The ids of each word. Characters that no piece holds, and a literal U+2581, become bytes.

    Where two neighbouring characters stand side by side in no piece, every split has
    a cut. Words of more than ``_SHORT`` characters are cut there first, which leaves short
    parts even of a text without spaces. Parts of similar length then advance together.
    """
    if not words:
        return []
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int32)
    space, literal = points == 32, points == ord(SPACE)
    points[space], points[literal] = ord(SPACE), _LITERAL
    pair = points[:-1].astype(np.int64) << 21 | points[1:]
    cut = np.ones(len(points) + 1, bool)
    cut[1:-1] = model.neighbours[np.minimum(np.searchsorted(model.neighbours, pair), len(model.neighbours) - 1)] != pair
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size)
    cut[1:] &= np.repeat(size > _SHORT, size)
    cut[ends] = True
    bounds = np.flatnonzero(cut)
    begin, length = bounds[:-1], np.diff(bounds)
    order = np.argsort(length, kind="stable")
    by_length = length[order]
    parts: list[list[int]] = [[]] * len(order)
    at = 0
    while at < len(order):
        # Padding adds at most an eighth.
        to = int(np.searchsorted(by_length, by_length[at] * 9 // 8, side="right"))
        to = min(to, at + max(1, _CELLS // int(by_length[to - 1])))
        some, sizes = order[at:to], by_length[at:to]
        each = np.arange(sizes[-1])[:, None]
        letters = np.where(each < sizes, points[np.minimum(begin[some] + each, len(points) - 1)], _PADDING)
        for i, ids in zip(some.tolist(), best_paths(letters, sizes, model), strict=True):
            parts[i] = ids if min(ids) >= 0 else [k for x in ids for k in ([x] if x >= 0 else model.spelled(-1 - x))]
        at = to
    last = np.searchsorted(bounds, ends).tolist()
    return [parts[a] if b == a + 1 else list(chain.from_iterable(parts[a:b])) for a, b in zip([0, *last], last, strict=False)]


def split_words(text: str) -> list[str]:
    """The words of a text, each with the run of spaces before it; one space is put before the text."""
    if "  " in text or text[:1] in ("", " ") or text[-1] == " ":
        return re.findall(" +[^ ]*", " " + text)
    return [" " + w for w in text.split(" ")]


def encode(text: Column, path: str) -> Column:
    """The ids of the best-scoring pieces for each text: the highest sum of piece scores, word by word.

    ``decode`` gives back exactly the text. NULL stays NULL; an empty text has the
    piece of one space.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = pieces(path), {}
        for column in texts:
            out = []
            for first in range(0, len(column), 1000):
                split = [None if x is None else split_words(x) for x in column.slice(first, 1000).to_pylist()]
                if len(known) > 400_000:
                    known.clear()
                new = list({w for words in split if words for w in words}.difference(known))
                known.update(zip(new, (np.array(i, np.int32).tobytes() for i in encode_words(new, model)), strict=True))
                out += [None if words is None else b"".join(map(known.__getitem__, words)) for words in split]
            starts = np.cumsum([0, *(len(x or b"") // 4 for x in out)], dtype=np.int32)
            ids = np.frombuffer(b"".join(x or b"" for x in out), np.int32)
            yield pa.ListArray.from_arrays(pa.array(starts), pa.array(ids), mask=pa.array([x is None for x in out], pa.bool_()))

    return F.arrow_udf(run_type(run), "array<int>")(text)


def run_type(f):
    """Mark ``f`` as taking an iterator of batches."""
    f.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return f


def decode(ids: Column, path: str) -> Column:
    """The text that ``encode`` made the ids from."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = pieces(path)
        spelled = np.array([bytes([model.byte_of[i]]) if i in model.byte_of else t.replace(SPACE, " ").encode() for i, t in enumerate(model.text)], object)
        for column in texts:
            yield pa.array([None if not x.is_valid else b"".join(spelled[x.values.to_numpy()])[1:].decode() for x in column], pa.string())

    return F.arrow_udf(run_type(run), "string")(ids)
