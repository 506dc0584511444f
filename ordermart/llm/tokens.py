"""Byte-level BPE over whole batches: every distinct word of a block is encoded once."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from ordermart.llm.text import Block, blocks, kept

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
_CONTRACTION = regex.compile("'(?:[stmd]|re|ve|ll)")


def _kinds() -> np.ndarray:
    """For each code point the kind of word it belongs to; unassigned ones may differ between Unicode versions."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for plane in range(0, len(kinds), 1 << 12):  # in small parts, to save memory
        text = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "a" for i in range(plane, plane + (1 << 12)))
        for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for m in regex.finditer(pattern, text):
                kinds[plane + m.start() : plane + m.end()] = kind
        kinds[[plane + i for i, c in enumerate(text) if unicodedata.category(c) == "Cn"]] = _UNKNOWN
    return kinds


def _word_starts(points: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the words of the BPE begin: runs of one kind, each with one space before it, and the other white space."""
    before = np.roll(kinds, 1)
    first = np.zeros(len(points) + 1, bool)
    first[texts] = True
    first = first[:-1]
    change = first | (kinds != before)
    solid = change & (kinds != _SPACE)
    after_space = solid & ~first & (before == _SPACE)
    starts = first | (change & (kinds == _SPACE)) | (solid & ~(after_space & (np.roll(points, 1) == 32)))
    starts[np.flatnonzero(after_space) - 1] = True
    return np.flatnonzero(starts)


class ByteBPE:
    """The ids that the tokenizer in ``path`` (a JSON file of byte-level BPE) gives without special tokens.

    Texts with contractions or unassigned characters go through the tokenizer
    itself. For all others, words are found in numpy and each distinct one is
    merged once; ids are ranks in such a vocabulary, so both ways agree.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # The file writes each byte as a printable character: those that are not printable as U+0100 and on, in order.
        printable = sorted(c for c in ByteLevel.alphabet() if ord(c) < 256)
        taken = {ord(c) for c in printable}
        byte_of = {c: ord(c) for c in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in taken)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
        ranks = {k: v for k, v in ranks.items() if k != b"<|endoftext|>"}
        self.words = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.kinds = kept("character kinds", _kinds)
        self.known: dict[int, np.ndarray] = {}

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By blocks: the index of the first text, all ids, and where each text's ids begin (with the end)."""
        for block in blocks(column):
            yield block.first, *self._block(block)

    def _block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        text = block.data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.flatnonzero(block.data & 0xC0 != 0x80)  # byte of each character
        kinds = self.kinds[points]
        texts = np.searchsorted(at, block.starts)
        starts = _word_starts(points, kinds, texts) if len(points) else np.zeros(0, np.int64)
        begin = at[starts]
        end = np.append(begin[1:], len(block.data))[: len(begin)]
        code, distinct = pd.factorize(block.digests(begin, end))
        example = np.empty(len(distinct), np.int64)
        example[code[::-1]] = np.arange(len(code))[::-1]
        encode, known, raw = self.words.encode_ordinary, self.known, block.data.tobytes()
        if len(known) > 300_000:
            known.clear()
        ids = []
        for digest, b, e in zip(distinct.tolist(), begin[example].tolist(), end[example].tolist(), strict=True):
            if (got := known.get(digest)) is None:
                got = known[digest] = encode(raw[b:e].decode())
            ids.append(got)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))
        where = np.cumsum(size) - size
        n = size[code]
        ends = np.cumsum(n)
        out = flat[np.repeat(where[code] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[np.searchsorted(begin, block.starts)]
        odd = np.zeros(len(block), bool)
        odd[block.doc_of(at[np.flatnonzero(kinds == _UNKNOWN)])] = True
        marks = [m.start() for m in _CONTRACTION.finditer(text)] if "'" in text else []
        odd[block.doc_of(at[np.array(marks, np.int64)])] = True
        if odd.any():
            parts = [out[bounds[i] : bounds[i + 1]] for i in range(len(block))]
            which = np.flatnonzero(odd).tolist()
            for i, x in zip(which, self.whole.encode_batch_fast([raw[block.starts[i] : block.starts[i + 1]].decode() for i in which], add_special_tokens=False), strict=True):
                parts[i] = np.array(x.ids, np.uint32)
            out, bounds = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return out, bounds


def byte_bpe(path: str) -> ByteBPE:
    return kept(f"byte BPE {path}", lambda: ByteBPE(path))
