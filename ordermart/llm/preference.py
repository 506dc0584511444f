"""Preference data: pairs of conversations as one prompt with two masked completions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMA = ("prompt string, chosen string, chosen_trained array<struct<begin int, end int>>, "
          "rejected string, rejected_trained array<struct<begin int, end int>>, shared_turns int")


def rendered(turns: list[dict], trained_role: str) -> tuple[str, list[dict]]:
    """The turns as marked-up text, and the character ranges that the model is to learn: texts and end marks of ``trained_role``."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"<|{turn['role'] or 'unknown'}|>\n"
        body = f"{turn['text'] or ''}<|end|>\n"
        if turn["role"] == trained_role:
            spans.append({"begin": at + len(head), "end": at + len(head) + len(body) - 1})
        parts += head, body
        at += len(head) + len(body)
    return "".join(parts), spans


def format_pair(chosen: Column, rejected: Column, trained_role: str = "assistant") -> Column:
    """A struct with the prompt, both completions and their loss masks.

    Both columns are arrays of turns (role, text). The prompt is the longest common
    prefix of turns, rendered once; the completions hold the rest. Masks are lists
    of character ranges that count for the loss; all else, user turns included, is
    masked. Equal conversations leave empty completions. A NULL conversation has no
    turns, a NULL text is empty, and a NULL role is written as ``unknown``.
    """

    def run(chosen: pa.Array, rejected: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(chosen, rejected, strict=True):
            a, b = a.as_py() or [], b.as_py() or []
            n = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            (good, good_spans), (bad, bad_spans) = rendered(a[n:], trained_role), rendered(b[n:], trained_role)
            out.append({"prompt": rendered(a[:n], trained_role)[0], "chosen": good, "chosen_trained": good_spans,
                        "rejected": bad, "rejected_trained": bad_spans, "shared_turns": n})
        spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("prompt", pa.string()), ("chosen", pa.string()), ("chosen_trained", spans),
                                        ("rejected", pa.string()), ("rejected_trained", spans), ("shared_turns", pa.int32())]))

    return F.arrow_udf(run, SCHEMA)(chosen, rejected)
