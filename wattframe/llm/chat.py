"""Conversations as training text, with the parts marked that a model should learn.

A compiled template writes each conversation.  Control strings that occur inside a
role or a text are broken by a word joiner after their first character, so they
cannot be taken for turn marks, and the original can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.templates import compile_template

#: Marks of this format and of other common ones.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}")

_JOINER = "⁠"
_BROKEN = re.compile("|".join(f"{re.escape(c[0])}{_JOINER}*(?={re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str | None) -> str:
    """The text without control strings; ``unescape`` gives it back."""
    return _BROKEN.sub(lambda m: m[0] + _JOINER, text or "")


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return _BROKEN.sub(lambda m: m[0][:-1], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a conversation that TEMPLATE wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` and ``generated``.

    ``turns`` has columns ``conv_id, turn, role, text``.  Turns go by ``turn``, then by
    role and text; null roles and texts are empty, and turns without ``conv_id`` form
    one conversation.  ``generated`` holds start and end of each part to learn, in code
    points.  Turns are read one after the other, so a task holds one formatted
    conversation at a time and not its rows.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make = compile_template(template, {"escape": escape})
        rows = ((None if pd.isna(c) else int(c), r, t) for b in batches for c, r, t in zip(b["conv_id"], b["role"], b["text"]))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            parts, spans, length = [], [], 0
            for text, generated in make(messages=({"role": r or "", "text": t or ""} for _, r, t in own)):
                parts.append(text)
                if generated:
                    spans.append({"start": length, "end": length + len(text)})
                length += len(text)
            yield pd.DataFrame({"conv_id": pd.array([conv_id], "Int64"), "formatted": ["".join(parts)], "generated": [spans]})

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInPandas(write, "conv_id long, formatted string, generated array<struct<start:long,end:long>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``, as counts and hashes.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, a line
    feed after each), ``loss_chars`` and ``loss_sha256`` (all text to learn, without
    escapes) and ``formatted_chars``.
    """
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["generated"]):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((None if pd.isna(conv_id) else int(conv_id), len(turns),
                             sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learnt), sha256(learnt), len(text)))
            out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            yield out.astype({"conv_id": "Int64"})

    return formatted.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
