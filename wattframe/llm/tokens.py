"""Numbers of tokens, as a tokenizer file's own library gives them.

Texts reach Python in Arrow batches and only their lengths go back.  Inside a
batch, work is dealt out by size, not by texts: long texts are cut where no token
can reach across, and short ones are put together.  Each group is then cut at all
such places, mostly between words, and what was not met before goes to the library
in one call.  So common words are encoded once, and a text of any length needs no
more memory than a group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters handled at once, and those after which a long text is cut.
GROUP = 1 << 20
PIECE = 1 << 16
#: Lengths of words remembered by a worker before it starts anew.
KNOWN = 500_000

#: Tokenizers split texts into words before they look for tokens; a space before a letter starts one.
_WORDS = re.compile(r"(?= [^\W\d_])")
#: Sentence pieces put a space before every text, which stands for the one cut out here.
_SPACES = re.compile(r"(?<=[^\W_]) (?=[^\W\d_])")


def pieces(text: str, cut: re.Pattern | None, length: int = PIECE) -> Iterator[str]:
    """The text in pieces that have together as many tokens as the whole.

    A piece ends at the first safe place after ``length`` characters; where there is none, it goes on.
    """
    at = 0
    while cut and len(text) - at > length:
        place = cut.search(text, at + length)
        if not place:
            break
        yield text[at:place.start()]
        at = place.end()
    yield text[at:] if at else text


@lru_cache(maxsize=2)
def _library(kind: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], re.Pattern | None]:
    """(lengths of a list of texts, pattern of the places to cut at) for the content of a file."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spaced = any(" " in t.content or t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values())
        return (lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                None if spaced else _WORDS)
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        mark = "▁"
        inside = any(mark in processor.id_to_piece(i).lstrip(mark) for i in range(processor.get_piece_size()))
        prefixed = processor.encode("a") == processor.encode("b a")[len(processor.encode("b")):]
        return (lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)],
                _SPACES if prefixed and not inside else None)
    raise ValueError(f"no library for tokenizer files of kind {kind!r}")


def lengths(texts: Iterator[str], encode: Callable[[list[str]], list[int]], cut: re.Pattern | None, known: dict[str, int],
            group: int = GROUP, piece: int = PIECE) -> np.ndarray:
    """Number of tokens of each text; ``known`` has the lengths found so far and takes up new ones."""
    counts: list[int] = []
    waiting: list[tuple[int, list[str]]] = []
    size = 0

    def count() -> None:
        new = list(set().union(*(words for _, words in waiting)).difference(known))
        known.update(zip(new, encode(new)))
        for owner, words in waiting:
            counts[owner] += sum(map(known.__getitem__, words))
        waiting.clear()
        if len(known) > KNOWN:
            known.clear()

    for text in texts:
        counts.append(0)
        for part in pieces(text, cut, piece):
            waiting.append((len(counts) - 1, cut.split(part) if cut else [part]))
            size += len(part)
            if size >= group:
                count()
                size = 0
    if waiting:
        count()
    return np.array(counts, np.int64)


def token_count(docs: DataFrame, tokenizer: str, text: str = "text") -> Column:
    """Number of tokens of every whole text under a tokenizer file (``.json`` or ``.model``).

    Begin, end and other special tokens are not added; where their names occur in a
    text, the library's default decides.  Null and empty texts have no tokens.  The
    file is read where the job is started and sent to the tasks.
    """
    with open(tokenizer, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((os.path.splitext(tokenizer)[1], file.read()))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, cut = _library(*shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            texts = (x.as_py().decode("utf-8", "replace") if x.is_valid else "" for x in batch.cast(pa.binary()))
            yield pa.array(lengths(texts, encode, cut, known))

    return count(docs[text])
