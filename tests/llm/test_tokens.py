"""Token counts against the tokenizers' own counts of whole texts.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from wattframe.llm import queries, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    marks = ["word", "Größe", "it's", "12", " ", "  ", "\n", "\n\n", "\t", ".", "...", "语言模型", "é", "<|endoftext|>", "👩‍🔬", "a_b", " ", "</s>"]
    return [None, "", " ", "\n", "<|endoftext|>", "a" * 5000, "语言" * 3000, *(
        "".join(rng.choice(marks) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.choice([3, 40, 2000]))) for _ in range(60))]


def whole(path: str, text: str) -> int:
    if path.endswith(".json"):
        from tokenizers import Tokenizer
        return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    from sentencepiece import SentencePieceProcessor
    return len(SentencePieceProcessor(model_file=path).encode(text))


@pytest.mark.parametrize("name", FILES)
def test_pieces_have_as_many_tokens_as_the_whole(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        encode, cut = tokens._library(os.path.splitext(name)[1], file.read())
    assert cut is not None
    given = [t or "" for t in texts()]
    assert any(len(list(tokens.pieces(t, cut, 50))) > 20 for t in given)
    assert tokens.lengths(iter(given), encode, cut, {}, group=300, piece=50).tolist() == [whole(path, t) for t in given]


def test_counts_of_a_table(spark, tmp_path):
    given = texts()
    rows = [(i, t, "x") for i, t in enumerate(given)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.token_counts(spark, str(tmp_path), path).collect()}
    counts = [whole(path, t or "") for t in given]
    assert got == {i: (len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(given, counts))}


def test_other_files_are_refused(spark, tmp_path):
    (tmp_path / "x.txt").write_text("no tokenizer")
    docs = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(Exception, match="no library for tokenizer files"):
        docs.select(tokens.token_count(docs, str(tmp_path / "x.txt")).alias("n")).agg(F.sum("n")).collect()
