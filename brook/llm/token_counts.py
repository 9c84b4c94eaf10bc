"""Count tokens without encoding most of the text."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, whole_texts
from brook.llm.tokenizer import SPLIT_PATTERN, byte_of_character, byte_ranks, load_encoder

#: Token counts that a worker remembers for pre-tokens outside the proven set.
REMEMBERED = 500_000


@lru_cache(maxsize=2)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings proven to encode alone as exactly one token.

    Not every vocabulary entry does: merges can take another way through its
    characters. So each is encoded once, and those that come back as their
    own id are kept. Entries that are no valid text never match a pre-token.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if byte_ranks(spec) is None:
        return frozenset()
    encode, to_byte, proven = load_encoder(path), byte_of_character(), set()
    special = {t["content"] for t in spec["added_tokens"]}
    for piece, number in spec["model"]["vocab"].items():
        text = bytes(to_byte[c] for c in piece).decode(errors="ignore") if piece not in special else ""
        if text and encode(text) == [number]:
            proven.add(text)
    return frozenset(proven)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    A text is split into pre-tokens as the tokenizer does. Those that are one
    token by themselves, most of them, count directly; only the others are
    merged, each different one once while a worker remembers it. Special
    strings inside a text count as one token.

    A null text counts as empty. Repeated rows and a null ``doc_id`` are kept,
    other columns are ignored, and an empty table gives no rows.
    """

    def counts(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        encode, single = load_encoder(tokenizer_file), whole_tokens(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            special = [t["content"] for t in json.load(file)["added_tokens"]]
        cut = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        split = regex.compile(SPLIT_PATTERN)
        merged: dict[str, int] = {}

        def count(text: str) -> int:
            if not single:
                return len(encode(text))
            parts = cut.split(text)
            total = len(parts) - 1
            for part in parts:
                for word, times in Counter(split.findall(part)).items():
                    if word in single:
                        total += times
                        continue
                    if word not in merged:
                        if len(merged) >= REMEMBERED:
                            merged.clear()
                        merged[word] = len(encode(word))
                    total += merged[word] * times
            return total

        for texts in columns:
            yield texts.map(count).astype("int64")

    n_tokens = F.pandas_udf(counts, "long")(F.col("text"))
    return (
        whole_texts(documents)
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte and token counts of every document, and which exceed 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
