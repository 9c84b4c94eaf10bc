"""Byte-level BPE encoding from a ``tokenizers`` JSON file.

``tiktoken`` merges the same vocabulary several times faster, so files it can
represent exactly (byte-level pre-tokenising, merges in id order, no
normaliser) are encoded with it. Any other file goes through ``tokenizers``, and
so does a text with thousands of blanks or line breaks in a row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

# The split pattern of byte-level BPE vocabularies, as their ``ByteLevel`` pre-tokenizer applies it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that ``tiktoken``'s pattern matcher would need too deep a stack for.
LONG_BLANKS = re.compile(r"\s{5000}")


def byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the remaining bytes
    follow in order from code point 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Vocabulary as bytes with ids that also give the merge order, or None if they do not."""
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if not plain:
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    to_byte, vocab = byte_of_character(), model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [vocab[a + b] for a, b in pairs]
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
    in_order = all(a < b for a, b in zip(merged, merged[1:], strict=False))
    return ranks if in_order and len(ranks) == 256 + len(merged) else None


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Function from a text to its token ids, without added begin or end tokens.

    Special strings inside a text become their special token, as the
    ``tokenizers`` library does by default.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    ranks = byte_ranks(spec)
    if ranks is None:
        return lambda text: library.encode(text, add_special_tokens=False).ids
    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if LONG_BLANKS.search(text):
            return library.encode(text, add_special_tokens=False).ids
        if any(s in text for s in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode
