"""Byte-level BPE as a tree reduction: halves are encoded apart, then joined.

A text longer than a leaf is cut in the middle and both halves are encoded on
their own. Only tokens near the cut can differ from those of the whole text, so
a join re-encodes a window around it. The window grows until it begins and ends
where a space or line feed follows a visible character. No match of the split
pattern spans such a place and none looks back across it, so all tokens outside
the window stand. Decoding joins the bytes of halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.columns import per_value

# The pattern that the vocabulary was built with; every match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STABLE = re.compile(r"(?<=\S)[ \n]")
LEAF_CHARS = 8192
FIRST_REACH = 64


class TreeCodec:
    """Encodes and decodes one text with a vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF_CHARS):
        self.vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf

    def encode(self, text: str | None) -> list[int]:
        text = text or ""
        if len(text) <= self.leaf:
            return self.vocabulary.encode_ordinary(text)
        cut = len(text) // 2
        return self.join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text`` from those of ``text[:cut]`` and ``text[cut:]``."""
        size = self.vocabulary.encode_ordinary
        start, end = stable_before(text, cut), stable_after(text, cut)
        del left[len(left) - len(size(text[start:cut])):]
        return left + size(text[start:end]) + right[len(size(text[cut:end])):]

    def decode(self, ids: list[int] | None) -> bytes:
        ids = ids or []
        if len(ids) <= self.leaf:
            return self.vocabulary.decode_bytes(ids)
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def stable_before(text: str, cut: int) -> int:
    """The last place before ``cut`` where tokens to the left are final; 0 if there is none."""
    reach = FIRST_REACH
    while reach < cut:
        found = [m.start() for m in STABLE.finditer(text, cut - reach, cut)]
        if found:
            return found[-1]
        reach *= 2
    return max((m.start() for m in STABLE.finditer(text, 0, cut)), default=0)


def stable_after(text: str, cut: int) -> int:
    """The first place after ``cut`` from which tokens are final; the end if there is none."""
    found = STABLE.search(text, cut + 1)
    return found.start() if found else len(text)


@lru_cache(maxsize=2)
def codec(path: str) -> TreeCodec:
    """The codec of a rank file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return TreeCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column; a null text gives an empty array."""
    return per_value(lambda: codec(ranks_path).encode, "array<int>")(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; null gives no bytes."""
    return per_value(lambda: codec(ranks_path).decode, "binary")(ids)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, ranks_path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Ids of every text and the bytes they decode to: doc_id, the columns in ``keep``, token_ids, decoded."""
    path = ranks_path or default_ranks()
    ids = docs.select("doc_id", *(keep or []), encode("text", path).alias("token_ids"))
    return ids.withColumn("decoded", decode("token_ids", path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    coded = encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
