"""Byte-level BPE of whole texts, with the encodings of shared word beginnings computed once.

Byte-pair merging has a useful property: a sequence of tokens is the encoding of
its bytes exactly if each two neighbours are the encoding of theirs. So the last
token of a word's encoding is the one that ends the word and gets on with the
last token before it, and the last tokens of all beginnings of a word hold its
whole encoding. The distinct new words of a batch of texts form a trie. It is traversed
depth first, and each node gets its last token from those on the path above it, so
that the beginning that many words share is encoded once. Encoded words are kept for
further texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triage.llm.columns import per_slice, per_value

MAX_WORDS = 400_000
ROWS_AT_ONCE = 512

# Letters, digits and white space below U+0250 and in U+2000 to U+206F, as ranges.
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = r"\t-\r \x85\xa0 -     "
WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                  rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
FURTHER = re.compile(r"[^\x00-ɏ -⁯]")


class StandIns(dict):
    """Maps a character that ``WORD`` doesn't know to one that it treats as the tokenizer treats the former."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str | int:
        if not FURTHER.match(chr(code)):
            return code
        self[code] = next((one for one in "a1!" if len(self.split(one + chr(code))) == 1), " ")
        return self[code]


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes, in order, for
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes texts with a byte-level BPE tokenizer file that has no normalizer."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte = byte_of_symbol()
        self.bytes_of = {number: bytes(map(byte.__getitem__, token)) for token, number in model["vocab"].items()}
        self.token_of = {token: number for number, token in self.bytes_of.items()}
        self.length_of = {-1: 0} | {number: len(token) for number, token in self.bytes_of.items()}
        self.longest = max(self.length_of.values())
        self.packed = {number: np.int32(number).tobytes() for number in self.bytes_of}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_by = {number: (-1, number, number) for number, token in self.bytes_of.items() if len(token) == 1}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pair = model["vocab"][left], model["vocab"][right]
            self.rank[pair] = rank
            self.made_by.setdefault(model["vocab"][left + right], (rank, *pair))
        self.added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        self.bytes_of |= {number: text.encode() for text, number in self.added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.stand_ins = StandIns(tokenizer)
        self.agreed: dict[tuple[int, int], bool] = {}
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def agree(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens apart when their bytes stand side by side.

        Goes back through the merges that made them. The parts that touch at any
        time must not be a pair that is merged before one of them is.
        """
        pair = left, right
        if pair not in self.agreed:
            left_until = right_until = len(self.rank)
            while True:
                rank = self.rank.get((left, right), len(self.rank))
                if rank < left_until and rank <= right_until and rank < len(self.rank):
                    self.agreed[pair] = False
                    break
                left_rank, _, left_end = self.made_by[left]
                right_rank, right_start, _ = self.made_by[right]
                if left_rank == right_rank == -1:
                    self.agreed[pair] = True
                    break
                if left_rank > right_rank:
                    left, left_until = left_end, left_rank
                else:
                    right, right_until = right_start, right_rank
        return self.agreed[pair]

    def last(self, word: bytes, end: int, before: list[int]) -> int:
        """The last token of ``word[:end]``, from those of its shorter beginnings.

        Only one token qualifies. Often it is the one before, made longer by a byte;
        otherwise it is mostly short.
        """
        token_of, agreed = self.token_of, self.agreed
        longer = end - 1 - self.length_of[before[end - 1]]
        for start in (longer, *range(end - 1, max(-1, end - 1 - self.longest), -1)):
            token = token_of.get(word[start:end])
            if token is not None:
                if not start:
                    return token
                pair = before[start], token
                if agreed[pair] if pair in agreed else self.agree(*pair):
                    return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of sorted words, as bytes of 32-bit integers.

        Words in order visit their trie depth first: ``before`` holds the last tokens of
        all nodes on the path, and a word keeps those of the path it shares with the one before.
        """
        path, before = b"", [-1]
        for word in map(str.encode, words):
            shared = 0
            for one, other in zip(path, word):
                if one != other:
                    break
                shared += 1
            del before[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                before.append(self.last(word, end, before))
            path, end, ids = word, len(word), []
            while end:
                ids.append(self.packed[before[end]])
                end -= self.length_of[before[end]]
            yield b"".join(ids[::-1])

    def words(self, text: str) -> list[str]:
        """The pieces that are encoded separately; added tokens are pieces of their own."""
        if self.added and self.added_pattern.search(text):
            parts = self.added_pattern.split(text)
            return [word for part in parts for word in ([part] if part in self.added else self.plain_words(part))]
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        if FURTHER.search(text):
            return [text[slice(*found.span())] for found in WORD.finditer(text.translate(self.stand_ins))]
        return WORD.findall(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        texts = [self.words(text or "") for text in texts]
        if not self.known or len(self.known) > self.max_words:
            self.known = {text: np.int32(number).tobytes() for text, number in self.added.items()}
            self.agreed.clear()
        new = sorted(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.encode_words(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in texts]

    def decode(self, ids: list[int] | None) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        return b"".join([self.bytes_of.get(number, b"") for number in ids or []]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column; a null text gives an empty array."""
    return per_slice(lambda: encoder(tokenizer_path).encode, "array<int>", ROWS_AT_ONCE)(text)


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """The text that an array of token ids stands for; null gives an empty text."""
    return per_value(lambda: encoder(tokenizer_path).decode, "string")(ids)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, token_ids and decoded, the text they stand for, of every row; nothing is shuffled."""
    path = tokenizer_path or default_tokenizer()
    return docs.select("doc_id", encode("text", path).alias("token_ids")).withColumn("decoded", decode("token_ids", path))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
