"""Token ids as ORC files, in document order.

Documents are ordered by id over all files. ORC run-length encodes the ids; its
row indexes and a Bloom filter on doc_id let a reader skip stripes and row groups
that don't hold a document, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triage.llm.columns import per_slice
from triage.session import run_folder

END_ID = 2
CACHED_WORDS = 1_000_000
JOINED_WORDS = 256
# A word that ends in a letter or digit and a full stop or comma, which the tokenizer always takes by itself.
PUNCTUATED = re.compile(rb"(?:[a-z0-9]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])[.,]\Z")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in lower case unless that could hide or make the name of a special token."""
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and never joins words across spaces.

    Every word between ASCII spaces is encoded apart and kept for its next use.
    Once ``cached`` words are held, further ones are encoded anew each time.
    """

    def __init__(self, tokenizer: Tokenizer, cached: int = CACHED_WORDS):
        self.tokenizer, self.cached = tokenizer, cached
        # No word without "<|" can hold a special token, so one of them can stand between words.
        self.gap, special = min(tokenizer.get_added_tokens_decoder().items())
        self.gap_text = special.content
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, with the end id; a null text has the end id only."""
        texts = [words_of(text) for text in texts]
        known = self.known if len(self.known) < self.cached else Fallback({}, self.known)
        new = {word for words in texts for word in words if word not in self.known}
        punctuated = {word for word in new if PUNCTUATED.search(word)}
        parts = (new - punctuated) | {part for word in punctuated for part in (word[:-1], word[-1:])}
        known.update(self.word_ids([word for word in parts if word not in self.known]))
        known.update({word: known[word[:-1]] + known[word[-1:]] for word in punctuated})
        end = np.int32(END_ID).tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, words), end]), np.int32) for words in texts]

    def word_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word as bytes, from texts of many words with a special token between them."""
        found = {}
        special = [word for word in words if b"<|" in word]
        plain = [word for word in words if b"<|" not in word]
        groups = [[word] for word in special] + [plain[at:at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        texts = [self.gap_text.join(word.decode() for word in group) for group in groups]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(coded.ids, np.int32)
            ends = np.flatnonzero(ids == self.gap) if len(group) > 1 else np.array([], np.int64)
            data, bounds = ids.tobytes(), [-4, *(4 * ends).tolist(), 4 * len(ids)]
            found |= {word: data[start + 4:end] for word, start, end in zip(group, bounds, bounds[1:])}
        return found


class Fallback(dict):
    """A dict that looks up its missing keys in another one."""

    def __init__(self, own: dict, other: dict):
        super().__init__(own)
        self.other = other

    def __missing__(self, key: bytes) -> bytes:
        return self.other[key]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordEncoder(Tokenizer.from_file(path))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write doc_id and token_ids of ``docs`` as ORC, sorted by doc_id over all files."""
    encode = per_slice(lambda: encoder(tokenizer_path).encode, "array<int>")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.select("doc_id", encode("text").alias("token_ids")).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000)
     .option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, token_ids."""
    return spark.read.schema("doc_id long, token_ids array<int>").orc(path)


def checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The CRC-32 of each array of ids as little-endian 32-bit integers."""
    for batch in batches:
        yield pa.array([zlib.crc32(ids.values.to_numpy().astype("<i4")) for ids in batch], pa.int64())


def token_positions(tokens: DataFrame) -> DataFrame:
    """Where each document's ids begin among all: doc_id, start, n_tokens, ids_crc32.

    Files hold disjoint ranges of doc_id, so a running sum within each file and
    the totals of the files before it suffice; no task sees more than a file.
    """
    rows = tokens.select(
        "doc_id", F.input_file_name().alias("file"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(checksums, "long")("token_ids").alias("ids_crc32"))
    within = W.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(W.unboundedPreceding, -1)
    files = tokens.groupBy(F.input_file_name().alias("file")).agg(
        F.min("doc_id").alias("first"), F.sum(F.size("token_ids")).alias("total"))
    before = files.select("file", F.coalesce(F.sum("total").over(
        W.orderBy(F.col("first").asc_nulls_first()).rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(before, "file").select("doc_id", start.cast("long").alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and tell from these where each one's ids stand."""
    path = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_positions(read_tokens(spark, path))
