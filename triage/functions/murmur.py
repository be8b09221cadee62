"""Signed MurmurHash3 (x86, 32-bit) of UTF-8 terms, vectorized with NumPy.

Spark's own ``hash`` and ``HashingTF`` use seed 42 and are not signed in the
same way, so the hashing that maps terms to feature buckets is computed here.
The Arrow UDF hashes the distinct terms of a whole column batch at once: they are grouped
by byte length and every group runs the 4-byte block loop over all its terms.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 1 << 20

# Constants of MurmurHash3 x86_32: block multipliers, mixing step, finalizer.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def _hash_same_length(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash rows of a (n, length) uint8 matrix, all of the same byte length."""
    n = data.shape[0]
    h = np.full(n, seed, dtype=np.uint32)
    nblocks = length // 4
    if nblocks:
        blocks = np.ascontiguousarray(data[:, : nblocks * 4]).view("<u4").reshape(n, nblocks)
        for j in range(nblocks):
            h ^= _mix_k(blocks[:, j].astype(np.uint32))
            h = _rotl(h, 13)
            h = h * _M + _N
    rem = length & 3
    if rem:
        tail = data[:, nblocks * 4:].astype(np.uint32)
        k1 = np.zeros(n, dtype=np.uint32)
        if rem == 3:
            k1 ^= tail[:, 2] << np.uint32(16)
        if rem >= 2:
            k1 ^= tail[:, 1] << np.uint32(8)
        k1 ^= tail[:, 0]
        h ^= _mix_k(k1)
    h ^= np.uint32(length)
    h ^= h >> np.uint32(16)
    h = h * _F1
    h ^= h >> np.uint32(13)
    h = h * _F2
    h ^= h >> np.uint32(16)
    return h.view(np.int32)


def murmur3_32(terms, seed: int = 0) -> np.ndarray:
    """Signed 32-bit MurmurHash3 of each term's UTF-8 bytes."""
    encoded = [t.encode("utf-8") for t in terms]
    out = np.zeros(len(encoded), dtype=np.int32)
    if not encoded:
        return out
    lengths = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=len(encoded))
    with np.errstate(over="ignore"):
        for length in np.unique(lengths):
            rows = np.nonzero(lengths == length)[0]
            if length == 0:
                data = np.zeros((len(rows), 0), dtype=np.uint8)
            else:
                data = np.frombuffer(b"".join(encoded[i] for i in rows),
                                     dtype=np.uint8).reshape(len(rows), int(length))
            out[rows] = _hash_same_length(data, int(length), seed)
    return out


COUNTS_TYPE = T.StructType([
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def count_arrays(term_lists, n_features: int = N_FEATURES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, bucket and signed count of every non-zero bucket, by row and then bucket.

    ``term_lists`` is an Arrow array of lists or can be made one. A null list counts as empty.
    """
    if not isinstance(term_lists, pa.Array):
        term_lists = pa.array(term_lists, pa.list_(pa.string()))
    lengths = term_lists.value_lengths().fill_null(0).to_numpy()
    terms = term_lists.flatten().dictionary_encode()
    h = murmur3_32(terms.dictionary.to_pylist()).astype(np.int64)[terms.indices.to_numpy()]
    key = np.repeat(np.arange(len(term_lists), dtype=np.int64), lengths) * n_features + np.abs(h) % n_features
    uniq, place = np.unique(key, return_inverse=True)
    sums = np.bincount(place, weights=np.where(h >= 0, 1.0, -1.0), minlength=len(uniq))
    uniq, sums = uniq[sums != 0], sums[sums != 0]
    return uniq // n_features, uniq % n_features, sums


def signed_counts(term_lists, n_features: int = N_FEATURES) -> list[tuple[list, list]]:
    """Per list of terms, buckets (ascending) and signed counts, zero sums dropped."""
    rows, buckets, sums = count_arrays(term_lists, n_features)
    bounds = np.searchsorted(rows, np.arange(len(term_lists) + 1))
    return [(buckets[start:end].tolist(), sums[start:end].tolist()) for start, end in zip(bounds, bounds[1:])]


@F.arrow_udf(COUNTS_TYPE)
def _signed_counts_udf(terms: pa.Array) -> pa.Array:
    rows, buckets, sums = count_arrays(terms)
    bounds = pa.array(np.searchsorted(rows, np.arange(len(terms) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, values) for values in (pa.array(buckets, pa.int32()), pa.array(sums))]
    return pa.StructArray.from_arrays(lists, ["indices", "values"])


def hashed_term_counts(terms: Column) -> Column:
    """struct(indices, values): signed bucket counts of an array of terms.

    Like ``HashingTF``, this works row by row on a whole Arrow batch at once;
    the buckets come from the signed MurmurHash3 above.
    """
    return _signed_counts_udf(terms)


TERM_VALUES_TYPE = T.ArrayType(T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
]))


@F.pandas_udf(TERM_VALUES_TYPE)
def _term_values_udf(terms: pd.Series) -> pd.Series:
    lists = [Counter(t) for t in terms]
    h = murmur3_32([term for counts in lists for term in counts]).astype(np.int64)
    idx, sign = np.abs(h) % N_FEATURES, np.where(h >= 0, 1.0, -1.0)
    out, at = [], 0
    for counts in lists:
        buckets = idx[at:at + len(counts)]
        values = sign[at:at + len(counts)] * np.fromiter(counts.values(), np.float64, len(counts))
        at += len(counts)
        _, place = np.unique(buckets, return_inverse=True)
        length = np.linalg.norm(np.bincount(place, values))
        out.append([{"term": t, "idx": b, "value": v / length}
                    for t, b, v in zip(counts, buckets.tolist(), values.tolist())] if length else [])
    return pd.Series(out)


def term_values(terms: Column) -> Column:
    """Each distinct term with its bucket and its part of that bucket's value in the unit-length vector.

    Terms that share a bucket are listed apart. Where all buckets cancel out, there is no vector and no term.
    """
    return _term_values_udf(terms)
