import numpy as np
from pyspark.sql import functions as F

from triage.functions import murmur, text


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_and_tokenize(spark):
    assert _one(spark, text.normalize, "Don't stop, café #9") == "don t stop  caf   9"
    assert _one(spark, text.tokenize, "Don't stop, café #9") == ["don", "t", "stop", "caf", "9"]
    assert _one(spark, text.tokenize, "I cannot go, gimme wanna") == [
        "i", "can", "not", "go", "gim", "me", "wan", "na"]
    assert _one(spark, text.tokenize, "cannotx xcannot") == ["cannotx", "xcannot"]
    assert _one(spark, text.tokenize, "?!") == []
    assert _one(spark, text.tokenize, None) == []


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 10, 11, 50, 51]], "n int")
    got = [r[0] for r in df.select(text.word_count_bin(F.col("n"))).collect()]
    assert got == [None, "0-9", "0-9", "10-19", "40-49", "50+"]
    left = [r[0] for r in df.select(text.word_count_bin(F.col("n"), "left")).collect()]
    assert left == [None, "0-9", "10-19", "10-19", "50+", "50+"]


def test_murmur_vectors():
    got = murmur.murmur3_32(["foo", "hello", "", "hello world"])
    assert list(got) == [-156908512, 613153351, 0, 1586663183]


def test_signed_counts_cancel_and_bucket():
    (idx, val), (idx2, val2) = murmur.signed_counts([["foo", "foo", "hello"], []])
    assert idx == [670688, 784967] and val == [-2.0, 1.0]
    assert idx2 == [] and val2 == []


def test_murmur_handles_multibyte():
    h = murmur.murmur3_32(["é", "ab", "abc", "abcd", "abcde"])
    assert h.dtype == np.int32 and len(set(h.tolist())) == 5


def test_repeated_terms_are_hashed_once(monkeypatch):
    hashed, plain = [], murmur.murmur3_32
    monkeypatch.setattr(murmur, "murmur3_32", lambda terms: hashed.extend(terms) or plain(terms))
    rows, _, counts = murmur.count_arrays([["water", "food", "water"], None, [], ["food"]])
    assert sorted(hashed) == ["food", "water"]
    assert rows.tolist() == [0, 0, 3] and sorted(abs(counts).tolist()) == [1, 1, 2]
