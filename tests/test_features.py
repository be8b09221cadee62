import pytest
from pyspark.sql import functions as F

from triage.functions import murmur, text
from triage.operators.features import Featurizer


def test_own_tokenizer_gives_the_terms(spark):
    words = ["café", "9", "don", "t", "вода"]
    rows = spark.createDataFrame([("Café #9, don't ВОДА café",), ("?!",)], "message string")
    tokens = rows.select(text.whole_words(F.lower("message")).alias("t")).collect()
    assert [r.t for r in tokens] == [[*words, "café"], []]
    found = Featurizer(None, tokenizer=text.whole_words).features(rows, ["message"]).collect()
    hashes = [int(h) for h in murmur.murmur3_32(words)]
    assert {r.idx for r in found} == {abs(h) % (1 << 20) for h in hashes}
    assert sum(r.value ** 2 for r in found) == pytest.approx(1)
    assert max(abs(r.value) for r in found) == pytest.approx(2 / 8 ** 0.5)
