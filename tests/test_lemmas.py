from pyspark.sql import functions as F

from triage.operators.lemmas import Lemmatizer, lemma_table


def _lemmatize(spark, lexicon, exceptions, text, max_rows=None):
    lex = spark.createDataFrame([(x,) for x in lexicon], "lemma string")
    exc = spark.createDataFrame(exceptions, "form string, lemma string")
    kw = {} if max_rows is None else {"max_lookup_rows": max_rows}
    lz = Lemmatizer(lemma_table(lex, exc), **kw)
    df = spark.createDataFrame([(text,)], "m string").select(F.split("m", " ").alias("tokens"))
    return lz.transform(df).first()["lemmas"]


def test_rules_and_exceptions(spark):
    got = _lemmatize(spark, ["tent", "box", "supply", "foot", "wa"], [("feet", "foot")],
                     "tents boxes supplies feet running was")
    assert got == ["tent", "box", "supply", "foot", "running", "wa"]


def test_join_strategy_matches_lookup(spark):
    args = (["ax", "axis", "glass", "bus", "child"], [("axes", "ax"), ("axes", "axis"),
                                                      ("children", "child")],
            "axes glasses buses children kids")
    assert _lemmatize(spark, *args) == _lemmatize(spark, *args, max_rows=0)
    assert _lemmatize(spark, *args) == ["ax", "glass", "bus", "child", "kids"]


def test_empty_lexicon_is_identity(spark):
    assert _lemmatize(spark, [], [("feet", "foot")], "feet tents") == ["feet", "tents"]
