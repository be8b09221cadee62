"""Text features: lemmas, n-grams, signed hashed counts and L2 normalization.

Features are kept in long form, one row per (row key, bucket), which is what
both scoring (a join to the weights on the bucket) and training consume. The
explode happens after rows are clustered by their key, so the per-key
aggregations below reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage.functions import murmur, text
from triage.operators.lemmas import Lemmatizer

INTERCEPT = -1


def ngram_terms(lemmas: Column, ngram_max: int = 1) -> Column:
    """Unigrams, then (for ngram_max 2) each adjacent pair joined by a space."""
    if ngram_max == 1:
        return lemmas
    if ngram_max != 2:
        raise ValueError("ngram_max must be 1 or 2")
    n = F.size(lemmas)
    bigrams = F.when(n >= 2, F.zip_with(
        F.slice(lemmas, 1, F.greatest(n - 1, F.lit(1))),
        F.slice(lemmas, 2, F.greatest(n - 1, F.lit(1))),
        lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))
    return F.concat(lemmas, bigrams)


def hashed_vectors(df: DataFrame, terms: str = "terms") -> DataFrame:
    """Add ``indices`` and ``values``: signed bucket counts per row, no vocabulary."""
    counted = df.withColumn("_hc", murmur.hashed_term_counts(F.col(terms)))
    return counted.withColumn("indices", F.col("_hc.indices")).withColumn(
        "values", F.col("_hc.values")).drop("_hc")


def normalize_vectors(df: DataFrame) -> DataFrame:
    """Scale ``values`` to unit Euclidean length; empty vectors stay empty."""
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v * v))
    # Repeated into an array, the norm is computed once a row, not once an element.
    return df.withColumn("values", F.zip_with("values", F.array_repeat(norm, F.size("values")), lambda v, n: v / n))


def long_form(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key and non-zero bucket: key..., idx, value."""
    pairs = F.arrays_zip(F.col("indices").alias("idx"), F.col("values").alias("value"))
    return df.select(*key, F.inline(pairs))


@dataclass
class Featurizer:
    """Text to hashed features with fixed settings.

    A ``tokenizer`` maps the column of lower-cased text to an array of tokens. It
    takes the place of the built-in tokenizer and of the lemmatizer.
    """

    lemmatizer: Lemmatizer | None
    ngram_max: int = 1
    tokenizer: Callable[[Column], Column] | None = None

    def lemmas(self, df: DataFrame, key: list[str], text_col: str = "message") -> DataFrame:
        if self.tokenizer:
            return df.withColumn("lemmas", self.tokenizer(F.lower(F.coalesce(F.col(text_col), F.lit("")))))
        toks = df.withColumn("tokens", text.tokenize(F.col(text_col)))
        return self.lemmatizer.transform(toks, "tokens", "lemmas")

    def terms(self, df: DataFrame, key: list[str], text_col: str = "message") -> DataFrame:
        lem = self.lemmas(df, key, text_col)
        return lem.withColumn("terms", ngram_terms(F.col("lemmas"), self.ngram_max))

    def vectors(self, df: DataFrame, key: list[str], text_col: str = "message",
                normalize: bool = True) -> DataFrame:
        """key..., indices, values: per-row hashed (and normalized) features."""
        cols = list(dict.fromkeys([*key, text_col]))
        vec = hashed_vectors(self.terms(df.select(*cols), key, text_col))
        vec = normalize_vectors(vec) if normalize else vec
        return vec.select(*key, "indices", "values")

    def features(self, df: DataFrame, key: list[str], text_col: str = "message",
                 normalize: bool = True) -> DataFrame:
        """Long-form features: key..., idx, value."""
        return long_form(self.vectors(df, key, text_col, normalize), key)


def with_intercept(features: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Features plus an intercept row (idx -1, value 1) for every key of ``rows``."""
    ones = rows.select(*key, F.lit(INTERCEPT).alias("idx"), F.lit(1.0).alias("value"))
    return features.unionByName(ones)
