"""Noun lemmatization against a lexicon and a list of irregular forms.

For a token, the candidates are the token itself plus, when the exception list
has the token as a form, its listed lemmas (in binary order); otherwise the
token plus each suffix rewrite that applies, in the order of ``RULES``. The
candidates found in the lexicon are kept and the shortest wins, ties going to
the earlier candidate. With none left the token is its own lemma.

Only tokens that some rule can bring to a lexicon entry can change, so the
rules are inverted over the lexicon to get a finite (form, lemma) table. That
table is built with Spark and grows with the lexicon, never with the text.
Applying it to text has two strategies:

* ``lookup`` (table within ``max_lookup_rows``): the table is broadcast once
  and the distinct tokens of each batch are mapped by an Arrow UDF, with no shuffle;
* ``join``: tokens are exploded with their position, left-joined to the table
  and regrouped per row; used when the table is too large to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Noun suffix rewrites, in the order they are tried: (suffix, replacement).
RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
         ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]

MAX_LOOKUP_ROWS = 2_000_000


def _candidate_forms(lemma: Column) -> Column:
    """Forms that a rule (or identity) could bring to ``lemma``."""
    forms = [lemma]
    for suffix, repl in RULES:
        if repl:
            stem = lemma.substr(F.lit(1), F.length(lemma) - len(repl))
            forms.append(F.when(lemma.endswith(repl), F.concat(stem, F.lit(suffix))))
        else:
            forms.append(F.concat(lemma, F.lit(suffix)))
    return F.array(*forms)


def _candidates(form: Column, exception_lemmas: Column) -> Column:
    """Candidates of a form in order: the form, then exceptions or rewrites."""
    rewrites = [F.when(form.endswith(suffix),
                       F.concat(form.substr(F.lit(1), F.length(form) - len(suffix)), F.lit(repl)))
                for suffix, repl in RULES]
    by_rule = F.filter(F.array(*rewrites), lambda c: c.isNotNull())
    return F.when(F.size(exception_lemmas) > 0,
                  F.concat(F.array(form), F.array_sort(exception_lemmas))
                  ).otherwise(F.concat(F.array(form), by_rule))


def lemma_table(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(form, lemma) for every form whose lemma differs from itself.

    Size is bounded by ten rows per lexicon entry plus the exception forms.
    """
    lex = lexicon.select(F.col("lemma").alias("cand")).where(F.col("cand").isNotNull()).distinct()
    generated = (lexicon.where(F.col("lemma").isNotNull())
                 .select(F.explode(_candidate_forms(F.col("lemma"))).alias("form"))
                 .where(F.col("form").isNotNull()))
    exc = exceptions.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
    forms = generated.unionByName(exc.select("form")).distinct()
    exc_lists = exc.groupBy("form").agg(F.collect_set("lemma").alias("exc"))
    with_exc = forms.join(exc_lists, "form", "left").select(
        "form", F.coalesce("exc", F.array().cast("array<string>")).alias("exc"))
    cands = with_exc.select("form", F.posexplode(_candidates(F.col("form"), F.col("exc")))
                            .alias("order", "cand"))
    kept = cands.join(lex, "cand", "left_semi")
    best = kept.groupBy("form").agg(
        F.min(F.struct(F.length("cand").alias("len"), F.col("order"), F.col("cand"))).alias("b"))
    return (best.select("form", F.col("b.cand").alias("lemma"))
            .where(F.col("form") != F.col("lemma")))


def _lookup_udf(spark: SparkSession, mapping: dict):
    bc = spark.sparkContext.broadcast(mapping)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def lemmatize_arrays(tokens: pa.Array) -> pa.Array:
        get, words = bc.value.get, tokens.flatten().dictionary_encode()
        lemmas = pa.array([get(t, t) for t in words.dictionary.to_pylist()], pa.string())
        ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lemmas.take(words.indices))

    return lemmatize_arrays


class Lemmatizer:
    """Maps token arrays to lemma arrays with a prepared (form, lemma) table."""

    def __init__(self, table: DataFrame, max_lookup_rows: int = MAX_LOOKUP_ROWS):
        self.table = table
        # One bounded collect decides the strategy: never more than the limit.
        rows = table.limit(max_lookup_rows + 1).collect()
        self.strategy = "lookup" if len(rows) <= max_lookup_rows else "join"
        self._udf = None
        if self.strategy == "lookup":
            self._udf = _lookup_udf(table.sparkSession, {r["form"]: r["lemma"] for r in rows})

    @classmethod
    def from_tables(cls, lexicon: DataFrame, exceptions: DataFrame, **kw) -> "Lemmatizer":
        return cls(lemma_table(lexicon, exceptions), **kw)

    def column(self, tokens: Column) -> Column:
        """Lemma array for a token array column (lookup strategy only)."""
        if self._udf is None:
            raise ValueError("the lemma table is too large for in-place lookup; use transform")
        return self._udf(tokens)

    def transform(self, df: DataFrame, tokens: str = "tokens", out: str = "lemmas") -> DataFrame:
        """Add ``out`` with the lemmas of the array column ``tokens``."""
        if self._udf is not None:
            return df.withColumn(out, self._udf(F.col(tokens)))
        # Lemmas depend on the tokens only: map each distinct token array once.
        arrays = df.select(F.col(tokens).alias("_toks")).distinct()
        exploded = arrays.select("_toks", F.posexplode_outer("_toks").alias("_pos", "_tok"))
        mapped = exploded.join(self.table, exploded["_tok"] == self.table["form"], "left").select(
            "_toks", "_pos", F.coalesce("lemma", "_tok").alias("_lem"))
        regrouped = mapped.groupBy("_toks").agg(
            F.sort_array(F.collect_list(F.when(F.col("_pos").isNotNull(),
                                               F.struct("_pos", "_lem")))).alias("_l"))
        lem = regrouped.select("_toks", F.transform("_l", lambda s: s["_lem"]).alias(out))
        return df.join(lem, df[tokens] == lem["_toks"], "left").drop("_toks")
