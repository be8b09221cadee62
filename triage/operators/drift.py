"""How far the messages of each week have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage.functions import text
from triage.operators.features import Featurizer

FEATURES = ["words", "length", "labels"]


def _named(feature: str, items: Column) -> Column:
    return F.transform(items, lambda item: F.struct(F.lit(feature).alias("feature"), item.alias("item")))


def item_counts(rows: DataFrame, featurizer: Featurizer, key: list[str]) -> DataFrame:
    """(key..., feature, item, n): lemmas, length bins and ``labels`` of the messages, counted in one pass."""
    length = F.array_compact(F.array(text.word_count_bin(text.word_count(F.col("message")))))
    found = [_named(name, items) for name, items in zip(FEATURES, [F.col("lemmas"), length, F.col("labels")])]
    items = featurizer.lemmas(rows, key).select(*key, F.inline(F.concat(*found)))
    return items.groupBy(*key, "feature", "item").agg(F.count("*").alias("n"))


def _part(share: Column, other: Column) -> Column:
    """What one side's share of an item adds to twice the divergence."""
    return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)


def weekly_divergence(weekly: DataFrame, usual: DataFrame, weeks: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence, in bits, of each week's items from the usual ones.

    ``weekly`` has week, feature, item and n, ``usual`` the same without the week. Each of
    ``weeks`` gets a row per feature; its divergence is null if a side has no items. Usual
    items that a week lacks add half their share, so they are never joined to the week.
    """
    totals = usual.groupBy("feature").agg(F.sum("n").alias("usual_total"))
    sums = weekly.groupBy("week", "feature").agg(F.sum("n").alias("total"))
    grid = weeks.select("week", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    grid = grid.join(sums, ["week", "feature"], "left").join(F.broadcast(totals), "feature", "left")  # three rows
    p, q = F.col("n") / F.col("total"), F.coalesce(F.col("usual_n") / F.col("usual_total"), F.lit(0.0))
    shared = (weekly.join(usual.withColumnRenamed("n", "usual_n"), ["feature", "item"], "left")
              .join(sums, ["week", "feature"]).join(F.broadcast(totals), "feature", "left")
              .groupBy("week", "feature").agg(F.sum(_part(p, q) + _part(q, p)).alias("parts"), F.sum("usual_n").alias("met")))
    missed = (F.col("usual_total") - F.coalesce("met", F.lit(0))) / F.col("usual_total")
    divergence = F.when(F.col("total").isNotNull() & F.col("usual_total").isNotNull(),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("parts") + missed) / 2)))
    return grid.join(shared, ["week", "feature"], "left").select(
        "week", "feature", F.coalesce("total", F.lit(0)).cast("long").alias("n"), divergence.alias("divergence"))
