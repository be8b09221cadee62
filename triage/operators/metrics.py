"""Quality of multi-label predictions, from one pass of confusion counts.

Input rows carry a truth array ``y`` and a prediction array ``y_hat`` over the
same labels, plus optional group columns (for example candidate, fold and
split during tuning). One aggregation per group counts tp, fp, fn and tn per
label and the rows predicted exactly right; every metric derives from those
counts, so the data is read once whatever the number of metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, labels: list[str], group: list[str] | None = None) -> DataFrame:
    """group..., category, pos, tp, fp, fn, tn, rows, exact (per group and label)."""
    group = group or []
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("y") == F.col("y_hat")).alias("exact")]
    for i, _ in enumerate(labels):
        y, p = F.get(F.col("y"), i), F.get(F.col("y_hat"), i)
        aggs += [F.count_if((y == 1) & (p == 1)).alias(f"tp{i}"),
                 F.count_if((y != 1) & (p == 1)).alias(f"fp{i}"),
                 F.count_if((y == 1) & (p != 1)).alias(f"fn{i}"),
                 F.count_if((y != 1) & (p != 1)).alias(f"tn{i}")]
    wide = df.groupBy(*group).agg(*aggs)
    per_label = F.array(*[F.struct(F.lit(n).alias("category"), F.lit(i + 1).alias("pos"),
                                   F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                                   F.col(f"fn{i}").alias("fn"), F.col(f"tn{i}").alias("tn"))
                          for i, n in enumerate(labels)])
    return wide.select(*group, "rows", "exact", F.inline(per_label))


def _ratio(num: Column, den: Column, zero: Column) -> Column:
    return F.when(den == 0, zero).otherwise(num.cast("double") / den)


def weighted_scores(conf: DataFrame, group: list[str] | None = None) -> DataFrame:
    """group..., accuracy, f1, precision, recall (weighted by support; 0/0 is 0)."""
    group = group or []
    zero = F.lit(0.0)
    support = F.col("tp") + F.col("fn")
    per = conf.select(
        *group, "rows", "exact", support.alias("support"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"), zero).alias("f1"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp"), zero).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn"), zero).alias("recall"))
    total = F.sum("support")

    def weighted(c: str) -> Column:
        return F.when(total == 0, zero).otherwise(F.sum(F.col(c) * F.col("support")) / total)

    return per.groupBy(*group).agg(
        F.try_divide(F.first("exact").cast("double"), F.first("rows")).alias("accuracy"),
        weighted("f1").alias("f1"), weighted("precision").alias("precision"),
        weighted("recall").alias("recall"))


def subset_accuracy(df: DataFrame) -> DataFrame:
    """Share of rows whose prediction array equals the truth array; null for none."""
    return df.agg(F.avg((F.col("y") == F.col("y_hat")).cast("double")).alias("subset_accuracy"))


METRICS = ["accuracy", "f1", "precision", "recall"]


def scorer_table(scores: DataFrame, refit: str = "accuracy",
                 metrics: list[str] | None = None) -> DataFrame:
    """One row per metric: metric, value, selected (true for the refit metric)."""
    metrics = metrics or METRICS
    long = scores.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    return long.withColumn("selected", F.col("metric") == F.lit(refit))


def classification_report(conf: DataFrame) -> DataFrame:
    """category, row, precision, recall, f1, support, as a per-label report.

    A row per class '0' and '1' seen in truths or predictions, with that class
    taken as positive (0/0 is null), then 'accuracy', 'macro avg' and
    'weighted avg'; averages skip null scores. The counts (one row per label)
    are persisted once, since every part of the report reads them.
    """
    conf = conf.persist()
    tp, fp, fn, tn, rows = (F.col(c) for c in ["tp", "fp", "fn", "tn", "rows"])
    null = F.lit(None).cast("double")

    def class_row(name: str, t: Column, f_p: Column, f_n: Column, seen: Column) -> DataFrame:
        return conf.where(seen).select(
            "category", "pos", F.lit(name).alias("row"),
            F.try_divide(t.cast("double"), t + f_p).alias("precision"),
            F.try_divide(t.cast("double"), t + f_n).alias("recall"),
            F.try_divide((2 * t).cast("double"), 2 * t + f_p + f_n).alias("f1"),
            (t + f_n).cast("long").alias("support"), F.lit(1).alias("_order"))

    ones = class_row("1", tp, fp, fn, (tp + fn + fp) > 0)
    zeros = class_row("0", tn, fn, fp, (tn + fp + fn) > 0)
    classes = zeros.unionByName(ones)
    acc = conf.select("category", "pos", F.lit("accuracy").alias("row"), null.alias("precision"),
                      null.alias("recall"),
                      F.try_divide((tp + tn).cast("double"), rows).alias("f1"),
                      rows.cast("long").alias("support"), F.lit(2).alias("_order"))
    n = conf.select("category", rows.cast("long").alias("n"))

    def wavg(c: str) -> Column:
        w = F.when(F.col(c).isNotNull(), F.col("support"))
        return F.try_divide(F.sum(F.col(c) * w), F.sum(w).cast("double"))

    avgs = classes.groupBy("category", "pos").agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        wavg("precision").alias("w_p"), wavg("recall").alias("w_r"), wavg("f1").alias("w_f"))
    avgs = avgs.join(n, "category")
    macro = avgs.select("category", "pos", F.lit("macro avg").alias("row"),
                        F.col("m_p").alias("precision"), F.col("m_r").alias("recall"),
                        F.col("m_f").alias("f1"), F.col("n").alias("support"),
                        F.lit(3).alias("_order"))
    weighted = avgs.select("category", "pos", F.lit("weighted avg").alias("row"),
                           F.col("w_p").alias("precision"), F.col("w_r").alias("recall"),
                           F.col("w_f").alias("f1"), F.col("n").alias("support"),
                           F.lit(4).alias("_order"))
    return (classes.unionByName(acc).unionByName(macro).unionByName(weighted)
            .orderBy("pos", "_order", "row")
            .select("category", "row", "precision", "recall", "f1", "support"))
