"""Quality metrics as small DataFrames.

Everything starts from the confusion counts, a ``groupBy(label, prediction)``
whose output has at most k*k rows per scope; the per-class figures and the
summary rows are computed on that tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction",
              keys: Sequence[str] = ()) -> DataFrame:
    """(keys, label, prediction, rows) for every pair that occurs."""
    keys = list(keys)
    return df.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class(conf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, cls, precision, recall, f1, support, correct) over the union of labels and predictions.

    Each confusion cell counts once for its true class and once for its
    predicted class, so one grouped sum covers the union of both.
    """
    keys = list(keys)
    lab = F.col("label").cast("string")
    pre = F.col("prediction").cast("string")
    hit = F.when(lab == pre, F.col("rows")).otherwise(F.lit(0))
    roles = F.explode(F.array(
        F.struct(lab.alias("cls"), F.col("rows").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 hit.cast("bigint").alias("correct")),
        F.struct(pre.alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("rows").alias("predicted"),
                 F.lit(0).cast("bigint").alias("correct"))))
    classes = conf.select(*keys, roles.alias("r")).groupBy(*keys, F.col("r.cls").alias("cls")).agg(
        F.sum("r.support").alias("support"), F.sum("r.predicted").alias("predicted"),
        F.sum("r.correct").alias("correct"))
    p = _ratio(F.col("correct"), F.col("predicted"))
    r = _ratio(F.col("correct"), F.col("support"))
    out = classes.withColumn("precision", p).withColumn("recall", r)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(*keys, "cls", "precision", "recall", "f1",
                                           F.col("support").cast("bigint").alias("support"),
                                           F.col("correct").cast("bigint").alias("correct"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          keys: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Columns: keys..., row, precision, recall, f1, support.  Class rows are named
    by the class's text; the three summary rows carry the number of rows as
    support, and the accuracy row has null precision and recall.  The summary
    rows come from window totals over the per-class table, emitted once per
    scope, so the input is read a single time.
    """
    keys = list(keys)
    pc = per_class(confusion(df, label, prediction, keys), keys)
    scope = Window.partitionBy(*keys)
    first = Window.partitionBy(*keys).orderBy("cls")
    t = pc.select(
        "*",
        F.sum("support").over(scope).alias("n"), F.sum("correct").over(scope).alias("hits"),
        F.avg("precision").over(scope).alias("mp"), F.avg("recall").over(scope).alias("mr"),
        F.avg("f1").over(scope).alias("mf"),
        F.sum(F.col("precision") * F.col("support")).over(scope).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).over(scope).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).over(scope).alias("wf"),
        (F.row_number().over(first) == 1).alias("lead"))
    null = F.lit(None).cast("double")
    n = F.col("n")

    def row(name, p, r, f, s):
        label = F.lit(name) if isinstance(name, str) else name
        return F.struct(label.alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    class_row = row(F.col("cls"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support"))
    summary = [
        row("accuracy", null, null, _ratio(F.col("hits"), n), n),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), n),
        row("weighted avg", _ratio(F.col("wp"), n), _ratio(F.col("wr"), n), _ratio(F.col("wf"), n), n),
    ]
    rows = F.when(F.col("lead"), F.array(class_row, *summary)).otherwise(F.array(class_row))
    out = t.select(*keys, F.inline(rows))
    return out.toDF(*keys, "row", "precision", "recall", "f1", "support")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    hit = F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)
    return df.agg(F.avg(hit).alias("accuracy"))


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction",
                keys: Sequence[str] = ()) -> DataFrame:
    """Support-weighted F1 over the union of labels and predictions."""
    keys = list(keys)
    pc = per_class(confusion(df, label, prediction, keys), keys)
    agg = pc.groupBy(*keys).agg(_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    return agg


def roc_auc_hard(df: DataFrame, positive, negative, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """ROC area of hard predictions: score 1 when prediction == positive.

    With a 0/1 score the pairwise definition reduces to counts:
    P(s+ > s-) + P(s+ = s-)/2, which equals the mean of the two recalls.
    Null when either class is absent.
    """
    rows = df.where(F.col(label).isin(positive, negative))
    s = F.when(F.col(prediction) == positive, 1.0).otherwise(0.0)
    pos = F.col(label) == positive
    agg = rows.agg(
        F.sum(F.when(pos, 1).otherwise(0)).alias("np"),
        F.sum(F.when(~pos, 1).otherwise(0)).alias("nn"),
        F.sum(F.when(pos, s)).alias("sp"),
        F.sum(F.when(~pos, s)).alias("sn"),
    )
    # P(s+ > s-) = tp_rate * (1 - fp_rate); P(equal) = tpr*fpr + (1-tpr)*(1-fpr)
    tpr = F.col("sp") / F.col("np")
    fpr = F.col("sn") / F.col("nn")
    auc = tpr * (1 - fpr) + 0.5 * (tpr * fpr + (1 - tpr) * (1 - fpr))
    return agg.select(F.when((F.col("np") > 0) & (F.col("nn") > 0), auc).alias("roc_auc"))


def majority_mapping(df: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """(cluster, mapped): each cluster's most common label, ties to the smaller label."""
    counts = df.groupBy(F.col(cluster).alias("cluster"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"), F.col("label").alias("label")))
    return counts.groupBy("cluster").agg(best.alias("b")).select("cluster", F.col("b.label").alias("mapped"))


def distribution(df: DataFrame, value: str, label: str = "label") -> DataFrame:
    """(label, examples, min, p25, p50, p75, max) of ``value`` within each label.

    pK is the smallest value v with at least K% of the label's rows at or
    below v; it is found from the (label, value) histogram, whose running
    count gives each distinct value's rank range, so no row-level sort.
    """
    hist = df.groupBy(F.col(label).alias("label"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("label").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("label")))

    def q(k):
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * k, F.col("v")))

    return cum.groupBy("label").agg(
        F.first("n").alias("examples"), F.min("v").alias("min_len"), q(25).alias("p25"),
        q(50).alias("p50"), q(75).alias("p75"), F.max("v").alias("max_len"))


def cutoff_curve(scored: DataFrame) -> DataFrame:
    """Flagged rows at the cut-offs 0 to 100 percent of a probability.

    ``scored`` has p (0 to 1, at most 9 decimals) and positive (boolean); a row
    is flagged when p is at least the cut-off.  Returns 101 rows
    (cutoff_percent, positives, negatives, precision, recall,
    false_alarm_rate, roc_area); a zero denominator gives 0.  ``roc_area`` is the
    share of (positive, negative) pairs that p puts in order, equal p counting
    half, and null without pairs.

    Rows are first counted by p.  Running sums over p go in two steps, over
    10,001 coarse steps and within each, so no task sees all values.
    """
    by_p = scored.groupBy("p").agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")) \
        .withColumn("step", F.floor(F.col("p") * 10_000))
    steps = by_p.groupBy("step").agg(F.sum("neg").alias("step_neg"))
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("step", F.coalesce(F.sum("step_neg").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("step").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_p.withColumn("lower", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(steps, "step")
    totals = ranked.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("all_pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("all_neg"),
                        F.sum(F.col("pos") * (F.col("before") + F.col("lower") + F.col("neg") / 2)).alias("ordered"))

    # The highest cut-off that still flags p; rounding keeps 0.29 * 100 at 29.
    highest = by_p.groupBy(F.floor(F.round(F.col("p") * 100, 7)).alias("id")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = Window.orderBy(F.col("id").desc())
    flagged = scored.sparkSession.range(101).join(highest, "id", "left").select(
        "id", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("pos", "neg")))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    pos, neg, all_pos, all_neg = (F.col(c) for c in ("pos", "neg", "all_pos", "all_neg"))
    return flagged.crossJoin(totals).select(  # totals is one row
        F.col("id").cast("int").alias("cutoff_percent"), pos.alias("positives"), neg.alias("negatives"),
        share(pos, pos + neg).alias("precision"), share(pos, all_pos).alias("recall"), share(neg, all_neg).alias("false_alarm_rate"),
        F.when((all_pos > 0) & (all_neg > 0), F.col("ordered") / all_pos / all_neg).alias("roc_area"))
