"""Drift of request features, and what it does to accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_date
from tarmac.operators.ordering import sum_before
from tarmac.operators.sizing import join_small, materialize
from tarmac.schemas import CATEGORICAL_FEATURES, FEATURES

BINS = 10
# Shares below this count as this much, so that a value missing on one side has a finite weight.
LEAST_SHARE = 1e-4


def _cells(df: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per feature of each row: ``text`` holds a category, ``number`` the value of any other feature."""
    def cell(c: str) -> Column:
        category = c in CATEGORICAL_FEATURES
        text = F.col(c).cast("string") if category else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if category else F.col(c).cast("double")
        return F.struct(F.lit(c).alias("feature"), text.alias("text"), number.alias("number"))

    return df.select(*keep, F.explode(F.array(*map(cell, FEATURES))).alias("c")).select(*keep, "c.*")


def _index(p: str | float, q: str | float) -> str:
    """SQL for one bin's part of the stability index."""
    a, b = (f"greatest({x}, {LEAST_SHARE})" for x in (p, q))
    return f"({a} - {b}) * ln({a} / {b})"


def feature_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Population-stability index of each request feature per deployment and UTC week (from Monday).

    ``requests`` are valid parsed requests with ``sent_ts``; ``training`` has the nine features and
    an integer ``weight`` per row. Each category is a bin. Numbers fall into ten bins of about
    equal weight: a value's bin is the tenth that all smaller training values fill. The index sums
    ``(p - q) ln(p / q)`` over the bins, ``p`` being a bin's share of the requests and ``q`` its
    share of the weight. It is null without training rows.

    Only distinct values are put in order, spread over tasks, and bins that a group never meets
    are summed up once per feature instead of once per group.
    """
    day = utc_date("sent_ts")
    sent = requests.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    asked = _cells(sent, "deployment_crn", "week_start").groupBy("deployment_crn", "week_start", "feature", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    asked = materialize(asked, "requested-values")
    learned = _cells(training, "weight").groupBy("feature", "text", "number").agg(F.sum("weight").alias("weight"))
    learned = materialize(learned, "training-values")
    total = learned.where(F.col("feature") == FEATURES[0]).agg(F.sum("weight")).first()[0]

    numbers = learned.where("number IS NOT NULL").select("feature", "number", "weight").unionByName(
        asked.where("number IS NOT NULL").select("feature", "number", F.lit(0).cast("long").alias("weight"))
    )
    numbers = numbers.groupBy("feature", "number").agg(F.sum("weight").alias("weight"))
    tenth = F.expr(f"CAST(least({BINS} * before div {total or 1}, {BINS - 1}) AS STRING)")
    bins = materialize(sum_before(numbers, ["feature"], "number", "weight").select("feature", "number", "weight", tenth.alias("bin")), "number-bins")

    shares = bins.select("feature", "bin", "weight").unionByName(learned.where("number IS NULL").select("feature", F.col("text").alias("bin"), "weight"))
    shares = materialize(shares.groupBy("feature", "bin").agg((F.sum("weight") / F.lit(total or 1)).alias("q")), "training-shares")
    unmet = shares.groupBy("feature").agg(F.sum(F.expr(_index(0, "q"))).alias("unmet"))

    placed = join_small(asked.where("number IS NOT NULL"), bins.select("feature", "number", "bin"), ["feature", "number"]).unionByName(
        asked.where("number IS NULL").withColumn("bin", F.col("text"))
    )
    group = ["deployment_crn", "week_start", "feature"]
    met = placed.groupBy(*group, "bin").agg(F.sum("n").alias("n"))
    sizes = asked.groupBy(*group).agg(F.sum("n").alias("n_requests"))
    met = join_small(met, materialize(sizes, "group-sizes"), group, null_safe_keys=["deployment_crn"])
    met = met.join(shares, ["feature", "bin"], "left").withColumns({"p": F.col("n") / F.col("n_requests"), "q": F.coalesce("q", F.lit(0.0))})
    found = met.groupBy(*group, "n_requests").agg(F.sum(F.expr(f"{_index('p', 'q')} - {_index(0, 'q')}")).alias("met"))
    psi = F.when(F.lit(bool(total)), F.col("met") + F.coalesce("unmet", F.lit(0.0)))
    return found.join(F.broadcast(unmet), "feature", "left").select(*group, "n_requests", psi.alias("psi"))


def accuracy_change_causes(judged: DataFrame) -> DataFrame:
    """Splits each deployment's change in accuracy from month to month by the values of each feature.

    ``judged`` has one row per labelled request: ``deployment_crn``, ``logged_ts``, whether the
    prediction was ``right``, and the features. A month is compared with the deployment's latest
    earlier one that has rows. ``traffic_effect`` is what changed shares of the values did to
    accuracy, ``model_effect`` what changed accuracy on them did; they add up to the whole change.
    A value that one month lacks takes its accuracy from the other.
    """
    dated = judged.withColumn("month", F.trunc(utc_date("logged_ts"), "month"))
    counts = _cells(dated, "deployment_crn", "month", "right").groupBy("deployment_crn", "month", "feature", "text", "number")
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("hits")), "monthly-values")
    in_order = Window.partitionBy("deployment_crn").orderBy("month")
    months = counts.where(F.col("feature") == FEATURES[0]).groupBy("deployment_crn", "month").agg(F.sum("n").alias("n_now"))
    months = materialize(months.select("*", F.lead("month").over(in_order).alias("next"), F.lag("n_now").over(in_order).alias("n_before")), "months")

    # Each month's counts serve twice: as those of the month, and as the earlier ones of the next.
    group = ["deployment_crn", "month", "feature", "text", "number"]
    now = counts.select(*group, F.lit(0).alias("n0"), F.lit(0).alias("h0"), F.col("n").alias("n1"), F.col("hits").alias("h1"))
    earlier = join_small(counts, months.select("deployment_crn", "month", "next"), ["deployment_crn", "month"]).where("next IS NOT NULL")
    earlier = earlier.withColumn("month", F.col("next")).select(*group, F.col("n").alias("n0"), F.col("hits").alias("h0"), F.lit(0).alias("n1"), F.lit(0).alias("h1"))
    both = now.unionByName(earlier).groupBy(*group).agg(*[F.sum(c).cast("double").alias(c) for c in ("n0", "h0", "n1", "h1")])
    both = join_small(both, months.where("n_before IS NOT NULL").select("deployment_crn", "month", "n_before", "n_now"), ["deployment_crn", "month"])
    rates = both.selectExpr("*", "n0 / n_before AS p0", "n1 / n_now AS p1", "coalesce(try_divide(h0, n0), h1 / n1) AS a0", "coalesce(try_divide(h1, n1), h0 / n0) AS a1")
    return rates.groupBy("deployment_crn", "month", "feature").agg(
        F.expr("sum(h0) / sum(n0)").alias("accuracy_before"), F.expr("sum(h1) / sum(n1)").alias("accuracy_now"),
        F.expr("sum((p1 - p0) * (a0 + a1) / 2)").alias("traffic_effect"), F.expr("sum((a1 - a0) * (p0 + p1) / 2)").alias("model_effect"),
    )
