"""Do PD scores tell defaulted loans from the others, and how far are they from default rates?

Both questions need the order of all scores. Loans are first counted per distinct score. The counts are then cut into
ranges of about equally many scores: running sums within a range and over the totals of ranges replace a sort of the whole
book in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = ["sector", "region", "loan_type"]
RANGES = 200


def scored_loans(current: DataFrame) -> DataFrame:
    """Loans with a PD score, and whether they defaulted."""
    score = F.col("pd_score")
    return current.where(score.isNotNull() & ~F.isnan(score)).withColumn("is_default", F.coalesce(F.col("status") == "DEFAULTED", F.lit(False)))


def _range_of(counts: DataFrame, ranges: int) -> F.Column:
    """The number of the range that a score falls into; the bounds are quantiles of the distinct scores."""
    shares = [k / ranges for k in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx("pd_score", shares, 10 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array(F.lit(0.0))
    return F.size(F.filter(bounds, lambda b: b < F.col("pd_score")))


def pd_score_validation(current: DataFrame, ranges: int = RANGES) -> DataFrame:
    """AUC and Gini of pd_score for the whole book and per value of sector, region and loan type.

    `current` has one row per loan. The AUC is exact: the share of pairs of a defaulted and another loan in which
    the defaulted one has the higher score, equal scores counting one half. It is null where there is no such pair.
    """
    segments = [F.struct(F.lit("all").alias("segment_column"), F.lit(None).cast("string").alias("segment_value"))]
    segments += [F.struct(F.lit(c).alias("segment_column"), F.col(c).alias("segment_value")) for c in SEGMENTS]
    keys = ["segment_column", "segment_value"]
    counts = (
        scored_loans(current)
        .select("pd_score", "is_default", F.inline(F.array(*segments)))
        .groupBy(*keys, "pd_score")
        .agg(F.count_if("is_default").alias("bad"), F.count_if(~F.col("is_default")).alias("good"))
    )
    parts = counts.withColumn("part", _range_of(counts.where("segment_column = 'all'"), ranges))
    within = Window.partitionBy(*keys, "part").orderBy("pd_score").rowsBetween(Window.unboundedPreceding, -1)
    # A defaulted loan wins against every good one with a lower score, and half against an equal one
    twice_wins = F.col("bad").cast("decimal(38,0)") * (2 * F.coalesce(F.sum("good").over(within), F.lit(0)) + F.col("good"))
    per_part = parts.withColumn("wins", twice_wins).groupBy(*keys, "part").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum("wins").alias("wins"))
    # At most `ranges` rows for each segment
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("good").over(before), F.lit(0))
    total = per_part.withColumn("wins", F.col("wins") + 2 * F.col("bad").cast("decimal(38,0)") * lower).groupBy(*keys).agg(
        F.sum("bad").alias("defaulted"), F.sum("good").alias("good"), F.sum("wins").alias("wins")
    )
    pairs = 2.0 * F.col("defaulted") * F.col("good")
    auc = F.try_divide(F.col("wins").cast("double"), pairs)
    return total.select(*keys, (F.col("defaulted") + F.col("good")).alias("loans"), "defaulted", auc.alias("auc"), (2 * auc - 1).alias("gini"))


def calibration(current: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(steps, loans): the default probability of each range of scores, and every loan with its own.

    Isotonic regression of defaults on scores within [0, 1], so a higher score never has a lower probability. It is fitted on one
    weighted row per distinct score. A step joins all neighbouring scores with one probability, its share of defaults.
    folder: where the fitted scores are written to and read back from. Otherwise each result counts the loans anew.
    """
    loans = scored_loans(current).where(F.col("pd_score").between(0.0, 1.0))
    counts = loans.groupBy("pd_score").agg(F.count(F.lit(1)).alias("loans"), F.count_if("is_default").alias("defaulted"))
    rows = VectorAssembler(inputCols=["pd_score"], outputCol="features").transform(
        counts.withColumn("label", F.col("defaulted") / F.col("loans")).withColumn("weight", F.col("loans").cast("double"))
    )
    if rows.isEmpty():
        fitted = rows.withColumn("prediction", F.lit(0.0))
    else:
        fitted = IsotonicRegression(weightCol="weight").fit(rows).transform(rows)
    fitted = fitted.select("pd_score", "loans", "defaulted", "prediction")
    if folder is not None:
        # Known to be small, the scores are sent to the loans, which then aren't shuffled
        fitted.write.mode("overwrite").parquet(folder)
        fitted = fitted.sparkSession.read.schema(fitted.schema).parquet(folder)
    steps = fitted.groupBy("prediction").agg(
        F.min("pd_score").alias("score_from"), F.max("pd_score").alias("score_to"), F.sum("loans").alias("loans"), F.sum("defaulted").alias("defaulted")
    )
    pd = F.col("defaulted") / F.col("loans")
    steps = steps.select("score_from", "score_to", "loans", "defaulted", pd.alias("calibrated_pd"))
    per_score = fitted.select(F.col("pd_score").alias("_score"), "prediction").join(fitted.groupBy("prediction").agg((F.sum("defaulted") / F.sum("loans")).alias("calibrated_pd")), "prediction")
    calibrated = loans.join(per_score, F.col("pd_score") == F.col("_score")).select(*current.columns, "calibrated_pd")
    return steps, calibrated
