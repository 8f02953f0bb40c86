"""How far the distribution of risk scores moved between load days.

Each day's scores are summed up once as a fixed number of quantiles. Any two days are then compared from these
summaries, without reading loans again: the greatest distance between their distribution functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry.functions import iso_date, nan_to_null

DRIFT_COLUMNS = ["pd_score", "lgd_score"]
POINTS = 400


def score_summaries(loans: DataFrame, points: int = POINTS) -> DataFrame:
    """(score_column, load_date, scores, quantiles): the scores of each readable load day as `points` quantiles."""
    entries = F.array(*[F.struct(F.lit(c).alias("score_column"), nan_to_null(c).alias("score")) for c in DRIFT_COLUMNS])
    scores = loans.select(iso_date("loaded_at").alias("load_date"), F.inline(entries)).where("load_date is not null and score is not null")
    shares = [(k + 0.5) / points for k in range(points)]
    return scores.groupBy("score_column", "load_date").agg(
        F.count(F.lit(1)).alias("scores"), F.percentile_approx("score", shares, 100 * points).alias("quantiles")
    )


def _distance(one: str, other: str, points: int) -> Column:
    """The greatest difference between the shares of two summaries that are at most x, over all x."""
    tagged = (
        f"array_sort(concat(transform({one}, x -> struct(x AS x, 1 AS step)), transform({other}, x -> struct(x AS x, -1 AS step))))"
    )
    # Walk up the scores; the difference counts once all equal scores have been passed
    return F.expr(
        f"aggregate({tagged}, struct(CAST(NULL AS DOUBLE) AS x, 0 AS ahead, 0 AS most), "
        "(s, e) -> struct(e.x AS x, s.ahead + e.step AS ahead, IF(s.x = e.x, s.most, greatest(s.most, abs(s.ahead))) AS most), "
        f"s -> s.most / {float(points)}D)"
    )


def score_drift(summaries: DataFrame, points: int = POINTS) -> DataFrame:
    """One row per column and pair of days, the earlier first; the distance is within 2 / points of the exact one."""
    later = summaries.select(
        "score_column", F.col("load_date").alias("later_date"), F.col("scores").alias("later_scores"), F.col("quantiles").alias("_later")
    )
    # All pairs of days are wanted; there is one row a day, whatever the number of loans.
    pairs = summaries.join(later, "score_column").where("load_date < later_date")
    return pairs.select(
        "score_column", "load_date", "later_date", "scores", "later_scores", _distance("quantiles", "_later", points).alias("distance")
    )
