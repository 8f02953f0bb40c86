"""Which rows are the same loan, whatever id they carry.

Two rows are one loan if all but at most one of the identifying columns agree. Comparing all pairs isn't needed: such rows
agree in whole on the columns that are left when one is taken out, so every row is looked up once per column left out. Links
carry over, so loans are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators.standardise import upper_ascii

IDENTIFYING_COLUMNS = ["customer_id", "loan_amount", "loan_type", "origination_date", "maturity_date", "region", "sector", "currency"]


def _comparable(name: str) -> Column:
    """The value as text that is equal just where values count as equal; null is a value."""
    if name in schemas.SCORE_COLUMNS:
        # Adding zero turns a negative zero into an ordinary one
        return F.coalesce((F.col(name) + 0.0).cast("string"), F.lit(""))
    return F.coalesce(F.concat(F.lit("="), upper_ascii(F.trim(F.col(name)))), F.lit(""))


def _digest(values: list[Column], left_out: int = 0) -> list[Column]:
    """128 bits, as two longs, that stand for a list of texts; other ones for each number of the column left out."""
    return [F.xxhash64(F.lit(seed + 2 * left_out), *values).alias(f"d{seed}") for seed in (1, 2)]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame, folder: str, most_rounds: int = 60) -> DataFrame:
    """(a, b): for every node a of the links (a, b) but the least of its component, that least node b.

    Each round points every node's greater neighbours, and then its lesser ones, at the least node it knows, so paths shrink
    by a factor and no component is gathered in one place. Each round is written, so that a lost executor repeats one round at most.
    """
    edges = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{folder}/links-0")
    before = None
    for number in range(1, most_rounds + 1):
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = _written(small.where("a <> b").distinct(), f"{folder}/links-{number % 2 + 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
    raise RuntimeError(f"links still change after {most_rounds} rounds")


def identified_loans(loans: DataFrame, folder: str) -> DataFrame:
    """Every row with `loan_number`, which all rows of a loan share; written to `folder` and read back."""
    values = [_comparable(c) for c in IDENTIFYING_COLUMNS]
    # Rows that agree in every column are one from here on
    texts = loans.select(*[v.alias(f"v{k}") for k, v in enumerate(values)]).distinct()
    names = [F.col(f"v{k}") for k in range(len(values))]
    kinds = _written(texts.select(*names, *_digest(names), F.monotonically_increasing_id().alias("number")), f"{folder}/kinds")
    left_out = [F.struct(*_digest(names[:k] + names[k + 1 :], k + 1)) for k in range(len(names))]
    # Eight short rows for each kind of row are by far the most there is to shuffle, so it is done once. Sorted, a running
    # minimum needs no more memory for a large group than for a small one.
    alike = Window.partitionBy("d1", "d2").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    links = kinds.select("number", F.inline(F.array(*left_out))).select(F.col("number").alias("a"), F.min("number").over(alike).alias("b")).where("a <> b")
    component = connected(links, folder)
    numbered = kinds.join(component, F.col("number") == F.col("a"), "left").select("d1", "d2", F.coalesce("b", "number").alias("loan_number"))
    rows = loans.select("*", *_digest(values)).join(numbered, ["d1", "d2"]).drop("d1", "d2")
    return _written(rows, f"{folder}/identified")


def loans_by_identity(identified: DataFrame) -> DataFrame:
    """One row per loan: its distinct ids, its number of rows, and when it was first and last loaded."""
    return identified.groupBy("loan_number").agg(
        F.array_sort(F.collect_set("loan_id")).alias("loan_ids"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).drop("loan_number")
