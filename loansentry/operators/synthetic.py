"""Repeatable synthetic loan tables with injected defects.

Every random draw is a hash of (seed, row_key, field), so the same parameters
give the same rows at any partition count, and generation is a single
`spark.range(n)` projection with no shuffle.

The injectors choose exact-size samples. A row's priority is a seeded hash of
its key; the chosen rows are the m smallest priorities. Finding them needs no
global sort: rows are counted per hash-prefix bucket (a summary of at most
2^20 rows, whatever n is), the bucket holding the m-th priority is found from
those counts, and only rows of that one bucket are ranked by a window and
joined back. Every other row is decided by its bucket alone.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry import schemas

_MASK53 = (1 << 53) - 1
_ID_BITS = 44
_ID_MASK = (1 << _ID_BITS) - 1


def uniform(seed: int, key: str | Column, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, key, field)."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), key, F.lit(field))
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def normal(seed: int, key: str | Column, field: str) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, key, f"{field}:1")  # (0, 1], so the log is finite
    u2 = uniform(seed, key, f"{field}:2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def pick(values: list[str], u: Column) -> Column:
    """A uniform choice from `values` given a uniform draw."""
    idx = F.least(F.floor(u * len(values)), F.lit(len(values) - 1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def _loan_id(seed: int, row_key: Column) -> Column:
    """A unique id per row_key: a seeded bijection of the 44-bit id space, as 8 hex, '-', 3 hex."""
    salt = int.from_bytes(seed.to_bytes(8, "big", signed=True), "big") * 0x9E3779B97F4A7C15 & _ID_MASK
    x = (row_key * F.lit(0x3C6EF) + F.lit(0xB)).bitwiseAND(F.lit(_ID_MASK))  # odd multiplier: bijective
    x = x.bitwiseXOR(F.lit(salt))
    x = x.bitwiseXOR(F.shiftright(x, 22))
    x = (x * F.lit(0x2545F)).bitwiseAND(F.lit(_ID_MASK))
    x = x.bitwiseXOR(F.shiftright(x, 17))
    digits = F.lpad(F.upper(F.hex(x)), 11, "0")
    return F.concat(F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 3))


def generate_loans(spark: SparkSession, n: int, seed: int = 42, as_of: dt.date | str = "2026-12-31") -> DataFrame:
    """n clean loan rows with row_key 0..n-1 and rating-dependent risk scores."""
    key = F.col("row_key")
    as_of_date = F.lit(str(as_of)).cast(T.DateType())
    rating_idx = F.least(F.floor(uniform(seed, key, "rating") * 8), F.lit(7)).cast("int")
    mean_pd = F.lit(0.001) * F.pow(F.lit(2.0), rating_idx)
    pd_score = F.least(F.round(mean_pd + F.lit(0.2) * mean_pd * normal(seed, key, "pd"), 6), F.lit(1.0))
    amount = F.round(F.exp(F.lit(12.0) + F.lit(1.5) * normal(seed, key, "amount")), 2)
    origination = F.date_sub(as_of_date, (F.lit(30) + F.floor(uniform(seed, key, "orig") * 701)).cast("int"))
    maturity = F.date_add(origination, (F.lit(365) + F.floor(uniform(seed, key, "term") * 3286)).cast("int"))
    base = spark.range(0, n, 1).withColumnRenamed("id", "row_key")
    with_amount = base.select(
        "row_key",
        rating_idx.alias("_ri"),
        pd_score.alias("_pd"),
        amount.alias("_amount"),
        origination.alias("_orig"),
        maturity.alias("_mat"),
    )
    return with_amount.select(
        "row_key",
        _loan_id(seed, key).alias("loan_id"),
        F.concat(F.lit("CUST"), (F.lit(1000) + F.floor(uniform(seed, key, "customer") * 9000)).cast("int").cast("string")).alias(
            "customer_id"
        ),
        F.col("_amount").alias("loan_amount"),
        pick(schemas.LOAN_TYPES, uniform(seed, key, "loan_type")).alias("loan_type"),
        F.element_at(F.array(*[F.lit(r) for r in schemas.RISK_RATINGS]), F.col("_ri") + 1).alias("risk_rating"),
        F.col("_pd").alias("pd_score"),
        F.round(F.lit(0.2) + F.lit(0.6) * uniform(seed, key, "lgd"), 4).alias("lgd_score"),
        F.round(F.col("_amount") * (F.lit(0.8) + F.lit(0.4) * uniform(seed, key, "ead")), 2).alias("exposure_at_default"),
        pick(schemas.REGIONS, uniform(seed, key, "region")).alias("region"),
        F.date_format("_orig", "yyyy-MM-dd").alias("origination_date"),
        F.date_format("_mat", "yyyy-MM-dd").alias("maturity_date"),
        pick(schemas.STATUSES, uniform(seed, key, "status")).alias("status"),
        pick(schemas.SECTORS, uniform(seed, key, "sector")).alias("sector"),
        pick(schemas.GENERATED_CURRENCIES, uniform(seed, key, "currency")).alias("currency"),
        F.concat(F.date_format(as_of_date, "yyyy-MM-dd"), F.lit(" 00:00:00")).alias("loaded_at"),
    )


def sample_size(fraction: float, n: int) -> int:
    """round(fraction * n), ties to even, as the sample sizes are defined."""
    return int(round(fraction * n))


def _bucket_bits(n: int) -> int:
    """Hash-prefix bits giving about a thousand keys per bucket, within [8, 20]."""
    return min(20, max(8, math.ceil(math.log2(max(n, 1) / 1024)))) if n > 1024 else 8


def priority_rank(df: DataFrame, seed: int, boundaries: list[int], n: int, key: str = "row_key") -> DataFrame:
    """Add `_part`: the first boundary within which the row's priority rank falls, else null.

    `boundaries` are increasing cumulative counts m1 <= m2 <= ...; rows whose
    priority rank (1-based, ascending seeded hash of `key`, ties by key) is
    <= m1 get part 1, <= m2 part 2, and so on. Exact for any n and without a
    global sort: keys are counted per hash-prefix bucket (at most 2^20
    summary rows), and only keys in the buckets where a boundary falls are
    ranked, by a window, then joined back.

    The keys of `df` are 0 to n - 1, so they are ranked as a bare range: neither the count nor
    the ranking computes `df`, whatever steps it went through before.
    """
    keys = df.sparkSession.range(n).select(F.col("id").alias("_key"))
    h = F.xxhash64(F.lit(seed), F.col("_key"))
    bits = _bucket_bits(n)
    bucket = F.shiftrightunsigned(h, 64 - bits)
    counts = {r["_b"]: r["n"] for r in keys.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    ordered = sorted(counts)
    cuts = []
    for m in boundaries:
        if m <= 0:
            cuts.append((-1, 0))
            continue
        before, cut = 0, None
        for b in ordered:
            if before + counts[b] >= m:
                cut = (b, m - before)
                break
            before += counts[b]
        cuts.append(cut)
    edges = sorted({c[0] for c in cuts if c is not None and c[0] >= 0})
    w = Window.partitionBy("_eb").orderBy("_h", "_key")
    edge_ranks = (
        keys.select("_key", h.alias("_h"), bucket.alias("_eb"))
        .where(F.col("_eb").isin(*edges) if edges else F.lit(False))
        .select("_key", "_eb", F.row_number().over(w).alias("_r"))
    )
    joined = df.join(edge_ranks, df[key] == edge_ranks["_key"], "left")
    b_col = F.shiftrightunsigned(F.xxhash64(F.lit(seed), df[key]), 64 - bits)
    part = None
    for i, cut in enumerate(cuts, start=1):
        if cut is None:  # fewer rows than the boundary: every row qualifies
            cond = F.lit(True)
        else:
            b, take = cut
            cond = (b_col < b) | ((b_col == b) & (F.col("_r") <= take))
        part = F.when(cond, F.lit(i)) if part is None else part.when(cond, F.lit(i))
    return joined.select(*[df[c] for c in df.columns], part.alias("_part"))


def inject_nulls(df: DataFrame, n: int, fraction: float = 0.06, seed: int = 42) -> DataFrame:
    """Null pd_score, risk_rating or loan_amount on three near-equal parts of an exact-size sample."""
    m = sample_size(fraction, n)
    q, r = divmod(m, 3)
    sizes = [q + (1 if r > 0 else 0), q + (1 if r > 1 else 0), q]
    parted = priority_rank(df, seed, [sizes[0], sizes[0] + sizes[1], m], n)
    part_of = {"pd_score": 1, "risk_rating": 2, "loan_amount": 3}
    return parted.select(
        *[
            F.when(F.col("_part") == part_of[c], F.lit(None)).otherwise(F.col(c)).alias(c) if c in part_of else F.col(c)
            for c in df.columns
        ]
    )


def inject_negatives(df: DataFrame, n: int, fraction: float = 0.02, seed: int = 43) -> DataFrame:
    """Negate loan_amount on an exact-size sample; nulls stay null, EAD is untouched."""
    parted = priority_rank(df, seed, [sample_size(fraction, n)], n)
    return parted.select(
        *[
            F.when(F.col("_part") == 1, -F.col(c)).otherwise(F.col(c)).alias(c) if c == "loan_amount" else F.col(c)
            for c in df.columns
        ]
    )


def inject_duplicate_keys(df: DataFrame, n: int, count: int = 30, seed: int = 44) -> DataFrame:
    """Give min(count, n) sampled rows the loan_id of row_key 0."""
    donor = df.where(F.col("row_key") == 0).select(F.max("loan_id")).scalar()
    parted = priority_rank(df, seed, [min(count, n)], n)
    return parted.select(
        *[
            F.when(F.col("_part") == 1, donor).otherwise(F.col(c)).alias(c) if c == "loan_id" else F.col(c)
            for c in df.columns
        ]
    )


def inject_out_of_range(df: DataFrame, n: int, fraction: float = 0.01, seed: int = 45) -> DataFrame:
    """Set pd_score on an exact-size sample to an unrounded value in [1.1, 2.0]."""
    parted = priority_rank(df, seed, [sample_size(fraction, n)], n)
    high = F.lit(1.1) + F.lit(0.9) * uniform(seed, "row_key", "out_of_range")
    return parted.select(
        *[
            F.when(F.col("_part") == 1, high).otherwise(F.col(c)).alias(c) if c == "pd_score" else F.col(c)
            for c in df.columns
        ]
    )


def generate_dirty_loans(spark: SparkSession, n: int, seed: int = 42, as_of: dt.date | str = "2026-12-31") -> DataFrame:
    """generate_loans followed by the four injectors, seeded seed, seed+1, seed+2, seed+3."""
    clean = generate_loans(spark, n, seed, as_of)
    dirty = inject_nulls(clean, n, seed=seed)
    dirty = inject_negatives(dirty, n, seed=seed + 1)
    dirty = inject_duplicate_keys(dirty, n, seed=seed + 2)
    return inject_out_of_range(dirty, n, seed=seed + 3)
