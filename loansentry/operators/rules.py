"""Check rules: what a row must satisfy, how a result is labelled and graded.

A rule is a value. Row-level rules compile to a failure predicate (and an
optional scope predicate) that the suite folds into a single aggregate; the
uniqueness rule and the offender lists of allowed-value rules get their own
small branches. Callers add checks by supplying more rules.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions.columns import iso_date_sql, quoted_name, sql_string

KINDS = (
    "not_null",
    "not_negative",
    "in_range",
    "unique",
    "allowed_values",
    "after_column",
    "scoped_min",
)


@dataclass(frozen=True)
class Rule:
    """One graded check on one column.

    `fail_message` may use `{n}` (failed count) and `{values}` (the quoted,
    sorted, capped offender list); `pass_message` is used when nothing fails.
    """

    check_name: str
    column: str
    kind: str
    fail_message: str = "{n} failures"
    pass_message: str = "No failures"
    lower: float | None = None
    upper: float | None = None
    allowed: tuple[str, ...] = ()
    ref_column: str | None = None
    scope_column: str | None = None
    scope_value: str | None = None
    warn_rate: float = schemas.WARN_RATE
    fail_rate: float = schemas.FAIL_RATE
    # A missing column is skipped when optional, an error when required.
    required: bool = False
    rule_id: int | None = None
    position: int = 0

    @property
    def label(self) -> str:
        return f"{self.check_name}:{self.column}"

    @property
    def columns(self) -> list[str]:
        names = [self.column]
        if self.ref_column:
            names.append(self.ref_column)
        if self.scope_column:
            names.append(self.scope_column)
        return names

    @property
    def is_row_rule(self) -> bool:
        return self.kind != "unique"

    def scope(self) -> Column | None:
        """Rows the rule applies to; None means every row."""
        if self.kind == "scoped_min":
            return F.expr(self.scope_sql())
        return None

    def scope_sql(self) -> str:
        return f"{quoted_name(self.scope_column)} = {sql_string(self.scope_value)}"

    def failure(self) -> Column:
        """True on rows that count as failures (null counts as not failing)."""
        return F.expr(self.failure_sql())

    def failure_sql(self) -> str:
        """The failure predicate as one SQL expression (compiled once on the JVM side)."""
        c = quoted_name(self.column)
        if self.kind == "not_null":
            return f"{c} IS NULL"
        if self.kind == "not_negative":
            return f"{c} < {_number(self.lower if self.lower is not None else 0.0)}"
        if self.kind == "in_range":
            return f"({c} < {_number(self.lower)} OR {c} > {_number(self.upper)})"
        if self.kind == "allowed_values":
            return f"({c} IS NOT NULL AND NOT {c} IN ({', '.join(sql_string(v) for v in self.allowed)}))"
        if self.kind == "after_column":
            return f"({iso_date_sql(self.column)} <= {iso_date_sql(self.ref_column)})"
        if self.kind == "scoped_min":
            return f"({self.scope_sql()} AND {c} < {_number(self.lower)})"
        raise ValueError(f"rule kind {self.kind!r} has no row predicate")


def _number(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _suite() -> list[Rule]:
    rules: list[Rule] = []
    for name in schemas.CRITICAL_COLUMNS:
        rules.append(
            Rule("NULL_COMPLETENESS", name, "not_null", "{n} null values found", "No nulls detected")
        )
    for name in ("loan_amount", "exposure_at_default"):
        rules.append(
            Rule(
                "NEGATIVE_VALUE",
                name,
                "not_negative",
                "{n} negative amounts detected",
                "All values positive",
                lower=0.0,
            )
        )
    for name in ("pd_score", "lgd_score"):
        rules.append(
            Rule(
                "RANGE_VALIDATION",
                name,
                "in_range",
                "{n} out-of-range scores [0,1]",
                "All scores in range",
                lower=0.0,
                upper=1.0,
            )
        )
    rules.append(
        Rule("DUPLICATE_ID", "loan_id", "unique", "{n} duplicate loan_ids", "All IDs unique", required=True)
    )
    rules.append(
        Rule(
            "REFERENTIAL_INTEGRITY",
            "risk_rating",
            "allowed_values",
            "{n} unknown risk ratings: [{values}]",
            "All risk ratings valid",
            allowed=tuple(schemas.RISK_RATINGS),
            required=True,
        )
    )
    rules.append(
        Rule(
            "DATE_LOGIC",
            "maturity_date",
            "after_column",
            "{n} records where maturity <= origination",
            "All date pairs valid",
            ref_column="origination_date",
            required=True,
        )
    )
    rules.append(
        Rule(
            "CROSS_FIELD_DEFAULT_PD",
            "pd_score",
            "scoped_min",
            "{n} defaulted loans with PD < 0.05 (possible stale scores)",
            "Default/PD cross-field logic passes",
            lower=0.05,
            scope_column="status",
            scope_value="DEFAULTED",
            required=True,
        )
    )
    rules.append(
        Rule(
            "CURRENCY_WHITELIST",
            "currency",
            "allowed_values",
            "{n} unapproved currencies: [{values}]",
            "All currencies approved",
            allowed=tuple(schemas.APPROVED_CURRENCIES),
            required=True,
        )
    )
    return [replace(rule, position=i) for i, rule in enumerate(rules, start=1)]


# The default loan suite, in suite order (18 rules).
DEFAULT_SUITE: tuple[Rule, ...] = tuple(_suite())


def rules_for(check_name: str) -> list[Rule]:
    """The default rules of one check family, in suite order."""
    return [rule for rule in DEFAULT_SUITE if rule.check_name == check_name]


def applicable(rules, df: DataFrame) -> list[Rule]:
    """Drop optional rules whose columns are missing; a required rule's missing column raises."""
    present = set(df.columns)
    kept = []
    for rule in rules:
        absent = [c for c in rule.columns if c not in present]
        if not absent:
            kept.append(rule)
        elif rule.required:
            raise ValueError(f"{rule.check_name} needs column(s) missing from the loans: {', '.join(absent)}")
    return kept


def suite_order(df: DataFrame, check_col: str = "check_name", column_col: str = "column_name") -> Column:
    """Position of each (check, column) in the default suite, for ordering."""
    expr = None
    for rule in DEFAULT_SUITE:
        cond = (F.col(check_col) == rule.check_name) & (F.col(column_col) == rule.column)
        expr = F.when(cond, F.lit(rule.position)) if expr is None else expr.when(cond, F.lit(rule.position))
    return expr.otherwise(F.lit(len(DEFAULT_SUITE) + 1))
