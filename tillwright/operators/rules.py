"""Ordered data quality rules. The first rule that a row violates determines its outcome."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT = "kept"
REJECTED = "rejected"
DROPPED = "dropped"


@dataclass(frozen=True)
class Rule:
    """A data quality rule that rejects or drops invalid rows.

    `violation` is a SQL predicate; if it evaluates to null, the row passes. `REJECTED` rows are
    written to the audit table and `DROPPED` rows are not. `evidence` names the parent table
    column that the rule compares against, which is included in the audit entry.
    """

    reason: str
    violation: str
    outcome: str = REJECTED
    evidence: str | None = None


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `outcome` and `reason` columns. `reason` is null for rows that pass every rule."""
    violations = [(F.expr(rule.violation), rule) for rule in rules]
    outcomes = [F.when(is_violated, rule.outcome) for is_violated, rule in violations]
    reasons = [F.when(is_violated, rule.reason) for is_violated, rule in violations]
    return df.withColumns(
        {"outcome": F.coalesce(*outcomes, F.lit(KEPT)), "reason": F.coalesce(*reasons)}
    )


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `apply_rules` keeps, using separate predicates to allow pushdown."""
    return df.filter(
        " AND ".join(f"NOT coalesce({rule.violation}, false)" for rule in rules)
    )
