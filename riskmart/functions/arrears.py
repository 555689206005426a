"""Arrears arithmetic of the loan ledger: month on book, missed instalments and days past due."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def installments_missed(overdue: str = "overdue_amt", due: str = "due_amt") -> Column:
    """``ceil(overdue / due)`` as int; 0 when that is NULL (a NULL operand or nothing due).

    The operands keep the precision of their columns (float in the credit ledger), so the quotient
    of 300.3 / 100.1 stored as floats is 3, as it was in the ledger's own arithmetic.
    """
    return F.coalesce(F.ceil(F.try_divide(F.col(overdue), F.col(due))).cast("int"), F.lit(0))


def first_missed_date(snapshot: str = "snapshot_date", missed: str = "installments_missed") -> Column:
    """The snapshot date moved back by the missed instalments, NULL when none is missed."""
    return F.when(F.col(missed) > 0, F.add_months(F.col(snapshot), -F.col(missed)))


def days_past_due(
    snapshot: str = "snapshot_date", first_missed: str = "first_missed_date", overdue: str = "overdue_amt"
) -> Column:
    """Days since the first missed instalment while something is overdue, else 0.

    NULL when an amount is overdue but no instalment counts as missed (overdue with nothing due).
    """
    return F.when(F.col(overdue) > 0, F.datediff(F.col(snapshot), F.col(first_missed))).otherwise(F.lit(0))


def default_label(dpd: str = "dpd", threshold: int = 30) -> Column:
    """1 when days past due reach the threshold, else 0; NULL days give 0."""
    return F.when(F.col(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0))


def dpd_bucket(dpd: str = "dpd") -> Column:
    """Arrears bucket of a days-past-due value."""
    d = F.col(dpd)
    return (
        F.when(d.isNull(), "unknown")
        .when(d == 0, "current")
        .when(d < 30, "1-29")
        .when(d < 60, "30-59")
        .when(d < 90, "60-89")
        .otherwise("90+")
    )
