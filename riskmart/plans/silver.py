"""Silver layer: typed and cleaned feeds, the ledger's arrears columns and its two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import credit
from riskmart.functions import arrears
from riskmart.functions.text import (
    duration_years,
    null_if_in,
    null_outside,
    null_unless_matches,
    split_compound,
    strip_underscores,
)
from riskmart.operators.cleaning import cast_prefixed, count_tokens, dedupe, enforce_schema, null_outliers

LEDGER_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}
LEDGER_NUMERIC = ["tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "mob"]
SILVER_LEDGER_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "installment_num",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
    "mob",
    "installments_missed",
    "first_missed_date",
    "dpd",
]


def ledger_with_arrears(bronze_ledger: DataFrame) -> DataFrame:
    """Typed ledger with month on book, missed instalments, first missed date and days past due.

    Keeps every input column (typed) so callers can reach the start date and amounts; use
    ``silver_ledger`` for the stored projection.
    """
    df = enforce_schema(bronze_ledger, LEDGER_TYPES)
    df = df.withColumns(
        {"mob": F.col("installment_num").cast("int"), "installments_missed": arrears.installments_missed()}
    )
    df = df.fillna(0, subset=LEDGER_NUMERIC)
    df = df.withColumn("first_missed_date", arrears.first_missed_date())
    return df.withColumn("dpd", arrears.days_past_due())


def silver_ledger(bronze_ledger: DataFrame) -> DataFrame:
    """The stored silver ledger: arrears columns without start date, tenure and amounts."""
    return ledger_with_arrears(bronze_ledger).select(*SILVER_LEDGER_COLUMNS)


def loan_products(bronze_ledger: DataFrame) -> DataFrame:
    """Distinct (tenure, loan_amt, due_amt) with a positive instalment, after typing and zero fill."""
    typed = enforce_schema(bronze_ledger.select("tenure", "loan_amt", "due_amt"), {
        "tenure": "int", "loan_amt": "float", "due_amt": "float"
    }).fillna(0)
    return typed.where(F.col("due_amt") > 0).distinct()


def loan_dim(bronze_ledger: DataFrame) -> DataFrame:
    """Distinct (loan_id, loan_start_date), ids exactly as stored."""
    return bronze_ledger.select("loan_id", F.col("loan_start_date").cast("date")).distinct()


def silver_attributes(raw: DataFrame, keep=()) -> DataFrame:
    """Typed age within (0, 120], shaped SSN, placeholder occupation removed; one row per row.

    ``keep`` names extra input columns to carry through unchanged."""
    age = null_outside(
        strip_underscores("Age", "one_trailing").try_cast("int"), lo=0, hi=120, lo_open=True
    )
    return raw.select(
        "Customer_ID",
        "Name",
        age.alias("Age"),
        null_unless_matches("SSN", r"^\d{3}-\d{2}-\d{4}\z").alias("SSN"),
        null_if_in("Occupation", ["_______"]).alias("Occupation"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        *keep,
    )


FINANCIAL_TYPES = {
    "Annual_Income": "float",
    "Monthly_Inhand_Salary": "float",
    "Num_Bank_Accounts": "int",
    "Num_Credit_Card": "int",
    "Interest_Rate": "float",
    "Num_of_Loan": "int",
    "Delay_from_due_date": "int",
    "Num_of_Delayed_Payment": "int",
    "Changed_Credit_Limit": "float",
    "Num_Credit_Inquiries": "int",
    "Outstanding_Debt": "float",
    "Credit_Utilization_Ratio": "float",
    "Total_EMI_per_month": "float",
    "Amount_invested_monthly": "float",
    "Monthly_Balance": "float",
}

SILVER_FINANCIAL_COLUMNS = (
    [
        "Customer_ID",
        "snapshot_date",
        "Annual_Income",
        "Monthly_Inhand_Salary",
        "Num_Bank_Accounts",
        "Num_Credit_Card",
        "Interest_Rate",
        "Num_of_Loan",
        "Delay_from_due_date",
        "Num_of_Delayed_Payment",
        "Changed_Credit_Limit",
        "Num_Credit_Inquiries",
        "Credit_Mix",
        "Outstanding_Debt",
        "Credit_Utilization_Ratio",
        "Payment_of_Min_Amount",
        "Total_EMI_per_month",
        "Amount_invested_monthly",
        "Monthly_Balance",
        "Credit_History_Age_Years",
    ]
    + ["Loan_" + t.replace(" ", "_").replace("-", "_") for t in credit.LOAN_TYPES]
    + ["Spending_Behaviour", "Payments_Size"]
)

BEHAVIOUR_PATTERN = r"^[A-Za-z]+_spent_[A-Za-z]+_value_payments\z"


def parse_financials(raw: DataFrame) -> DataFrame:
    """Underscores stripped and numbers parsed; no range checks yet."""
    df = raw.withColumns({c: strip_underscores(c) for c in credit.UNDERSCORE_STRIPPED})
    df = df.withColumn("Credit_History_Age_Years", duration_years("Credit_History_Age").cast("float"))
    return enforce_schema(df, FINANCIAL_TYPES)


def silver_financials(raw: DataFrame, fences: DataFrame | None = None, keep=()) -> DataFrame:
    """Clean financials: numbers parsed, junk, negatives and fence outliers nulled, history age in
    years, loan-type counts and the payment behaviour split.

    ``fences`` may supply frozen outlier bounds (see ``fence_stats``); ``keep`` names extra input
    columns to carry through unchanged."""
    df = parse_financials(raw)
    df = null_outliers(df, credit.IQR_FENCED, fences=fences)
    df = df.withColumns({c: null_outside(c, lo=0) for c in credit.NON_NEGATIVE})
    df = df.withColumn("Interest_Rate", null_outside("Interest_Rate", hi=100))
    df = count_tokens(df, "Type_of_Loan", credit.LOAN_TYPES)
    df = df.withColumn("Credit_Mix", null_if_in("Credit_Mix", ["_"]))
    spend, size = split_compound("Payment_Behaviour", BEHAVIOUR_PATTERN, [0, 2])
    df = df.withColumns({"Spending_Behaviour": spend, "Payments_Size": size})
    return df.select(*SILVER_FINANCIAL_COLUMNS, *keep)


CLICKSTREAM_COLUMNS = credit.FE_COLUMNS + ["Customer_ID", "snapshot_date"]


def typed_clickstream(bronze_clickstream: DataFrame) -> DataFrame:
    """Typed activity without its landing time, repeated rows included."""
    return cast_prefixed(bronze_clickstream, "fe_", "int").select(*CLICKSTREAM_COLUMNS)


def silver_clickstream(bronze_clickstream: DataFrame) -> DataFrame:
    """Typed activity with exact repeated rows removed (landing time plays no part)."""
    return dedupe(typed_clickstream(bronze_clickstream))
