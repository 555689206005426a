"""Gold layer: label store, feature groups and the wide feature store.

Pre-application behaviour is the expensive part: the clickstream is the largest feed and one
account can hold a large share of it.  Activity is therefore dealt out by customer once, and repeats
are dropped, rows paired with the customer's loans and sums taken where they then lie.  The rows of a
busy account are dealt to several tasks, each with the account's loans, and only their sums meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import credit
from riskmart.functions.arrears import default_label
from riskmart.functions.text import entity_from_id
from riskmart.operators.cleaning import dedupe, fill_constants

#: Activity rows of one customer that one task takes.
BUSY = 100_000

LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def label_store(silver_ledger: DataFrame, dpd: int = credit.LABEL_DPD, mob: int = credit.LABEL_MOB) -> DataFrame:
    """One row per ledger row at month on book ``mob``: label 1 when days past due reach ``dpd``."""
    return silver_ledger.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        default_label("dpd", dpd).alias("label"),
        F.lit(f"{dpd}dpd_{mob}mob").alias("label_def"),
        "snapshot_date",
    )


def gold_attributes(silver_attr: DataFrame) -> DataFrame:
    """Attributes without personal data; unknown occupation filled, age left as it is."""
    return fill_constants(silver_attr.drop("Name", "SSN"), {"Occupation": "Unknown"}).select(
        "Customer_ID", "Age", "Occupation", "snapshot_date"
    )


RATIO_COLUMNS = ["months12_to_annual_income_ratio", "EMI_to_Salary_Ratio", "Debt_to_Income", "Disposable_Income"]


def add_ratios(df: DataFrame) -> DataFrame:
    """Affordability ratios in double precision; NULL on a NULL operand or a zero divisor."""
    def d(c: str):
        return F.col(c).cast("double")

    return df.withColumns(
        {
            "months12_to_annual_income_ratio": F.try_divide(F.lit(12.0) * d("Monthly_Inhand_Salary"), d("Annual_Income")),
            "EMI_to_Salary_Ratio": F.try_divide(d("Total_EMI_per_month"), d("Monthly_Inhand_Salary")),
            "Debt_to_Income": F.try_divide(d("Outstanding_Debt"), d("Annual_Income")),
            "Disposable_Income": d("Monthly_Inhand_Salary") - d("Total_EMI_per_month") - d("Amount_invested_monthly"),
        }
    )


def log1p_columns(df: DataFrame, cols) -> DataFrame:
    """Replace each column by ln(1 + x) in double precision; NULL stays NULL."""
    return df.withColumns({c: F.log1p(F.col(c).cast("double")) for c in cols})


def gold_financials(silver_fin: DataFrame) -> DataFrame:
    """Fills, the four affordability ratios, then six money columns on log scale."""
    df = fill_constants(
        silver_fin,
        {"Changed_Credit_Limit": 0.0, "Credit_Mix": "Unknown", "Spending_Behaviour": "Unknown", "Payments_Size": "Unknown"},
    )
    df = add_ratios(df)
    return log1p_columns(df, credit.LOG_COLUMNS)


def loans_by_customer(loan_dim: DataFrame) -> DataFrame:
    """Loans per (customer taken from the loan id, start date)."""
    return loan_dim.groupBy(
        entity_from_id("loan_id").alias("Customer_ID"), F.col("loan_start_date")
    ).agg(F.count(F.lit(1)).alias("_loans"))


def deal_by_customer(clicks: DataFrame, loans: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_part``, which splits the activity of customers with more than ``most`` rows.

    Equal rows are in the same part, and each part has all loans of the customer.
    """
    rows = clicks.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("_n"))
    busy = F.broadcast(rows.where(F.col("_n") > most).select("Customer_ID", F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    clicks = clicks.withColumn("_row", F.xxhash64(*clicks.columns)).join(busy, "Customer_ID", "left").withColumn("_part", F.pmod("_row", parts).cast("int"))
    loans = loans.join(busy, "Customer_ID", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return clicks.drop("_row", "_parts").repartition("Customer_ID", "_part"), loans.drop("_parts")


def click_features(
    clicks: DataFrame,
    loan_dim: DataFrame,
    per_loan: bool = False,
    features=credit.FE_COLUMNS,
    repeats: bool = False,
) -> DataFrame:
    """Mean of each activity feature and the count over activity strictly before loan start.

    Every activity row pairs with every loan of the same customer starting after its month.  By
    default the result is one row per customer (a row before two loans counts twice, as the
    feature store has always done); with ``per_loan`` it is one row per (customer, loan start), so
    no loan sees activity from after its own start.  With ``repeats``, ``clicks`` may still hold exact
    repeats, which count once.
    """
    rows, loans = deal_by_customer(clicks.select(*features, "Customer_ID", "snapshot_date"), loans_by_customer(loan_dim), BUSY)
    rows = dedupe(rows) if repeats else rows
    # a customer has few loan starts, so these are what a task keeps in memory
    pairs = rows.join(loans.hint("shuffle_hash"), ["Customer_ID", "_part"]).where(F.col("loan_start_date") > F.col("snapshot_date"))
    w = F.col("_loans")
    means = [F.try_divide(F.sum(F.col(c).cast("long") * w).cast("double"), F.sum(F.when(F.col(c).isNotNull(), w))).alias(f"{c}_mean") for c in features]
    keys = ["Customer_ID", "loan_start_date"] if per_loan else ["Customer_ID"]
    return pairs.groupBy(*keys).agg(*means, F.sum(w).alias("clickstream_days"))


FEATURE_STORE_COLUMNS = (
    ["Customer_ID", "snapshot_date", "Age", "Occupation"]
    + [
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
    + RATIO_COLUMNS
    + credit.FE_MEAN_COLUMNS
    + ["clickstream_days", "has_clickstream"]
)


def merge_groups(a: DataFrame, b: DataFrame, keys) -> DataFrame:
    """Full outer join of two feature groups; keys come from whichever side has them."""
    return a.join(b, list(keys), "full")


def enrich(base: DataFrame, extra: DataFrame, key: str, flag: str, zero_cols) -> DataFrame:
    """Left join optional features: ``flag`` is 1 when matched, else 0, and ``zero_cols`` get 0."""
    marked = extra.withColumn(flag, F.lit(1))
    out = base.join(marked, key, "left")
    return out.fillna({flag: 0, **{c: 0 for c in zero_cols}})


def feature_store(attr: DataFrame, fin: DataFrame, clicks: DataFrame) -> DataFrame:
    """One wide row per customer and application month (59 columns)."""
    merged = merge_groups(attr, fin, ["Customer_ID", "snapshot_date"])
    out = enrich(merged, clicks, "Customer_ID", "has_clickstream", ["clickstream_days"])
    return out.withColumn("has_clickstream", F.col("has_clickstream").cast("int")).select(*FEATURE_STORE_COLUMNS)
