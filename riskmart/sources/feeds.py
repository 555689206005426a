"""Declared schemas of the five raw feeds and readers that apply them.

Reading with a declared schema (rather than inferring) keeps every landing run on the same
types and lets Parquet push filters and prune columns from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskmart.credit import FE_COLUMNS


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER_SCHEMA = _schema(
    [
        ("loan_id", T.StringType()),
        ("Customer_ID", T.StringType()),
        ("loan_start_date", T.DateType()),
        ("tenure", T.IntegerType()),
        ("installment_num", T.IntegerType()),
        ("loan_amt", T.DoubleType()),
        ("due_amt", T.DoubleType()),
        ("paid_amt", T.DoubleType()),
        ("overdue_amt", T.DoubleType()),
        ("balance", T.DoubleType()),
        ("snapshot_date", T.DateType()),
        ("loaded_at", T.TimestampType()),
    ]
)

CLICKSTREAM_SCHEMA = _schema(
    [(c, T.IntegerType()) for c in FE_COLUMNS]
    + [("Customer_ID", T.StringType()), ("snapshot_date", T.DateType()), ("loaded_at", T.TimestampType())]
)

ATTRIBUTES_SCHEMA = _schema(
    [
        ("Customer_ID", T.StringType()),
        ("Name", T.StringType()),
        ("Age", T.StringType()),
        ("SSN", T.StringType()),
        ("Occupation", T.StringType()),
        ("snapshot_date", T.DateType()),
    ]
)

FINANCIALS_SCHEMA = _schema(
    [
        ("Customer_ID", T.StringType()),
        ("snapshot_date", T.DateType()),
        ("Annual_Income", T.StringType()),
        ("Monthly_Inhand_Salary", T.DoubleType()),
        ("Num_Bank_Accounts", T.IntegerType()),
        ("Num_Credit_Card", T.IntegerType()),
        ("Interest_Rate", T.DoubleType()),
        ("Num_of_Loan", T.StringType()),
        ("Type_of_Loan", T.StringType()),
        ("Delay_from_due_date", T.IntegerType()),
        ("Num_of_Delayed_Payment", T.StringType()),
        ("Changed_Credit_Limit", T.StringType()),
        ("Num_Credit_Inquiries", T.IntegerType()),
        ("Credit_Mix", T.StringType()),
        ("Outstanding_Debt", T.StringType()),
        ("Credit_Utilization_Ratio", T.DoubleType()),
        ("Credit_History_Age", T.StringType()),
        ("Payment_of_Min_Amount", T.StringType()),
        ("Total_EMI_per_month", T.DoubleType()),
        ("Amount_invested_monthly", T.StringType()),
        ("Payment_Behaviour", T.StringType()),
        ("Monthly_Balance", T.StringType()),
    ]
)

SCORE_LOG_SCHEMA = _schema(
    [
        ("Customer_ID", T.StringType()),
        ("snapshot_date", T.DateType()),
        ("model_name", T.StringType()),
        ("model_predictions", T.DoubleType()),
    ]
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "loan_ledger": LEDGER_SCHEMA,
    "clickstream": CLICKSTREAM_SCHEMA,
    "customer_attributes": ATTRIBUTES_SCHEMA,
    "customer_financials": FINANCIALS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}


def feed_path(source_dir: str, name: str) -> str:
    """Location of one feed under a source folder (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema, columns in declared order."""
    schema = FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(feed_path(source_dir, name)).select(*schema.fieldNames())


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read any table of a source folder with the schema stored in its files."""
    return spark.read.parquet(feed_path(source_dir, name))
