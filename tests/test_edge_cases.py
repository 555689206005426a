"""Hand-worked cases of the cleaning, feature, label and metric rules, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskmart.operators import metrics
from riskmart.operators.cleaning import count_tokens, fence_stats, null_outliers
from riskmart.operators.preprocessing import Impute, OneHot, Standardize
from riskmart.plans import gold, silver

D = dt.date


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    prior = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", prior)


def ledger_rows(spark, rows):
    schema = ("loan_id string, Customer_ID string, loan_start_date date, tenure int, installment_num int, "
              "loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, "
              "snapshot_date date, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_arrears_and_label(spark, ansi):
    base = ("L", "C", D(2023, 1, 1), 10, 6, 10000.0)
    rows = [
        base + (1000.0, 0.0, 2000.0, 0.0, D(2023, 7, 1), None),
        base + (1000.0, 0.0, 1.0, 0.0, D(2023, 7, 1), None),
        base + (1000.0, 0.0, 1000.0, 0.0, D(2023, 3, 1), None),
        base + (0.0, 0.0, 0.0, 0.0, D(2023, 7, 1), None),
        base + (0.0, 0.0, 500.0, 0.0, D(2023, 7, 1), None),
        base + (1000.0, 0.0, None, 0.0, D(2023, 7, 1), None),
    ]
    out = silver.silver_ledger(ledger_rows(spark, rows))
    labels = gold.label_store(out)
    got = [(r.installments_missed, r.first_missed_date, r.dpd) for r in out.collect()]
    assert got == [
        (2, D(2023, 5, 1), 61), (1, D(2023, 6, 1), 30), (1, D(2023, 2, 1), 28),
        (0, None, 0), (0, None, None), (0, None, 0),
    ]
    assert [r.label for r in labels.collect()] == [1, 1, 0, 0, 0, 0]
    assert {r.label_def for r in labels.collect()} == {"30dpd_6mob"}


def test_float_amounts_keep_ledger_precision(spark):
    base = ("L", "C", D(2023, 1, 1), 10, 1, 1.0)
    rows = [base + (100.1, 0.0, 300.3, 0.0, D(2023, 2, 1), None)]
    out = silver.silver_ledger(ledger_rows(spark, rows)).first()
    assert out.installments_missed == 3


def test_age_ssn_occupation(spark, ansi):
    # Made-up customer names and SSN-shaped strings, for the test only.
    rows = [("C", "N, \"x\"", a, s, o, D(2023, 1, 1)) for a, s, o in [
        ("34_", "123-45-6789", "_______"), ("34__", "12-345-6789", "Doctor"), ("0", None, None),
        ("120", "123-45-6789", "Writer"), ("121", "x", "Writer"), (None, "", "_"),
    ]]
    df = spark.createDataFrame(rows, "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date date")
    out = silver.silver_attributes(df).collect()
    assert [r.Age for r in out] == [34, None, None, 120, None, None]
    assert [r.SSN for r in out] == ["123-45-6789", None, None, "123-45-6789", None, None]
    assert [r.Occupation for r in out] == [None, "Doctor", None, "Writer", "Writer", "_"]
    assert out[0].Name == "N, \"x\""


def test_outlier_fence(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 1, 2, 3, 4, 5, 6, 7, 100]], "x int")
    stats = fence_stats(df, ["x"]).first()
    assert (stats.q1, stats.q3, stats.upper_fence, stats.non_null) == (2.0, 6.0, 12.0, 8)
    out = [r.x for r in null_outliers(df, ["x"]).collect()]
    assert out == [None, 1, 2, 3, 4, 5, 6, 7, None]


def test_all_null_column_keeps_null_fence(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    stats = fence_stats(df, ["x"]).first()
    assert stats.q1 is None and stats.upper_fence is None and stats.non_null == 0


def test_history_age_tokens_and_behaviour(spark):
    from riskmart.functions.text import duration_years, entity_from_id, split_compound

    df = spark.createDataFrame(
        [("10 Years and 9 Months", "Auto Loan, Payday Loan, and Auto Loan", "High_spent_Small_value_payments", "CUS_7_2023_05_01"),
         ("1 Year and 1 Month", None, "junk", "CUS_7"),
         ("5 Years", "Auto Loan and Payday Loan", "!@9#%8", "CUS_7_2023_05_01_2024_01_01")],
        "h string, t string, p string, id string",
    )
    a, b = split_compound("p", silver.BEHAVIOUR_PATTERN, [0, 2])
    out = count_tokens(df, "t", ["Auto Loan", "Payday Loan"]).select(
        F.round(duration_years("h"), 2).alias("years"), "Loan_Auto_Loan", "Loan_Payday_Loan",
        a.alias("spend"), b.alias("size"), entity_from_id("id").alias("cust"),
    ).collect()
    assert [r.years for r in out] == [10.75, 1.08, None]
    assert [(r.Loan_Auto_Loan, r.Loan_Payday_Loan) for r in out] == [(2, 1), (0, 0), (0, 0)]
    assert [(r.spend, r.size) for r in out] == [("High", "Small"), (None, None), (None, None)]
    assert [r.cust for r in out] == ["CUS_7", "CUS_7", "CUS_7"]


def test_pre_application_activity_counts_every_later_loan(spark):
    clicks = spark.createDataFrame(
        [(10, "C", D(2023, 1, 1)), (20, "C", D(2023, 2, 1)), (90, "C", D(2023, 3, 1))], "fe_1 int, Customer_ID string, snapshot_date date"
    )
    one = spark.createDataFrame([("C_2023_03_01", D(2023, 3, 1))], "loan_id string, loan_start_date date")
    r = gold.click_features(clicks, one, features=["fe_1"]).first()
    assert (r.fe_1_mean, r.clickstream_days) == (15.0, 2)
    two = one.union(spark.createDataFrame([("C_2023_04_01", D(2023, 4, 1))], one.schema))
    r = gold.click_features(clicks, two, features=["fe_1"]).first()
    assert (r.fe_1_mean, r.clickstream_days) == (30.0, 5)
    per_loan = gold.click_features(clicks, two, per_loan=True, features=["fe_1"]).orderBy("loan_start_date").collect()
    assert [(r.fe_1_mean, r.clickstream_days) for r in per_loan] == [(15.0, 2), (40.0, 3)]


def test_busy_customers_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(gold, "BUSY", 3)
    clicks = spark.createDataFrame([(i % 10, c, dt.date(2023, 1 + i % 2, 1)) for c, n in (("A", 40), ("B", 2)) for i in range(n)], "fe_1 int, Customer_ID string, snapshot_date date")
    loans = spark.createDataFrame([("A_2023_02_01", dt.date(2023, 2, 1)), ("A_2023_05_01", dt.date(2023, 5, 1)), ("B_2023_03_01", dt.date(2023, 3, 1))], "loan_id string, loan_start_date date")
    rows, _ = gold.deal_by_customer(clicks, gold.loans_by_customer(loans), 3)
    assert dict(rows.groupBy("Customer_ID").agg(F.countDistinct("_part")).collect())["A"] > 3
    found = {r[0]: tuple(r)[1:] for r in gold.click_features(clicks, loans, features=["fe_1"], repeats=True).collect()}
    # of A, the five even values of January count for both loans, the five odd ones of February for one
    assert found == {"A": (pytest.approx((2 * 20 + 25) / 15), 15), "B": (0.5, 2)}



def test_fills_and_scaling(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert Impute(inputCols=["x"], strategy="mean").fit_stats(df)["x"]["value"] == 4.0
    assert Impute(inputCols=["x"], strategy="median").fit_stats(df)["x"]["value"] == 2.5
    st = Standardize(inputCols=["x"]).fit_stats(spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "x int"))["x"]
    assert st["mean"] == 2.5 and abs(st["scale"] - 1.118034) < 1e-6


def test_one_hot_drops_first_and_zeroes_unseen(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    model = OneHot(inputCols=["k"]).fit(train)
    assert model.outputCols() == ["k_b", "k_c"]
    rows = model.transform(spark.createDataFrame([("a",), ("c",), ("z",)], "k string")).collect()
    assert [(r.k_b, r.k_c) for r in rows] == [(0.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_metrics_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    auc = metrics.roc_auc(df, "label", "score").first().roc_auc
    assert auc == 0.875
    assert spark.range(1).select(metrics.gini(F.lit(auc))).first()[0] == 0.75
    f2 = metrics.f_beta(df, "label", "score", 2.0, 0.5).first().f_beta
    assert abs(f2 - 0.909091) < 1e-6
    assert metrics.hard_label_auc(df, "label", "score", 0.5).first().hard_auc == 0.75
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.6)], "label int, score double")
    assert metrics.roc_auc(one_class, "label", "score").first().roc_auc is None


def _psi(spark, base, comp):
    b = spark.createDataFrame([("m", float(v)) for v in base], "g string, x double")
    c = spark.createDataFrame([("m", 1, float(v)) for v in comp], "g string, p int, x double")
    return metrics.psi(b, c, "x", ["g"], ["p"], bins=2).first().psi


def test_psi_clipping_and_empty_bins(spark):
    base = list(range(0, 11))
    assert abs(_psi(spark, base, [-3, 1, 2, 20]) - 0.378458) < 1e-6
    assert abs(_psi(spark, base, [1, 2]) - 5.122410) < 1e-6
    assert _psi(spark, [5, 5, 5], [1, 9]) == 0.0
    assert abs(_psi(spark, base, base)) < 1e-12
