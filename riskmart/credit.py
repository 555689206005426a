"""The credit-default preset: column lists, calendars and constants of the monthly job.

Every operator in the package takes its column names and parameters as arguments; this module
is the single place that fixes them to the consumer-lending feeds the jobs were built for.
"""

from __future__ import annotations

import datetime as _dt

# Landing calendars (first-of-month snapshots, both ends included).
LEDGER_MONTHS = (_dt.date(2023, 1, 1), _dt.date(2025, 11, 1))
CLICKSTREAM_MONTHS = (_dt.date(2023, 1, 1), _dt.date(2024, 12, 1))
SCORED_COHORTS = (_dt.date(2023, 1, 1), _dt.date(2025, 1, 1))

# Default label: days past due threshold at a fixed month on book.
LABEL_DPD = 30
LABEL_MOB = 6
LABEL_LAG_MONTHS = 6

# Training windows: out-of-time is the months just before the train date, the fit window
# (train and test) is the months before that.
TRAIN_DATE = _dt.date(2024, 9, 1)
FIT_MONTHS = 15
OOT_MONTHS = 5
TEST_SHARE = 0.2
SPLIT_SEED = 55
POSITIVE_WEIGHT = 3.0

# Scored models present in the score log, and the champion for monitoring.
CHAMPION = "risk_gbt_2024_09_01"
CHALLENGER = "risk_logit_2024_09_01"

# Monitoring constants: threshold for a positive prediction, F-beta's beta, PSI bins,
# the zero-share floor, PSI guide lines and the F2 quality baseline.
THRESHOLD = 0.5
BETA = 2.0
PSI_BINS = 10
PSI_FLOOR = 1e-4
PSI_MODERATE = 0.1
PSI_SIGNIFICANT = 0.2
F2_BASELINE = 0.7907

FEATURE_COUNT = 20
FE_COLUMNS = [f"fe_{i}" for i in range(1, FEATURE_COUNT + 1)]
FE_MEAN_COLUMNS = [f"fe_{i}_mean" for i in range(1, FEATURE_COUNT + 1)]

# The nine loan kinds of Type_of_Loan that become count columns.
LOAN_TYPES = [
    "Auto Loan",
    "Credit-Builder Loan",
    "Debt Consolidation Loan",
    "Home Equity Loan",
    "Mortgage Loan",
    "Not Specified",
    "Payday Loan",
    "Personal Loan",
    "Student Loan",
]

# Financial text columns that carry stray underscores around numbers.
UNDERSCORE_STRIPPED = [
    "Annual_Income",
    "Num_of_Loan",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Outstanding_Debt",
    "Amount_invested_monthly",
    "Monthly_Balance",
]

# Count columns with an upper interquartile fence.
IQR_FENCED = [
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Num_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Num_Credit_Inquiries",
]

# Columns that must not be negative.
NON_NEGATIVE = [
    "Annual_Income",
    "Interest_Rate",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
]

# Money columns moved to log scale after the ratios are derived.
LOG_COLUMNS = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Outstanding_Debt",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
]

MEAN_IMPUTED = ["Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Num_of_Delayed_Payment", "Age"]
MEDIAN_IMPUTED = ["Delay_from_due_date", "Num_Credit_Inquiries", "Monthly_Balance", "Interest_Rate"]
ONE_HOT = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Spending_Behaviour", "Payments_Size"]

# Hyper-parameter grid of the boosted model.
BOOSTED_GRID = {
    "n_estimators": [100, 200, 300],
    "max_depth": [2, 3],
    "learning_rate": [0.01, 0.05, 0.1],
    "subsample": [0.7, 0.8],
    "colsample_bytree": [0.7, 0.8],
    "gamma": [0.0, 0.1, 0.5],
    "min_child_weight": [5, 10, 20],
    "reg_lambda": [10, 20, 50],
}
BOOSTED_SEARCH_POINTS = 50
SEARCH_FOLDS = 5

# Logistic regression grid: inverse penalty strength C and the penalty kind.
LOGISTIC_C = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
LOGISTIC_PENALTIES = ["l1", "l2"]
