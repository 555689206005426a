"""The stored ledger history takes in deliveries in any order."""

import datetime as dt

from riskmart.plans import history
from riskmart.plans.datamart import Datamart

SCHEMA = "loan_id string, snapshot_date date, paid_amt double, loaded_at timestamp"
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def at(day):
    return dt.datetime(2024, 3, day)


def stored(table):
    return sorted((r.loan_id, r.snapshot_date, r.version, r.paid_amt, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.collect())


def test_late_delivery_finds_its_place(spark, scratch_dir):
    mart = Datamart(spark, scratch_dir, f"{scratch_dir}/mart")
    first = [("a", JAN, 1.0, at(1)), ("a", JAN, 1.0, at(5)), ("a", JAN, None, at(9)), ("a", JAN, None, at(9)), ("b", FEB, 0.0, at(2)), ("b", FEB, -0.0, at(3))]
    out = history.take_in(mart, spark.createDataFrame(first, SCHEMA))
    assert stored(out) == [("a", JAN, 1, 1.0, 1, 9), ("a", JAN, 2, None, 9, None), ("b", FEB, 1, 0.0, 2, None)]
    files = set(out.inputFiles())

    both = spark.createDataFrame([*first, ("a", JAN, 4.0, at(3))], SCHEMA)
    late = history.take_in(mart, both)
    assert stored(late)[:4] == [("a", JAN, 1, 1.0, 1, 3), ("a", JAN, 2, 4.0, 3, 5), ("a", JAN, 3, 1.0, 5, 9), ("a", JAN, 4, None, 9, None)]
    assert len(files & set(late.inputFiles())) == 1  # February is left as it was
    assert history.take_in(mart, both).inputFiles() == late.inputFiles()
