"""Bronze landing: raw feeds copied unchanged, monthly feeds restricted to their landing calendar.

One scan per feed covers every requested month (the month list becomes an ``IN`` filter pushed to
the Parquet reader), and one partitioned write replaces exactly those months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.sources.tables import in_months


def land_months(feed: DataFrame, months: Sequence[dt.date], date_col: str = "snapshot_date") -> DataFrame:
    """Rows whose snapshot is exactly one of ``months``; values, repeats and late rows unchanged."""
    return feed.where(in_months(date_col, list(months)))


def land_whole(feed: DataFrame) -> DataFrame:
    """A whole feed, unchanged (text stays text)."""
    return feed
