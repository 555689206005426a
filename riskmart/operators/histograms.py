"""Exact quantile edges and histograms of many columns at once.

Each pass is one aggregate over the rows as they are, so a table of fifty features is neither stacked
into fifty times as many rows nor cached. What reaches Spark's driver is a few numbers per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbers(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The columns as doubles named x0, x1, ..., with NULL for NaN."""
    numbers = [F.col(c).cast("double") for c in columns]
    return df.select(*keep, *[F.nullif(x, F.lit(float("nan"))).alias(f"x{i}") for i, x in enumerate(numbers)])


def quantile_edges(df: DataFrame, columns: Sequence[str], bins: int = 10, accuracy: int = 10_000) -> dict[str, list[float]]:
    """Bin edges per column: exact quantiles at 0, 1/bins, ..., 1, interpolated linearly, without duplicates.

    NULL and NaN are left out; a column without other values has no edges. A quantile sketch brackets every
    wanted rank, a second pass counts the values below each bracket, and a third ranks the few values inside.
    """
    # The sketch misses a rank by at most n / accuracy; twice that on both sides encloses it.
    df = _numbers(df, columns)
    near = [(max(i / bins - 2 / accuracy, 0.0), min(i / bins + 2 / accuracy, 1.0)) for i in range(1, bins)]
    sketch = []
    for i in range(len(columns)):
        x = F.col(f"x{i}")
        sketch += [
            F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, [p for pair in near for p in pair], accuracy).alias(f"q{i}"),
        ]
    found = df.agg(*sketch).first()

    present = [i for i in range(len(columns)) if found[f"n{i}"]]
    brackets = {i: list(zip(found[f"q{i}"][::2], found[f"q{i}"][1::2])) for i in present}
    limits = []
    for i in present:
        for k, (lo, hi) in enumerate(brackets[i]):
            limits += [F.expr(f"count_if(x{i} < double('{lo}')) as below{i}_{k}"), F.expr(f"count_if(x{i} <= double('{hi}')) as upto{i}_{k}")]
    counted = df.agg(*limits).first() if limits else None

    values: dict[tuple[int, int], float] = {}  # (column, rank) -> value
    inside: dict[tuple[int, float, float], dict[int, int]] = {}  # bracket -> {rank within it: rank in the column}
    wanted = {i: [divmod(k * (found[f"n{i}"] - 1), bins) for k in range(1, bins)] for i in present}
    for i in present:
        for k, (rank, rest) in enumerate(wanted[i]):
            last = rank + (rest > 0)
            (lo, hi), below = brackets[i][k], counted[f"below{i}_{k}"]
            if below > rank or counted[f"upto{i}_{k}"] <= last:  # few rows: the bracket is too narrow
                lo, hi, below = found[f"lo{i}"], found[f"hi{i}"], 0
            for r in (rank, last):
                if lo == hi:
                    values[i, r] = lo
                else:
                    inside.setdefault((i, lo, hi), {})[r - below] = r
    values |= _ranked(df, inside)

    edges: dict[str, list[float]] = {name: [] for name in columns}
    for i in present:
        inner = []
        for rank, rest in wanted[i]:
            a, b = values[i, rank], values[i, rank + (rest > 0)]
            inner.append(a if a == b else a + (b - a) * (rest / bins))
        edges[columns[i]] = sorted({found[f"lo{i}"], *inner, found[f"hi{i}"]})
    return edges


def _ranked(df: DataFrame, inside: dict[tuple[int, float, float], dict[int, int]]) -> dict[tuple[int, int], float]:
    """Values at the wanted ranks of each bracket (column, low, high), as {(column, rank in the column): value}."""
    if not inside:
        return {}
    keys = list(inside)
    cells = [
        F.expr(f"if(x{i} between double('{lo}') and double('{hi}'), struct({b} as bracket, x{i} as x), null)")
        for b, (i, lo, hi) in enumerate(keys)
    ]
    counts = df.select(F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull()))).groupBy("bracket", "x").count()
    upto = F.sum("count").over(Window.partitionBy("bracket").orderBy("x"))
    ranks = df.sparkSession.createDataFrame([(b, r) for b, k in enumerate(keys) for r in inside[k]], "bracket int, rank long")
    hit = counts.withColumn("upto", upto).join(F.broadcast(ranks), "bracket")
    hit = hit.where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("count")))
    return {(keys[r.bracket][0], inside[keys[r.bracket]][r.rank]): r.x for r in hit.collect()}


def bin_counts(df: DataFrame, edges: dict[str, list[float]], by: Sequence[str]) -> DataFrame:
    """Histogram of every column per group of ``by``, from one aggregate.

    Returns ``by``, ``feature``, ``rows``, ``values`` (neither NULL nor NaN) and ``counts``, an array with one
    number per bin. Bins are [a, b) between neighbouring edges; values beyond the edges count in the end bins.
    """
    sums = []
    for i, e in enumerate(edges.values()):
        sums += [F.expr(f"count_if(x{i} < double('{edge}')) as n{i}_{k}") for k, edge in enumerate(e[1:-1])] + [F.count(f"x{i}").alias(f"n{i}")]
    counted = _numbers(df, list(edges), by).groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)
    cells = []
    for i, (name, e) in enumerate(edges.items()):
        upto = [F.lit(0), *[F.col(f"n{i}_{k}") for k in range(len(e[1:-1]))], F.col(f"n{i}")]
        counts = F.array(*[b - a for a, b in zip(upto, upto[1:])])
        cells.append(F.struct(F.lit(name).alias("feature"), F.col(f"n{i}").alias("values"), counts.alias("counts")))
    return counted.select(*by, "rows", F.inline(F.array(*cells)))


def _share(part: Column, whole: Column, floor: float) -> Column:
    share = F.try_divide(part, whole)
    return F.when(share == 0, F.lit(floor)).otherwise(share)


def stability(counts: DataFrame, period: str, in_baseline: Column, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each feature and period, from its ``bin_counts`` by period.

    The baseline is the sum of the periods that ``in_baseline`` marks. NULL if either side has no values.
    """
    bins = counts.select("feature", period, "values", F.posexplode("counts").alias("bin", "n"))
    base = F.when(in_baseline, F.col("n")).otherwise(0)
    bins = bins.select(
        "feature", period, "values",
        _share(F.col("n"), F.col("values"), floor).alias("now"),
        _share(
            F.sum(base).over(Window.partitionBy("feature", "bin")), F.sum(base).over(Window.partitionBy("feature")), floor
        ).alias("before"),
    )
    term = (F.col("now") - F.col("before")) * F.log(F.col("now") / F.col("before"))
    return bins.groupBy("feature", period).agg(F.max("values").alias("values"), F.sum(term).alias("psi"))


def information_value(
    df: DataFrame, edges: dict[str, list[float]], categories: Sequence[str], label: str = "label", floor: float = 1e-4
) -> DataFrame:
    """Weight of evidence per bin, and information value per feature, against a 0/1 label.

    Numeric features use the bins between their ``edges``. Each value of a column in ``categories`` is a bin,
    numbered in code-point order. Missing values form bin -1. Empty bins have no row. ``woe`` and ``iv`` are
    NULL if only one label occurs.
    """
    counted = bin_counts(df, edges, [label])
    missing = F.struct(F.lit(-1).alias("bin"), (F.col("rows") - F.col("values")).alias("n"))
    cells = F.concat(F.array(missing), F.transform("counts", lambda n, i: F.struct(i.alias("bin"), n.alias("n"))))
    numeric = counted.select(label, "feature", F.inline(cells)).groupBy("feature", "bin").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).alias("defaults")
    ).where("rows > 0").withColumn("category", F.lit(None).cast("string"))

    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in categories])
    text = df.select(label, F.inline(pairs)).groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("defaults")
    )
    present = F.col("category").isNotNull()
    order = F.row_number().over(Window.partitionBy("feature", present).orderBy("category"))
    text = text.withColumn("bin", F.when(present, order - 1).otherwise(-1))

    feature = Window.partitionBy("feature")
    bad, good = F.col("defaults"), F.col("rows") - F.col("defaults")
    both = (F.sum(bad).over(feature) > 0) & (F.sum(good).over(feature) > 0)
    bins = numeric.unionByName(text).withColumns(
        {"b": F.when(both, _share(bad, F.sum(bad).over(feature), floor)), "g": F.when(both, _share(good, F.sum(good).over(feature), floor))}
    ).withColumn("woe", F.log(F.col("g") / F.col("b")))
    return bins.select(
        "feature", F.col("bin").cast("int").alias("bin"), "category", "rows", "defaults", "woe",
        F.sum((F.col("g") - F.col("b")) * F.col("woe")).over(feature).alias("iv"),
    )
