"""Table-level cleaning operators: schema enforcement, outlier fences, token counts and fills.

Each takes and returns a DataFrame and only adds expressions to the plan; statistics that must be
known before a projection (the outlier fences, one number per column) are computed by one
distributed aggregate and enter the projection as literals, never as per-row Python work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions.text import parse_number, trim_whitespace
from riskmart.operators.quantiles import LOWER_RANK, exact_quantiles
from riskmart.sources.tables import local_frame

_NUMERIC = ("int", "bigint", "float", "double", "smallint", "tinyint")


def enforce_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; text that does not parse becomes NULL.  Others pass through."""
    cols = {}
    for name, dtype in types.items():
        src = df.schema[name].dataType
        if isinstance(src, T.StringType) and dtype in _NUMERIC:
            cols[name] = parse_number(F.col(name), dtype)
        else:
            cols[name] = F.col(name).try_cast(dtype) if isinstance(src, T.StringType) else F.col(name).cast(dtype)
            if dtype in ("float", "double"):
                cols[name] = F.when(~F.isnan(cols[name]), cols[name])
    return df.withColumns(cols)


def cast_prefixed(df: DataFrame, prefix: str, dtype: str) -> DataFrame:
    """Cast every column whose name starts with ``prefix``."""
    return enforce_schema(df, {c: dtype for c in df.columns if c.startswith(prefix)})


def fence_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5, approx_accuracy: int | None = None) -> DataFrame:
    """Lower and upper quartiles and the upper fence ``q3 + k (q3 - q1)`` of each column.

    Negative values are ignored, as are NULLs.  Quartiles are observed values: the smallest value
    whose cumulative share reaches 0.25 or 0.75.  With ``approx_accuracy`` the quartiles come from
    Spark's sketch instead, with rank error at most n / accuracy.  One row per column:
    ``column_name, q1, q3, upper_fence, non_null``; an all-NULL column has NULL statistics.
    """
    stacked = stack_columns(df, cols, value_type="double")
    stacked = stacked.where(F.col("value") >= 0)
    if approx_accuracy:
        from riskmart.operators.quantiles import approx_quantiles

        q = approx_quantiles(stacked, "value", [0.25, 0.75], by=["column_name"], accuracy=approx_accuracy)
    else:
        q = exact_quantiles(stacked, "value", [0.25, 0.75], by=["column_name"], method=LOWER_RANK)
    wide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
        F.max("n").alias("non_null"),
    )
    names = local_frame(df.sparkSession, [(c,) for c in cols], "column_name string")
    out = names.join(wide, "column_name", "left")
    return out.select(
        "column_name",
        "q1",
        "q3",
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
        F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
    )


def stack_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, one per input row and column."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
            for c in cols
        ]
    )
    return df.select(*keep, F.inline(pairs))


def null_outliers(df: DataFrame, cols: Sequence[str], fences: DataFrame | None = None, k: float = 1.5) -> DataFrame:
    """Null negatives, then values above the upper fence.  No lower fence.

    ``fences`` (from ``fence_stats``) may be supplied, e.g. bounds frozen from an earlier run; by
    default they are computed over ``df`` itself by one distributed aggregate.  The bounds are one
    number per column and enter the projection as literals.
    """
    nonneg = df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})
    if fences is None:
        fences = fence_stats(nonneg, cols, k)
    bounds = {r["column_name"]: r["upper_fence"] for r in fences.select("column_name", "upper_fence").collect()}
    out = {}
    for c in cols:
        fence = bounds.get(c)
        out[c] = F.col(c) if fence is None else F.when(F.col(c) <= F.lit(float(fence)), F.col(c))
    return nonneg.withColumns(out)


def loan_type_tokens(col: str | Column) -> Column:
    """Tokens of an ``'A, B, and C'`` list: ', and ' read as ', ', split on ', ', trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.regexp_replace(c, ", and ", ", "), ", ")
    return F.transform(parts, lambda t: trim_whitespace(t))


def token_column_name(token: str, prefix: str = "Loan_") -> str:
    return prefix + token.replace(" ", "_").replace("-", "_")


def _equals(token: str):
    def pred(x: Column) -> Column:
        return x == F.lit(token)

    return pred


def count_tokens(df: DataFrame, col: str, vocab: Sequence[str], prefix: str = "Loan_", drop: bool = True) -> DataFrame:
    """One count column per vocabulary token; repeats count, NULL lists give 0.

    The list is parsed once into an array and each count is a native ``filter``/``size``.
    """
    names = [token_column_name(t, prefix) for t in vocab]
    if len(set(names)) != len(names):
        raise ValueError("vocabulary tokens collide after renaming: " + ", ".join(names))
    tmp = "_tokens"
    out = df.withColumn(tmp, loan_type_tokens(col))
    out = out.withColumns(
        {
            n: F.coalesce(F.size(F.filter(F.col(tmp), _equals(t))), F.lit(0)).cast("int")
            for n, t in zip(names, vocab)
        }
    )
    out = out.drop(tmp)
    return out.drop(col) if drop else out


def token_vocabulary(df: DataFrame, col: str, standard: Sequence[str] = ()) -> DataFrame:
    """Distinct non-empty tokens of a list column with occurrence and row counts, sorted."""
    tokens = df.where(F.col(col).isNotNull()).select(loan_type_tokens(col).alias("_t"))
    # One row per distinct token of a list row, carrying how often it occurs in that row.
    per_row = tokens.select(
        F.col("_t"), F.explode(F.array_distinct(F.col("_t"))).alias("token")
    ).where(F.col("token") != "")
    per_row = per_row.select("token", F.size(F.filter("_t", lambda x: x == F.col("token"))).alias("_k"))
    out = per_row.groupBy("token").agg(
        F.sum("_k").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("rows_with_token")
    )
    return out.withColumn("is_standard", F.col("token").isin(list(standard))).orderBy("token")


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the named columns with constants."""
    return df.fillna(dict(values))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()
