"""Fitted preprocessing as persistable MLlib stages: imputation, one-hot encoding, scaling and
assembly.

Each estimator fits its statistics with one distributed aggregate on the training rows and
returns a model whose ``transform`` is a single projection of built-in expressions.  Fitted values
live in the stage's params, so a saved ``PipelineModel`` replays exactly the same preprocessing at
scoring time, on any data, without refitting.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.quantiles import LINEAR, approx_quantiles, exact_quantiles

#: Categories that one-hot encoding takes, over all of its columns; each becomes a column of the feature vector.
MAX_CATEGORIES = 10_000


def _num(c: str):
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x), x)


class _HasCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to process", typeConverter=TypeConverters.toListString)
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getStats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class Impute(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL (and NaN) with a statistic of the training rows: ``mean`` (fractional) or
    ``median`` (the middle value, or the average of the two middle ones).

    ``whereCol`` restricts the rows the statistic is taken over to those where it equals 1 (e.g.
    means over customers that have activity).  ``approxAccuracy`` > 0 takes medians from Spark's
    quantile sketch instead of the exact selection.
    """

    strategy = Param(Params._dummy(), "strategy", "mean or median", typeConverter=TypeConverters.toString)
    whereCol = Param(Params._dummy(), "whereCol", "0/1 column selecting fit rows", typeConverter=TypeConverters.toString)
    approxAccuracy = Param(Params._dummy(), "approxAccuracy", "sketch accuracy", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, strategy="mean", whereCol="", approxAccuracy=0):
        super().__init__()
        self._setDefault(strategy="mean", whereCol="", approxAccuracy=0, stats="{}")
        self._set(**self._input_kwargs)

    def fit_stats(self, df: DataFrame) -> dict:
        cols = self.getInputCols()
        where = self.getOrDefault(self.whereCol)
        rows = df.where(F.col(where) == 1) if where else df
        if self.getOrDefault(self.strategy) == "mean":
            agg = rows.agg(*[F.avg(_num(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                           *[F.count(_num(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
            return {c: {"value": agg[f"m{i}"], "n": agg[f"n{i}"]} for i, c in enumerate(cols)}
        stacked = _stack(rows, cols)
        acc = self.getOrDefault(self.approxAccuracy)
        if acc:
            q = approx_quantiles(stacked, "value", [0.5], ["column_name"], accuracy=acc)
        else:
            q = exact_quantiles(stacked, "value", [0.5], ["column_name"], method=LINEAR)
        found = {r["column_name"]: (r["quantile"], r["n"]) for r in q.collect()}
        return {c: {"value": found.get(c, (None, 0))[0], "n": found.get(c, (None, 0))[1]} for c in cols}

    def _fit(self, df: DataFrame) -> "ImputeModel":
        return ImputeModel(inputCols=self.getInputCols(), stats=json.dumps(self.fit_stats(df)))


def _stack(df: DataFrame, cols) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _num(c).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


class ImputeModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self.getStats()
        out = {}
        for c in self.getInputCols():
            v = stats[c]["value"]
            out[c] = _num(c) if v is None else F.coalesce(_num(c), F.lit(float(v)))
        return df.withColumns(out)


class OneHot(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """0/1 columns ``<col>_<value>`` for the sorted training categories, NULL (``_nan``) last;
    the first category is dropped and unseen values give all zeros.  Source columns are removed."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def fit_stats(self, df: DataFrame) -> dict:
        cols = self.getInputCols()
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols]
        )
        per = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        found: dict[str, list] = {c: [] for c in cols}
        has_null = {c: False for c in cols}
        rows = per.limit(MAX_CATEGORIES + 1).collect()
        if len(rows) > MAX_CATEGORIES:
            raise ValueError(f"more than {MAX_CATEGORIES} categories in {', '.join(cols)}")
        for r in rows:
            if r["value"] is None:
                has_null[r["column_name"]] = True
            else:
                found[r["column_name"]].append(r["value"])
        layout = {}
        for c in cols:
            cats = sorted(found[c]) + ([None] if has_null[c] else [])
            layout[c] = cats
        return layout

    def _fit(self, df: DataFrame) -> "OneHotModel":
        return OneHotModel(inputCols=self.getInputCols(), stats=json.dumps(self.fit_stats(df)))


def one_hot_name(col: str, value) -> str:
    return f"{col}_{'nan' if value is None else value}"


class OneHotModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def outputCols(self) -> list[str]:
        layout = self.getStats()
        return [one_hot_name(c, v) for c in self.getInputCols() for v in layout[c][1:]]

    def _transform(self, df: DataFrame) -> DataFrame:
        layout = self.getStats()
        out = {}
        for c in self.getInputCols():
            src = F.col(f"`{c}`").cast("string")
            for v in layout[c][1:]:
                hit = src.isNull() if v is None else (src == F.lit(v))
                out[one_hot_name(c, v)] = F.when(hit, 1.0).otherwise(0.0)
        return df.withColumns(out).drop(*self.getInputCols())


class Standardize(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population standard deviation (1 when it is 0); NULL stays NULL."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def fit_stats(self, df: DataFrame) -> dict:
        cols = self.getInputCols()
        agg = df.agg(
            *[F.avg(_num(c)).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(_num(c)).alias(f"s{i}") for i, c in enumerate(cols)],
            *[F.count(_num(c)).alias(f"n{i}") for i, c in enumerate(cols)],
        ).first()
        out = {}
        for i, c in enumerate(cols):
            s = agg[f"s{i}"]
            out[c] = {"mean": agg[f"m{i}"], "scale": 1.0 if (s is None or s == 0) else s, "n": agg[f"n{i}"]}
        return out

    def _fit(self, df: DataFrame) -> "StandardizeModel":
        return StandardizeModel(inputCols=self.getInputCols(), stats=json.dumps(self.fit_stats(df)))


class StandardizeModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._setDefault(stats="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.getStats()
        out = {}
        for c in self.getInputCols():
            m = st[c]["mean"]
            out[c] = _num(c) if m is None else (_num(c) - F.lit(float(m))) / F.lit(float(st[c]["scale"]))
        return df.withColumns(out)


class Assemble(Transformer, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pack the stored, ordered numeric columns into one ``features`` vector.

    A value that is still missing enters as ``missing``: 0.0, or NaN for learners that know missing values."""

    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)
    missing = Param(Params._dummy(), "missing", "zero or nan", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features", missing="zero"):
        super().__init__()
        self._setDefault(outputCol="features", missing="zero", stats="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        missing = F.lit(float("nan") if self.getOrDefault(self.missing) == "nan" else 0.0)
        arr = F.array(*[F.coalesce(_num(c), missing) for c in self.getInputCols()])
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(arr))

