"""Training set, fitted preprocessing, model fitting and the model bank.

The training set joins the feature store to the label store on customer, keeps the fit window and
the out-of-time window before the train date, drops rows without a label, adds calendar parts and
splits the fit window 80/20 by class with stratified folds for the search.  Preprocessing is fitted
on the train split only and banked with the classifier as one ``PipelineModel``.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart import credit
from riskmart.operators import boosting, linear, metrics, models
from riskmart.operators.preprocessing import Assemble, Impute, OneHot, OneHotModel, Standardize, one_hot_name
from riskmart.operators.splits import stratified_split, temporal_split
from riskmart.plans.gold import FEATURE_STORE_COLUMNS
from riskmart.sources.tables import add_months, latest_version, new_version, write_marker

CALENDAR = ["snapshot_year", "snapshot_month", "snapshot_quarter"]
FEATURES = [c for c in FEATURE_STORE_COLUMNS if c not in ("Customer_ID", "snapshot_date")] + CALENDAR
CATEGORICAL = credit.ONE_HOT
NUMERIC = [c for c in FEATURES if c not in CATEGORICAL]
UNSCALED = {"has_clickstream", "snapshot_month", "snapshot_quarter", *credit.FE_MEAN_COLUMNS}
SCALED = [c for c in NUMERIC if c not in UNSCALED]
TRAINING_COLUMNS = ["Customer_ID", "snapshot_date"] + FEATURES + ["label", "split", "fold"]


def add_calendar(df: DataFrame, col: str = "snapshot_date") -> DataFrame:
    """Year, month and quarter of the application month."""
    d = F.col(col)
    return df.withColumns({"snapshot_year": F.year(d), "snapshot_month": F.month(d), "snapshot_quarter": F.quarter(d)})


def attach_labels(features: DataFrame, labels: DataFrame, keys=("Customer_ID",)) -> DataFrame:
    """Features with every label of the same key (label metadata dropped).

    Label rows without a feature row would carry no application date and fall out of every date
    window, so the join keeps feature rows only.
    """
    lab = labels.select(*keys, "label")
    return features.join(lab, list(keys), "left")


def training_set(
    features: DataFrame,
    labels: DataFrame,
    train_date: dt.date = credit.TRAIN_DATE,
    fit_months: int = credit.FIT_MONTHS,
    oot_months: int = credit.OOT_MONTHS,
    test_share: float = credit.TEST_SHARE,
    seed: int = credit.SPLIT_SEED,
    folds: int = credit.SEARCH_FOLDS,
) -> DataFrame:
    """Labelled rows of the fit and out-of-time windows with ``split`` and search ``fold``."""
    joined = add_calendar(temporal_split(attach_labels(features, labels), train_date, fit_months, oot_months))
    labelled = joined.where(F.col("label").isNotNull())
    fit = labelled.where(F.col("window") == "fit").drop("window")
    oot = labelled.where(F.col("window") == "oot").drop("window")
    order_cols = ["Customer_ID", "snapshot_date"] + FEATURES + ["label"]
    fit = stratified_split(fit, "label", order_cols, test_share, seed, folds)
    oot = oot.withColumns({"split": F.lit("oot"), "fold": F.lit(None).cast("int")})
    return fit.unionByName(oot).select(*TRAINING_COLUMNS)


def unlabelled_count(features: DataFrame, labels: DataFrame, train_date=credit.TRAIN_DATE) -> int:
    """Feature rows of the training windows left out for lack of a label."""
    joined = temporal_split(attach_labels(features, labels), train_date, credit.FIT_MONTHS, credit.OOT_MONTHS)
    return joined.where(F.col("label").isNull()).count()


def fit_preprocessing(train: DataFrame, family: str) -> tuple[list, list[str]]:
    """Fit the preprocessing stages on ``train`` in order; returns the fitted stages and the
    ordered feature-vector columns."""
    stages: list = []
    df = train

    def add(est):
        nonlocal df
        m = est.fit(df)
        stages.append(m)
        df = m.transform(df)
        return m

    add(Impute(inputCols=credit.MEAN_IMPUTED, strategy="mean"))
    add(Impute(inputCols=credit.MEDIAN_IMPUTED, strategy="median"))
    if family == "logistic":
        add(Impute(inputCols=credit.FE_MEAN_COLUMNS, strategy="mean", whereCol="has_clickstream"))
    onehot = add(OneHot(inputCols=CATEGORICAL))
    scaled = SCALED + (credit.FE_MEAN_COLUMNS if family == "logistic" else [])
    add(Standardize(inputCols=scaled))
    if family == "logistic":
        add(Impute(inputCols=NUMERIC, strategy="mean"))
    cols = NUMERIC + onehot.outputCols()
    stages.append(Assemble(inputCols=cols, missing="nan" if family == "boosted" else "zero"))
    return stages, cols


def prepared(train: DataFrame, stages: list, label: str, weight) -> DataFrame:
    """Train rows through the fitted stages with the row weight, persisted for repeated fits."""
    df = PipelineModel(stages=stages).transform(train)
    return df.select("features", F.col(label).cast("double").alias(label), weight.alias("weight"), "fold").persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _weight(train: DataFrame, family: str) -> Column:
    if family == "boosted":
        return models.positive_weight("label", credit.POSITIVE_WEIGHT)
    n = train.agg(F.count("*").alias("all"), F.count_if(F.col("label") == 1).alias("positive")).head()
    return models.balanced_weight("label", n["all"], n["positive"])


def search(train: DataFrame, family: str, folder: str, points: list[dict] | None = None) -> dict:
    """Try every one of ``points`` on five stratified folds; returns the best and the record of all.

    A point's score on a fold is the mean share of defaults and non-defaults predicted right after fitting on the other
    folds. Without ``points``, 50 of the boosting grid or all of the logistic one are tried. All points and folds are fitted
    together; ``folder`` takes what large searches keep on the way.
    """
    folds = range(credit.SEARCH_FOLDS)
    stages, _ = fit_preprocessing(train, family)
    data = prepared(train, stages, "label", _weight(train, family))
    try:
        if family == "boosted":
            points = points or models.sample_points(credit.BOOSTED_GRID, credit.BOOSTED_SEARCH_POINTS, credit.SPLIT_SEED)
            blocks, cuts = boosting.binned(data)
            forests = [boosting.Forest(point, fold) for point in points for fold in folds]
            scores = boosting.fold_scores(blocks, boosting.grow(blocks, cuts, forests, folder))
            blocks.unpersist()
        else:
            points = points or models.grid_points({"penalty": credit.LOGISTIC_PENALTIES, "C": credit.LOGISTIC_C})
            fits = [linear.Fit(point["penalty"], point["C"], fold) for point in points for fold in folds]
            scores = linear.fold_scores(data, linear.solve(data, fits))
    finally:
        data.unpersist()
    candidates = models.ranked(points, [scores[i : i + len(folds)] for i in range(0, len(scores), len(folds))])
    return {"best": models.best_point(candidates, list(points[0])), "candidates": candidates}


def fit_model(train: DataFrame, family: str, point: dict, folder: str) -> PipelineModel:
    """Fit preprocessing and the classifier on ``train``; returns the bankable pipeline."""
    stages, _ = fit_preprocessing(train, family)
    data = prepared(train, stages, "label", _weight(train, family))
    try:
        if family == "boosted":
            blocks, cuts = boosting.binned(data)
            fitted = boosting.BoostedTrees.of(boosting.grow(blocks, cuts, [boosting.Forest(point, -1)], folder)[0])
            blocks.unpersist()
        else:
            fitted = linear.LogisticScores.of(linear.solve(data, [linear.Fit(point["penalty"], point["C"], -1)])[0], data)
    finally:
        data.unpersist()
    return PipelineModel(stages=stages + [fitted])


def score_rows(model: PipelineModel, rows: DataFrame, keep=("Customer_ID", "snapshot_date")) -> DataFrame:
    """Probability of default for each row (calendar parts added when missing)."""
    if "snapshot_year" not in rows.columns:
        rows = add_calendar(rows)
    out = model.transform(rows)
    return out.select(*keep, models.probability_of_default().alias("score"))


def explain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row for each of ``rows`` and feature: its contribution to the log-odds, their base, and the score.

    A feature's inputs, all its one-hot columns together, contribute their weights times what they exceed their means over
    the train rows by. The base is what the means alone give, so base and contributions add up to the log-odds.
    """
    *prepare, assemble, fitted = model.stages
    *weights, intercept = fitted.getOrDefault(fitted.weights)
    means, inputs = fitted.getOrDefault(fitted.means), assemble.getInputCols()
    layout = next(s for s in prepare if isinstance(s, OneHotModel)).getStats()
    source = {one_hot_name(c, v): c for c, values in layout.items() for v in values[1:]}
    of = {feature: [i for i, name in enumerate(inputs) if source.get(name, name) == feature] for feature in FEATURES}
    scored = model.transform(add_calendar(rows)).select("Customer_ID", "snapshot_date", vector_to_array("features").alias("x"), models.probability_of_default().alias("score"))
    share = lambda i: (F.col("x")[i] - F.lit(means[i])) * F.lit(weights[i])
    shares = [F.struct(F.lit(f).alias("feature"), sum(map(share, of[f]), F.lit(0.0)).alias("contribution")) for f in FEATURES]
    base = intercept + sum(w * m for w, m in zip(weights, means, strict=True))
    found = scored.select("Customer_ID", "snapshot_date", "score", F.explode(F.array(*shares)).alias("part"))
    return found.select("Customer_ID", "snapshot_date", "part.feature", "part.contribution", F.lit(base).alias("base"), "score")


def evaluate(scored: DataFrame, by=("split",)) -> DataFrame:
    """AUC, Gini (3 decimals), F2 at >= 0.5 (4 decimals), rows and bad rate per split."""
    by = list(by)
    auc = metrics.roc_auc(scored, "label", "score", by)
    f2 = metrics.f_beta(scored, "label", "score", credit.BETA, credit.THRESHOLD, by)
    return auc.join(f2, by).select(
        *by,
        F.col("n").alias("rows"),
        "positives",
        F.round(F.col("positives") / F.col("n"), 2).alias("bad_rate"),
        "roc_auc",
        metrics.gini("roc_auc").alias("gini"),
        F.round("f_beta", 4).alias("f2"),
    )


# -- model bank ---------------------------------------------------------------------------------

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_family", T.StringType()),
        T.StructField("train_date", T.DateType()),
        T.StructField("fit_start", T.DateType()),
        T.StructField("oot_start", T.DateType()),
        T.StructField("oot_end", T.DateType()),
        T.StructField("rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("bad_rate", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("roc_auc", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("gini", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("parameters", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("path", T.StringType()),
        T.StructField("banked_at", T.TimestampType()),
    ]
)


class ModelBank:
    """Banked pipelines under ``<root>/<model_name>``, a version each time, and a registry row for each version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def model_path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def registry_path(self) -> str:
        return os.path.join(self.root, "_registry")

    def save(self, name: str, family: str, model: PipelineModel, summary: list, point: dict, train_date=credit.TRAIN_DATE):
        path = new_version(self.model_path(name))
        model.save(path)
        write_marker(self.spark, os.path.join(path, "_SUCCESS"))
        oot_start = add_months(train_date, -credit.OOT_MONTHS)
        row = (
            name,
            family,
            train_date,
            add_months(oot_start, -credit.FIT_MONTHS),
            oot_start,
            train_date - dt.timedelta(days=1),
            {r["split"]: int(r["rows"]) for r in summary},
            {r["split"]: float(r["bad_rate"]) for r in summary if r["bad_rate"] is not None},
            {r["split"]: float(r["roc_auc"]) for r in summary if r["roc_auc"] is not None},
            {r["split"]: float(r["gini"]) for r in summary if r["gini"] is not None},
            json.dumps(point, sort_keys=True, default=str),
            list(model.stages[-2].getInputCols()),
            path,
            dt.datetime.now(dt.timezone.utc),
        )
        # appended, so trainings side by side don't lose each other's rows
        self.spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self.registry_path)

    def load(self, name: str) -> PipelineModel:
        return PipelineModel.load(latest_version(self.spark, self.model_path(name)))

    def version(self, name: str) -> str:
        """Name of the model's newest version, another after each training."""
        return os.path.basename(latest_version(self.spark, self.model_path(name)))

    def has(self, name: str) -> bool:
        return latest_version(self.spark, self.model_path(name)) is not None

    def registry(self) -> DataFrame:
        """The newest row of each model name."""
        rows = self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)
        newest = rows.groupBy("model_name").agg(F.max_by(F.struct(*rows.columns), "banked_at").alias("row"))
        return newest.select("row.*")
