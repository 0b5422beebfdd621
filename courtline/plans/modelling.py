"""From the match table to predictor sets, selected models and holdout errors.

The match table has one row per clean match. Modelling works on its label
(1 when side 1 won) and one of two predictor sets: the 13 differences between
the sides, or the 26 per-side columns they come from. The predictors are
taken from the match whose winner they describe, so the models explain
outcomes rather than forecast them.

Every pass over rows is a Spark job: the moments that least squares, subset
search and discriminant analysis need come from two passes (means, then
centred cross-products); logistic regression runs one aggregate pass per
Newton step; the tree is MLlib's.
Training and test rows are written to the checkpoint folder once, so each
iterative fit re-reads a small table instead of the raw point log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from courtline.ml import discriminant, dominance, logistic, selection, separation, subsets, tree
from courtline.ml.moments import class_moments, moments
from courtline.operators.sampling import exact_split
from courtline.plans.match_info import UNKNOWN_SURFACE
from courtline.plans.match_table import MATCH_TABLE_SQL
from courtline.plans.statistics import final_blocks, match_statistics
from courtline.session import materialize

LABEL = "label"

# The 13 difference predictors, in the order subset searches list them.
DIFFERENCE_PREDICTORS = [
    "fstSvPctDiff", "fstSvWonDiff", "sndSvWonDiff", "acesDiff", "dfDiff", "winDiff", "UEdiff",
    "WUEratioDiff", "bkWonDiff", "bkPtFcDiff", "netPtsDiff", "forcedPointsDiff", "unRetDiff",
]

# The 26 per-side predictors (both sides of 13 statistics), in search order.
INDIVIDUAL_PREDICTORS = [
    "firstSvPct1", "firstSvPct2", "fstSvWon1", "fstSvWon2", "sndSvWon1", "sndSvWon2",
    "aces1", "aces2", "df1", "df2", "win1", "win2", "UE1", "UE2", "WUEratio1", "WUEratio2",
    "bkPtFc1", "bkPtFc2", "bkPtsWon1", "bkPtsWon2", "net_pts1", "net_pts2",
    "net_ptsPct1", "net_ptsPct2", "unRetSvr1", "unRetSvr2",
]

# The per-side predictors with both sides' forced points won, which a selection by name can miss.
CORRECTED_PREDICTORS = INDIVIDUAL_PREDICTORS[:-2] + ["forcedPointsWon1", "forcedPointsWon2"] + INDIVIDUAL_PREDICTORS[-2:]

# The six predictors of the final, hand-picked model.
FINAL_PREDICTORS = ["fstSvPctDiff", "winDiff", "sndSvWonDiff", "unRetDiff", "UEdiff",
                    "forcedPointsDiff"]

SPLIT_SEED = "10000"
TRAIN_FRACTION = 0.8


def with_label(table: DataFrame) -> DataFrame:
    return table.withColumn(LABEL, F.when(F.col("winner") == 1, F.lit(1.0)).otherwise(F.lit(0.0)))


def difference_features(table: DataFrame) -> DataFrame:
    """match_id, label and the 13 differences, unchanged (nulls kept)."""
    return with_label(table).select("match_id", LABEL, *DIFFERENCE_PREDICTORS)


def individual_features(table: DataFrame) -> DataFrame:
    """match_id, label and the 26 per-side predictors, unchanged."""
    return with_label(table).select("match_id", LABEL, *INDIVIDUAL_PREDICTORS)


def individual_features_corrected(table: DataFrame) -> DataFrame:
    """match_id, label and the 28 per-side predictors, unchanged."""
    return with_label(table).select("match_id", LABEL, *CORRECTED_PREDICTORS)


def train_test_split(table: DataFrame, seed: str = SPLIT_SEED,
                     fraction: float = TRAIN_FRACTION) -> DataFrame:
    """match_id and is_train for every match of the match table."""
    return exact_split(table.select("match_id"), "match_id", fraction, seed)


@dataclass
class Split:
    """Training and test rows of one feature table, written once."""

    train: DataFrame
    test: DataFrame

    def complete(self, predictors: Sequence[str]) -> Split:
        """Rows with no null among ``predictors`` (and the label)."""
        cols = [LABEL, *predictors]
        return Split(self.train.dropna(subset=cols), self.test.dropna(subset=cols))


def split_features(features: DataFrame, split: DataFrame) -> Split:
    """Attach the split to a feature table and write both parts to the checkpoint folder."""
    flagged = materialize(features.join(split, "match_id", "inner"))
    return Split(flagged.where(F.col("is_train")).drop("is_train"),
                 flagged.where(~F.col("is_train")).drop("is_train"))


def prepare(table: DataFrame, which: str = "difference", written: bool = False) -> Split:
    """Training and test rows of a predictor set of the match table.

    ``table`` is read twice (for the split and for the features); unless it
    is already a ``written`` table it is checkpointed first so that the
    point log is not aggregated twice.
    """
    if not written:
        table = materialize(table)
    build = difference_features if which == "difference" else individual_features
    return split_features(build(table), train_test_split(table))


# Subset selection --------------------------------------------------------------

PATH_SCHEMA = StructType([
    StructField("k", IntegerType(), False),
    StructField("added", StringType(), True),
    StructField("predictors", ArrayType(StringType(), False), False),
    StructField("rss", DoubleType(), False),
    StructField("bic", DoubleType(), False),
    StructField("n", LongType(), False),
])


def selection_path(train: DataFrame, candidates: Sequence[str],
                   method: str = "exhaustive") -> list[selection.Step]:
    """Best subset per size (``exhaustive``) or the greedy ``forward`` path.

    Rows with a null among the candidates are dropped; the search itself
    runs on moments computed by Spark.
    """
    rows = train.dropna(subset=[LABEL, *candidates])
    m = moments(rows, [LABEL, *candidates])
    if method == "exhaustive":
        return selection.best_subsets(m, LABEL, candidates)
    if method == "forward":
        return selection.forward_selection(m, LABEL, candidates)
    raise ValueError(f"unknown selection method {method!r}")


def path_frame(spark: SparkSession, path: Sequence[selection.Step],
               with_added: bool = False) -> DataFrame:
    rows = [(s.k, s.added, list(s.predictors), float(s.rss), float(s.bic), int(s.n))
            for s in path]
    df = spark.createDataFrame(rows, PATH_SCHEMA)
    cols = ["k", "added", "predictors", "rss", "bic", "n"] if with_added else \
        ["k", "predictors", "rss", "bic", "n"]
    return df.select(*cols)


COEF_SCHEMA = StructType([
    StructField("term", StringType(), False),
    StructField("k", IntegerType(), False),
    StructField("coefficient", DoubleType(), False),
])


def bic_choice(train: DataFrame, candidates: Sequence[str], method: str):
    """The step of lowest BIC on a selection path and its least-squares coefficients."""
    rows = train.dropna(subset=[LABEL, *candidates])
    m = moments(rows, [LABEL, *candidates])
    path = (selection.best_subsets(m, LABEL, candidates) if method == "exhaustive"
            else selection.forward_selection(m, LABEL, candidates))
    step = selection.select_by_bic(path)
    return step, selection.least_squares(m, LABEL, step.predictors)


def coefficient_frame(spark: SparkSession, step: selection.Step,
                      coefs: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(t, step.k, float(v)) for t, v in coefs.items()], COEF_SCHEMA)


LOSS_SCHEMA = "k int, r2_best double, r2_forward double, best_predictors array<string>"


def selection_loss(spark: SparkSession, train: DataFrame, candidates: Sequence[str] = INDIVIDUAL_PREDICTORS) -> DataFrame:
    """For each size, R² of the truly best subset of the candidates beside that of the greedy forward path."""
    m = moments(train.dropna(subset=[LABEL, *candidates]), [*candidates, LABEL])
    corr = subsets.correlations(m.scatter)
    if corr[-1, -1] == 0:  # No rows, or all of one class.
        return spark.createDataFrame([(k, None, None, list(candidates[:k])) for k in range(1, len(candidates) + 1)], LOSS_SCHEMA)
    path = m.index(selection.forward_selection(m, LABEL, candidates)[-1].predictors)
    rows, least = [], 0.0
    for k, chosen in enumerate(subsets.best_of_each_size(corr, path), 1):
        forward = subsets.r_squared(corr, path[:k])
        least = max(least, forward, subsets.r_squared(corr, chosen))  # Rounding must not let R² fall.
        rows.append((k, least, forward, [candidates[i] for i in chosen]))
    return spark.createDataFrame(rows, LOSS_SCHEMA)


# Classifiers ---------------------------------------------------------------------

ERRORS_SCHEMA = StructType([
    StructField("Logistic", DoubleType(), True),
    StructField("LDA", DoubleType(), True),
    StructField("QDA", DoubleType(), True),
    StructField("DecisionTree", DoubleType(), True),
    StructField("n_test", LongType(), False),
])


CLASSIFIERS = ("Logistic", "LDA", "QDA", "DecisionTree")


def grouped_errors(split: Split, predictors: Sequence[str], group: str, groups: int) -> list[dict]:
    """For each group of rows the test-set errors of four classifiers fitted on its training rows.

    ``group`` numbers the groups from 0 to ``groups`` - 1. The passes over rows
    serve all groups together; only the trees are grown one by one. An error
    is None where the group has no test row or its rows don't define the fit (a
    singular covariance, a single class, separated classes); any other failure
    stops the job. Each result also holds ``n_train`` and ``n_test``.
    """
    data = split.complete(predictors)
    test = data.test.select(group, LABEL, *predictors)
    sizes = {r[group]: r["count"] for r in data.train.groupBy(group).count().collect()}
    fits = logistic.fit_groups(data.train, LABEL, predictors, group, groups) if sizes else [None] * groups
    per_class = class_moments(data.train.withColumn("_class", 2 * F.col(group) + F.col(LABEL)), "_class", predictors) if sizes else {}
    scored = []
    for g in range(groups):
        models = {} if fits[g] is None else {"Logistic": fits[g]}
        classes = [per_class.get(float(2 * g + label)) for label in (0, 1)]
        if None not in classes:
            for name, build in (("LDA", discriminant.lda_from_moments), ("QDA", discriminant.qda_from_moments)):
                try:
                    models[name] = build(*classes, predictors)
                except discriminant.SingularCovariance:
                    pass
        if g in sizes:
            models["DecisionTree"] = tree.fit_tree(data.train.where(F.col(group) == g), LABEL, predictors)
        rows = test.where(F.col(group) == g)
        for name, model in models.items():
            more = {"probability": "_probability"} if name == "Logistic" else {}
            rows = model.transform(rows, prediction=f"_{name}", **more).drop("_probability")
        right = [(F.col(f"_{name}") == F.col(LABEL)).cast("double").alias(name) if name in models
                 else F.lit(None).cast("double").alias(name) for name in CLASSIFIERS]
        scored.append(rows.select(group, *right))
    found = reduce(DataFrame.unionByName, scored).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_test"), *[F.avg(name).alias(name) for name in CLASSIFIERS])
    by_group = {r[group]: r for r in found.collect()}
    out = []
    for g in range(groups):
        row = by_group.get(g)
        shares = {name: row[name] if row else None for name in CLASSIFIERS}
        out.append({"n_train": sizes.get(g, 0), "n_test": int(row["n_test"]) if row else 0}
                   | {name: None if share is None else round(1.0 - share, 5) for name, share in shares.items()})
    return out


def classifier_errors(split: Split, predictors: Sequence[str]) -> dict:
    """Test-set error of logistic, LDA, QDA and tree fitted on the training rows (see ``grouped_errors``)."""
    whole = Split(split.train.withColumn("_group", F.lit(0)), split.test.withColumn("_group", F.lit(0)))
    return grouped_errors(whole, predictors, "_group", 1)[0]


def errors_frame(spark: SparkSession, errors: dict) -> DataFrame:
    return spark.createDataFrame(
        [(errors["Logistic"], errors["LDA"], errors["QDA"], errors["DecisionTree"],
          errors["n_test"])], ERRORS_SCHEMA)


SIZED_ERRORS_SCHEMA = StructType([*ERRORS_SCHEMA.fields[:-1], StructField("n_train", LongType(), False),
                                  StructField("n_test", LongType(), False)])


def split_by_surface(table: DataFrame, info_current: DataFrame) -> tuple[Split, list[str]]:
    """The shared split with the number of each match's court surface as ``_group``, and the surfaces' names.

    A match without a description or a surface counts as ``Unknown``.
    """
    surfaces = info_current.select("match_id", "surface")
    features = difference_features(table).join(surfaces, "match_id", "left").fillna(UNKNOWN_SURFACE, ["surface"])
    split = split_features(features, train_test_split(table))
    names = sorted(r[0] for r in split.train.select("surface").union(split.test.select("surface")).distinct().collect())
    number = F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("surface")).cast("int") - 1
    return Split(split.train.withColumn("_group", number), split.test.withColumn("_group", number)), names


def surface_errors(spark: SparkSession, table: DataFrame, info_current: DataFrame,
                   predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    """Test-set errors of the four classifiers fitted on each court surface by itself; all surfaces share one split."""
    split, names = split_by_surface(table, info_current)
    errors = grouped_errors(split, predictors, "_group", len(names)) if names else []
    schema = StructType([StructField("surface", StringType(), False), *SIZED_ERRORS_SCHEMA.fields])
    return spark.createDataFrame([(n, *[e[f.name] for f in SIZED_ERRORS_SCHEMA.fields]) for n, e in zip(names, errors)], schema)


EXISTENCE_SCHEMA = "scope string, n_train long, separation string, dependent boolean, has_fit boolean"


def fit_existence(spark: SparkSession, table: DataFrame, info_current: DataFrame,
                  predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    """Whether the logistic model has a finite fit on all training rows and on those of each court surface, and if not, why."""
    split, names = split_by_surface(table, info_current)
    train = split.train.dropna(subset=[LABEL, *predictors]).select("_group", LABEL, *predictors)
    # Every row counts for its surface and for the whole.
    scoped = train.withColumn("_group", F.explode(F.array(F.lit(0), F.col("_group") + 1)))
    found = separation.fit_existence(scoped, LABEL, predictors, "_group", len(names) + 1)
    return spark.createDataFrame([(scope, e.n, e.separation, e.dependent, e.has_fit) for scope, e in zip(["all", *names], found)], EXISTENCE_SCHEMA)


def split_in_order(df: DataFrame, day: str, key: str, fraction: float = TRAIN_FRACTION) -> Split:
    """The first ``floor(fraction * n)`` rows in order of ``day``, then ``key``, train; the later ones test.

    The day that holds the border comes from running counts over days, and
    only rows of that day are put in order. ``df`` should be a written table.
    """
    days = df.groupBy(day).count().withColumn("upto", F.sum("count").over(Window.orderBy(day)))  # One row per day.
    n_train = math.floor(fraction * df.count())
    border = days.where(F.col("upto") >= n_train).orderBy(day).select(day, (n_train - F.col("upto") + F.col("count")).alias("left")).first()
    if n_train == 0 or border is None:
        return Split(df.limit(0), df)
    last = df.where(F.col(day) == border[day]).select(key).orderBy(key).limit(border["left"]).agg(F.max(key)).first()[0]
    trains = (F.col(day) < border[day]) | ((F.col(day) == border[day]) & (F.col(key) <= last))
    return Split(df.where(trains), df.where(~trains))


def forecast_errors(spark: SparkSession, form: DataFrame, predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    """Errors of the four classifiers on the latest fifth of matches, forecast from form (see ``players.prematch_form``)."""
    rows = materialize(form.dropna(subset=list(predictors)))
    errors = classifier_errors(split_in_order(rows, "match_date", "match_id"), predictors)
    return spark.createDataFrame([tuple(errors[f.name] for f in SIZED_ERRORS_SCHEMA.fields)], SIZED_ERRORS_SCHEMA)


COMPARISON_SCHEMA = StructType([
    StructField("feature_set", StringType(), False),
    StructField("nVar", IntegerType(), False),
    StructField("Logistic", DoubleType(), True),
    StructField("LDA", DoubleType(), True),
    StructField("QDA", DoubleType(), True),
    StructField("DecisionTree", DoubleType(), True),
])


def feature_set_comparison(spark: SparkSession, table: DataFrame,
                           written: bool = False) -> DataFrame:
    """Select by BIC within each predictor set, then compare the four classifiers.

    ``table`` is checkpointed first unless it is already a ``written`` table.
    """
    if not written:
        table = materialize(table)
    split = train_test_split(table)
    rows = []
    for label, which, candidates, method in (
            ("Difference Only", "difference", DIFFERENCE_PREDICTORS, "exhaustive"),
            ("Individual Stats", "individual", INDIVIDUAL_PREDICTORS, "forward")):
        build = difference_features if which == "difference" else individual_features
        data = split_features(build(table), split)
        step, _ = bic_choice(data.train, candidates, method)
        err = classifier_errors(data, step.predictors)
        rows.append((label, step.k, err["Logistic"], err["LDA"], err["QDA"],
                     err["DecisionTree"]))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def discriminant_predictions(split: Split, predictors: Sequence[str], kind: str) -> DataFrame:
    """Holdout predictions of LDA (``kind='lda'``) or QDA (``'qda'``)."""
    data = split.complete(predictors)
    fitter = discriminant.fit_lda if kind == "lda" else discriminant.fit_qda
    model = fitter(data.train, LABEL, predictors)
    return model.transform(data.test).select("match_id", LABEL, "prediction")


def logistic_predictions(split: Split, predictors: Sequence[str]) -> DataFrame:
    data = split.complete(predictors)
    model = logistic.fit(data.train, LABEL, predictors)
    return model.transform(data.test).select("match_id", LABEL, "probability", "prediction")


def new_match_predictions(train: DataFrame, points: DataFrame, predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    """What the logistic model fitted on ``train`` says about the clean matches of another point log.

    Their predictors come from ``points`` alone. Probability and prediction are
    null where a predictor is, and everywhere if the model has no unique finite fit.
    """
    matches = with_label(match_statistics(points, final_blocks(), require_all=False)).select("match_id", LABEL, *predictors)
    model = logistic.fit_groups(train.dropna(subset=[LABEL, *predictors]).withColumn("_group", F.lit(0)), LABEL, predictors, "_group", 1)[0]
    if model is None or not model.unique:
        return matches.select("match_id", LABEL, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("prediction"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in predictors])
    return model.transform(matches).select("match_id", LABEL, *[F.when(complete, F.col(c)).alias(c) for c in ("probability", "prediction")])


TREE_ERROR_SCHEMA = StructType([
    StructField("predictors", ArrayType(StringType(), False), False),
    StructField("n_train", LongType(), False),
    StructField("n_test", LongType(), False),
    StructField("depth", IntegerType(), False),
    StructField("num_nodes", IntegerType(), False),
    StructField("error", DoubleType(), True),
])


def tree_predictions(split: Split, predictors: Sequence[str]) -> tuple[tree.TreeFit, DataFrame]:
    data = split.complete(predictors)
    model = tree.fit_tree(data.train, LABEL, predictors)
    return model, model.transform(data.test).select("match_id", LABEL, "prediction")


def tree_holdout_error(spark: SparkSession, split: Split, predictors: Sequence[str]) -> DataFrame:
    data = split.complete(predictors)
    model, scored = tree_predictions(data, predictors)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("acc")
                     ).first()
    n_train = data.train.count()
    err = None if row["acc"] is None else round(1.0 - float(row["acc"]), 5)
    return spark.createDataFrame([(list(predictors), int(n_train), int(row["n"]), model.depth,
                                   model.num_nodes, err)], TREE_ERROR_SCHEMA)


FINAL_REPORT_COLUMNS = ["term", "estimate", "std_error", "z", "p_value", "null_deviance",
                        "residual_deviance", "aic"]


# Dominance -------------------------------------------------------------------------

DOMINANCE_SCHEMA = StructType([
    StructField("predictor", StringType(), False),
    StructField("dominance", DoubleType(), False),
    StructField("rank", IntegerType(), False),
])

PAIR_SCHEMA = StructType([
    StructField("predictor", StringType(), False),
    StructField("other", StringType(), False),
    StructField("general_dominance", DoubleType(), False),
    StructField("other_general_dominance", DoubleType(), False),
    StructField("generally_dominates", BooleanType(), False),
    StructField("conditional", ArrayType(DoubleType(), False), False),
    StructField("other_conditional", ArrayType(DoubleType(), False), False),
    StructField("conditionally_dominates", BooleanType(), False),
    StructField("subsets_won", IntegerType(), False),
    StructField("subsets", IntegerType(), False),
    StructField("completely_dominates", BooleanType(), False),
])


def dominance_ranking(spark: SparkSession, train: DataFrame,
                      predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    result = dominance.analyse(train.dropna(subset=[LABEL, *predictors]), LABEL, predictors)
    return spark.createDataFrame(result.ranking(), DOMINANCE_SCHEMA)


def dominance_pairs(spark: SparkSession, train: DataFrame,
                    predictors: Sequence[str] = FINAL_PREDICTORS) -> DataFrame:
    """General, conditional and complete dominance for every ordered pair."""
    result = dominance.analyse(train.dropna(subset=[LABEL, *predictors]), LABEL, predictors)
    cond = {x: result.conditional(x) for x in predictors}
    gen = {x: sum(v) / len(v) for x, v in cond.items()}
    rows = []
    for x in predictors:
        for y in predictors:
            if x == y:
                continue
            wins, total = result.complete_wins(x, y)
            rows.append((x, y, gen[x], gen[y], gen[x] > gen[y], cond[x], cond[y],
                         all(a > b for a, b in zip(cond[x], cond[y])), wins, total,
                         wins == total))
    return spark.createDataFrame(rows, PAIR_SCHEMA)


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

# Modelling inputs: the label (1 when side 1 won) and the two predictor sets.
_DIFFERENCES = ["fstSvPctDiff", "fstSvWonDiff", "sndSvWonDiff", "acesDiff", "dfDiff", "winDiff",
                "UEdiff", "WUEratioDiff", "bkWonDiff", "bkPtFcDiff", "netPtsDiff",
                "forcedPointsDiff", "unRetDiff"]

_SIDES = ["firstSvPct", "fstSvWon", "sndSvWon", "aces", "df", "win", "UE", "WUEratio", "bkPtFc",
          "bkPtsWon", "net_pts", "net_ptsPct", "unRetSvr"]

_LABEL = "CASE WHEN winner = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label"

INDIVIDUAL_FEATURES_CORRECTED_SQL = (
    "WITH mt AS (" + MATCH_TABLE_SQL + ") SELECT match_id, " + _LABEL + ", "
    + ", ".join(f"{s}1, {s}2" for s in [*_SIDES[:-1], "forcedPointsWon", _SIDES[-1]]) + " FROM mt")

DIFFERENCE_FEATURES_SQL = ("WITH mt AS (" + MATCH_TABLE_SQL + ") SELECT match_id, " + _LABEL
                           + ", " + ", ".join(_DIFFERENCES) + " FROM mt")

INDIVIDUAL_FEATURES_SQL = ("WITH mt AS (" + MATCH_TABLE_SQL + ") SELECT match_id, " + _LABEL
                           + ", " + ", ".join(f"{s}1, {s}2" for s in _SIDES) + " FROM mt")

# Exact split: rank matches by md5('10000:' || match_id), then match_id; the
# first floor(0.8 n) train.
TRAIN_TEST_SPLIT_SQL = """
WITH mt AS (""" + MATCH_TABLE_SQL + """),
ranked AS (
  SELECT match_id, row_number() OVER (ORDER BY md5('10000:' || match_id), match_id) AS rn,
         count(*) OVER () AS n
  FROM mt
)
SELECT match_id, rn <= floor(0.8 * n) AS is_train FROM ranked
"""
