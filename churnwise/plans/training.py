"""Training jobs: split, folds, scaling, oversampling, neighbours, model fits
and hyper-parameter searches over the engineered feature rows.

Feature rows are the wide view's rows (repeated keys multiply) with the
engineered features as one ``array<double>``.  Where rows need stable ids
(neighbours, oversampling) they are numbered once and checkpointed to the
shared folder, so ids survive task retries and lost executors.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as ft
from churnwise.operators import boosting, forest, logistic_search
from churnwise.operators import models as md
from churnwise.operators import wide as wide_ops
from churnwise.operators.linear_model import LinearModel
from churnwise.operators.neighbors import knn
from churnwise.operators.ranking import (
    SEED, class_counts, content_hash, repeat_rows, split_quotas, stratified_folds as folds_op,
    stratified_split as split_op,
)
from churnwise.operators.scaling import fit_scaler
from churnwise.operators.smote import smote as smote_op
from churnwise.operators.trees import TreeEnsemble, forest_ensemble
from churnwise.session import checkpointed, job_dir, staged
from churnwise.sources import tables as tb

LABEL = "churn_binary"
K_NEIGHBOURS = 15
#: Rounds, depth, learning rate and L2 penalty of boosted trees that are not tuned.
BOOSTING = (100, 6, 0.3, 1.0)
#: Training rows saved with a selected model, against whose mean its scores are explained.
BACKGROUND_ROWS = 100
PARALLELISM_SETTING = "churnwise.search.parallelism"


def parallel_fits(spark: SparkSession) -> int:
    """How many model fits a search runs at once.

    Small fits are bound by job scheduling rather than by cores, so twice
    the default parallelism keeps the cluster busy; the session setting
    ``churnwise.search.parallelism`` overrides it.
    """
    value = spark.conf.get(PARALLELISM_SETTING, None)
    if value:
        return max(1, int(value))
    try:
        return max(1, 2 * spark.sparkContext.defaultParallelism)
    except Exception:
        return 8


# -- rows ------------------------------------------------------------------
def feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """``(customer_id, values, churn_binary)`` per wide row, and the feature names."""
    wide = staged(wide_ops.from_tables(spark, data_dir), "wide")
    vocab = ft.fit_vocabulary(wide)
    rows = repeat_rows(ft.feature_values(wide, vocab, ("customer_id", "copies")), "copies")
    return rows, ft.feature_names(vocab)


def _model(spark, data_dir) -> LinearModel:
    return LinearModel.from_weights(tb.model_weights(spark, data_dir))


def model_vectors(spark: SparkSession, data_dir: str, scaled: bool = True, model: LinearModel | None = None) -> DataFrame:
    """``(customer_id, churn_binary, vec)``: the 36 model features in model order,
    absent or NULL as 0, scaled with the model's statistics when ``scaled``.

    The model is the one stored beside the tables unless another is given."""
    model = model or _model(spark, data_dir)
    rows, names = feature_rows(spark, data_dir)
    x = ft.pick(F.col("values"), names, model.features)
    if scaled:
        x = F.array(*[(x[j] - model.means[j]) / model.stds[j] for j in range(len(model.features))])
    return rows.select("customer_id", LABEL, x.alias("vec"))


def numbered(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Adds a seeded content hash ``_h`` and a unique ``rid``, checkpointed."""
    with_h = df.withColumn("_h", content_hash(SEED, *[F.col(c) for c in hash_cols]))
    return with_h.withColumn("rid", F.monotonically_increasing_id()).transform(checkpointed)


def _holdout_ids(spark, data_dir) -> DataFrame:
    return tb.holdout_predictions(spark, data_dir).select("customer_id").distinct()


# -- split, folds, scaling, balance -------------------------------------------
def _hashed_rows(spark, data_dir) -> DataFrame:
    """Feature rows with their seeded content hash, written once for multi-pass jobs."""
    rows, _ = feature_rows(spark, data_dir)
    return rows.select("customer_id", LABEL, "values", content_hash(
        SEED, F.col("customer_id"), F.col("values"), F.col(LABEL)).alias("_h")).transform(checkpointed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_op(_hashed_rows(spark, data_dir), LABEL).select("customer_id", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds_op(_hashed_rows(spark, data_dir), LABEL, 3).select("customer_id", LABEL, "fold")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = feature_rows(spark, data_dir)
    return fit_scaler(rows, "values", names).to_frame(spark)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set class shares before and after oversampling."""
    rows, _ = feature_rows(spark, data_dir)
    counts = class_counts(rows, LABEL)
    for c in (0, 1):
        counts.setdefault(c, 0)
    quotas = split_quotas(counts)
    n_train = sum(quotas.values())
    top = max(quotas.values())
    out = []
    for c in (0, 1):
        share = quotas[c] / n_train if n_train else None
        out.append(("before_oversampling", c, quotas[c], share))
    for c in (0, 1):
        out.append(("after_oversampling", c, top, 0.5 if top else None))
    df = spark.createDataFrame(out, "stage string, churn_binary int, rows bigint, share double")
    return df.withColumn("share", F.round("share", 3))


# -- neighbours --------------------------------------------------------------
def _query_reference(spark, data_dir):
    vecs = numbered(model_vectors(spark, data_dir), "customer_id", "vec", LABEL)
    hold = _holdout_ids(spark, data_dir)
    queries = vecs.join(hold, "customer_id", "left_semi")
    refs = vecs.join(hold, "customer_id", "left_anti")
    return queries, refs


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 nearest non-held-out rows of every held-out row."""
    queries, refs = _query_reference(spark, data_dir)
    nn = knn(queries.select(F.col("rid").alias("qid"), "vec"), refs.select("rid", "vec"),
             K_NEIGHBOURS)
    return (nn.join(queries.select(F.col("rid").alias("qid"), "customer_id"), "qid")
            .join(refs.select("rid", F.col("customer_id").alias("neighbor_id")), "rid")
            .select("customer_id", "rank", "neighbor_id", "distance"))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the churn share of their 15 nearest neighbours."""
    queries, refs = _query_reference(spark, data_dir)
    nn = knn(queries.select(F.col("rid").alias("qid"), "vec"), refs.select("rid", "vec"),
             K_NEIGHBOURS)
    votes = (nn.join(refs.select("rid", F.col(LABEL).alias("_y")), "rid")
             .groupBy("qid").agg(F.avg("_y").alias("churn_probability")))
    return (queries.select(F.col("rid").alias("qid"), "customer_id", LABEL).join(votes, "qid")
            .select("customer_id", LABEL, "churn_probability",
                    F.when(F.col("churn_probability") > 0.5, 1).otherwise(0).alias("predicted")))


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row plus synthetic minority rows until the classes are equal."""
    out = smote_op(model_vectors(spark, data_dir).transform(checkpointed))
    return out.select("kind", "customer_id", LABEL, F.col("vec").alias("features"))


# -- models --------------------------------------------------------------------
def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression on all rows, features scaled with their own statistics."""
    model = _model(spark, data_dir)
    raw = model_vectors(spark, data_dir, scaled=False)
    scaler = fit_scaler(raw, "vec", list(model.features))
    scaled = raw.select(LABEL, scaler.transform(F.col("vec")).alias("vec"))
    n = scaled.count()
    fitted = md.logistic(C, n).fit(md.with_vector(scaled))
    coefs = fitted.coefficients.toArray().tolist()
    rows = [(f, float(c)) for f, c in zip(model.features, coefs)]
    rows.append(("intercept", float(fitted.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _train_holdout(spark, data_dir):
    vecs = model_vectors(spark, data_dir, scaled=False)
    hold = _holdout_ids(spark, data_dir)
    return vecs.join(hold, "customer_id", "left_anti"), vecs.join(hold, "customer_id", "left_semi")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrap trees (sqrt features per split, depth 20) scoring held-out rows."""
    train, test = _train_holdout(spark, data_dir)
    fitted = forest.fit(train, LABEL)
    return md.positive_probability(fitted, test).select("customer_id", LABEL, "churn_probability")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-6 boosted trees (rate 0.3, log-loss) scoring held-out rows."""
    train, test = _train_holdout(spark, data_dir)
    fitted = fit_boosting(train, *BOOSTING)
    return md.positive_probability(fitted, test).select("customer_id", LABEL, "churn_probability")


# -- preparation -------------------------------------------------------------
def split_sets(spark: SparkSession, data_dir: str, model: LinearModel | None = None) -> dict:
    """Seeded stratified split of the model vectors, with a scaler fitted on train.

    Returns unscaled and scaled train and test sets (``customer_id,
    churn_binary, vec``), the scaler and the feature names.
    """
    model = model or _model(spark, data_dir)
    names = list(model.features)
    raw = model_vectors(spark, data_dir, scaled=False, model=model)
    hashed = raw.withColumn("_h", content_hash(SEED, F.col("customer_id"), F.col("vec"),
                                               F.col(LABEL))).transform(checkpointed)
    split = split_op(hashed, LABEL).drop("_h").transform(checkpointed)
    train_raw = split.where(F.col("split") == "train").drop("split")
    test_raw = split.where(F.col("split") == "test").drop("split")
    scaler = fit_scaler(train_raw, "vec", names)
    return {"train_unscaled": train_raw, "test_unscaled": test_raw,
            "train_scaled": train_raw.withColumn("vec", scaler.transform(F.col("vec"))),
            "test": test_raw.withColumn("vec", scaler.transform(F.col("vec"))),
            "scaler": scaler, "names": names}


def prepared_sets(spark: SparkSession, data_dir: str, model: LinearModel | None = None) -> dict:
    """Split, fit the scaler on train, scale both, oversample the scaled train set.

    Returns the balanced train set (``kind, customer_id, churn_binary, vec``),
    the scaled and unscaled test sets, the scaler and the feature names.
    """
    sets = split_sets(spark, data_dir, model)
    balanced = smote_op(sets["train_scaled"].select("customer_id", LABEL, "vec")) \
        .select("kind", "customer_id", LABEL, "vec").transform(checkpointed)
    return {"train": balanced, "test": sets["test"], "test_unscaled": sets["test_unscaled"],
            "scaler": sets["scaler"], "names": sets["names"]}


def prepare_training_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the balanced train set, scaled and unscaled test sets and the scaler."""
    out = out_dir or job_dir(spark, "prepared")
    sets = prepared_sets(spark, data_dir)
    written = {
        "train_balanced": sets["train"],
        "test_scaled": sets["test"],
        "test_unscaled": sets["test_unscaled"],
        "scaler": sets["scaler"].to_frame(spark),
    }
    parts = []
    for name, df in written.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        back = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(f"{out}/{name}").alias("path")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def dataset_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table and prepared sets, read each back with its schema.

    Returns the feature table as read back.  A rerun into the same folder
    replaces each copy.
    """
    from churnwise.plans.features import engineered
    out = out_dir or job_dir(spark, "roundtrip")
    table = engineered(spark, data_dir)
    table.write.mode("overwrite").parquet(f"{out}/feature_table")
    sets = prepared_sets(spark, data_dir)
    for name, df in [("train_balanced", sets["train"]), ("test_scaled", sets["test"]),
                     ("test_unscaled", sets["test_unscaled"])]:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        spark.read.schema(df.schema).parquet(f"{out}/{name}").count()
    return spark.read.schema(table.schema).parquet(f"{out}/feature_table")


# -- searches ------------------------------------------------------------------
def _balanced_folds(spark, data_dir, sets: dict | None = None) -> DataFrame:
    """The balanced train set with three stratified folds."""
    train = (sets or prepared_sets(spark, data_dir))["train"]
    hashed = train.withColumn("_h", content_hash(SEED, F.col("kind"), F.col("customer_id"), F.col("vec"), F.col(LABEL)))
    return folds_op(hashed, LABEL, 3).drop("_h").transform(checkpointed)


def _search(settings: list[tuple], fit, folds_df: DataFrame, folds: int = 3) -> tuple[list[float], int]:
    """Mean F1 over the folds for each setting, and the index of the best.

    ``fit(rows, *setting)`` returns a model.  Every (setting, fold) fit is an
    independent job; they run concurrently.
    """
    def fold_f1(pair: tuple[int, int]) -> float:
        setting, fold = pair
        fitted = fit(folds_df.where(F.col("fold") != fold), *settings[setting])
        return md.f1_of(md.positive_probability(fitted, folds_df.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(max_workers=parallel_fits(folds_df.sparkSession)) as pool:
        f1 = list(pool.map(fold_f1, [(i, f) for i in range(len(settings)) for f in range(folds)]))
    scores = [sum(f1[i * folds:(i + 1) * folds]) / folds for i in range(len(settings))]
    best = max(range(len(settings)), key=lambda i: (scores[i], -i))
    return scores, best


# Search spaces: forest (trees, depth, minimum rows to split a node), boosting
# (rounds, depth, learning rate, L2 penalty on leaf weights) and how many
# settings a randomised search draws from each.
FOREST_GRID = [(t, d, m) for t in (50, 100) for d in (10, 20) for m in (2, 5)]
BOOSTING_GRID = [(r, d, lr, l2) for r in (100, 200, 300) for d in (3, 5, 7)
                 for lr in (0.01, 0.05, 0.1) for l2 in (1.0, 5.0, 10.0)]
FOREST_DRAWS = 4
BOOSTING_DRAWS = 10


def forest_settings() -> list[tuple]:
    return random.Random(SEED).sample(FOREST_GRID, FOREST_DRAWS)


def boosting_settings() -> list[tuple]:
    return random.Random(SEED).sample(BOOSTING_GRID, BOOSTING_DRAWS)


def fit_forest(rows: DataFrame, trees: int, depth: int, least_to_split: int) -> forest.Forest:
    """A forest in which nodes with fewer than ``least_to_split`` rows are not split."""
    return forest.fit(rows, LABEL, trees, depth, least_to_split)


def fit_boosting(rows: DataFrame, rounds: int, depth: int, rate: float, penalty: float) -> TreeEnsemble:
    return boosting.fit(rows, LABEL, rounds, depth, rate, penalty)


def fit_logistic(rows: DataFrame, c: float):
    """``regParam`` follows from the rows of each fit."""
    return md.logistic(c, rows.count()).fit(md.with_vector(rows))


PENALTIES = [0.01, 0.1, 1.0, 10.0, 100.0]

#: For each model that can be tuned: the names of its settings, the settings to try, and the fit that applies them.
SEARCHES = {
    "Random Forest": (("num_trees", "max_depth", "min_samples_split"), forest_settings, fit_forest),
    "Gradient Boosting": (("num_rounds", "max_depth", "learning_rate", "l2_penalty"), boosting_settings, fit_boosting),
    "Logistic Regression": (("c",), lambda: [(c,) for c in PENALTIES], fit_logistic),
}


def tuned(name: str, folds_df: DataFrame) -> tuple[list[tuple], list[float], int]:
    """The settings tried for a model, their mean F1 over the folds, and the index of the best."""
    _, settings_of, fit = SEARCHES[name]
    settings = settings_of()
    if fit is fit_boosting:
        return settings, *boosting.search(folds_df, settings, LABEL)
    if fit is fit_logistic:
        return settings, *logistic_search.search(folds_df, [c for c, in settings], LABEL)
    return settings, *_search(settings, fit, folds_df)


def _tuning(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Search, refit the best setting on all rows, and list what was tried."""
    folds_df = _balanced_folds(spark, data_dir)
    settings, scores, best = tuned(name, folds_df)
    SEARCHES[name][2](folds_df, *settings[best])
    rows = [(*setting, score, i == best) for i, (setting, score) in enumerate(zip(settings, scores))]
    return spark.createDataFrame(rows, f"{schema}, mean_cv_f1 double, chosen boolean")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four of eight forest settings by 3-fold F1; the best is refitted on all rows."""
    return _tuning(spark, data_dir, "Random Forest", "num_trees int, max_depth int, min_samples_split int")


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten of 81 boosting settings by 3-fold F1; the best is refitted on all rows.

    Beyond ``boosting.MOST_ROWS`` rows the settings are compared on a sample.
    """
    return _tuning(spark, data_dir, "Gradient Boosting", "num_rounds int, max_depth int, learning_rate double, l2_penalty double")


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five penalty strengths by 3-fold F1; the best is refitted on all rows."""
    return _tuning(spark, data_dir, "Logistic Regression", "c double")


def settings_json(d: dict) -> str:
    return json.dumps(d, sort_keys=True)


# -- comparison and selection -------------------------------------------------
def _knn_scores(test: DataFrame, train: DataFrame) -> DataFrame:
    q = test.withColumn("qid", F.monotonically_increasing_id()).transform(checkpointed)
    r = train.withColumn("rid", F.monotonically_increasing_id()).transform(checkpointed)
    nn = knn(q.select("qid", "vec"), r.select("rid", "vec"), K_NEIGHBOURS)
    votes = nn.join(r.select("rid", F.col(LABEL).alias("_y")), "rid").groupBy("qid") \
        .agg(F.avg("_y").alias("churn_probability"))
    return q.join(votes, "qid").select("customer_id", LABEL, "churn_probability")


def train_compare_models(spark: SparkSession, data_dir: str, sets: dict | None = None):
    """Fit the four models on the balanced train set; score the test rows.

    Returns ``(leaderboard, scored)``: one row per model with accuracy,
    precision, recall, F1 and ROC-AUC (by F1 descending), and the test scores.
    """
    from churnwise.operators import metrics as mt
    sets = sets or prepared_sets(spark, data_dir)
    train, test = sets["train"], sets["test"]
    n = train.count()
    makers = {
        "Logistic Regression": lambda: md.logistic(1.0, n).fit(md.with_vector(train)),
        "Random Forest": lambda: forest.fit(train, LABEL),
        "Gradient Boosting": lambda: fit_boosting(train, *BOOSTING),
    }

    def fit_score(name):
        found = md.positive_probability(makers[name](), test) if name in makers else _knn_scores(test, train)
        return found.select(F.lit(name).alias("model"), "customer_id", LABEL, "churn_probability")

    with ThreadPoolExecutor(max_workers=parallel_fits(spark)) as pool:
        parts = list(pool.map(fit_score, [*makers, "KNN"]))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored = scored.transform(checkpointed)
    board = (mt.binary_metrics(mt.confusion_counts(scored))
             .join(mt.roc_auc(scored), "model")
             .orderBy(F.col("f1").desc(), "model"))
    return board, scored


def select_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, sets: dict | None = None) -> DataFrame:
    """Shortlist the two best models by test F1, tune them, keep and save the best.

    KNN has no search, so it is skipped when shortlisted and never wins.  The
    kept model is saved with its scaler, feature order, name and background rows.
    Beside it lie ``leaderboard``, the scores of all four models, and
    ``tuned_scores``, those of the tuned ones.
    """
    out = out_dir or job_dir(spark, "selected_model")
    sets = sets or prepared_sets(spark, data_dir)
    board, _ = train_compare_models(spark, data_dir, sets)
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    shortlist = [r["model"] for r in spark.read.parquet(f"{out}/leaderboard").orderBy(F.col("f1").desc(), "model").limit(2).collect()]
    folds_df = _balanced_folds(spark, data_dir, sets)
    candidates = []
    for name in shortlist:
        if name in SEARCHES:
            settings, _, best = tuned(name, folds_df)
            fitted = SEARCHES[name][2](sets["train"], *settings[best])
            f1 = md.f1_of(md.positive_probability(fitted, sets["test"]))
            candidates.append((f1, name, dict(zip(SEARCHES[name][0], settings[best])), fitted))
    if not candidates:
        raise ValueError("no shortlisted model has a search")
    f1, name, chosen, fitted = max(candidates, key=lambda c: c[0])
    background = sets["train"].select("vec").orderBy(F.xxhash64(F.lit(SEED), "vec")).limit(BACKGROUND_ROWS)
    save_selected(spark, out, name, fitted, sets["names"], sets["scaler"].to_frame(spark), background)
    report = spark.createDataFrame([(c[1], settings_json(c[2]), float(c[0])) for c in candidates],
                                   "model string, settings string, test_f1 double")
    report.write.mode("overwrite").parquet(f"{out}/tuned_scores")
    return spark.createDataFrame([(name, settings_json(chosen), float(f1))],
                                 "model string, settings string, test_f1 double")


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model leaderboard: four models fitted on the balanced train set.

    Logistic regression (C = 1), a 100-tree forest, 15-nearest-neighbour
    voting and 100-round boosting are scored on the held-out test rows; one
    row per model with accuracy, precision, recall, F1 and ROC-AUC, by F1
    descending.  The table is also exported as one headered CSV file.
    """
    out = out_dir or job_dir(spark, "model_comparison")
    board, _ = train_compare_models(spark, data_dir)
    board.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema(board.schema).option("header", True).csv(out) \
        .orderBy(F.col("f1").desc(), "model")


def evaluate_trained_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the four models and keep their scores of the test rows, with the reports made from them.

    Writes ``scored_rows``, ``confusion_matrix``, ``classification_report``
    and ``roc_curve``; returns the scored rows.
    """
    from churnwise.operators import metrics as mt
    out = out_dir or job_dir(spark, "trained_models")
    _, scored = train_compare_models(spark, data_dir)
    scored.select("customer_id", "model", F.col(LABEL).cast("int").alias(LABEL), "churn_probability") \
        .write.mode("overwrite").parquet(f"{out}/scored_rows")
    rows = spark.read.parquet(f"{out}/scored_rows")
    counts = mt.confusion_counts(rows)
    for name, report in [("confusion_matrix", counts), ("classification_report", mt.classification_report(counts)),
                         ("roc_curve", mt.roc_curve(rows))]:
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    return rows


def save_selected(spark: SparkSession, path: str, name: str, fitted, features: list[str], scaler: DataFrame, background: DataFrame) -> None:
    """Save a model with all that scoring and explaining new rows takes."""
    if isinstance(fitted, forest.Forest):
        fitted = forest_ensemble(fitted.trees)
    if isinstance(fitted, TreeEnsemble):
        fitted.save(spark, f"{path}/model")
    else:
        fitted.write().overwrite().save(f"{path}/model")
    scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    background.write.mode("overwrite").parquet(f"{path}/background")
    spark.createDataFrame([(name, json.dumps(features))], "model_name string, feature_order string").write.mode("overwrite").parquet(f"{path}/meta")


def load_selected(spark: SparkSession, path: str):
    """A model saved by :func:`save_selected`: ``(model, scaler frame, name, features)``."""
    meta = spark.read.parquet(f"{path}/meta").collect()[0]
    if meta["model_name"] == "Logistic Regression":
        model = LogisticRegressionModel.load(f"{path}/model")
    else:
        model = TreeEnsemble.load(spark, f"{path}/model")
    return model, spark.read.parquet(f"{path}/scaler"), meta["model_name"], json.loads(meta["feature_order"])
