"""Training, model comparison, persistence and holdout evaluation jobs."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.columns import ID, LABEL
from churnwatch.functions import round6
from churnwatch.operators import evaluation as ev
from churnwatch.operators import models, sampling, tracking, validation
from churnwatch.operators.preprocessing import fit_preprocessor
from churnwatch.plans.accounts import store_splits, write_profiles
from churnwatch.session import checkpoint_root, work_dir
from churnwatch.sources.sinks import append_new, write_json_record, write_table
from churnwatch.sources.tables import Tables, load_accounts, read_stored

RUN_COLS = ["run_id", "session_id", "model_name"]
SCORECARD_COLUMNS = ["model"] + [f"{s}_{m}" for s in ("validation", "test") for m in ev.METRICS + ["threshold"]]


def registry_root(spark: SparkSession) -> str:
    """Shared folder of run metrics, promotion history and saved champions."""
    return f"{checkpoint_root(spark)}/churnwatch/registry"


def _session_id() -> int:
    return int(time.time() * 1000)


def train_risk_models(spark: SparkSession, root: str, settings: models.ModelSettings | None = None,
                      out: str | None = None, registry: str | None = None) -> DataFrame:
    """Validate, profile, split, fit the three families, tune, choose and persist the champion.

    Returns the scorecard: one row per model with validation and test metrics
    at its validation-tuned threshold.
    """
    settings = settings or models.ModelSettings()
    out = out or work_dir(spark, "training")
    registry = registry or registry_root(spark)
    accounts = Tables(spark, root).accounts()
    validation.require_passed(validation.validate_training(accounts), "training table")
    write_profiles(accounts, f"{out}/profile")

    split = sampling.stratified_split(accounts)
    write_table(split, f"{out}/splits", partition_by="split")
    stored = spark.read.parquet(f"{out}/splits")
    train = stored.where(F.col("split") == "train").drop("split")
    held_out = stored.where(F.col("split") != "train")

    session = _session_id()
    prep = fit_preprocessor(train)

    def fit_one(i: int, name: str):
        started = datetime.now(timezone.utc)
        model, _ = models.fit_model(train, name, settings, prep)
        run_id = session * 10 + i + 1
        scored = models.predict_probability(model, held_out)
        write_table(scored.select(F.lit(run_id).cast("bigint").alias("run_id"),
                                  F.lit(session).cast("bigint").alias("session_id"),
                                  F.lit(name).alias("model_name"), "split", ID,
                                  F.col(LABEL).cast("int").alias(LABEL), "risk_probability"),
                    f"{out}/eval_scores/model={name}")
        path = f"{out}/runs/{run_id}/model"
        run = (run_id, session, name, json.dumps(settings.params(name), sort_keys=True), "FINISHED",
               started, datetime.now(timezone.utc), path)
        return name, (model, run_id, path), run

    # The three fits are independent Spark jobs; submitting them from separate
    # threads lets the scheduler run them side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(models.MODEL_NAMES)) as pool:
        results = list(pool.map(lambda a: fit_one(*a), enumerate(models.MODEL_NAMES)))
    fitted = {name: f for name, f, _ in results}
    runs = [run for _, _, run in results]
    scores = spark.read.parquet(f"{out}/eval_scores").drop("model")
    model_runs = spark.createDataFrame(runs, "run_id bigint, session_id bigint, model_name string, params string, "
                                             "status string, started_at timestamp, finished_at timestamp, "
                                             "artifact_path string")
    card = ev.model_scorecard(scores, RUN_COLS)
    write_table(card, f"{out}/scorecard")
    card = spark.read.parquet(f"{out}/scorecard")
    champion = ev.select_champion(card, scores).first()
    model, run_id, path = fitted[champion["best_model"]]
    models.save_model(model, path, champion["threshold"], champion["best_model"])
    models.save_model(model, f"{out}/champion", champion["threshold"], champion["best_model"])
    sizes = stored.groupBy("split").count().collect()
    size = {r["split"]: r["count"] for r in sizes}
    record = (card.where(F.col("run_id") == run_id)
              .select(F.col("model").alias("best_model"),
                      *[F.col(f"test_{m}").alias(m) for m in ev.METRICS], F.col("test_threshold").alias("threshold"),
                      F.lit(size.get("train", 0)).cast("bigint").alias("train_rows"),
                      F.lit(size.get("validation", 0)).cast("bigint").alias("validation_rows"),
                      F.lit(size.get("test", 0)).cast("bigint").alias("test_rows")))
    write_json_record(record, f"{out}/champion_record")
    append_new(tracking.run_metrics(model_runs, scores), f"{registry}/run_metrics", "run_id")
    append_new(tracking.session_champions(model_runs, scores), f"{registry}/promotions", "session_id")
    return card.select(*SCORECARD_COLUMNS)


def champion_model(spark: SparkSession, root: str, settings: models.ModelSettings | None = None,
                   registry: str | None = None):
    """The production champion of the registry; only an empty registry makes it train on the accounts under ``root``.

    Returns (model, threshold, model name, path).
    """
    registry = registry or registry_root(spark)

    def production():
        return tracking.production_champion(read_stored(spark, f"{registry}/promotions", tracking.CHAMPIONS_SCHEMA))

    champion = production()
    if champion is None:
        train_risk_models(spark, root, settings, registry=registry)
        champion = production()
    path = champion["artifact_path"]
    return *models.load_model(spark, path), path


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced L2 logistic regression on every labelled row; one row per coefficient."""
    accounts = Tables(spark, root).accounts()
    model, prep = models.fit_model(accounts, "logistic_regression")
    return spark.createDataFrame(models.logistic_terms(model, prep), "term string, coefficient double")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest on every labelled row; feature importances per model input."""
    model, prep = models.fit_model(Tables(spark, root).accounts(), "random_forest")
    return spark.createDataFrame(models.feature_importances(model, prep), "term string, importance double")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees on every labelled row; feature importances per model input."""
    model, prep = models.fit_model(Tables(spark, root).accounts(), "hist_gradient_boosting")
    return spark.createDataFrame(models.feature_importances(model, prep), "term string, importance double")


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 churn probability of every upload row from the saved champion."""
    model, _, _, _ = champion_model(spark, root)
    batches = Tables(spark, root).scoring_batches()
    return models.predict_probability(model, batches).select("batch_id", ID, "risk_probability")


def reload_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of a fitted model before saving and after loading it in a fresh session.

    The model is saved with the threshold tuned on its validation accounts.
    """
    accounts = Tables(spark, root).accounts()
    out = work_dir(spark, "reload")
    write_table(sampling.stratified_split(accounts), f"{out}/splits", partition_by="split")
    split = spark.read.parquet(f"{out}/splits")
    model, _ = models.fit_model(split.where("split = 'train'").drop("split"), "logistic_regression")
    validation = models.predict_probability(model, split.where("split = 'validation'"))
    tuned = ev.best_threshold(validation.withColumn("model_name", F.lit("logistic_regression")), ["model_name"]).first()
    before = models.predict_probability(model, accounts, "probability_before")
    models.save_model(model, f"{out}/model", tuned["threshold"] if tuned else 0.5, "logistic_regression")
    loaded, _, _ = models.load_model(spark.newSession(), f"{out}/model")
    after = models.predict_probability(loaded, before, "probability_after")
    return after.select(ID, "probability_before", "probability_after")


def evaluate_holdout(spark: SparkSession, root: str, threshold: float | None = None,
                     model_path: str | None = None, out: str | None = None, data: str | None = None) -> DataFrame:
    """Score labelled accounts with a saved model; metrics at the given or the model's own threshold.

    ``data`` is the path of a labelled table (Parquet or CSV) to use instead of the stored accounts.
    """
    accounts = load_accounts(spark, data) if data else Tables(spark, root).accounts()
    validation.require_passed(validation.validate_training(accounts), "holdout table")
    if model_path:
        model, stored, _ = models.load_model(spark, model_path)
    else:
        model, stored, _, _ = champion_model(spark, root)
    thr = float(threshold if threshold is not None else (stored if stored is not None else 0.5))
    scored = models.predict_probability(model, accounts.select(ID, *[c for c in accounts.columns if c != ID]))
    out = out or work_dir(spark, "holdout")
    write_table(scored.select(ID, LABEL, "risk_probability"), f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores").withColumn("_all", F.lit(1))
    metrics = ev.classification_metrics(scored, ["_all"], thr)
    result = metrics.select(*ev.METRICS, "threshold", "tp", "fp", "fn", "tn")
    write_json_record(result, f"{out}/metrics")
    write_table(ev.confusion_counts(scored, ["_all"], thr).drop("_all"), f"{out}/confusion_matrix")
    write_table(ev.roc_curve(scored, ["_all"]).drop("_all"), f"{out}/roc_curve")
    return spark.read.schema(result.schema).json(f"{out}/metrics")


def evaluate_by_segment(spark: SparkSession, root: str, model_path: str | None = None, data: str | None = None,
                        threshold: float | None = None, out: str | None = None) -> DataFrame:
    """Metrics of a saved model over all rows of a labelled table, and per segment, region and contract.

    Without ``data`` the test split of the stored accounts is used, without
    ``model_path`` the production champion.  ``recall_gap`` is the group's recall
    minus that of all rows.
    """
    out = out or work_dir(spark, "segments")
    if data is None:
        store_splits(spark, root, path=f"{out}/splits")
        data = f"{out}/splits/split=test"
    accounts = load_accounts(spark, data)
    validation.require_passed(validation.validate_training(accounts), "labelled table")
    model, stored, _ = models.load_model(spark, model_path) if model_path else champion_model(spark, root)[:3]
    threshold = float(threshold if threshold is not None else stored if stored is not None else 0.5)
    dimensions = ("customer_segment", "region", "contract_type")
    write_table(models.predict_probability(model, accounts).select(*dimensions, LABEL, "risk_probability"), f"{out}/scores")
    groups = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    groups.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    rows = spark.read.parquet(f"{out}/scores").select(LABEL, "risk_probability", F.inline(F.array(*groups)))
    # A missing value is a group of its own, marked so that joins find it.
    rows = rows.withColumn("missing", F.col("value").isNull()).withColumn("value", F.coalesce("value", F.lit("")))
    metrics = ev.classification_metrics(rows, ["dimension", "value", "missing"], threshold)
    overall = metrics.where("dimension = 'all'").select(F.col("recall").alias("overall"))
    gap = F.when(F.col("tp") + F.col("fn") > 0, round6(F.col("recall") - F.col("overall")))
    # One row is joined to a row per group.
    result = metrics.crossJoin(overall).select(
        "dimension", F.when(~F.col("missing"), F.col("value")).alias("value"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"), "tp", "fp", "fn", "tn",
        *ev.METRICS, gap.alias("recall_gap"), "threshold")
    write_table(result, f"{out}/metrics")
    return spark.read.schema(result.schema).parquet(f"{out}/metrics")
