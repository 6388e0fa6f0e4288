"""Jobs that train outcome and violation classifiers and predict forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadside.operators import classify as C
from roadside.session import fresh_path, run_id
from roadside.sources.stops import load_requests, load_stops


def _train_and_predict(
    spark: SparkSession, tables_dir: str, label: str, output: str, model_dir: str | None
) -> DataFrame:
    stops = load_stops(spark, tables_dir)
    trained = C.train_predictor(stops, label)
    run_dir = f"{model_dir or fresh_path(spark, f'{label}_classifier')}/run={run_id()}"
    trained.model.write().save(f"{run_dir}/model")
    spark.createDataFrame(
        [(label, trained.test_rows, trained.test_accuracy, trained.baseline_accuracy,
          trained.uses_tree, trained.majority)],
        "label string, test_rows long, test_accuracy double, baseline_accuracy double, "
        "uses_tree boolean, majority_label string",
    ).write.parquet(f"{run_dir}/holdout_report")
    features = C.form_features(load_requests(spark, tables_dir), stops)
    return trained.predict(features, output)


def train_outcome_classifier(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predicted outcome for each form; model and held-out report saved."""
    return _train_and_predict(spark, tables_dir, "stop_outcome", "predicted_outcome", model_dir)


def train_violation_classifier(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predicted violation for each form; model and held-out report saved."""
    return _train_and_predict(spark, tables_dir, "violation", "predicted_violation", model_dir)
