"""Classifiers: held-out accuracy at least the majority label's; valid outputs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadside.operators import classify as C
from roadside.plans import learning as J
from roadside.sources.stops import load_requests, load_stops


@pytest.mark.parametrize("label", ["stop_outcome", "violation"])
def test_beats_majority_label(spark, sf001, label):
    trained = C.train_predictor(load_stops(spark, sf001), label)
    assert trained.test_rows > 0
    assert trained.test_accuracy >= trained.baseline_accuracy


@pytest.mark.parametrize(
    "job,label,column",
    [
        (J.train_outcome_classifier, "stop_outcome", "predicted_outcome"),
        (J.train_violation_classifier, "violation", "predicted_violation"),
    ],
)
def test_one_prediction_per_form(spark, sf001, job, label, column):
    model_dir = tempfile.mkdtemp(prefix="model-", dir=spark.conf.get("spark.checkpoint.dir"))
    got = job(spark, sf001, model_dir=model_dir)
    requests = load_requests(spark, sf001)
    rows = got.collect()
    assert len(rows) == requests.count()
    assert len({r[0] for r in rows}) == len(rows)
    seen = {r[0] for r in load_stops(spark, sf001).select(label).distinct().collect()}
    assert {r[1] for r in rows} <= seen
    (run,) = [d for d in os.listdir(model_dir) if d.startswith("run=")]
    report = spark.read.parquet(os.path.join(model_dir, run, "holdout_report")).first()
    assert report["test_accuracy"] >= report["baseline_accuracy"]
    loaded = PipelineModel.load(os.path.join(model_dir, run, "model"))
    again = loaded.transform(C.form_features(requests, load_stops(spark, sf001)))
    assert {(r["request_id"], r["_predicted"]) for r in again.collect()} == {(r[0], r[1]) for r in rows}


def test_majority_label_is_a_model(spark):
    # A made-up label with characters that SQL text must escape.
    label = "driver's \\ 'choice'"
    got = C.constant_model(label).transform(spark.range(2)).collect()
    assert [r["_predicted"] for r in got] == [label] * 2


def test_many_search_types_and_a_hot_plate(spark, sf0001):
    # Made-up variety: 1,000 search types, and a third of the stops on one plate.
    stops = load_stops(spark, sf0001).withColumns({
        "search_type": F.concat(F.lit("search "), (F.col("id") % 1000).cast("string")),
        "vehicle_number": F.when(F.col("id") % 3 == 0, "HOT 1").otherwise(F.col("vehicle_number")),
    })
    trained = C.train_predictor(stops, "stop_outcome")
    assert trained.test_accuracy >= trained.baseline_accuracy
    counted = C.with_plate_counts(stops, stops, "id")
    expected = dict(C.plate_counts(stops).collect())
    rows = counted.select(C.canonical_plate("vehicle_number"), "plate_stops").collect()
    assert len(rows) == stops.count()
    assert all(n == expected.get(plate) for plate, n in rows)
