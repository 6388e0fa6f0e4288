"""Learned predictors of a stop's outcome or violation (Spark MLlib).

Features are fields a form also carries: gender, age, race, search and its
type, drugs, duration, country, hour of day, plus how often the vehicle's
canonical plate appears among the stops. The labels and flags that give the
answer away (is_arrested, stop_outcome, violation, violation_raw) are never
features.

Training is split by id: ids divisible by 10 are the test rows, ids ending
in 1 validate the choice between the tree and the plain majority label, the
rest train. The chosen model predicts a label seen in training for every
form, and its test accuracy is reported beside the majority-label accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.functions import canonical_plate
from roadside.operators.predict import form_gender

CATEGORICAL = ["driver_gender", "driver_race", "search_type", "stop_duration", "country_name"]
NUMERIC = ["driver_age", "stop_hour", "search_flag", "drugs_flag", "plate_stops"]
TEST_EVERY = 10
VALIDATION_REMAINDER = 1
# A plate with more than this share of the rows is looked up without a shuffle.
HOT_SHARE = 0.001


@dataclass
class TrainedPredictor:
    """A fitted pipeline and its held-out figures.

    `model` is the tree, or a pipeline that always answers with the majority
    label; both are saved, loaded and applied in the same way.
    """

    label: str
    model: PipelineModel
    uses_tree: bool
    majority: str
    test_accuracy: float
    baseline_accuracy: float
    test_rows: int

    def predict(self, features: DataFrame, output: str) -> DataFrame:
        return self.model.transform(features).select("request_id", F.col("_predicted").alias(output))


def plate_counts(stops: DataFrame) -> DataFrame:
    """Stops per canonical plate (one row per plate)."""
    return (
        stops.select(canonical_plate("vehicle_number").alias("_plate"))
        .filter(F.col("_plate").isNotNull())
        .groupBy("_plate")
        .agg(F.count(F.lit(1)).cast("double").alias("plate_stops"))
    )


def constant_model(label: str) -> PipelineModel:
    """A pipeline that predicts the same label for every row."""
    quoted = label.replace("\\", "\\\\").replace("'", "\\'")
    return PipelineModel([SQLTransformer(statement=f"SELECT *, '{quoted}' AS _predicted FROM __THIS__")])


def with_plate_counts(rows: DataFrame, stops: DataFrame, row_id: str) -> DataFrame:
    """Add `plate_stops`, how often the row's plate appears among the stops.

    At most 1 / HOT_SHARE plates can hold more than HOT_SHARE of the stops;
    their counts are broadcast. Other plates are joined by a shuffle, in which
    rows of hot or unknown plates get a key of their own and so spread evenly.
    """
    counts = plate_counts(stops)
    hot = counts.filter(F.col("plate_stops") > HOT_SHARE * stops.count()).withColumnRenamed(
        "plate_stops", "_hot_stops"
    )
    looked_up = rows.withColumn("_plate", canonical_plate("vehicle_number")).join(
        F.broadcast(hot), "_plate", "left"
    )
    alone = F.col("_hot_stops").isNotNull() | F.col("_plate").isNull()
    own_key = F.concat(F.lit("-"), F.col(row_id).cast("string"))  # canonical plates have no "-"
    return (
        looked_up.withColumn("_plate", F.when(alone, own_key).otherwise(F.col("_plate")))
        .join(counts, "_plate", "left")
        .withColumn("plate_stops", F.coalesce("_hot_stops", "plate_stops"))
        .drop("_plate", "_hot_stops")
    )


def _features(joined: DataFrame) -> DataFrame:
    """Feature columns; unknown numbers become -1 and unknown texts '(missing)'."""
    unknown = F.lit(-1.0)
    return joined.withColumns(
        {
            "driver_gender": F.coalesce(form_gender("driver_gender"), F.lit("(missing)")),
            "driver_age": F.coalesce(F.col("driver_age").cast("double"), unknown),
            "stop_hour": F.coalesce(F.hour("stop_time").cast("double"), unknown),
            "search_flag": F.coalesce(F.col("search_conducted").cast("double"), unknown),
            "drugs_flag": F.coalesce(F.col("drugs_related_stop").cast("double"), unknown),
            "plate_stops": F.coalesce(F.col("plate_stops"), F.lit(0.0)),
            **{
                c: F.coalesce(F.col(c), F.lit("(missing)"))
                for c in CATEGORICAL
                if c != "driver_gender"
            },
        }
    )


def _pipeline(train: DataFrame, labels: list[str]) -> Pipeline:
    """The steps to fit; the tree gets a bin for every category, however many there are."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"_{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    ).fit(train)
    most_categories = max(len(values) for values in indexer.labelsArray) + 1  # one for unseen values
    assembler = VectorAssembler(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL] + NUMERIC,
        outputCol="_features",
        handleInvalid="keep",
    )
    tree = DecisionTreeClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        maxDepth=6,
        maxBins=max(256, most_categories),
        minInstancesPerNode=50,
        minInfoGain=1e-4,
        seed=7,
    )
    back = IndexToString(inputCol="_prediction", outputCol="_predicted", labels=labels)
    return Pipeline(stages=[indexer, assembler, tree, back])


def train_predictor(stops: DataFrame, label: str) -> TrainedPredictor:
    """Fit a tree for `label` on training ids; keep it unless the majority label does better.

    The feature rows are persisted (memory, spilling to disk) while the
    indexers, the tree and the scoring pass reuse them, and released after.
    """
    labelled = stops.filter(F.col(label).isNotNull())
    examples = _features(with_plate_counts(labelled, stops, "id")).select(
        (F.col("id") % TEST_EVERY).alias("_bucket"), label, *CATEGORICAL, *NUMERIC
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = examples.filter(~F.col("_bucket").isin(0, VALIDATION_REMAINDER))
        label_index = StringIndexer(inputCol=label, outputCol="_label").fit(train)
        labels = list(label_index.labels)
        majority = (
            train.groupBy(label).count().orderBy(F.col("count").desc(), F.col(label)).first()[0]
        )
        model = _pipeline(train, labels).fit(label_index.transform(train))
        held_out = model.transform(examples.filter(F.col("_bucket").isin(0, VALIDATION_REMAINDER)))
        valid = F.col("_bucket") == VALIDATION_REMAINDER
        test = F.col("_bucket") == 0
        tree_ok = F.col(label) == F.col("_predicted")
        prior_ok = F.col(label) == F.lit(majority)
        r = held_out.agg(
            F.count_if(valid & tree_ok).alias("tree_valid"),
            F.count_if(valid & prior_ok).alias("prior_valid"),
            F.count_if(test).alias("n_test"),
            F.count_if(test & tree_ok).alias("tree_test"),
            F.count_if(test & prior_ok).alias("prior_test"),
        ).first()
    finally:
        examples.unpersist()
    use_tree = r["tree_valid"] >= r["prior_valid"]
    n_t = int(r["n_test"])
    ok_t = r["tree_test"] if use_tree else r["prior_test"]
    return TrainedPredictor(
        label=label,
        model=model if use_tree else constant_model(majority),
        uses_tree=use_tree,
        majority=majority,
        test_accuracy=ok_t / n_t if n_t else 0.0,
        baseline_accuracy=r["prior_test"] / n_t if n_t else 0.0,
        test_rows=n_t,
    )


def form_features(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Features of submitted forms, with plate counts from the stops."""
    return _features(with_plate_counts(requests, stops, "request_id"))
