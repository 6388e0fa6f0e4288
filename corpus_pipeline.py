"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack.

Each stage takes the documents that the one before kept and returns them in the
same columns; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.llm.decontamination import drop_contaminated
from roadside.llm.jobs import read_table, tokenizer_file
from roadside.llm.near_duplicates import drop_near_duplicates
from roadside.llm.packing import pack_documents
from roadside.llm.passages import remove_repeated_passages
from roadside.llm.quality import score_quality, train_quality_model
from roadside.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("predicted = 1").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap by 80% and more."""
    return drop_near_duplicates(docs, n=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that stand in several places."""
    kept = remove_repeated_passages(docs, window=50)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share 10 words in a row with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
