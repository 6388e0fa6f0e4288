"""Jobs that apply each operator to a whole table and return its full result.

Every job takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.llm.alignment import align_tokenizers
from roadside.llm.chats import format_reply_trees, linear_threads, read_learned, read_turns
from roadside.llm.decontamination import find_overlaps
from roadside.llm.near_duplicates import link_near_duplicates
from roadside.llm.packing import pack_documents
from roadside.llm.pages import extract_main_text
from roadside.llm.passages import remove_repeated_passages
from roadside.llm.quality import held_out, score_quality, train_quality_model
from roadside.llm.sharding import assign_shards, plan_slot_map, slotted_records, store_slot_map
from roadside.llm.vector_search import nearest
from roadside.session import fresh_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def assign_document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document and its place there, with near-equal bytes per shard."""
    records = slotted_records(read_table(spark, tables_dir, "documents"))
    slot_map = store_slot_map(plan_slot_map(records, shards), fresh_path(spark, "slot_maps"))
    return assign_shards(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted form."""
    chats = format_reply_trees(linear_threads(conversations))
    turns = F.transform(
        read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    )
    read_back = chats.withColumns(
        {"turns": turns, "learned_text": read_learned(F.col("formatted"), F.col("learned"))}
    )
    return read_back.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, is_query=F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = train_quality_model(documents, read_table(spark, tables_dir, "labels"))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    overlaps = find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return overlaps.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words and more are gone."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles that overlap by 90% and more."""
    documents = read_table(spark, tables_dir, "documents")
    return link_near_duplicates(documents, n=3, percent=90).drop("text_key")


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    documents = read_table(spark, tables_dir, "documents")
    return align_tokenizers(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
