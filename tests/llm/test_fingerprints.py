"""Fingerprints: what must be equal, what must differ, and what edits add up to."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadside.llm.fingerprints import (
    as_text, deleted, fingerprint, fingerprint_documents, fingerprint_revisions, inserted, likeness, paragraphs,
)


def made_up_text(rng: random.Random, n: int) -> str:
    return "".join(f"{' '.join(rng.choices('abcdefgh', k=6))}{rng.choice(['. ', '! ', chr(10)])}" for _ in range(n))


def test_equal_texts_and_reordered_paragraphs_have_equal_fingerprints(spark):
    lines = [f"line {n}\n" for n in range(50)]
    texts = ["".join(lines), "".join(lines), "".join(reversed(lines)), "".join(lines[:-1]), "".join([*lines, lines[0]]), None, "", "x"]
    rows = fingerprint_documents(spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id int, text string"))
    found = [row.f for row in rows.orderBy("doc_id").select(as_text(F.col("fingerprint")).alias("f")).collect()]
    assert found[0] == found[1] == found[2] and found[5] == found[6]
    assert len(set(found)) == 5


def test_paragraphs_hold_the_whole_text(spark):
    texts = [made_up_text(random.Random(7), 30), "...", "a.\n\nb?! c", "no end", " \n", "3.14 is. a number"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", paragraphs(F.col("text")).alias("p"))
    for row in rows.collect():
        assert "".join(row.p) == row.text and all(row.p)


def test_edits_add_up(spark):
    rng = random.Random(1)
    rows = []
    for n in [0, 1, 2, 5, 40, 3000]:
        text = made_up_text(rng, n)
        unchanged = len(text) * 2 // 3
        rows.append((text, unchanged, text[:unchanged] + made_up_text(rng, 3)))
    rows.append(("a. b", 2, "a.b"))
    edits = spark.createDataFrame(rows, "text string, unchanged int, revised string")
    found = fingerprint_revisions(fingerprint_documents(edits)).withColumn(
        "whole", fingerprint(paragraphs(F.col("revised")))
    )
    assert found.filter("revised_fingerprint != whole").count() == 0
    parts = F.array(F.lit("one"), F.lit("two"))
    back = found.select(deleted(inserted(F.col("whole"), parts), parts).alias("back"), "whole")
    assert back.filter("back != whole").count() == 0


def test_likeness_is_about_the_shared_part(spark):
    rng = random.Random(2)
    rows = []
    for shared in [0, 25, 50, 75, 100]:
        for _ in range(40):
            start = [made_up_text(rng, 1) for _ in range(100)]
            rows.append((shared / 100, "".join(start), "".join(start[:shared] + [made_up_text(rng, 1) for _ in range(100 - shared)])))
    texts = spark.createDataFrame(rows, "shared double, a string, b string")
    found = texts.withColumn("likeness", likeness(*(fingerprint(paragraphs(F.col(c))) for c in "ab")))
    for row in found.groupBy("shared").agg(F.avg("likeness").alias("mean"), F.min("likeness"), F.max("likeness")).collect():
        assert abs(row["mean"] - row.shared) < 0.1
        assert row.shared < 1 or row["min(likeness)"] == 1
