"""The corpus operators on small made-up rows, compared with brute force or read back."""

from __future__ import annotations

import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadside.llm import near_duplicates, quality
from roadside.llm.archive import derive_records, derived_records
from roadside.llm.chats import format_reply_trees, linear_threads, read_learned, read_turns
from roadside.llm.components import connected_components
from roadside.llm.decontamination import drop_contaminated, find_overlaps
from roadside.llm.html import read_blocks
from roadside.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from roadside.llm.packing import OpenSequences, pack_documents
from roadside.llm.passages import remove_repeated_passages
from roadside.llm.quality import learn, score_quality, text_features
from roadside.llm.sharding import assign_shards, plan_slot_map, slotted_records
from roadside.llm.vector_search import nearest

COLUMNS = "doc_id long, text string, source string, chunk int"  # `chunk` might clash with inner names


def made_up_texts() -> list[tuple]:
    """Random words with copies, near copies, shared passages, repeats and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=45))
    texts += [f"{passage} {texts[0]}", f"{texts[1]}\n{passage}", " ".join(["again and"] * 40), texts[2], texts[2]]
    for text in texts[3:10]:
        copy = text.split()
        copy[len(copy) // 2] = "changed"
        texts.append(" ".join(copy))
    rows = [(i, text, "s", 1) for i, text in enumerate(texts)]
    return [*rows, (None, texts[4], None, None), (900, None, "s", 1), (901, "", "s", 1), (902, " \t\n", "s", 1), rows[5], rows[5]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_texts(), COLUMNS).repartition(5)


def words_of(text: str | None) -> list[str]:
    return (text or "").split()


def test_repeated_passages_equal_brute_force(spark, documents):
    rows, n = made_up_texts(), 35
    seen = Counter(tuple(w[i:i + n]) for _, t, *_ in rows for w in [words_of(t)] for i in range(len(w) - n + 1))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {j for i in range(len(words) - n + 1) if seen[tuple(words[i:i + n])] > 1 for j in range(i, i + n)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    result = remove_repeated_passages(documents)
    assert result.columns == [*documents.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in result.collect()) == expected


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, n, percent):
    rows = made_up_texts()
    sets = [{tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if (w := words_of(t)) else set() for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    found = link_near_duplicates(documents, n, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_edited_copies_are_told_apart_without_intersecting_sets(monkeypatch):
    made, ids = random.Random(5), range(150)
    edited = [set(range(400)) - {made.randrange(400) for _ in range(made.randrange(50))} for _ in ids]
    sets = [np.array(sorted(s | {1000 * (i + 1)}), np.uint64) for i, s in enumerate(edited)]
    group = list(ids)
    for a, b in itertools.combinations(ids, 2):
        if 100 * len(edited[a] & edited[b]) >= 90 * (len(edited[a] | edited[b]) + 2):
            group = [group[a] if g == group[b] else g for g in group]
    monkeypatch.setattr(near_duplicates.np, "intersect1d", None)
    found = list(ids)
    for a, b in near_duplicates.linked_sets(list(ids), sets, 90):
        found = [found[a] if g == found[b] else g for g in found]
    assert len(set(group)) > 1
    assert {frozenset(i for i in ids if group[i] == g) for g in group} == {frozenset(i for i in ids if found[i] == g) for g in found}


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    near = a.replace("a59", "changed")
    rows = [(1, a), (1, a), (2, near), (None, a), (2, b), (None, c), (None, c), (3, ""), (3, ""), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (None, c), (3, ""), (3, ""), (None, None)])


def test_columns_of_any_name_pass_the_near_duplicate_stage(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "a", "b", True, 1), (2, text, "c", "d", False, 2), (2, text, "c", "d", False, 2), (3, "other", "e", "f", True, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id string, `key` string, stays boolean, copies int")
    assert sorted(map(tuple, drop_near_duplicates(documents).collect())) == [rows[0], rows[3]]


def test_overlaps_equal_brute_force_with_short_items(spark, documents):
    rows = made_up_texts()
    items = [(1, " ".join(words_of(rows[0][1])[:14])), (2, rows[7][1].split()[0].upper()), (3, None), (4, "")]
    windows = [(i, w[j:j + k]) for i, t in items for w in [words_of((t or "").lower())] for k in [min(10, len(w))] if k for j in range(len(w) - k + 1)]
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        hits = [(i, range(at, at + len(x))) for i, x in windows for at in range(len(words)) if words[at:at + len(x)] == x]
        expected[doc_id, len(words), len({p for _, r in hits for p in r}), tuple(sorted({str(i) for i, _ in hits}))] += 1
    found = find_overlaps(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected


def test_documents_meet_a_phrase_of_many_items_once(spark):
    opening = "which of the following answers is the right one here"  # 10 words
    items = spark.createDataFrame([(i, f"{opening} number {i}") for i in range(300)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {opening}"), (2, f"{opening} number 7 {opening}"), (3, opening[6:])], "doc_id long, text string")
    found = {r.doc_id: r for r in find_overlaps(docs, items).collect()}
    assert [found[i].n_hit for i in (1, 2, 3)] == [10, 22, 0]
    assert [len(found[i]["items"]) for i in (1, 2, 3)] == [300, 300, 0]


def test_short_benchmark_items_reject_no_document(spark):
    long_item = "one two three four five six seven eight nine ten"
    rows = [(1, "yes it is the one"), (2, f"so {long_item} eleven"), (3, None)]
    items = spark.createDataFrame([(1, "yes"), (2, "the"), (3, long_item)], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_packing_has_no_gaps_and_keeps_all_tokens(documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(documents, tokenizer, sequence_length=64).collect()
    assert sum(p.piece == 0 for p in pieces) == len(made_up_texts())
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for piece in sequence:
            assert piece.offset == end and len(piece.ids) == 4 * piece.length
            end += piece.length
        assert end <= 64


def test_packed_ids_are_the_tokenizers_own(spark):
    rng = random.Random(9)
    parts = ["The", "straße", "ÉTÉ", "x1", "don't", "...", "日本", "a-b", "<|endoftext|>", "\u00a0", "\t", "e\u0301", "İ"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    found = {row.doc_id: np.frombuffer(row.ids, np.uint32).tolist() for row in packed.collect()}
    assert found == {at: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for at, text in enumerate(texts)}


def test_best_fit_takes_the_tightest_sequence_and_closes_the_fullest():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 2)] == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 8)]
    assert bins.place(9) == (3, 0) and bins.place(5) == (4, 0)  # the one with 1 free closed


def test_shards_are_even_and_rebalancing_moves_little(documents):
    records = slotted_records(documents, slots=64)
    first = plan_slot_map(records, 4)
    rows = assign_shards(records, first).collect()
    assert len(rows) == len(made_up_texts())
    for shard in range(4):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    old = {r.virtual_slot: r.shard for r in first.collect()}
    grown = {r.virtual_slot: r.shard for r in plan_slot_map(records, 5, previous=first).collect()}
    assert sum(old[s] != grown[s] for s in old) < len(old) / 2 and 4 in grown.values()


def test_chats_read_back_and_branches_rank(spark):
    # Made-up chat turns with control strings inside.
    odd = ["<|im_end|>", r"<\|im_sep|> </s>", "[INST] a [/INST]", None, "plain"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)]
    chats = format_reply_trees(linear_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    chat = chats.select(read_turns(F.col("formatted")).alias("t"), read_learned(F.col("formatted"), F.col("learned")).alias("l")).first()
    assert [turn.text for turn in chat.t] == [t or "" for t in odd]
    assert chat.l == odd[1]
    tree = [(1, 1, None, "user", "q", 0), (1, 2, 1, "assistant", "bad", 1), (1, 3, 1, "assistant", "good", 5)]
    best = format_reply_trees(spark.createDataFrame(tree, "tree_id int, node_id int, parent_id int, role string, text string, score int"))
    assert best.first().n_turns == 2 and "good" in best.first().formatted


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(150)] + [(500, None), (501, [float("nan")] * 8), (502, [None] * 8)]
    rows.append((503, rows[0][1]))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows if i < 500 or i == 503}
    expected = {
        (q, rank, i, -s) for q in whole if q % 20 == 0
        for rank, (s, i) in enumerate(sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5], 1)
    }
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 20 == 0, k=5, vectors_per_block=40, queries_per_block=3)
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()} == expected


def test_repeated_queries_lose_no_neighbours(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(20, [1.0, 0.0]), (20, [0.0, 1.0])] + [(i, [i / 64, (10 - i) / 64]) for i in range(1, 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors.filter("vec_id < 10"), F.col("vec_id") == 0, k=5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5)]
    found = nearest(vectors.filter("vec_id > 0"), F.col("vec_id") == 20, k=4).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 576), (2, 9, 576), (3, 2, 512), (4, 8, 512)]


@pytest.mark.parametrize("tags", ["<b>x", "<div>", "<li><b>x"])
def test_very_many_unclosed_tags_are_read_in_seconds(tags):
    start = time.monotonic()
    read_blocks(f"<article>{tags * 200_000}</p>")
    assert time.monotonic() - start < 60


def test_archive_records_refer_to_their_response():
    metadata, text = derived_records("<urn:x>", "http://a.org", "2024-01-01T00:00:00Z", "A: b", "<title>T</title><p>Hé</p>")
    assert "source-header: A: b" in metadata[-1] and "WARC-Refers-To: <urn:x>" in text[-1]
    head, block = text[-1].split("\r\n\r\n", 1)
    assert block == "Hé" and f"Content-Length: {len(block.encode())}" in head


def test_archive_records_keep_whole_links_and_the_archived_digest(spark):
    page = """<a href="/wiki/O'Reilly">a</a><a href="/wiki/O'Hara">b</a><a class=x href='/a b>c'>c</a>"""
    row = ("<urn:x>", "http://a.org", None, None, page, "sha1:ARCHIVED")
    columns = "record_id string, target_uri string, date string, headers string, payload string, payload_digest string"
    records = {r.record_type: r for r in derive_records(spark.createDataFrame([row], columns)).collect()}
    links = [line for line in records["metadata"].record.splitlines() if line.startswith("outlink")]
    assert links == ["outlink: /wiki/O'Reilly", "outlink: /wiki/O'Hara", "outlink: /a b>c"]
    assert all(r.source_payload_digest == "sha1:ARCHIVED" in r.record for r in records.values())


def test_archive_records_without_identifiers_stay_apart():
    records = [r for uri in ("http://a/1", "http://a/2") for r in derived_records(None, uri, None, None, "<title>A &amp; B</title>x")]
    assert len({record_id for _, _, record_id, *_ in records}) == 4
    assert "title: A & B" in records[0][-1]


def test_quality_examples_stay_within_their_bound(spark, monkeypatch):
    documents = spark.createDataFrame([(n % 50, f"text {n}", n) for n in range(2000)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(n, n % 2) for n in range(50)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "learn", lambda examples, marks: seen.append(len(examples)))
    quality.train_quality_model(documents, labels, max_examples=20)
    assert seen == [20]


def test_quality_model_learns_a_pairwise_rule_and_scores_odd_rows(spark):
    texts = [b"calm words of a plain text %d" % i if i % 2 else b"LOUD!! LOUD!! %d" % i for i in range(200)]
    model = learn([text_features(t, len(t)) for t in texts], np.arange(200) % 2.0)
    rows = [(1, "calm words again", 16), (2, "LOUD!! LOUD!!", 13), (3, None, None), (4, "", 0)]
    scores = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(rows, "doc_id int, text string, n_chars int"), model).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2] and 0 <= scores[3] <= 1 and 0 <= scores[4] <= 1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 120)}


def test_empty_tables_give_no_rows(documents):
    none = documents.limit(0)
    assert remove_repeated_passages(none).count() == 0
    assert link_near_duplicates(none).count() == 0
    assert find_overlaps(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
