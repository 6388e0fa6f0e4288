"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so a text falls into groups wherever tokens of
both end at one place. Tokens of the two sides are linked where their bytes overlap,
and a pair of ids counts in how many documents it is linked.

Most tokens of one vocabulary that have a twin with the same bytes in the other meet
just that twin. An identity map from id to id, made beforehand, turns those links
into additions to a vector as long as the vocabulary. Only the other pairs are
shuffled to be counted. Counts come back the same way: the vector, and the counts of
the pairs that make up most of the links, are small enough to hand to every task;
only links of rare pairs are joined with their counts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.packing import BYTE_SYMBOLS
from roadside.llm.storage import stored

# How byte-level BPE cuts a text before it merges bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SPACE = "▁"
OTHER_SPACE = re.compile(r"^\s|\s\s|\s$")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
BATCH_CHARS = 1_000_000
CACHED_CHARS = 3_000_000
HELD_PAIRS = 1 << 19

ALIGNED = (
    "row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "twins array<int>, twin_links array<int>, pairs array<long>, pair_links array<int>"
)


class Word(NamedTuple):
    """How one word and the space before it are cut: groups as text, linked pairs as 64-bit numbers."""

    groups: str
    pairs: bytes
    n_a: int
    n_b: int


CHANGED = Word("", b"", 0, 0)  # a tokenizer doesn't give the word back


class TokenizerPair:
    """Two tokenizers, the bytes of their tokens, and which tokens have the same bytes.

    `a` is the JSON file of a byte-level BPE, whose tokens are numbered in the order
    of their merges; `b` is a BPE model of sentencepiece with byte fallback, which
    puts a space before every text.

    No token of either spans a single space between two words but at its start, so a
    text is aligned word by word, and each word only once while it is remembered.
    """

    def __init__(self, a: str, b: bytes):
        symbols = {chr(symbol): byte for byte, symbol in BYTE_SYMBOLS.items()}
        definition = json.loads(a)
        special = {token["content"] for token in definition["added_tokens"]}
        ranks = {
            bytes(symbols.get(symbol, ord(symbol) & 255) for symbol in token): number
            for token, number in definition["model"]["vocab"].items() if token not in special
        }
        self.encode_a = tiktoken.Encoding(
            "byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.bytes_a = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token

        pieces = sentencepiece.SentencePieceProcessor(model_proto=b)
        self.encode_b = pieces.encode
        numbers = range(pieces.get_piece_size())
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace(PIECE_SPACE, " ").encode()
            for number, piece in zip(numbers, map(pieces.id_to_piece, numbers))
        ]
        # Of a piece and a byte with the same bytes, texts hold the piece.
        number_of = {
            self.bytes_b[number]: number for number in sorted(numbers, key=pieces.is_byte, reverse=True)
            if not pieces.is_control(number) and not pieces.is_unknown(number)
        }
        self.twin = np.array([number_of.get(token, -1) for token in self.bytes_a], np.int64)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens], np.int64) for tokens in (self.bytes_a, self.bytes_b))
        # How a token is written inside its group and at its end.
        self.written_a = np.array([f"{n}{end}" for end in ",|" for n in range(len(self.bytes_a))], object)
        self.written_b = np.array([f"{n}{end}" for end in ",;" for n in range(len(self.bytes_b))], object)
        self.words: dict[str, Word] = {}
        self.n_cached = 0

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet."""
        ids_a = [self.encode_a(" " + word) for word in words]
        ids_b = self.encode_b(words, num_threads=1)
        for at, word in enumerate(words):
            expected = b" " + word.encode()
            self.n_cached += len(word)
            if not (
                b"".join(map(self.bytes_a.__getitem__, ids_a[at])) == expected
                == b"".join(map(self.bytes_b.__getitem__, ids_b[at]))
            ):
                ids_a[at] = ids_b[at] = []
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (ids_a, ids_b))
        a, b = (np.array([number for ids in side for number in ids], np.int64) for side in (ids_a, ids_b))
        # Words lie end to end; both sides cover the same bytes, so a place means the same in both.
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Between two neighbouring ends lies the overlap of one token of each side.
        overlaps = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, overlaps)] * len(self.bytes_b) + b[np.searchsorted(ends_b, overlaps)]
        word_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        last_pair = np.searchsorted(overlaps, word_ends, side="right")
        written, packed = self._written(a, b, ends_a, ends_b, group_ends), pairs.tobytes()
        start = first = 0
        for word, of_a, of_b, end in zip(words, n_a.tolist(), n_b.tolist(), (8 * last_pair).tolist()):
            stop = first + of_a + of_b
            self.words[word] = Word("".join(written[first:stop]), packed[start:end], of_a, of_b) if of_a else CHANGED
            start, first = end, stop

    def _written(self, a, b, ends_a, ends_b, group_ends) -> np.ndarray:
        """Each token as it is written, in the order `a1,a2|b1;a3|b2,b3;`."""
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        groups = np.arange(len(group_ends))
        written = np.empty(len(a) + len(b), object)
        before_a = np.searchsorted(group_b, groups)
        before_b = np.searchsorted(group_a, groups, side="right")
        written[np.arange(len(a)) + before_a[group_a]] = self.written_a[a + len(self.bytes_a) * np.isin(ends_a, group_ends)]
        written[np.arange(len(b)) + before_b[group_b]] = self.written_b[b + len(self.bytes_b) * np.isin(ends_b, group_ends)]
        return written

    def align(self, texts: list[str | None]) -> Iterator[list[Word]]:
        """The words of each text; none where it has no tokens."""
        if self.n_cached > CACHED_CHARS:
            self.words.clear()
            self.n_cached = 0
        cut = [
            [] if not text else SINGLE_SPACE.split(text) if OTHER_SPACE.search(text) else text.split(" ")
            for text in texts
        ]
        self.learn(list({word for words in cut for word in words} - self.words.keys()))
        for words in cut:
            aligned = list(map(self.words.__getitem__, words))
            yield [] if CHANGED in aligned else aligned


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: bytes) -> TokenizerPair:
    """The pair of this Python worker, which outlives a task."""
    return TokenizerPair(a, b)


def aligned_documents(documents: DataFrame, a: str, b: bytes) -> DataFrame:
    """Each document's digest of groups and its distinct links, see ALIGNED.

    `twins` are ids of A linked to the id of B with the same bytes; `pairs` are all
    other linked pairs as one number, the id of A times the size of B's vocabulary
    plus the id of B. `twin_links` and `pair_links` tell how often each is linked.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(a, b)
        for batch in batches:
            size = np.cumsum(batch["n_chars"].to_numpy()) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                columns = link_columns(both, part["text"].to_pylist())
                yield pa.RecordBatch.from_pydict({"row": part["row"], "doc_id": part["doc_id"], **columns})

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
    )
    return rows.mapInArrow(align, ALIGNED.format(id_type=id_type))


def link_columns(both: TokenizerPair, texts: list[str | None]) -> dict[str, pa.Array]:
    """The columns of ALIGNED after `doc_id`, one row per text."""
    numbers, distinct, links = [], [], []
    for words in both.align(texts):
        groups, pairs, n_a, n_b = zip(*words) if words else ((), (), (), ())
        written, linked = "".join(groups), np.frombuffer(b"".join(pairs), np.int64)
        digest = hashlib.sha256(written[:-1].encode()).hexdigest() if written else ""
        numbers.append((sum(n_a), sum(n_b), written.count(";"), len(linked), digest))
        for values, column in zip(np.unique(linked, return_counts=True), (distinct, links)):
            column.append(values)
    text = np.repeat(np.arange(len(texts)), [len(pairs) for pairs in distinct])
    pairs, links = np.concatenate(distinct), np.concatenate(links)
    id_a, id_b = np.divmod(pairs, len(both.bytes_b))
    is_twin = both.twin[id_a] == id_b

    def per_text(values: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
        starts = np.searchsorted(text[chosen], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values[chosen], kind))

    return dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(pa.array, zip(*numbers)))) | {
        "twins": per_text(id_a, is_twin, pa.int32()), "twin_links": per_text(links, is_twin, pa.int32()),
        "pairs": per_text(pairs, ~is_twin, pa.int64()), "pair_links": per_text(links, ~is_twin, pa.int32()),
    }


def twin_counts(aligned: DataFrame, n_ids: int) -> DataFrame:
    """`id_a` and `count`, the number of documents that link it to its twin.

    Every task adds up a vector as long as the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            counts += np.bincount(batch["twins"].flatten().to_numpy(), minlength=n_ids)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id_a": pa.array(seen, pa.int32()), "count": pa.array(counts[seen])})

    counts = aligned.select("twins").mapInArrow(count, "id_a int, count long")
    return counts.groupBy("id_a").agg(F.sum("count").alias("count"))


class HeldCounts(NamedTuple):
    """Counts that every task holds, and whether each is its id's highest: of all twins, and of common pairs."""

    of_twins: np.ndarray  # two rows, a column per id of A
    pairs: np.ndarray  # sorted
    of_pairs: np.ndarray  # two rows, a column per pair and an empty one

    def add_up(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """`count_sum` and `n_best` of each row's links, but for those that are left in `rare`."""
        twins, pairs, pair_links = (batch[name].flatten().to_numpy() for name in ("twins", "pairs", "pair_links"))
        of_twins = self.of_twins[:, twins] * batch["twin_links"].flatten().to_numpy()
        at = np.searchsorted(self.pairs, pairs)
        found = np.append(self.pairs, -1)[at] == pairs
        of_pairs = self.of_pairs[:, np.where(found, at, -1)] * pair_links
        starts = list_starts(batch["pairs"])
        rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(pair_links[~found])], ["pair", "links"])
        rare_starts = np.concatenate([[0], np.cumsum(~found)])[starts]
        count_sum, n_best = summed(of_twins, list_starts(batch["twins"])) + summed(of_pairs, starts)
        return {
            "count_sum": pa.array(count_sum), "n_best": pa.array(n_best),
            "rare": pa.ListArray.from_arrays(pa.array(rare_starts, pa.int32()), rare),
        }


def list_starts(lists: pa.ListArray) -> np.ndarray:
    """Where each row's values start in the flattened column, and where the last ends."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of each run of columns."""
    return np.diff(np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))[:, starts], axis=1)


def hold_counts(counted: DataFrame, n_ids: int, held_pairs: int) -> tuple[HeldCounts, DataFrame]:
    """The counts of twins and common pairs for every task, and the pairs that are left.

    Common is a pair with more than one `held_pairs`th of all counts; there can't be
    more than `held_pairs` of them.
    """
    total = counted.agg(F.sum(F.when(F.col("pair").isNotNull(), F.col("count")))).first()[0] or 0
    is_held = F.col("pair").isNull() | (F.col("count") * held_pairs > total)
    held = counted.filter(is_held).select("pair", "id_a", "count", F.col("best").cast("long")).toArrow()
    is_twin = pyarrow.compute.is_null(held["pair"])
    twins, pairs = held.filter(is_twin), held.filter(pyarrow.compute.invert(is_twin)).sort_by("pair")
    of_twins = np.zeros((2, n_ids), np.int64)
    of_twins[:, twins["id_a"].to_numpy()] = twins["count"].to_numpy(), twins["best"].to_numpy()
    of_pairs = np.array([[*pairs["count"].to_numpy(), 0], [*pairs["best"].to_numpy(), 0]], np.int64)
    return HeldCounts(of_twins, pairs["pair"].to_numpy().astype(np.int64), of_pairs), counted.filter(~is_held)


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are.

    `documents` has `doc_id` and `text`; the files are those that TokenizerPair takes.
    Returns a row per row: `doc_id`, the tokens `n_a` and `n_b`, `n_groups`, `n_links`,
    `n_best` (links whose pair is in as many documents as any pair of its id of A),
    `count_sum` (over links, the documents that hold their pair) and `groups_sha256`.

    Null and empty texts, and texts that a tokenizer doesn't give back unchanged,
    have no tokens: all zeros and ''. A repeated row is a document each time. A very
    long text takes memory in proportion to itself. No rows give no rows.
    """
    with open(a_file, encoding="utf-8") as file:
        a = file.read()
    with open(b_file, "rb") as file:
        b = file.read()
    both = tokenizer_pair(a, b)
    n_ids = len(both.bytes_a)
    aligned = stored(aligned_documents(documents, a, b))

    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    pairs = pairs.withColumn("id_a", F.floor(F.col("pair") / len(both.bytes_b)).cast("int"))
    counted = stored(pairs.unionByName(twin_counts(aligned, n_ids).withColumn("pair", F.lit(None).cast("long"))))
    highest = counted.groupBy("id_a").agg(F.max("count").alias("highest"))  # a row per id of A at most
    counted = counted.join(F.broadcast(highest), "id_a").withColumn("best", F.col("count") == F.col("highest"))
    held, rest = hold_counts(counted, n_ids, held_pairs)
    known = documents.sparkSession.sparkContext.broadcast(held)

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = {name: batch[name] for name in ["row", *result]}
            yield pa.RecordBatch.from_pydict(kept | known.value.add_up(batch))

    types = dict(aligned.dtypes)
    looked_up = aligned.mapInArrow(look_up, ", ".join(
        [*(f"{name} {types[name]}" for name in ["row", *result]),
         "count_sum long", "n_best long", "rare array<struct<pair: long, links: int>>"]
    ))
    rare = looked_up.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(rest, "pair")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("count") * F.col("links")).alias("rare_sum"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
    )
    return looked_up.join(rare, "row", "left").fillna(0, ["rare_sum", "rare_best"]).select(
        *result[:5], (F.col("n_best") + F.col("rare_best")).alias("n_best"),
        (F.col("count_sum") + F.col("rare_sum")).alias("count_sum"), "groups_sha256",
    )
