"""Remove passages that occur more than once in a corpus.

Recurring passages are confirmed in two exchanges of packed hashes: first of a
few anchor phrases per text, then of the windows around anchors that recur. The
documents are dealt into chunks, and every chunk sends each hash at most twice,
so a passage in a third of all texts weighs no more than others. What recurs in
a chunk is compiled into its own Aho-Corasick automaton, which then reads the
documents of the chunk and marks every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.hashing import is_member, sequence_hashes, word_hashes

ANCHOR_WORDS = 12
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PACKED = "bucket int, chunks binary, hashes binary"


def anchor_positions(phrases: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` phrases, where its smallest hash stands.

    The leftmost of equals counts, so equal windows choose the same phrase.
    """
    lowest = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(phrases), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[:span - width], lowest[width - span:])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def split_at(changes: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where a sorted column changes, and the bytes of each column between those places."""
    starts = np.flatnonzero(np.diff(changes, prepend=-1))
    return starts, *([part.tobytes() for part in np.split(c, starts[1:])] if len(starts) else [] for c in columns)


def packed(hashes: np.ndarray, chunks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row per receiving bucket with its hashes and who sent them, each hash at most twice by a chunk."""
    to = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((hashes, to << 32 | chunks))
    hashes, chunks, to = hashes[order], chunks[order].astype(np.uint32), to[order]
    third = np.zeros(len(hashes), bool)
    third[2:] = (hashes[2:] == hashes[:-2]) & (chunks[2:] == chunks[:-2])
    hashes, chunks, to = hashes[~third], chunks[~third], to[~third]
    starts, hash_parts, chunk_parts = split_at(to, hashes, chunks)
    return pa.RecordBatch.from_arrays(
        [pa.array(to[starts], pa.int32()), pa.array(chunk_parts, pa.binary()), pa.array(hash_parts, pa.binary())],
        names=["bucket", "chunks", "hashes"],
    )


def recurring(sent: DataFrame, buckets: int) -> DataFrame:
    """To each chunk, which of the hashes it sent were sent more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_parts, chunk_parts = [], []
        for batch in batches:
            chunk_parts += [np.frombuffer(part, np.uint32) for part in batch.column(1).to_pylist()]
            hash_parts += [np.frombuffer(part, np.uint64) for part in batch.column(2).to_pylist()]
        if not hash_parts:
            return
        hashes, chunks = np.concatenate(hash_parts), np.concatenate(chunk_parts).astype(np.int64)
        order = np.argsort(hashes)
        hashes, chunks = hashes[order], chunks[order]
        same = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
        again = same[1:] | same[:-1]
        hashes, chunks = hashes[again], chunks[again]
        order = np.argsort(chunks, kind="stable")
        starts, parts = split_at(chunks[order], hashes[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunks[order][starts], pa.int32()), pa.array(parts, pa.binary())], names=["chunk", "hashes"]
        )

    return sent.repartition(buckets, "bucket").mapInArrow(find, "chunk int, hashes binary")


def known(table: pa.Table) -> np.ndarray:
    """The hashes a chunk was told of, sorted."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(p, np.uint64) for p in table["hashes"].to_pylist())]))


def word_symbols(words: np.ndarray) -> np.ndarray:
    """Two symbols per word: 6 bits of its hash, then 24 more above them.

    The automaton looks through a state's transitions one by one, so they must be
    few even where thousands of passages begin.
    """
    first, second = words & np.uint64(63), (words >> np.uint64(6) & np.uint64(0xFFFFFF)) + np.uint64(64)
    return np.column_stack([first, second]).astype(np.int64)


def compile_passages(texts: list[np.ndarray], recurs: list[np.ndarray], window: int) -> ahocorasick.Automaton:
    """An automaton over sequences of words that finds every recurring passage.

    A passage longer than the window is cut into windows that cover it.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for symbols, starts in zip(texts, recurs):
        edges = np.flatnonzero(np.diff(starts.astype(np.int8), prepend=0, append=0))
        for first, end in edges.reshape(-1, 2).tolist():
            for start in [*range(first, end - 1, window), end - 1]:
                automaton.add_word(tuple(symbols[start:start + window].ravel().tolist()))
    automaton.make_automaton()
    return automaton


def covered_words(automaton: ahocorasick.Automaton, symbols: np.ndarray) -> np.ndarray:
    """Which words of a text lie in an occurrence of a passage."""
    change = np.zeros(len(symbols) + 1, np.int64)
    for last, length in automaton.iter(tuple(symbols.ravel().tolist())):
        end = (last + 1) // 2
        change[end - length // 2] += 1
        change[end] -= 1
    return np.cumsum(change[:-1]) > 0


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the white space that follows them."""
    if not removed.any():
        return text
    starts = [match.start() for match in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0)).tolist()
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Cut out every passage of at least `window` words that also starts elsewhere.

    Words are separated by ASCII white space. A word goes if any `window`
    consecutive words around it also start at another place of the corpus, the
    same document included; all copies go. Returns all columns of `documents`
    with the rest of each `text`, and adds `n_words` and `n_removed`, replacing
    columns of these names.

    Null texts stay null with 0 words; texts shorter than the window are
    unchanged. Repeated rows and ids are documents of their own. Hashes have 64
    bits: among n windows about n * n / 2**65 may be taken for repeats wrongly.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window has at least {ANCHOR_WORDS} words")
    width = window - ANCHOR_WORDS + 1
    buckets = n_chunks = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.drop("n_words", "n_removed")
    columns = documents.columns
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int").alias("__chunk"), *columns
    )

    def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's anchor: its place and its hash."""
        phrases = sequence_hashes(words, ANCHOR_WORDS)
        if len(phrases) < width:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        places = anchor_positions(phrases, width)
        return places, phrases[places]

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                places, hashes = anchors(word_hashes((text or b"").split()))
                found.append(hashes[np.diff(places, prepend=-1) > 0])
            if found:
                chunks = np.repeat(batch.column(0).to_numpy().astype(np.int64), list(map(len, found)))
                yield packed(np.concatenate(found), chunks, buckets)

    def send_windows(texts: pa.Table, anchors_known: pa.Table) -> pa.Table:
        recurring_anchors, found = known(anchors_known), [np.empty(0, np.uint64)]
        for text in texts["text"].cast(pa.binary()).to_pylist() if len(recurring_anchors) else ():
            words = word_hashes((text or b"").split())
            found.append(sequence_hashes(words, window)[is_member(anchors(words)[1], recurring_anchors)])
        chunk = texts["__chunk"][0].as_py() if texts.num_rows else 0
        hashes = np.concatenate(found)
        return pa.Table.from_batches([packed(hashes, np.full(len(hashes), chunk), buckets)])

    def remove(texts: pa.Table, windows_known: pa.Table) -> pa.Table:
        recurring_windows, original = known(windows_known), texts["text"].cast(pa.binary()).to_pylist()
        hashed = [word_hashes((text or b"").split()) for text in original]
        recurs = [is_member(sequence_hashes(words, window), recurring_windows) for words in hashed]
        symbols = [word_symbols(words) for words in hashed]
        automaton = compile_passages(symbols, recurs, window)
        # A text without a recurring window holds no passage, so the automaton needn't read it.
        removed = [
            covered_words(automaton, sequence) if starts.any() else np.zeros(len(sequence), bool)
            for sequence, starts in zip(symbols, recurs)
        ]
        kept = [text and without_words(text, marks) for text, marks in zip(original, removed)]
        result = texts.drop_columns("__chunk")
        result = result.set_column(columns.index("text"), "text", pa.array(kept, pa.binary()).cast(pa.string()))
        result = result.append_column("n_words", pa.array(list(map(len, removed)), pa.int64()))
        return result.append_column("n_removed", pa.array([int(marks.sum()) for marks in removed], pa.int64()))

    chunks = dealt.groupBy("__chunk")
    recurring_anchors = recurring(dealt.select("__chunk", "text").mapInArrow(send_anchors, PACKED), buckets)
    windows = chunks.cogroup(recurring_anchors.groupBy("chunk")).applyInArrow(send_windows, PACKED)
    schema = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return chunks.cogroup(recurring(windows, buckets).groupBy("chunk")).applyInArrow(remove, schema)
