"""Link documents whose sets of word n-grams are alike, exactly.

Equal sets count as one. A set is cut into more parts than two linked sets can
differ in, so linked sets share a whole part, one of their rarest; documents with
such a part in common form clusters. A cluster is compared in tiles of one size band,
by bitmaps of the n-grams that several sets of the tile have. Where these are too many
for a bit each, the bitmaps bound every overlap from above, and what they can't rule out
is decided by intersecting the sorted n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.llm.components import connected_components
from roadside.llm.hashing import mixed, sequence_hashes, word_hashes
from roadside.llm.storage import stored

BAND_RATIO = 1.5
PACKED = "bucket int, hashes binary, sets binary, linked binary"


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams, A-Z in lower case; a shorter text is one."""
    words = word_hashes((text or b"").lower().split())
    return np.unique(sequence_hashes(words, min(n, max(len(words), 1))))


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


def bands(size: int, percent: int) -> list[int]:
    """The band of a set's size, and the next one if a linked set may lie there."""
    band = band_of(size)
    return [band] if band_of(max(size, size * 100 // percent)) == band else [band, band + 1]


def n_parts(band: int, percent: int) -> int:
    """Enough parts that sets linked in this band have an equal one that isn't empty.

    Linked sets of at most u n-grams differ in at most 2u(1-t)/(1+t) of them. A
    set of the smallest size that fills more parts than that is usual, not sure;
    `parts` looks after the others.
    """
    smallest, largest = BAND_RATIO**band * percent / 100, BAND_RATIO ** (band + 1)
    differing = allowed_difference(band, percent)
    count = differing + 1
    while count * (1 - math.exp(-smallest / count)) < 1.1 * differing + 1 and count < 4 * largest:
        count += 1 + count // 16
    return count


def allowed_difference(band: int, percent: int) -> int:
    return int(2 * BAND_RATIO ** (band + 1) * (100 - percent) / (100 + percent))


def parts(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the filled parts of a set, band by band; and how many there are and are needed.

    At most the allowed difference of parts can differ between linked sets. So
    they have one in common among one more than that, if both leave out those
    that come last in any order that holds for all sets. If a set fills too few
    parts, all are needed and its single n-grams are added: of two linked sets
    either one fills enough, or both have them.
    """
    found, counts = [], []
    for band in bands(len(grams), percent):
        count = n_parts(band, percent)
        place = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        salt = np.uint64(band) << np.uint64(40)
        found.append(mixed(np.add.reduceat(mixed(grams), starts) + (place[starts] | salt)))
        needed = allowed_difference(band, percent) + 1
        counts.append((len(starts), min(needed, len(starts))))
        if len(starts) < needed:
            found.append(mixed(grams + salt))
            counts.append((len(grams), len(grams)))
    return np.concatenate(found), np.array(counts, np.int64)


def pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distinct pairs of different sets."""
    both = np.column_stack([a, b])[a != b]
    return np.unique(both, axis=0) if len(both) else both


def to_first(hashes: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once with its smallest set, and pairs of that set with the others that have the hash."""
    order = np.lexsort((sets, hashes))
    hashes, sets = hashes[order], sets[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
    firsts = np.repeat(sets[starts], np.diff(np.append(starts, len(hashes))))
    return hashes[starts], sets[starts], pairs(sets, firsts)


def by_bucket(hashes: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """The buckets that hashes belong to, and the bytes of each column for each of them."""
    to = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    starts = np.flatnonzero(np.diff(to[order], prepend=-1))
    cut = [[x.tobytes() for x in np.split(c[order], starts[1:])] if len(starts) else [] for c in columns]
    return pa.array(to[order][starts], pa.int32()), [pa.array(c, pa.binary()) for c in cut]


def joined(values: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash above its first 32 bits, which are all that is sent to be counted."""
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def rarest_parts(parts: np.ndarray, counts: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Which parts are among the needed rarest of their set and band; equals go by hash."""
    lengths, needed = counts.T
    group = np.repeat(np.arange(len(counts)), lengths)
    order = np.lexsort((parts, uses, group))
    chosen = np.empty(len(parts), bool)
    chosen[order] = np.arange(len(parts)) - np.repeat(np.cumsum(lengths) - lengths, lengths) < np.repeat(needed, lengths)
    return chosen


def sets_with_common_parts(sets: DataFrame, buckets: int) -> DataFrame:
    """Pairs (`a`, `b`) that connect all sets with a common part among their rarest, few per set.

    The sets are dealt into chunks. First each chunk learns how many sets of the
    corpus use its parts. Then it sends the rare ones that others use as well. So
    texts that only quote the same passages stay apart. Each chunk sends a part
    once, so one that very many sets share is no heavier than others.
    """

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(np.unique(batch.column(1).to_numpy(), return_index=True)[1]))

    def distinct_sets(chunk: pa.Table) -> pa.Table:
        return chunk.take(pa.array(np.unique(chunk["set_id"].to_numpy(), return_index=True)[1]))

    def send_to_count(chunk: pa.Table) -> pa.Table:
        hashes, uses = np.unique(joined(distinct_sets(chunk)["parts"].to_pylist(), np.uint64), return_counts=True)
        to, columns = by_bucket(hashes, buckets, (hashes >> np.uint64(32)).astype(np.uint32), uses.astype(np.uint32))
        chunks = pa.array(np.full(len(to), chunk["chunk"][0].as_py()), pa.int32())
        return pa.table([to, chunks, *columns], names=["bucket", "chunk", "hashes", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        if not rows:
            return
        to, chunks, hashes, uses = zip(*rows)
        lengths = [len(h) // 4 for h in hashes]
        keys = np.repeat(np.array(to, np.uint64) << np.uint64(32), lengths) | joined(hashes, np.uint32)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) > 0]))
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(
            np.add.reduceat(joined(uses, np.uint32)[order].astype(np.int64), starts), np.diff(np.append(starts, len(keys)))
        )
        ends = np.cumsum(lengths)
        for chunk, end, length in zip(chunks, ends, lengths):
            own, total = keys[end - length:end], totals[end - length:end]
            if (total > 1).any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk], pa.int32()), pa.array([own[total > 1].tobytes()]), pa.array([total[total > 1].tobytes()])],
                    names=["chunk", "keys", "totals"],
                )

    def send_rare(chunk: pa.Table, shared: pa.Table) -> pa.Table:
        chunk = distinct_sets(chunk)
        hashes = joined(chunk["parts"].to_pylist(), np.uint64)
        counts = [np.frombuffer(c, np.int64).reshape(-1, 2) for c in chunk["counts"].to_pylist()]
        keys, totals = joined(shared["keys"].to_pylist(), np.uint64), joined(shared["totals"].to_pylist(), np.int64)
        if not len(keys) or not len(hashes):
            return pa.table([[], [], [], []], schema=pa.schema(
                [("bucket", pa.int32()), ("hashes", pa.binary()), ("sets", pa.binary()), ("linked", pa.binary())]
            ))
        order = np.argsort(keys)
        own = short_keys(hashes, buckets)
        at = np.minimum(np.searchsorted(keys[order], own), len(keys) - 1)
        uses = np.where(keys[order][at] == own, totals[order][at], 1)
        sent = rarest_parts(hashes, np.concatenate(counts), uses) & (uses > 1)
        owners = np.repeat(chunk["set_id"].to_numpy(), [c[:, 0].sum() for c in counts])
        hashes, firsts, linked = to_first(hashes[sent], owners[sent])
        to, columns = by_bucket(hashes, buckets, hashes, firsts)
        passed = pa.array([linked.tobytes(), *[b""] * len(to)][:len(to)], pa.binary())
        return pa.table([to, *columns, passed], names=["bucket", "hashes", "sets", "linked"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: list[list[bytes]] = [[], [], []]
        for batch in batches:
            for column, values in zip(received, batch.columns[1:]):
                column += values.to_pylist()
        hashes, firsts, linked = (joined(c, t) for c, t in zip(received, (np.uint64, np.int64, np.int64)))
        both = np.concatenate([linked.reshape(-1, 2), to_first(hashes, firsts)[2].reshape(-1, 2)])
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    dealt = sets.select(F.pmod(F.xxhash64("set_id"), F.lit(buckets)).cast("int").alias("chunk"), "set_id", "counts", "parts")
    chunks = dealt.mapInArrow(once, dealt.schema).groupBy("chunk")
    to_count = chunks.applyInArrow(send_to_count, "bucket int, chunk int, hashes binary, uses binary")
    shared = to_count.repartition(buckets, "bucket").mapInArrow(count, "chunk int, keys binary, totals binary")
    rare = chunks.cogroup(shared.groupBy("chunk")).applyInArrow(send_rare, PACKED)
    return rare.repartition(buckets, "bucket").mapInArrow(join, "a long, b long").distinct()


def linked_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect everything alike in one tile, searched group by group.

    Only n-grams that several sets of the tile have can overlap. A set with too few of
    them is linked with nothing here, so it isn't compared at all. Each of these n-grams
    has a bit of its own, the most used ones first, unless there are very many. Sets
    already reached need no comparison with each other, so a large group of near copies
    costs one comparison each.
    """
    sizes = np.array(list(map(len, sets)))
    grams = np.sort(np.concatenate(sets))
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    uses = np.diff(np.append(starts, len(grams)))
    common, uses = grams[starts[uses > 1]], uses[uses > 1]
    if not len(common):
        return
    width = 64 * math.ceil(min(len(common), 16 * sizes.max()) / 64)
    place = np.empty(len(common), np.int64)
    place[np.argsort(-uses, kind="stable")] = np.arange(len(common)) % width
    bits, shared = np.zeros((len(sets), width // 64), np.uint64), np.zeros(len(sets), np.int64)
    for i, own in enumerate(sets):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        at = at[common[at] == own]
        row = np.zeros(width, bool)
        row[place[at]] = True
        bits[i], shared[i] = np.packbits(row).view(np.uint64), len(at)
    hidden = shared - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # n-grams whose bit another one has set
    left, waiting = np.flatnonzero(100 * shared >= percent * sizes), []
    rest = bits[left]
    while len(left):
        if not waiting:
            waiting, left, rest = [left[0]], left[1:], rest[1:]
        at = waiting.pop()
        needed = percent * (sizes[left] + sizes[at])  # overlap * (100 + percent) must reach this
        overlap = np.bitwise_count(rest & bits[at]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[left], hidden[at])
        alike = overlap * (100 + percent) >= needed
        if len(common) > width:  # the overlap may be less
            for i in np.flatnonzero(alike):
                alike[i] = len(np.intersect1d(sets[at], sets[left[i]], assume_unique=True)) * (100 + percent) >= needed[i]
        if alike.any():
            reached = left[alike]
            yield from ((ids[at], ids[other]) for other in reached)
            waiting += reached.tolist()
            left, rest = left[~alike], rest[~alike]


def near_duplicate_groups(documents: DataFrame, n: int, percent: int, tile_sets: int = 1000) -> DataFrame:
    """`doc_id`, `text_key`, `n_shingles` and `group` of each row; texts without words have no group.

    Rows with equal texts are in the same group, whatever their ids.
    """
    buckets = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, n) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            set_ids = [int(mixed(mixed(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
            found = [[part.tobytes() for part in parts(s, percent)] if len(s) else [None, None] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array(set_ids, pa.int64()), *(pa.array([f[i] for f in found], pa.binary()) for i in (0, 1))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "parts", "counts"],
            )

    id_type = dict(keyed.dtypes)["doc_id"]
    described = stored(keyed.mapInArrow(
        describe, f"doc_id {id_type}, text_key long, n_shingles long, set_id long, parts binary, counts binary"
    ))
    clusters = connected_components(sets_with_common_parts(described.filter("set_id is not null"), buckets))

    # One document stands for each set of a cluster.
    members = described.filter("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("d"), F.max("n_shingles").alias("size")
    ).join(clusters.withColumnsRenamed({"node": "set_id", "component": "cluster"}), "set_id")
    size_band = F.floor(F.log("size") / math.log(BAND_RATIO) + 1e-9)
    partner_band = F.floor(F.log(F.greatest("size", F.floor(F.col("size") * 100 / percent))) / math.log(BAND_RATIO) + 1e-9)
    members = stored(members.withColumn("band", F.explode(F.array_distinct(F.array(size_band, partner_band)))))
    blocks = members.groupBy("cluster", "band").agg(F.ceil(F.count("*") / tile_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    tiles = members.join(blocks, ["cluster", "band"]).withColumn("own", own).withColumn("other", F.explode(others)).select(
        F.col("d.doc_id").alias("doc_id"), F.col("d.text_key").alias("text_key"), "set_id",
        F.xxhash64("cluster", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
    )
    same = keyed["doc_id"].eqNullSafe(tiles["doc_id"]) & (keyed["text_key"].eqNullSafe(tiles["text_key"]))
    # The tiles grow with the corpus, so they are merged at every size, never broadcast.
    placed = keyed.join(tiles.hint("merge"), same).select("tile", "set_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in (b.column(0), b.column(1), b.column(2).cast(pa.binary())))))
        for _, tile in groupby(rows, key=itemgetter(0)):
            texts = {set_id: text for _, set_id, text in tile}
            if len(texts) > 1:
                links = list(linked_sets(list(texts), [shingles(text, n) for text in texts.values()], percent))
                a, b = zip(*links) if links else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    # Tiles are small but take long to compare, so their tasks aren't merged by size.
    links = placed.repartition(buckets, "tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")
    groups = connected_components(links.distinct()).withColumnsRenamed({"node": "set_id", "component": "group"})
    return described.join(groups, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group", "set_id").alias("group")
    )


def link_near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80, tile_sets: int = 1000) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if 100 * overlap >= `percent` * union of their sets
    of `n`-grams; groups are what links connect. Returns a row per row of
    `documents` with `doc_id`, `text_key`, `n_shingles` and `component_id`, the
    smallest `doc_id` of the group. `documents` has `doc_id` and `text`.

    Null texts and texts without words have no n-grams and are linked with
    nothing. Repeated rows are in the same group. A null id is never the smallest.
    N-grams are compared by 64-bit hashes.
    """
    grouped = near_duplicate_groups(documents, n, percent, tile_sets)
    smallest = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, unchanged: the one with the smallest id.

    A null id comes after all others, and of different texts under one id the one
    with the smallest digest stays. Of rows equal in id and text any one stays.
    Documents without words are all kept.
    """
    grouped = near_duplicate_groups(documents, n, percent).filter("group is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = grouped.groupBy("group").agg(F.min(row).alias("first"))
    rows = grouped.join(first, "group").groupBy("doc_id", "text_key").agg(
        F.first(row.eqNullSafe(F.col("first"))).alias("stays"), F.count("*").alias("copies")
    )
    # Most rows that stay have no equals, so they needn't be looked up.
    rows = stored(rows.filter("not stays or copies > 1").withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    # Columns are taken from their tables, since `documents` may have any others.
    same = documents["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(documents["text"]) == rows["key"])
    repeated = documents.join(rows.filter("stays"), same, "left_semi")
    one_each = repeated.dropDuplicates(["doc_id", "text"])
    return documents.join(rows, same, "left_anti").unionByName(one_each)
