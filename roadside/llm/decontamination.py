"""Find benchmark passages in training documents by winnowing.

Of the k-gram hashes in every window of words only the smallest is a
fingerprint. Equal windows have equal fingerprints, so joining the fingerprints
of documents and benchmark items misses no shared window; each match is then
extended to the windows around it and compared word by word. Documents meet the
distinct windows of the benchmark, so a phrase that many items hold costs no more.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.llm.storage import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark fingerprints as a bitmap of fixed size; documents drop the others before they shuffle.
BITMAP_WORDS = 1 << 15


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, though the body uses it for every element."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, BETWEEN_WORDS), lambda word: word != "")


def between(first: int | Column, last: Column) -> Column:
    """The numbers from `first` to `last`; none if `last` is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def fingerprints(
    words: Column, window: int, gram: int, edge: str, wanted: Callable[[Column], Column] | None = None
) -> Column:
    """The winnowed k-grams of one text: `at`, `gram_hash` and `context`.

    A k-gram counts if it is the smallest in some window that holds it, ties
    included. `context` has the words of all windows around it; places beyond the
    text hold `edge`, which is no word. `wanted` may drop hashes early.
    """
    n_grams = window - gram + 1  # in a window

    def smallest(hashes: Column, at: Column) -> Column:
        own = F.get(hashes, at)
        starts = between(F.greatest(at - (n_grams - 1), F.lit(0)), F.least(at, F.size(hashes) - n_grams))
        return F.exists(starts, lambda start: F.array_min(F.slice(hashes, start + 1, n_grams)) == own)

    def select(hashes: Column) -> Column:
        def keep(at: Column) -> Column:
            found = smallest(hashes, at)
            return wanted(F.get(hashes, at)) & found if wanted else found

        def describe(at: Column) -> Column:
            around = F.sequence(at - (window - gram), at + (window - 1))
            context = F.transform(around, lambda i: F.coalesce(F.get(words, i), F.lit(edge)))
            return F.struct(at.alias("at"), F.get(hashes, at).alias("gram_hash"), context.alias("context"))

        return F.transform(F.filter(between(0, F.size(hashes) - 1), keep), describe)

    def gram_hashes(hashed: Column) -> Column:
        return F.transform(
            between(0, F.size(hashed) - gram), lambda at: F.xxhash64(*[F.get(hashed, at + i) for i in range(gram)])
        )

    hashed_words = F.transform(words, lambda word: F.xxhash64(word))
    return let(let(hashed_words, gram_hashes), select)


def bitmap_of(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test for membership in the `gram_hash` values: never misses one, sometimes takes another.

    The bitmap has a fixed size however many hashes there are.
    """
    place = F.pmod(F.shiftright("gram_hash", 6), F.lit(BITMAP_WORDS))
    rows = hashes.groupBy(place.alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(gram_hash & 63 as int))")))
    filled = dict(rows.collect())
    # One string literal, which the optimizer turns into one array.
    bits = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(BITMAP_WORDS))), ",").cast("array<bigint>")

    def contains(value: Column) -> Column:
        word = F.get(bits, F.pmod(F.shiftright(value, 6), F.lit(BITMAP_WORDS)).cast("int"))
        return F.getbit(word, value.bitwiseAND(63).cast("int")) == 1

    return contains


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """What each document shares with the benchmark.

    A shared window is `window` consecutive words of a benchmark item, or all
    words of a shorter one. Returns a row per row of `documents` with `doc_id`,
    `text_key` (a digest of the text), `n_words`, `n_hit` (words inside shared
    windows) and `items`, the sorted ids, as strings, of items with shared
    windows. `documents` has `doc_id` and `text`; `benchmark` has `item_id` and
    `text`; other columns are ignored.

    Null and empty texts have no words and share nothing. Rows with equal texts
    get equal results; ids may repeat or be null. A null item id counts for
    `n_hit` but isn't listed. Empty tables give no hits.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = stored(items.withColumn("window", F.least(F.size("words"), F.lit(window))))
    sizes = sorted(row[0] for row in items.select("window").distinct().collect())  # at most `window` numbers

    def item_prints(size: int) -> DataFrame:
        prints = fingerprints(F.col("words"), size, min(gram, size), " item")
        return items.filter(F.col("window") == size).select("item_id", F.inline(prints))

    def document_prints(words: Column, size: int) -> Column:
        prints = fingerprints(words, size, min(gram, size), " document", wanted[size])
        return F.transform(prints, lambda p: F.struct(F.lit(size).alias("window"), p["at"], p["gram_hash"], p["context"]))

    wanted = {size: bitmap_of(item_prints(size)) for size in sizes}
    none = F.array().cast("array<struct<window:int,at:int,gram_hash:bigint,context:array<string>>>")
    summary = let(
        words_of(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(none, *[document_prints(words, size) for size in sizes]).alias("prints"),
        ),
    )
    keyed = stored(
        documents.select("doc_id", text_key().alias("text_key"), summary.alias("s")).select("doc_id", "text_key", "s.*")
    )
    if not sizes:
        return keyed.drop("prints").withColumns(
            {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")}
        )

    def windows(prints: DataFrame, owner: str) -> DataFrame:
        """The windows around each fingerprint: `first`, the place of their first word, and `words`."""
        before = F.col("window") - F.least("window", F.lit(gram))  # words of the context before the fingerprint
        around = F.transform(F.sequence(F.lit(0), before), lambda start: F.struct(
            (F.col("at") - before + start).alias("first"), F.slice("context", start + 1, F.col("window")).alias("words")
        ))
        return prints.select(owner, F.inline(around))

    prints = reduce(DataFrame.unionByName, [item_prints(size).withColumn("window", F.lit(size)) for size in sizes])
    item_windows = stored(windows(prints, "item_id").select("item_id", "words").distinct())
    shared_prints = keyed.select("text_key", F.inline("prints")).join(
        prints.select("window", "gram_hash").distinct(), ["window", "gram_hash"], "left_semi"
    )
    hits = stored(windows(shared_prints, "text_key").join(item_windows.select("words").distinct(), "words").distinct())
    earlier = Window.partitionBy("text_key").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("text_key", "first", (F.col("first") + F.size("words")).alias("end"))
    covered = spans.withColumn("from", F.greatest("first", F.coalesce(F.max("end").over(earlier), "first")))
    n_hit = covered.groupBy("text_key").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    owners = hits.select("text_key", "words").distinct().join(item_windows, "words")
    listed = owners.groupBy("text_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = keyed.drop("prints").join(n_hit.join(listed, "text_key"), "text_key", "left")
    return found.withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))}
    )


def text_key() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no `window` words in a row with the benchmark, unchanged.

    Shorter items reject nothing: a word or a common phrase is no sign of a copy.
    Null and empty texts are kept.
    """
    long_items = benchmark.filter(F.size(words_of(F.col("text"))) >= window)
    overlaps = find_overlaps(documents, long_items, window)
    contaminated = overlaps.filter("n_hit > 0").select(F.col("text_key").alias("contaminated_key")).distinct()
    return documents.join(contaminated, text_key() == F.col("contaminated_key"), "left_anti")
