"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its vectors modulo a power of two. So paragraphs may come in any order, and one
can be inserted or deleted by adding or subtracting its vector, without the rest of
the text.

A fingerprint is an array of 17 numbers modulo 2**56: the number of paragraphs and
16 sums. Each sum packs seven counters of eight bits, to which a paragraph adds -1, 0
or 1. The squares of the counters' differences tell about how many paragraphs two
texts don't share, as long as no counter differs by over 127 (some 2,000 paragraphs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = 16
COUNTERS = 7  # packed into each sum, eight bits apart
MODULUS_MASK = (1 << 56) - 1
LOWEST_BITS = sum(1 << (8 * n) for n in range(COUNTERS))
MIDDLE = LOWEST_BITS << 7  # 128 in every counter
# A cut after each line break, and after a sentence's end within a line.
PARAGRAPH_END = r"(?<=\n)|(?<=[.!?])(?=[ \t])"
HEX_DIGITS = 14


def paragraphs(text: Column) -> Column:
    """The text cut into paragraphs, separators included; none for a null or empty text.

    Long lines are cut at the ends of sentences too, so that a text without line
    breaks can still be compared in parts.
    """
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda part: part != "")


def fingerprint(parts: Column) -> Column:
    """The sum of the paragraphs' vectors; all zeros for no paragraphs."""
    hashes = F.transform(parts, lambda part: F.array(*[F.xxhash64(F.lit(seed), part) for seed in range(SUMS // 4)]))

    def counters(one: Column, n: int) -> Column:
        """Seven bits of a pair of hashes minus seven others."""
        pair, shift = divmod(n, 8)
        plus, minus = F.get(one, F.lit(2 * pair)), F.get(one, F.lit(2 * pair + 1))
        bits = F.lit(LOWEST_BITS)
        return F.shiftright(plus, shift).bitwiseAND(bits) - F.shiftright(minus, shift).bitwiseAND(bits)

    def add(total: Column, one: Column) -> Column:
        sums = [(F.get(total, F.lit(n + 1)) + counters(one, n)).bitwiseAND(F.lit(MODULUS_MASK)) for n in range(SUMS)]
        return F.array(F.get(total, F.lit(0)) + 1, *sums)

    return F.aggregate(hashes, F.array_repeat(F.lit(0).cast("long"), SUMS + 1), add)


def inserted(total: Column, parts: Column) -> Column:
    """The fingerprint of a text to which paragraphs were added."""
    return F.zip_with(total, fingerprint(parts), lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def deleted(total: Column, parts: Column) -> Column:
    """The fingerprint of a text from which paragraphs were taken."""
    return F.zip_with(total, fingerprint(parts), lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(total: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(total, lambda n: F.lpad(F.lower(F.hex(n)), HEX_DIGITS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """About which share of their paragraphs two texts have in common, from 0 to 1.

    Equal fingerprints give exactly 1, also those of two empty texts.
    """
    def squares(difference: Column) -> Column:
        moved = (difference + F.lit(MIDDLE)).bitwiseAND(F.lit(MODULUS_MASK))
        digits = [F.shiftright(moved, 8 * n).bitwiseAND(F.lit(255)) - 128 for n in range(COUNTERS)]
        return sum((digit * digit for digit in digits[1:]), digits[0] * digits[0])

    differences = F.slice(F.zip_with(a, b, lambda x, y: x - y), 2, SUMS)
    total = F.aggregate(differences, F.lit(0).cast("long"), lambda seen, difference: seen + squares(difference))
    # A paragraph moves each counter by a square of 1/2 on average.
    unshared = total * 2 / (SUMS * COUNTERS)
    either = F.greatest(F.get(a, F.lit(0)) + F.get(b, F.lit(0)), F.lit(1))
    return F.greatest(F.lit(0.0), 1 - unshared / either)


def fingerprint_documents(documents: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of `text` to every row; all other columns and rows stay.

    Null and empty texts have the fingerprint of no paragraphs. A very long text is
    summed up paragraph by paragraph. No rows give no rows.
    """
    return documents.withColumn(column, fingerprint(paragraphs(F.col("text"))))


def fingerprint_revisions(revisions: DataFrame) -> DataFrame:
    """Add `revised_fingerprint` to rows of `text`, its `fingerprint`, and `revised` text.

    `unchanged` tells how many characters at the start the two texts share. Only the
    paragraphs after them are hashed: the old ones are deleted, the new ones inserted.
    """
    same = F.greatest(F.size(paragraphs(F.left("text", "unchanged"))) - 1, F.lit(0))

    def rest(text: str) -> Column:
        return F.slice(paragraphs(F.col(text)), F.col("same") + 1, F.lit(1 << 30))

    return revisions.withColumn("same", same).withColumn(
        "revised_fingerprint", inserted(deleted(F.col("fingerprint"), rest("text")), rest("revised"))
    ).drop("same")
