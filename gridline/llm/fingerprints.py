"""Document fingerprints as invertible Bloom lookup tables over paragraph digests.

Every digest of a text is added by exclusive or to one cell in each third of a small
table.  Subtracting the tables of two versions leaves only what differs.  A digest
carries a checksum, so a cell that holds a single one gives it away; taking it out of
its other cells uncovers more, until all differing digests are known.  Where that
gets stuck, larger tables are tried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph: a line, or each stretch of up to 16 words of a longer one.
PARAGRAPH = r"\S++(?:[ \t]++\S++){0,15}+"
#: Cells in each third of a table (powers of two), from the first attempt to the last.
WIDTHS = (4, 16, 64)
#: Digests expected in each of the tables that a larger text is spread over.
LOAD = 3
ROUNDS = 4
#: Low bits of a digest that check the others.
CHECK = (1 << 24) - 1


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftright(digest, 24)).bitwiseAND(F.lit(CHECK))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs, 40 bits and their checksum; none for null or blank texts."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    free = F.transform(found, lambda p: F.xxhash64(p).bitwiseAND(F.lit(~CHECK)))
    return F.array_distinct(F.transform(free, lambda d: d.bitwiseOR(_check(d))))


def _toggled(cell: Column, place: Column, digests: Column, width: int) -> Column:
    """A cell after adding or taking out those of ``digests`` that belong to it.

    Each third of the table places a digest by six bits of its own.
    """
    inside = place.bitwiseAND(F.lit(width - 1)).cast("long")
    first = F.shiftright(place, width.bit_length() - 1) * 6 + 40
    mine = lambda d: F.call_function("shiftright", d, first).bitwiseAND(F.lit(width - 1)) == inside
    return F.aggregate(digests, cell, lambda a, d: F.when(mine(d), a.bitwiseXOR(d)).otherwise(a))


def cells(digests: Column, width: int = WIDTHS[0]) -> Column:
    """The table of a set of digests: ``3 * width`` cells."""
    return F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), lambda c: _toggled(F.lit(0).cast("long"), c, digests, width))


def peeled(table: Column, width: int = WIDTHS[0]) -> Column:
    """All digests that a (subtracted) table holds; null if some stay hidden."""
    single = lambda c: (c != 0) & (c.bitwiseAND(F.lit(CHECK)) == _check(c))
    start = F.struct(table.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    step = lambda s, pure: F.when(F.size(pure) == 0, s).otherwise(F.struct(
        F.transform(s["cells"], lambda c, i: _toggled(c, i, pure, width)).alias("cells"),
        F.concat(s["found"], pure).alias("found")))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, _: _with(F.array_distinct(F.filter(s["cells"], single)), lambda pure: step(s, pure)),
        lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"]))


def _recovered(both: Column) -> Column:
    """Digests that stand once in ``both``, from the smallest table that gives them all.

    Adding the digests of two versions to one table subtracts their tables:
    what both hold goes out again.
    """
    attempts = [peeled(cells(both, width), width) for width in WIDTHS]
    # Two digests may share all cells even in the largest table; then they are counted directly.
    return F.coalesce(*attempts, F.filter(both, lambda d: F.size(F.filter(both, lambda e: e == d)) == 1))


def differing_digests(one: Column, two: Column) -> Column:
    """Digests that only one of two sets holds.

    Larger texts are spread over several tables by bits of their digests, in two
    steps so that the work per digest grows with the square root of their number.
    """
    part = lambda digests, bits, split, k: F.filter(digests, lambda d: F.pmod(F.shiftright(d, bits), split) == k)

    def spread(whole: Column) -> Column:
        both, split = whole["both"], whole["split"]
        parts = F.sequence(F.lit(0), split - 1)
        halves = F.transform(parts, lambda k: part(both, 0, split, k))
        return F.flatten(F.transform(halves, lambda h: F.flatten(F.transform(parts, lambda k: _with(part(h, 12, split, k), _recovered)))))

    split = F.greatest(F.ceil(F.sqrt((F.size(one) + F.size(two)) / LOAD)).cast("int"), F.lit(1))
    return _with(F.struct(F.concat(one, two).alias("both"), split.alias("split")), spread)


def fingerprint(digests: Column) -> Column:
    """The table of a text's digests as a string: their number, then every cell in hexadecimal digits."""
    return F.concat_ws("-", F.size(digests).cast("string"), F.transform(cells(digests), lambda c: F.hex(c)))


def likeness(one: Column, two: Column) -> Column:
    """Share of the digests of either text that both have; 1 for two texts without any."""
    every = lambda differing: F.size(one) + F.size(two) + differing
    share = lambda differing: F.when(every(differing) == 0, F.lit(1.0)).otherwise(1 - 2 * differing / every(differing))
    return _with(F.size(differing_digests(one, two)), share)
