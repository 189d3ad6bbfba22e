"""Fingerprints of texts that tell how much of two versions differs.

A text is read as a set of paragraph digests: lines, cut after every 16
words. Its first 16 words count singly, so that short texts can also be alike
in part. The digests go into an invertible Bloom lookup table (Goodrich and
Mitzenmacher, 2011), each into three cells that keep a count, the XOR of the
digests and the XOR of their checks. Cells of two versions subtract, which
leaves only the digests that differ, and peeling recovers them: a cell with a
single digest gives it away and frees its other cells. If peeling fails, a
larger table is tried. The fingerprint is one small table; texts are
compared in groups of a few digests with a table each, so that a failure costs
little. Stored fingerprints are compared in the same way, without the texts, as
long as few digests differ. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = r"\s*+(?:\S++[^\S\n]*+){1,16}+\n*+|\s++"
OPENING, WORD = r"^\s*+(?:\S++\s*+){1,16}+", r"\s*+\S++\s*+"
#: Digest bits that choose a cell in each of a table's three parts: in the fingerprint, and in the tables tried in turn.
FINGERPRINT_BITS = 3
CELL_BITS = (1, 2, 4, 7, 10, 14)
#: Digest bits below this one choose cells, those above it groups.
_GROUP_BIT = 42
ROUNDS = 10
#: Fields of a cell and their hexadecimal digits in a stored fingerprint.
_FIELDS = (("count", 4), ("digest", 16), ("check", 8))
GROUP_DIGESTS = 1


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; none for empty and null texts."""
    def pieces(x: Column) -> Column:
        rest = F.substring(x["text"], F.length(x["opening"]) + 1, F.length(x["text"]))
        return F.concat(F.regexp_extract_all(x["opening"], F.lit(WORD), F.lit(0)),
                        F.regexp_extract_all(rest, F.lit(PARAGRAPH), F.lit(0)))
    text = F.coalesce(text, F.lit(""))
    found = _once(F.struct(text.alias("text"), F.regexp_extract(text, OPENING, 0).alias("opening")), pieces)
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def _up(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _own(digests: Column, mask: Column, value: Column) -> Column:
    return F.filter(digests, lambda d: d.bitwiseAND(mask) == value)


def _marks(cell: Column, bits: Column) -> Column:
    """The digest bits that decide on a cell's part of the table, and their values in this cell."""
    part = F.call_function("shiftright", cell, bits) * bits
    low = _up(F.lit(1).cast("long"), bits) - 1
    return F.struct(_up(low, part).alias("mask"), _up(low.bitwiseAND(cell.cast("long")), part).alias("value"))


def _check(digest: Column) -> Column:
    """Tells a cell's single digest from the XOR of several."""
    return F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFFFF))


def _cell(marks: Column, count: Column, digest: Column, check: Column) -> Column:
    return F.struct(marks.alias("marks"), count.alias("count"), digest.alias("digest"), check.alias("check"))


def table(digests: Column, bits: Column) -> Column:
    """The lookup table of some digests, with three parts of 2**bits cells."""
    zero = F.lit(0).cast("long")
    cells = F.sequence(F.lit(0), _up(F.lit(3), bits) - 1)
    return F.transform(F.transform(cells, lambda i: _marks(i, bits)), lambda m: _once(
        _own(digests, m["mask"], m["value"]), lambda own: _cell(
            m, F.size(own), F.aggregate(own, zero, lambda c, d: c.bitwiseXOR(d)),
            F.aggregate(own, zero, lambda c, d: c.bitwiseXOR(_check(d))))))


def subtract(old: Column, new: Column) -> Column:
    """The cells that still differ after taking one table from another of the same size."""
    return _differ(F.zip_with(old, new, lambda a, b: _cell(a["marks"], a["count"] - b["count"], a["digest"].bitwiseXOR(b["digest"]),
                                                           a["check"].bitwiseXOR(b["check"]))))


def _differ(cells: Column) -> Column:
    return F.filter(cells, lambda c: (c["count"] != 0) | (c["digest"] != 0))


def peel(cells: Column) -> Column:
    """The digests that differ, with 1 for the old text's and -1 for the new one's; null if some can't be recovered."""
    kind = "array<struct<digest: bigint, times: int, check: bigint>>"

    def remove(cell: Column, found: Column) -> Column:
        marks = cell["marks"]
        own = F.filter(found, lambda d: d["digest"].bitwiseAND(marks["mask"]) == marks["value"])
        return _once(own, lambda ds: F.when(F.size(ds) == 0, cell).otherwise(F.aggregate(ds, cell, lambda c, d: _cell(
            marks, c["count"] - d["times"], c["digest"].bitwiseXOR(d["digest"]), c["check"].bitwiseXOR(d["check"])))))

    def peeled(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: c["count"].isin(1, -1) & (c["check"] == _check(c["digest"])))
        single = F.array_distinct(F.transform(single, lambda c: F.struct(
            c["digest"].alias("digest"), c["count"].alias("times"), c["check"].alias("check"))))
        return F.when(state["ended"], state).otherwise(_once(single, lambda found: F.struct(
            _differ(F.transform(state["cells"], lambda c: remove(c, found))).alias("cells"),
            F.concat(state["found"], found).alias("found"), (F.size(found) == 0).alias("ended"))))

    start = F.struct(cells.alias("cells"), F.array().cast(kind).alias("found"), F.lit(False).alias("ended"))
    return _once(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peeled),
                 lambda end: F.when(F.size(end["cells"]) == 0, end["found"]))


def recover(old: Column, new: Column, sizes: tuple[int, ...] = CELL_BITS) -> Column:
    """Digests that differ between two sets, from the smallest table that gives them all."""
    kind = "array<struct<digest: bigint, times: int, check: bigint>>"
    return F.aggregate(F.array(*map(F.lit, sizes)), F.lit(None).cast(kind), lambda found, bits: F.when(
        found.isNotNull(), found).otherwise(peel(subtract(table(old, bits), table(new, bits)))))


def recover_few(old: Column, new: Column) -> Column:
    """Like :func:`recover`, but a table of one cell comes first: it is enough where at most one digest differs."""
    kind = "array<struct<digest: bigint, times: int, check: bigint>>"
    zero = F.lit(0).cast("long")

    def summed(find) -> Column:
        return F.aggregate(new, F.aggregate(old, zero, lambda c, d: c.bitwiseXOR(find(d))), lambda c, d: c.bitwiseXOR(find(d)))
    cell = F.struct((F.size(old) - F.size(new)).alias("times"), summed(lambda d: d).alias("digest"), summed(_check).alias("check"))
    return _once(cell, lambda c: F.when((c["times"] == 0) & (c["digest"] == 0) & (c["check"] == 0), F.array().cast(kind)).when(
        c["times"].isin(1, -1) & (c["check"] == _check(c["digest"])),
        F.array(F.struct(c["digest"], c["times"], c["check"]))).otherwise(recover(old, new)))


def _split(pair: Column, doublings: Column, first_bit: Column) -> Column:
    """Deal both texts' digests into 2**doublings groups by their bits from ``first_bit`` on."""
    last = _up(F.lit(1).cast("long"), doublings) - 1
    return _once(F.struct(pair.alias("pair"), _up(last, first_bit).alias("mask"), first_bit.alias("bit")), lambda x: F.transform(
        F.transform(F.sequence(F.lit(0).cast("long"), last), lambda g: _up(g, x["bit"])), lambda value: F.struct(
            _own(x["pair"]["old"], x["mask"], value).alias("old"), _own(x["pair"]["new"], x["mask"], value).alias("new"))))


def differing(pair: Column) -> Column:
    """Digests that differ between a struct's ``old`` and ``new`` ones, compared in groups of about one.

    Groups are made in two steps, so that the work on a long text stays well below its length squared.
    """
    total = F.greatest(F.size(pair["old"]) + F.size(pair["new"]), F.lit(1))
    doublings = F.greatest(F.ceil(F.log2(total / GROUP_DIGESTS)), F.lit(0)).cast("int")
    outer = F.shiftright(doublings, 1)
    return _once(F.struct(outer.alias("outer"), (doublings - outer).alias("inner")), lambda n: F.flatten(F.transform(
        _split(pair, n["outer"], F.lit(_GROUP_BIT)), lambda part: F.flatten(F.transform(
            _split(part, n["inner"], F.lit(_GROUP_BIT) + n["outer"]), lambda x: recover_few(x["old"], x["new"]))))))


def fingerprint_cells(digests: Column) -> Column:
    """The lookup table that a fingerprint holds."""
    return _once(digests, lambda d: table(d, F.lit(FINGERPRINT_BITS)))


def fingerprint(cells: Column) -> Column:
    """A fingerprint's table as text: each cell's count, XOR of digests and XOR of checks in hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda c: F.concat(*(
        F.lpad(F.hex(c[name].cast("long")), width, "0") for name, width in _FIELDS))), "")


def stored_cells(text: Column) -> Column:
    """The table of a stored fingerprint."""
    def cell(i: Column, x: Column) -> Column:
        parts, at = [], i * sum(width for _, width in _FIELDS) + 1
        for _, width in _FIELDS:
            parts.append(F.conv(F.substring(x, at, F.lit(width)), 16, -10).cast("long"))
            at = at + width
        return _cell(_marks(i, F.lit(FINGERPRINT_BITS)), parts[0].cast("int"), *parts[1:])
    return _once(text, lambda x: F.transform(F.sequence(F.lit(0), F.lit(3 * 2**FINGERPRINT_BITS - 1)), lambda i: cell(i, x)))


def likeness(old: Column, new: Column, old_cells: Column | None = None, new_cells: Column | None = None) -> Column:
    """Share of two texts' digests that both have, from 0 to 1; 1 for two empty texts.

    The fingerprints' tables are compared first. Only where they can't give all
    differing digests, larger ones are made.
    """
    old_cells = fingerprint_cells(old) if old_cells is None else old_cells
    new_cells = fingerprint_cells(new) if new_cells is None else new_cells

    def compare(x: Column) -> Column:
        total = F.size(x["old"]) + F.size(x["new"])
        differ = _once(peel(subtract(x["old_cells"], x["new_cells"])),
                       lambda found: F.when(found.isNotNull(), F.size(found)).otherwise(F.size(differing(x))))
        return F.when(total == 0, F.lit(1.0)).otherwise(1 - differ / total)
    return _once(F.struct(old.alias("old"), new.alias("new"), old_cells.alias("old_cells"), new_cells.alias("new_cells")), compare)
