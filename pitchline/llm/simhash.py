"""Near-duplicate documents by SimHash.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles. Two fingerprints are linked when few bits differ. Candidates
come from an embedding of the fingerprints: each is cut into short segments
and mapped to its bit count per segment. The Manhattan distance of two such
vectors never exceeds the number of differing bits, and a distance of at most
d can touch at most d of d + 2 groups of segments, so near fingerprints share
a grid cell made of two whole groups. Pairs within a cell are then verified on
the exact bits. Cells with many fingerprints are not compared pair by pair:
their members are linked through the fingerprints halfway between them, which
finds the same links in linear time.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.llm.components import component_roots
from pitchline.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CROWDED = 64
_EVEN_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: ASCII letters are folded, words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    counts = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed 64-bit number; texts without words and null texts give 0."""
    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        found = [fingerprint(data[a:b].tobytes(), shingle_words) for _, data, at in texts.runs(column)
                 for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return hashed(text)


def segment_counts(print_: Column) -> Column:
    """Bit counts of the 32 two-bit segments of a fingerprint, packed into one number."""
    other, even = F.shiftrightunsigned(print_, 1), F.lit(_EVEN_BITS)
    both, one = print_.bitwiseAND(other).bitwiseAND(even), print_.bitwiseXOR(other).bitwiseAND(even)
    return F.shiftleft(both, 1).bitwiseOR(one)


def grid_cells(print_: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint, one for each pair of ``max_bits`` + 2 groups of segments."""
    groups = max_bits + 2
    edges = [2 * (i * 32 // groups) for i in range(groups + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    counts = segment_counts(print_)

    def signed(mask: int) -> int:
        return mask - 2**64 if mask >= 2**63 else mask

    return F.array(*(F.struct(F.lit(i).alias("axes"), counts.bitwiseAND(F.lit(signed(x | y))).alias("counts"))
                     for i, (x, y) in enumerate(combinations(masks, 2))))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``max_bits`` bits.

    ``max_bits`` is 0 or 2. Every returned link is within that distance, or
    joins two fingerprints that are both linked to one between them.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if not max_bits:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where(F.lit(False))
    placed = prints.select("print", F.explode(grid_cells(F.col("print"), max_bits)).alias("cell"))
    sizes = placed.groupBy("cell").agg(F.count("print").alias("members")).where("members > 1")
    placed = placed.join(sizes, "cell")
    near = F.expr(f"""inline(flatten(transform(prints, a -> transform(
        filter(prints, b -> a < b AND bit_count(a ^ b) <= {max_bits}), b -> struct(a, b)))))""")
    sparse = (placed.where(F.col("members") <= CROWDED).groupBy("cell")
                    .agg(F.collect_list("print").alias("prints")).select(near).toDF("a", "b"))
    crowded = placed.where(F.col("members") > CROWDED).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    halfway = (crowded.select("print", F.explode(flips).alias("flip"))
                      .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("halfway"))
                      .agg(F.array_sort(F.collect_list("print")).alias("prints")).where(F.size("prints") > 1)
                      .select(F.col("prints")[0].alias("a"), F.explode(F.slice("prints", 2, 64)).alias("b")))
    return sparse.unionByName(halfway).distinct()


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, group) for all distinct fingerprints of rows (doc_id, print): the smallest id that links reach."""
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = component_roots(near_links(first, max_bits), F.col("a"), F.col("b"))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("group"))
    return rooted.join(groups, "root").select("print", "group")


def link_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate group of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest id linked to the document, one row per input row. Texts without
    words share fingerprint zero and are linked like any other. Null ids
    count only where a whole group has no other: its component_id is null.
    """
    prints = materialize(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "simhash")
    return prints.join(near_duplicate_groups(prints, max_bits), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("group").alias("component_id"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of each near-duplicate group: that with the smallest id, or the first of equal ones.

    All columns are kept as they are. Rows are numbered in a written copy, so
    that repeated rows and null ids also leave exactly one row.
    """
    row = F.struct(F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("row"),
                   simhash(F.col("text"), shingle_words).alias("print")).alias("numbered")
    numbered = materialize(documents.select(row).select("numbered.*"), "numbered")
    prints = numbered.select(F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row").alias("doc_id"), "print")
    kept = near_duplicate_groups(prints, max_bits).select(F.col("group.row").alias("row")).distinct()
    return numbered.join(kept, "row", "left_semi").select("document.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents of a data folder."""
    return link_near_duplicates(texts.documents(spark, data_dir))
