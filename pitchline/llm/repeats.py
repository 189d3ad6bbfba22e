"""Remove passages that an earlier document already holds, byte for byte.

Each start of a passage of ``PASSAGE`` bytes is judged against all documents
with a smaller id. Instead of one suffix array over the whole corpus, small
collections are built side by side. Every passage has an anchor, the short
string in it whose hash is smallest, so equal passages have equal anchors at
equal places, and only anchors found in several documents matter. The bytes
around each such anchor are dealt by it. Every task then builds the suffix
order of its collection column by column (Bauer, Cox and Rosone, 2013): each
round puts one more symbol before every string, one stable sort by that symbol
updates the order of all suffixes, and neighbours whose common prefix reaches
a passage's length hold the same passage. Spark's shuffle files carry the
columns from one step to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.session import materialize

PASSAGE, ANCHOR = 50, 12
SIDE = PASSAGE - ANCHOR
#: A passage reaches at least this far on one side of its anchor.
CONTEXT = SIDE // 2
#: Rows without an id count as later than all others.
_LAST = 2**63 - 1
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0xD6E8FEB86659FD93)
_KEYS = ["doc", "text_hash"]
_RESULT = "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string, spans: array<struct<start: long, end: long>>>"


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``ANCHOR`` bytes along the last axis, by doubling."""
    out, length = data.astype(np.uint64) * _STEP, 1
    while length < ANCHOR:
        step = min(length, ANCHOR - length)
        out = (out[..., :-step] * _STEP) ^ out[..., step:]
        out ^= out >> np.uint64(32)
        out *= _MIX
        length += step
    return out ^ (out >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    length = 1
    while 2 * length <= width:
        values = best(values[:-length], values[length:])
        length *= 2
    return best(values[:length - width], values[width - length:]) if width > length else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages within the data.

    The last 24 bits of each hash stand for the ``CONTEXT`` bytes right before
    and right after the anchor: equal passages agree on at least one of the
    two, as they reach that far on one side. Hashes have seven bytes; the lowest
    one is zero, which shortens the many rows made from them.
    """
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = anchor_hashes(data)
    edge = np.zeros(SIDE, np.uint64)
    smallest = np.concatenate([edge, _sliding(hashes, SIDE + 1, np.minimum), edge])
    places = np.flatnonzero(_sliding(smallest, SIDE + 1, np.maximum) == hashes)
    more = CONTEXT - ANCHOR
    context = (hashes[:-more] * _STEP + hashes[more:]) >> np.uint64(52)
    around = np.concatenate([np.zeros(CONTEXT, np.uint64), context, np.zeros(CONTEXT, np.uint64)])
    sides = (around[places] << np.uint64(12)) | around[places + ANCHOR + CONTEXT]
    return places, (hashes[places] & ~np.uint64(0xFFFFFFFF)) | (sides << np.uint64(8))


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, text_hash = _column(batch, "doc"), _column(batch, "text_hash")
        for first, data, offsets in texts.runs(batch.column("text")):
            places, hashes = anchors(data)
            row = np.searchsorted(offsets, places, "right") - 1
            inside = (places + ANCHOR <= offsets[row + 1]) & (np.diff(offsets)[row] >= PASSAGE)
            places, hashes, row = places[inside], hashes[inside], row[inside]
            yield pa.RecordBatch.from_pydict({
                "doc": doc[first + row], "text_hash": text_hash[first + row], "anchor": hashes.view(np.int64),
                "place": (places - offsets[row]).astype(np.int32)})


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's anchors, those that several documents hold with the same bytes on one side."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, doc = table["anchor"].to_numpy(), table["doc"].to_numpy()
    shared = np.zeros(len(doc), bool)
    for other_side in (0xFFF00, 0xFFF00000):
        key = anchor & ~other_side
        order = np.argsort(key)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        low, high = (f.reduceat(doc[order], starts) for f in (np.minimum, np.maximum))
        shared[order[np.repeat(low < high, np.diff(starts, append=len(order)))]] = True
    yield from table.select([*_KEYS, "place"]).filter(pa.array(shared)).combine_chunks().to_batches()


def _cut_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after each shared anchor, as far as passages can reach in which it is the smallest.

    A passage that also holds a neighbouring anchor of smaller hash is left to
    that one, so the bytes that only such passages need are zeros.
    """
    aside = np.arange(SIDE)
    for batch in batches:
        doc, text_hash, lists = _column(batch, "doc"), _column(batch, "text_hash"), batch.column("places")
        for first, data, offsets in texts.runs(batch.column("text")):
            own = lists.slice(first, len(offsets) - 1)
            row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            place = own.flatten().to_numpy().astype(np.int64)
            padded = np.concatenate([np.zeros(SIDE, np.uint8), data, np.zeros(SIDE, np.uint8)])
            for part in range(0, len(row), 50_000):
                r, p = row[part:part + 50_000], place[part:part + 50_000]
                at = (offsets[r] + p + SIDE)[:, None]
                anchor = anchor_hashes(padded[at + np.arange(ANCHOR)])[:, 0]
                gap = np.where(r[1:] == r[:-1], p[1:] - p[:-1] - 1, SIDE)
                before, after = np.minimum(p, SIDE), np.minimum(np.diff(offsets)[r] - p - ANCHOR, SIDE)
                before[1:] = np.minimum(before[1:], np.where(anchor[:-1] < anchor[1:], gap, SIDE))
                after[:-1] = np.minimum(after[:-1], np.where(anchor[1:] < anchor[:-1], gap, SIDE))
                left = padded[at + aside - SIDE] * (aside >= SIDE - before[:, None])
                right = padded[at + aside + ANCHOR] * (aside < after[:, None])
                sides = np.ascontiguousarray(np.concatenate([left, right], axis=1, dtype=np.uint8))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc[first + r]), pa.array(text_hash[first + r]), pa.array(anchor.view(np.int64)),
                    pa.array((p << 12 | before << 6 | after).astype(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SIDE), len(r), [None, pa.py_buffer(sides)]).cast(pa.binary()),
                ], [*_KEYS, "anchor", "reach", "sides"])


def earlier_starts(anchor: np.ndarray, sides: np.ndarray, doc: np.ndarray, before: np.ndarray,
                   after: np.ndarray) -> np.ndarray:
    """For each string and each number of symbols before its anchor: does a smaller document hold that passage?

    ``before`` and ``after`` say how many bytes on either side count. The digest of the next ``PASSAGE`` bytes follows
    each inserted symbol, which tells where neighbours' common prefixes reach
    that length.
    """
    out = np.zeros((len(doc), SIDE + 1), bool)
    columns = np.ascontiguousarray(sides.T)
    order = np.arange(len(doc))

    def insert(symbols: np.ndarray) -> None:
        nonlocal order
        order = order[np.argsort(symbols[order], kind="stable")]

    digest, keys = anchor.copy(), [np.uint64(pow(int(_STEP), i + 1, 2**64)) for i in range(2 * SIDE)]
    for k in range(2 * SIDE - 1, SIDE - 1, -1):
        insert(columns[k])
        digest += (columns[k] + np.uint64(1)) * keys[k]
    insert(anchor)
    for taken in range(SIDE + 1):
        if taken:
            first, last = SIDE - taken, 2 * SIDE - taken
            insert(columns[first])
            digest += (columns[first] + np.uint64(1)) * keys[first] - (columns[last] + np.uint64(1)) * keys[last]
        whole = (before >= taken) & (after >= SIDE - taken)
        own = np.where(whole, doc, _LAST)[order]
        sorted_digest = digest[order]
        starts = np.flatnonzero(np.concatenate([[True], sorted_digest[1:] != sorted_digest[:-1]]))
        smallest = np.repeat(np.minimum.reduceat(own, starts), np.diff(starts, append=len(own)))
        out[order, taken] = (smallest < doc[order]) & whole[order]
    return out


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that repeat a passage of an earlier document, one for each unbroken run of starts."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    doc, text_hash, reach = (table[c].to_numpy() for c in (*_KEYS, "reach"))
    place = reach >> 12
    sides = np.frombuffer(b"".join(table["sides"].to_pylist()), np.uint8).reshape(-1, 2 * SIDE)
    found = earlier_starts(table["anchor"].to_numpy().view(np.uint64), sides, doc, reach >> 6 & 63, reach & 63)
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, least = np.nonzero(edges == 1)
    _, most = np.nonzero(edges == -1)
    yield pa.RecordBatch.from_pydict({
        "doc": doc[row], "text_hash": text_hash[row], "start": (place[row] - most + 1).astype(np.int32),
        "end": (place[row] - least + PASSAGE).astype(np.int32)})


def _removed(column: pa.Array, copies: pa.Array, ranges: pa.Array) -> pa.Array:
    out = []
    copied = copies.to_numpy(zero_copy_only=False)
    for first, data, offsets in texts.runs(column):
        for i in range(len(offsets) - 1):
            text, own = data[offsets[i]:offsets[i + 1]], ranges[first + i]
            steps = np.zeros(len(text) + 1, np.int32)
            if copied[first + i] and len(text) >= PASSAGE:
                steps[0] = 1
            elif own.is_valid and len(own):
                flat = own.values.flatten()
                np.add.at(steps, flat[0].to_numpy(), 1)
                np.add.at(steps, flat[1].to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.pad(gone, 1).astype(np.int8)))
            out.append({"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": len(edges) // 2,
                        "kept_sha256": hashlib.sha256(text[~gone].tobytes()).hexdigest(),
                        "spans": [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]})
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                    ("kept_sha256", pa.string()), ("spans", spans)]))


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents as (doc, text_hash, text); the hash tells rows of a repeated id apart and is 0 for all others."""
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                            F.coalesce("text", F.lit("")).alias("text"))
    repeated = materialize(rows.groupBy("doc").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "repeated-ids")
    return rows.join(repeated, "doc", "left").select(
        "doc", F.when(F.col("rows").isNotNull(), F.hash("text")).otherwise(F.lit(0)).alias("text_hash"), "text")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document without the passages of earlier ones.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and spans (the
    removed byte ranges), one row per input row. Null texts are empty. Rows of
    the same id don't count as earlier than each other; null ids come last.
    Whole copies are settled by their digest first. Every step that needs the
    texts reads them from the same shuffle.
    """
    keyed = _keyed(documents)
    digests = keyed.select(*_KEYS, F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("doc > first").select(*_KEYS).distinct()
    key = "doc long, text_hash int"
    placed = (keyed.join(copies, _KEYS, "left_anti")
                   .mapInArrow(_find_anchors, f"{key}, anchor long, place int").repartition(F.shiftright("anchor", 32))
                   .mapInArrow(_keep_shared, f"{key}, place int")
                   .groupBy(*_KEYS).agg(F.sort_array(F.collect_set("place")).alias("places")))
    ranges = keyed.join(placed, _KEYS).mapInArrow(
        _cut_sides, f"{key}, anchor long, reach long, sides binary").repartition("anchor").mapInArrow(
        _judge, f"{key}, start int, end int").groupBy(*_KEYS).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    result = F.arrow_udf(_removed, _RESULT)(F.col("text"), F.col("copied"), F.col("ranges"))
    return (keyed.join(copies.withColumn("is_copy", F.lit(True)), _KEYS, "left").join(ranges, _KEYS, "left")
                 .withColumn("copied", F.coalesce("is_copy", F.lit(False)))
                 .select(F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id"), result.alias("result"))
                 .select("doc_id", "result.*"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents of a data folder that earlier ones hold."""
    return remove_repeats(texts.documents(spark, data_dir)).drop("spans")
