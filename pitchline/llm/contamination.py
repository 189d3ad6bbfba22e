"""Benchmark items leaked into training documents.

The test items form a small inverted BM25 index, cut into blocks of items of
similar length. Every training document is read as overlapping passages, each a
query against the index. A word's postings keep the largest score that it can
add in each block (block-max WAND, Ding and Suel, 2011), so a block's items are
looked at only where the sum of these bounds reaches the threshold. An item retrieved
this way counts as leaked if the passage also repeats enough of the item's
question and of its answer, word for word. Words are runs of letters and digits;
case and all other characters are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts
from pitchline.sources.tables import read_table

K1, B = 1.2, 0.75
BLOCK_ITEMS = 32
#: A passage is retrieved for an item if it reaches this share of the item's score against itself.
MIN_SCORE = 0.6
#: Shares of the five-word runs of an item's question and answer that a passage must repeat.
MIN_OVERLAP, RUN_WORDS = 0.8, 5
#: Items per pass over the documents, which bounds the index sent to the tasks.
ITEMS_PER_PASS = 20_000
#: A block's most common words are left out of the postings while they make up this share of no item's score.
UNPOSTED = 0.3
#: Postings read at once, which bounds the arrays made for a run of texts.
HITS_AT_ONCE = 1_000_000
#: Non-ASCII characters that are no letters, marks or digits.
_NO_WORD = r"[^\x00-\x7F\pL\pM\pN]+"
_TABLE_BITS = 18
_RUN_KEY = np.uint64(0xC2B2AE3D27D4EB4F)

LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, first_token: long>>"


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (first row, hashes of their words, where each row's words begin).

    Letters are raised before they are lowered, as some have two lower forms.
    """
    folded = pc.utf8_lower(pc.utf8_upper(column.cast(pa.large_string())))
    for first, data, offsets in texts.runs(pc.replace_substring_regex(folded, _NO_WORD, " ")):
        yield first, *texts.hashed_tokens(data, offsets, fold=False, symbols=False)


def _word_runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of so many neighbouring words."""
    out = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        out = out * _RUN_KEY + hashes[i:i + len(out)]
    return out


def _held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are among others; faster than ``np.isin`` for the few words of a passage."""
    if not len(among):
        return np.zeros(len(values), bool)
    among = np.sort(among)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    words = min(RUN_WORDS, len(part))
    if not words:
        return 1.0
    return float(np.count_nonzero(_held(_word_runs(part, words), _word_runs(passage, words))) / (len(part) - words + 1))


@dataclass(frozen=True)
class Item:
    """An item's words in order, and what each distinct one adds to its score against itself."""

    id: int | None
    words: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    def compare(self, passage: np.ndarray) -> tuple[float, float, float] | None:
        """Score, question and answer overlap with a passage; null if one of them is too small."""
        score = float(self.shares[_held(self.terms, passage)].sum())
        if score < MIN_SCORE:
            return None
        cut = len(self.words) - max(len(self.words) // 3, 1)
        answer = _overlap(self.words[cut:], passage)
        if answer < MIN_OVERLAP:
            return None
        question = _overlap(self.words[:cut], passage)
        return (score, question, answer) if question >= MIN_OVERLAP else None


@dataclass(frozen=True)
class Postings:
    """An inverted index of items in order of length, ``BLOCK_ITEMS`` to a block.

    The postings of term t are cut into the parts from ``parts[t]`` on, one for each block that holds
    it, with the largest share in ``bounds``. Part p covers the items and shares from ``postings[p]``
    on. A block's most common words are not posted; what they can add to a score is
    taken off the threshold (``block_least``, ``item_least``), so a passage without rarer words costs nothing.
    """

    items: list[Item]
    steps: np.ndarray
    block_least: np.ndarray
    item_least: np.ndarray
    terms: np.ndarray
    parts: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray
    holders: np.ndarray
    shares: np.ndarray
    seen: np.ndarray

    def _parts(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of postings that the words open, their blocks, and the stretches of one step where they stand.

        A stretch's number is its row's first word plus its place in the row, so no two rows share one.
        """
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _TABLE_BITS)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        real = self.terms[term] == hashes[at]
        at, term = at[real], term[real]
        row = rows[np.searchsorted(rows, at, "right") - 1]
        many = self.parts[term + 1] - self.parts[term]
        piece = np.cumsum(many) // HITS_AT_ONCE
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(piece)) + 1):
            part = _ranges(self.parts[term[own]], many[own])
            block = self.holders[self.postings[part]] // BLOCK_ITEMS
            row_start, place = (np.repeat(x[own], many[own]) for x in (row, at - row))
            yield part, block, row_start + place // self.steps[block]

    def _likely(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, row, passage) wherever the posted words may reach the threshold."""
        width = len(hashes) + 1
        blocks = _passages([_added(block * width + stretch, self.bounds[part]) for part, block, stretch in self._parts(hashes, rows)],
                           self.block_least, rows, width)
        if not len(blocks):
            return
        opened = np.union1d(blocks, blocks + 1)
        sums = []
        for part, block, stretch in self._parts(hashes, rows):
            key = block * width + stretch
            inside = opened[np.minimum(np.searchsorted(opened, key), len(opened) - 1)] == key
            part, stretch = part[inside], stretch[inside]
            many = self.postings[part + 1] - self.postings[part]
            posting = _ranges(self.postings[part], many)
            sums.append(_added(self.holders[posting] * width + np.repeat(stretch, many), self.shares[posting]))
        item, stretch = np.divmod(_passages(sums, self.item_least, rows, width), width)
        row = np.searchsorted(rows, stretch, "right") - 1
        passage = stretch - rows[row]
        last = np.maximum(-(-np.diff(rows)[row] // self.steps[item // BLOCK_ITEMS]) - 2, 0)
        yield from zip(*(x[passage <= last].tolist() for x in (item, row, passage)), strict=True)

    def leaks(self, hashes: np.ndarray, rows: np.ndarray):
        """(row, item's place, item, score, question and answer overlap, first token) of verified passages of all rows."""
        for place, row, passage in self._likely(hashes, rows):
            step = int(self.steps[place // BLOCK_ITEMS])
            start = int(rows[row]) + passage * step
            found = self.items[place].compare(hashes[start:min(start + 2 * step, int(rows[row + 1]))])
            if found:
                yield row, place, self.items[place].id, *found, passage * step


def _ranges(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """So many numbers from each start on, one range after the other."""
    return np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)


def _passages(sums: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Keys (holder * width + first stretch) of passages, two stretches long, whose sum reaches their holder's least."""
    keys, reach = _added(*map(np.concatenate, zip(*sums, strict=True)))
    inner = ~np.isin(keys % width, rows)
    keys, reach = _added(np.concatenate([keys, keys[inner] - 1]), np.concatenate([reach, reach[inner]]))
    return keys[reach >= least[keys // width] - 1e-5]


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, values, len(keys))


@dataclass(frozen=True)
class ShortItems:
    """Items of so many words, too few for a score: each leaks where a text holds all its words in a row."""

    words: int
    ids: dict[int, list]

    def leaks(self, hashes: np.ndarray, rows: np.ndarray):
        """Like ``Postings.leaks``, with the first place of each item in a row."""
        found = _word_runs(hashes, self.words)
        at = np.flatnonzero(np.isin(found, np.array(list(self.ids), np.uint64)))
        row = np.searchsorted(rows, at, "right") - 1
        inside = at + self.words <= rows[row + 1]
        places = np.rec.fromarrays([row[inside], found[at[inside]]])
        for k in np.unique(places, return_index=True)[1]:
            place, own = at[inside][k], row[inside][k]
            for number, item in enumerate(self.ids[int(found[place])]):
                yield int(own), (int(found[place]), number), item, 1.0, 1.0, 1.0, int(place - rows[own])


def _short_items(items: list[tuple[int | None, str | None]], words: list[np.ndarray]) -> list[ShortItems]:
    by_length: dict[int, dict[int, list]] = {}
    for (item, _), own in zip(items, words, strict=True):
        if 0 < len(own) < RUN_WORDS:
            by_length.setdefault(len(own), {}).setdefault(int(_word_runs(own, len(own))[0]), []).append(item)
    return [ShortItems(n, ids) for n, ids in sorted(by_length.items())]


def build_index(items: list[tuple[int | None, str | None]]) -> list[Postings | ShortItems]:
    """BM25 index of the items' texts; those of fewer than five words are looked up whole."""
    column = pa.array([text for _, text in items], pa.string())
    words = [hashes[a:b].copy() for _, hashes, at in word_hashes(column) for a, b in zip(at[:-1], at[1:], strict=True)]
    kept = sorted((i for i, w in enumerate(words) if len(w) >= RUN_WORDS), key=lambda i: (len(words[i]), i))
    if not kept:
        return [*_short_items(items, words)]
    terms, held = np.unique(np.concatenate([np.unique(words[i]) for i in kept]), return_counts=True)
    rarity = np.log(1 + (len(kept) - held + 0.5) / (held + 0.5))
    usual = np.mean([len(words[i]) for i in kept])
    own, posted, block_least, item_least = [], [], [], []
    for first in range(0, len(kept), BLOCK_ITEMS):
        block = []
        for i in kept[first:first + BLOCK_ITEMS]:
            found, n = np.unique(words[i], return_counts=True)
            gain = rarity[np.searchsorted(terms, found)] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words[i]) / usual))
            block.append(Item(items[i][0], words[i], found, (gain / gain.sum()).astype(np.float32)))
        block_terms = np.unique(np.concatenate([x.terms for x in block]))
        shares = np.zeros((len(block_terms), len(block)), np.float32)
        for i, item in enumerate(block):
            shares[np.searchsorted(block_terms, item.terms), i] = item.shares
        order = np.argsort(-held[np.searchsorted(terms, block_terms)], kind="stable")
        common = order[:np.searchsorted(np.cumsum(shares[order], 0).max(1), UNPOSTED, "right")]
        item_least.append(MIN_SCORE - shares[common].sum(0))
        block_least.append(item_least[-1].min())
        shares[common] = 0
        term, slot = np.nonzero(shares)
        posted.append((block_terms[term], slot + first, shares[term, slot]))
        own += block
    term, holders, shares = map(np.concatenate, zip(*posted, strict=True))
    order = np.lexsort((holders, term))
    term, holders, shares = term[order], holders[order], shares[order]
    new_term = np.diff(term, prepend=~term[:1]) != 0
    postings = np.flatnonzero(new_term | (np.diff(holders // BLOCK_ITEMS, prepend=-1) != 0))
    seen = np.zeros(2**_TABLE_BITS, bool)
    seen[term >> np.uint64(64 - _TABLE_BITS)] = True
    return [*_short_items(items, words), Postings(
        own, np.array([len(own[min(i + BLOCK_ITEMS, len(own)) - 1].words) for i in range(0, len(own), BLOCK_ITEMS)]),
        np.array(block_least), np.concatenate(item_least), term[new_term],
        np.append(np.flatnonzero(new_term[postings]), len(postings)), np.maximum.reduceat(shares, postings),
        np.append(postings, len(term)), holders, shares, seen)]


def leaked_items(index: list[Postings | ShortItems], text: Column) -> Column:
    """The leaked items of a text, each with its best passage; none for null and empty texts."""
    @F.arrow_udf(LEAKS)
    def leaks(column: pa.Array) -> pa.Array:
        best: list[dict] = [{} for _ in range(len(column))]
        for first, hashes, rows in word_hashes(column):
            for number, part in enumerate(index):
                for row, place, item, score, question, answer, token in part.leaks(hashes, rows):
                    old = best[first + row].get((number, place))
                    if old is None or score > old["score"]:
                        best[first + row][number, place] = {
                            "item_id": item, "score": score, "question_overlap": question, "answer_overlap": answer,
                            "first_token": token}
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                          ("answer_overlap", pa.float64()), ("first_token", pa.int64())])
        return pa.array([list(x.values()) for x in best], pa.list_(kind))
    return leaks(text)


def benchmark_indexes(benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> list[list[Postings | ShortItems]]:
    """One index for each bounded slice of the benchmark (item_id, text)."""
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    slices = -(-items.count() // items_per_pass)
    part = F.pmod(F.xxhash64("text"), F.lit(max(slices, 1)))
    return [build_index(sorted((tuple(r) for r in items.where(part == i).collect()), key=repr)) for i in range(slices)]


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) leak with its evidence.

    Returns doc_id, item_id, score (share of the item's own BM25 score),
    question_overlap, answer_overlap and first_token (words before it) of the best
    passage, one row for each input row and leaked item. Null texts and items hold nothing.
    """
    found = [documents.select("doc_id", F.inline(leaked_items(index, F.col("text"))))
             for index in benchmark_indexes(benchmark) or [[]]]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The whole rows of documents in which no benchmark item is leaked."""
    for index in benchmark_indexes(benchmark):
        documents = documents.where(F.size(leaked_items(index, F.col("text"))) == 0)
    return documents


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items leaked into the documents of a data folder."""
    return find_contamination(texts.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
