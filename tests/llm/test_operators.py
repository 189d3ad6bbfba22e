"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import (contamination, difference_sketch, encoding, labelled, mixing, pseudonyms, quality, repeats,
                           simhash, token_files, token_lengths, toxicity)

SCHEMA = "doc_id long, text string, source string, size string, print string, label string"
OPERATORS = {
    "repeats": repeats.remove_repeats,
    "simhash": simhash.link_near_duplicates,
    "one_per_group": simhash.keep_one_per_group,
    "mix": mixing.plan_mix,
    "mixed": mixing.mix_documents,
    "tokens": token_files.encode_documents,
    "lengths": lambda docs: token_lengths.context_limits(token_lengths.length_histogram(docs)),
    "private": lambda docs: pseudonyms.replace_private(docs, "key"),
    "sketch": lambda docs: docs.select(difference_sketch.likeness(
        difference_sketch.paragraph_digests(F.col("text")), difference_sketch.paragraph_digests(F.lit("a b")))),
    "leaks": lambda docs: contamination.find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "quality": lambda docs: quality.score_quality(docs, docs.select("doc_id", F.lit(1).alias("quality"))),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic"))),
}
PER_ROW = {"repeats", "simhash", "mix", "tokens", "private", "sketch", "quality", "toxicity"}


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with copies, shared passages, odd rows and columns named like the operators' own."""
    base = [_words(i, 60) for i in range(12)]
    texts = [*base, base[0], base[3] + " tail", base[1][:200] + base[2][100:], "é" + base[4][7:140], "", None, " \n", "x", _words(99, 30_000)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, corpus, name):
    odd = spark.createDataFrame([(None, "a b c", None, "", "", ""), (None, None, "s", "", "", ""), (1, "a b c", "s", "", "", ""),
                                 (1, "a b c", "s", "", "", ""), (2, "", None, "", "", "")], SCHEMA)
    found = OPERATORS[name](odd).collect()
    if name in PER_ROW:
        assert len(found) == 5
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_repeats_equal_brute_force(corpus):
    got = {r.doc_id: r for r in repeats.remove_repeats(corpus).collect()}
    seen: set = set()
    for row in sorted(corpus.collect()):
        data = (row.text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, passage in enumerate(own):
            if passage in seen:
                gone[i:i + 50] = True
        seen.update(own)
        kept = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
        assert (got[row.doc_id].n_removed, got[row.doc_id].kept_sha256) == (gone.sum(), kept)
    assert sum(r.n_removed for r in got.values()) > 1000


def test_near_links_equal_brute_force_also_in_crowded_cells(spark):
    draw = np.random.default_rng(5)
    far = draw.integers(-2**63, 2**63 - 1, 200)
    crowd = [0] + [1 << i for i in range(62)] + [(1 << i) | (1 << j) for i in range(30) for j in range(i)]
    values = sorted({*map(int, far), *(int(x) ^ 5 for x in far[:50]), *crowd})
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, print long")
    got = {r.print: r.group for r in simhash.near_duplicate_groups(rows).collect()}
    group = {v: i for i, v in enumerate(values)}
    for _ in range(4):
        for a in values:
            near = [b for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
            group[a] = min(group[b] for b in near)
    assert got == group


def test_leaks_need_question_and_answer(spark):
    items = [(i, _words(500 + i, 30)) for i in range(20)]
    docs = [(1, _words(1, 300) + " " + items[3][1].upper() + " " + _words(2, 40)), (2, _words(3, 300)),
            (3, " ".join(items[4][1].split()[:18]) + " " + _words(4, 50)), (4, items[5][1])]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 3), (4, 5)}


def test_leaks_ignore_case_and_punctuation(spark):
    items = [(i, _words(700 + i, 18) + " más señal, según él ένας λόγος of.") for i in range(5)]
    docs = [(1, _words(1, 90) + " " + items[2][1].upper() + "!! " + _words(2, 40)),
            (2, "\u201c" + items[3][1].replace(" ", " \u2014 ") + "\u201d")]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found.collect()} == {(1, 2, 1.0, 1.0), (2, 3, 1.0, 1.0)}


def test_index_finds_what_an_exhaustive_comparison_finds(monkeypatch):
    """Every passage against every item of a benchmark with many shared words, hits read in small pieces."""
    import pyarrow as pa
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", 50)
    draw, words = random.Random(8), _words(11, 400).split()
    items = [(i, " ".join(draw.choices(words[:80] if i % 2 else words, k=draw.randint(5, 50)))) for i in range(150)]
    docs = [" ".join([*draw.choices(words, k=draw.randint(0, 90)), *items[draw.randrange(150)][1].split()[draw.randint(0, 2):],
                      *draw.choices(words, k=draw.randint(0, 90))]) for _ in range(60)] + ["", words[0]]
    index, = contamination.build_index(items)
    (_, hashes, rows), = contamination.word_hashes(pa.array(docs))
    want = set()
    for place, item in enumerate(index.items):
        step = int(index.steps[place // contamination.BLOCK_ITEMS])
        for row, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            for start in range(0, max(b - a - step, min(b - a, 1)), step):
                found = item.compare(hashes[a + start:min(a + start + 2 * step, b)])
                if found:
                    want.add((row, place, item.id, *found, start))
    assert set(index.leaks(hashes, rows)) == want and len(want) > 30


def test_short_items_leak_as_a_whole(spark):
    items = [(1, "Who won?"), (2, "Yes."), (3, "Red and blue"), (4, "!"), (5, None), (6, "who WON")]
    docs = [(1, "they asked who won, who won"), (2, "who"), (3, "won yes"), (4, "red and"), (5, "blue")]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_token) for r in found.collect()) == [(1, 1, 2), (1, 6, 2), (3, 2, 1)]


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', CAST(id % 50 + 1 AS int)) AS text",
                                        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 30 = 1 THEN NULL ELSE 'b' END AS source")
    plan = mixing.plan_mix(docs)
    rows = plan.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in rows)
    assert abs(sum(r.target for r in rows) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r.target) < 0.01 * r.target + 50 and r.target <= 2 * r.source_size for r in rows)
    assert plan.where("taken > 2 * size").count() == 0
    assert sorted(plan.collect()) == sorted(mixing.plan_mix(docs.repartition(7)).collect())


def test_token_files_return_what_the_tokenizer_gives(corpus):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(encoding.word_vocabulary())
    start = 0
    for row, text in zip(sorted(token_files.encode_documents(corpus).collect()), [r.text for r in sorted(corpus.collect())], strict=True):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_word_memory_gives_the_same_ids_for_odd_texts():
    import pyarrow as pa
    encoder = encoding.encoder(encoding.word_vocabulary())
    texts = ["It's \x01 odd\x01 <|endoftext|>x y z", "ΣΑΣ ΣΑΣ. é ́a", "", None, "12 34!?\t\n\x0b\x85 don't"]
    ids, at = next(encoder.encode(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == encoder._encode(text or "")


def test_words_that_differ_in_case_or_punctuation_are_encoded_once():
    import pyarrow as pa
    from tokenizers import Tokenizer
    encoder, own = encoding.WordEncoder(encoding.word_vocabulary()), Tokenizer.from_file(encoding.word_vocabulary())
    texts = ["Garden garden, GARDEN!! (garden)", "J\u030c. j\u030c. \u0130. I\u0307. x\u0301, caf\u00e9's Caf\u00e9\u2019s don't! 'tis a'b", "\xa0a.\x1cb \u03a3\u0391\u03a3.",
             "<|ENDOFTEXT|> A<|endoftext|>B. <|endoftext|", " ", "c3PO, a.b@c.d {x}_y #A1"]
    ids, at = next(encoder.encode(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == \
        [own.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.lengths(pa.array(texts)).tolist() == np.diff(at).tolist()
    assert {p for p in encoder.places if "garden" in p.lower()} == {"garden", "(garden"}


@pytest.mark.parametrize("values", [[0], [0, 0, 0], [0, 5, 5, 9, 2**40], list(range(0, 100_000, 37))])
def test_elias_fano_round_trip(values):
    code = token_files.EliasFano(token_files.EliasFano.encode(np.array(values)))
    assert code.values().tolist() == values
    assert [code.select(i) for i in range(0, len(values), 13)] == values[::13]


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 300, 1000, 70_000]
    table = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    for r in token_lengths.context_limits(table).collect():
        limit = r.context_limit
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert (r.documents_within, r.tokens_within) == (sum(n <= limit for n in lengths), sum(n for n in lengths if n <= limit))


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["Card 4539578763621486, call +1 (415) 555-2671 or a.b@mail.example.com on 2021-02-28 from 10.0.0.7.",
             "4539 5787 6362 1486 again; not a card 4539578763621487; password=hunter2hunter2; bad date 2021-02-30"]
    one, two = (r.text for r in pseudonyms.replace_private(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect())
    card = re.search(r"Card (\d{16}),", one)[1]
    assert card != "4539578763621486" and card in two.split(" again")[0].replace(" ", "")
    assert sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(card)) % 10 == 0
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \w{16}@mail\.example\.com on \d{4}-\d\d-\d\d from \d+\.\d+\.\d+\.\d+\.$", one)
    assert "555-2671" not in one and "a.b@" not in one and "2021-02-28" not in one and "10.0.0.7" not in one
    assert "4539578763621487" in two and "hunter2" not in two and "2021-02-30" in two


def test_cards_beside_other_numbers_are_replaced(spark):
    """The card and phone numbers are made up."""
    card, spaced, phone = "4539578763621486", "4539 5787 6362 1486", "415 555 2671"
    texts = [f"{card} 12 items", f"{card} 123", f"no 12 {card} 7", f"2024 {spaced} 99", f"{card} {phone}", f"{phone} {spaced}",
             f"{card} 2021-02-28", f"{card} 10.0.0.7", f"{spaced} {spaced}", f"{card} 12ab@mail.example.com", "1 2 3 4 5 6 7 8 9 10 11 12 13"]
    rows = pseudonyms.replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.replaced for r in rows] == [1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 0]
    for old, row in zip(texts[:-1], rows, strict=False):
        assert not any(x in row.text for x in (card, spaced, phone, "2021-02-28", "10.0.0.7", "12ab"))
        assert len(row.text) == len(old) or "@" in old or "10.0" in old
    assert rows[0].text.endswith(" 12 items") and rows[3].text.startswith("2024 ") and rows[3].text.endswith(" 99")
    assert rows[-1].text == texts[-1]


def test_digit_permutation_is_one_to_one(spark):
    rows = spark.range(10_000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 4, "0"), F.lit("k")).alias("p"))
    assert rows.distinct().count() == 10_000


def test_sketch_recovers_the_differing_paragraphs(spark):
    lines = [_words(i, 12) for i in range(120)]
    old, new = "\n".join(lines[:100]), "\n".join([*lines[:40], *lines[50:120]])
    a, b = (difference_sketch.paragraph_digests(F.lit(t)) for t in (old, new))
    row = spark.range(1).select(difference_sketch.differing(F.struct(a.alias("old"), b.alias("new"))).alias("d"), a.alias("a"), b.alias("b"),
                                difference_sketch.likeness(a, a).alias("same")).first()
    assert {(d.digest, d.times) for d in row.d} == {(x, 1) for x in set(row.a) - set(row.b)} | {(x, -1) for x in set(row.b) - set(row.a)}
    assert row.same == 1.0


def test_stored_fingerprints_give_the_differing_digests(spark):
    old, new = "\n".join(_words(i, 12) for i in range(40)), "\n".join(_words(i, 12) for i in (*range(38), 50, 51, 52))
    rows = spark.createDataFrame([(old, new)], "old string, new string").select(*(
        sketched.alias(name) for c in ("old", "new") for name, sketched in (
            (c, difference_sketch.paragraph_digests(F.col(c))),
            (f"{c}_print", difference_sketch.fingerprint(difference_sketch.fingerprint_cells(difference_sketch.paragraph_digests(F.col(c))))))))
    row = rows.select("old", "new", difference_sketch.peel(difference_sketch.subtract(
        *(difference_sketch.stored_cells(F.col(f"{c}_print")) for c in ("old", "new")))).alias("found"),
        difference_sketch.likeness(F.col("old"), F.col("new")).alias("near")).first()
    assert {(d.digest, d.times) for d in row.found} == {
        *((x, 1) for x in set(row.old) - set(row.new)), *((x, -1) for x in set(row.new) - set(row.old))}
    assert abs(row.near - (1 - len(set(row.old) ^ set(row.new)) / (len(row.old) + len(row.new)))) < 1e-12


def test_short_texts_are_alike_in_part(spark):
    for n in (4, 12, 40):
        old, other = _words(1, n).split(), _words(2, n).split()
        versions = (" ".join(old), " ".join(old[:n // 2] + other[:n // 2]), " ".join(other))
        a, b, c = (difference_sketch.paragraph_digests(F.lit(t)) for t in versions)
        row = spark.range(1).select(difference_sketch.likeness(a, b).alias("edited"), difference_sketch.likeness(a, c).alias("other")).first()
        assert row.edited > 0.2 > row.other


def test_maximal_segments_equal_the_definition():
    draw = random.Random(3)
    for _ in range(200):
        scores = [draw.choice([-3, -2, -1, 1, 2, 4]) for _ in range(14)]
        before = np.concatenate([[0], np.cumsum(scores)])
        gains = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(gains, [before[i] for i in gains], [before[i + 1] for i in gains])

        def split(low, high, scores=scores):
            spans = [(sum(scores[i:j]), -(j - i), -i, i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            best, *_, i, j = max(spans)
            return [*split(low, i), (i, j, best), *split(j, high)]
        assert sum(s for *_, s in got) == sum(s for *_, s in split(0, len(scores)))
        assert max((s for *_, s in got), default=0) == max((s for *_, s in split(0, len(scores))), default=0)


@pytest.mark.parametrize("score,label,least", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, score, label, least):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = score(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert found.where(~labelled.is_held_out(F.col("doc_id"))).count() == 0
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_held_out_toxic_documents_are_found(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = toxicity.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.02


def test_distinct_fingerprints_stay_apart_without_differing_bits(spark):
    prints = spark.range(128).select(F.col("id").alias("doc_id"), F.col("id").alias("print"))
    assert simhash.near_duplicate_groups(prints, max_bits=0).select("group").distinct().count() == 128


def test_no_card_keeps_its_digits_wherever_it_stands(spark):
    """Made-up numbers around a valid test card, at every place of long runs and beside numbers that look like cards."""
    card, draw = "4539 5787 6362 1486", random.Random(9)
    around = [[str(draw.randint(10**(width - 1), 10**width - 1)) for _ in range(24)] for width in (2, 3, 4, 4, 4)]
    texts = [" ".join([*numbers[:i], card, *numbers[i:]]) for numbers in around for i in range(25)]
    texts += [f"6666 7777 8888 {card}", f"{card} 12", f"{card}-x", " ".join(["1234"] * 5_000 + [card])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in pseudonyms.replace_private(frame, "key").collect():
        assert card not in row.text and "5787 6362 1486" not in row.text and row.replaced
        assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", texts[row.doc_id])


def test_other_forms_of_dates_and_phone_numbers(spark):
    """All values are made up for the test."""
    values = ["28/02/2021", "02/28/2021", "7.4.2019", "+44 20 7946 0958", "+49 (30) 1234567", "+33123456789"]
    same = ["31/02/2021", "99.99.2021", "+12", "1.2.3"]
    frame = spark.createDataFrame([(0, " ; ".join(values)), (1, " ; ".join(same)), (2, values[0])], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonyms.replace_private(frame, "key").collect()}
    new = rows[0].text.split(" ; ")
    assert rows[0].replaced == len(values) and not set(new) & set(values) and new[0] == rows[2].text
    assert [re.sub(r"\d+", "0", x) for x in new] == [re.sub(r"\d+", "0", x) for x in values]
    assert new[3].startswith("+44 ") and rows[1].text == " ; ".join(same) and rows[1].replaced == 0
