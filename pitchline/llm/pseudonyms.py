r"""Replace personal data by keyed pseudonyms of the same format.

Card numbers (valid check digit), phone numbers, IPv4 addresses and dates are
numbers within a format. A Feistel network permutes each of them within its
format under a secret key, so equal values get equal pseudonyms in all
documents, different ones stay different, and the result is again a valid
card number, address or date. Mail addresses and credentials, whose formats
are open, get a keyed digest instead. Everything runs as built-in expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import texts

ROUNDS = 8
TEN_DIGIT_PHONE = r"(?<![\d+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: With a country code: at least 8 digits, in groups.
PHONE = rf"{TEN_DIGIT_PHONE}|(?<![\d+])\+(?=(?:\D{{0,2}}\d){{8}})[1-9]\d{{0,2}}(?:[ .-]?(?:\(\d{{1,4}}\)|\d{{1,7}})){{2,5}}(?!\d)"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DATE = rf"{ISO_DATE}|(?<![\d/.-])(?:\d{{1,2}}/\d{{1,2}}/\d{{4}}|\d{{1,2}}\.\d{{1,2}}\.\d{{4}})(?![/.]?\d)"
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"
#: A run of numbers, however long, that may hold cards and phone numbers; it ends where another private value begins.
CARDS = rf"(?<![\d.-])\d(?:(?:[ -](?!{MAIL}|{DATE}|{ADDRESS}))?\d){{12,}}+"
CREDENTIAL = r"(?i:\b(?:password|passwd|secret|token|api[_-]?key))\s*[=:]\s*[\"']?[\w/+=-]{8,}"
PRIVATE = "|".join([CREDENTIAL, MAIL, DATE, CARDS, PHONE, ADDRESS])
#: Every private value holds one of these characters, so texts without them need no closer look.
_SIGNS = "[0-9@=:]"

#: The calendar repeats after 400 years of 189 * 773 days; dates of 1800 to 2199 are permuted.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)


def _keyed(key: Column, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and the parts."""
    digest = F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """Feistel permutation of all pairs with left and right below their sizes."""
    def step(pair: Column, number: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(number % 2 == 0, F.struct(F.pmod(a + _keyed(key, number, b), sizes[0]).alias("a"), b.alias("b"))
                      ).otherwise(F.struct(a.alias("a"), F.pmod(b + _keyed(key, number, a), sizes[1]).alias("b")))
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def permute_digits(digits: Column, key: Column) -> Column:
    """Permute a string of 2 to 18 digits among all strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (half, rest))
    return _bound(permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key),
                  lambda p: F.concat(F.lpad(p["a"].cast("string"), half, F.lit("0")),
                                     F.lpad(p["b"].cast("string"), rest, F.lit("0"))))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and all else left in place."""
    filled = F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"),
                                     (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))
    return filled["text"]


def _valid(card: Column) -> Column:
    return F.length(card).between(13, 19) & F.call_function("luhn_check", card)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    valid = _bound(payload, lambda p: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(p, c.cast("string"))), _valid)[0])
    return _refill(value, valid)


def _cards(value: Column, key: Column) -> Column:
    """A run of numbers with its card and phone numbers replaced, and how many differ.

    A card is the whole run, or neighbouring numbers of three digits or more
    in it, if the check digit is valid. The longest from each place on counts.
    Where it or a phone number overlaps another such card, as either may be
    chance, the other one's remaining numbers are permuted one by one: no
    possible card keeps its digits. Shorter numbers beside others are too often
    valid by chance.
    """
    def state(done: Column, text: Column, after: Column, reach: Column, replaced: Column) -> Column:
        return F.struct(F.concat(done["new"], text).alias("new"), after.alias("after"), reach.alias("reach"),
                        (done["replaced"] + replaced.cast("int")).alias("replaced"))

    def step(parts: Column, done: Column, i: Column) -> Column:
        joined = F.transform(F.sequence(i, F.least(i + 18, F.size(parts) - 1)), lambda j: F.struct(
            F.array_join(F.slice(parts, i + 1, j - i + 1), "").alias("text"), (j + 1).alias("after")))
        card = F.try_element_at(F.filter(joined, lambda x: _valid(_digits(x["text"])) & (
            (x["text"] == value) | x["text"].rlike(r"^\d{3,}+([ -]\d{3,}+)*+[ -]?$"))), F.lit(-1))

        def chosen(c: Column) -> Column:
            reach = F.greatest(done["reach"], c["after"])
            single = _refill(parts[i], permute_digits(_digits(parts[i]), key))
            three = F.array_join(F.slice(parts, i + 1, 3), "")
            return F.when(i < done["after"], state(done, F.lit(""), done["after"], reach, F.lit(False))) \
                .when(c.isNotNull(), _bound(_card(c["text"], key), lambda new: state(done, new, c["after"], reach, new != c["text"]))) \
                .when(i < done["reach"], _bound(single, lambda new: state(done, new, i + 1, reach, new != parts[i]))) \
                .when(three.rlike(r"^\d{3}[ -]\d{3}[ -]\d{4}[ -]?$"), state(done, _phone(three, key), i + 3, reach, F.lit(True))) \
                .otherwise(state(done, parts[i], i + 1, reach, F.lit(False)))
        return _bound(card, chosen)

    start = F.struct(F.lit("").alias("new"), F.lit(0).alias("after"), F.lit(0).alias("reach"), F.lit(0).alias("replaced"))
    return _bound(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), lambda parts: F.aggregate(
        F.sequence(F.lit(0), F.size(parts) - 1), start, lambda done, i: step(parts, done, i)))


def _phone(value: Column, key: Column) -> Column:
    """The number permuted behind its country code: 1, or the first two digits of any other."""
    digits = _digits(value)
    code = F.when(~value.startswith("+"), 0).when(value.rlike(f"^(?:{TEN_DIGIT_PHONE})$"), 1).otherwise(2)
    return _refill(value, F.concat(F.substring(digits, F.lit(1), code),
                                   permute_digits(F.substring(digits, code + 1, F.length(digits)), key)))


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    size = F.lit(65536).cast("long")
    return _bound(part, lambda p: _bound(
        permute(p[0] * 256 + p[1], p[2] * 256 + p[3], (size, size), key), lambda q: F.concat_ws(
            ".", *(F.floor(half / 256).cast("string") if high else (half % 256).cast("string")
                   for half in (q["a"], q["b"]) for high in (True, False)))))


def _date(value: Column, key: Column) -> Column:
    """A date permuted in its own form; of two possible readings the day comes first."""
    first, sizes = F.lit(_FIRST_DAY).cast("date"), tuple(F.lit(n).cast("long") for n in _DAYS)

    def moved(date: Column) -> Column:
        day = F.datediff(date, first)
        new = _bound(permute(F.floor(day / _DAYS[1]), day % _DAYS[1], sizes, key),
                     lambda p: F.date_add(first, (p["a"] * _DAYS[1] + p["b"]).cast("int")))
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), new)

    parts, mark = F.split(value, "[/.]"), F.when(value.contains("/"), "/").otherwise(".")
    one, two = (F.lpad(F.get(parts, i), 2, "0") for i in (0, 1))
    day_first, month_first = (F.concat_ws("-", F.get(parts, 2), month, day).try_cast("date") for day, month in ((one, two), (two, one)))
    return F.coalesce(F.when(value.rlike(f"^{ISO_DATE}$"), moved(value.try_cast("date")).cast("string")).otherwise(F.coalesce(
        _bound(moved(day_first), lambda d: F.concat(F.date_format(d, "dd"), mark, F.date_format(d, "MM"), mark, F.date_format(d, "yyyy"))),
        _bound(moved(month_first), lambda d: F.concat(F.date_format(d, "MM"), mark, F.date_format(d, "dd"), mark, F.date_format(d, "yyyy"))))), value)


def _digest(value: Column, key: Column) -> Column:
    return F.substring(F.sha2(F.concat_ws("|", key, value), 256), 1, 16)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one private value that is no card; dates that aren't valid stay as they are."""
    secret = F.regexp_extract(value, r"[\w/+=-]{8,}$", 0)
    return (F.when(value.rlike(f"^{CREDENTIAL}$"), F.concat(
                F.substring(value, F.lit(1), F.length(value) - F.length(secret)), _digest(secret, key)))
            .when(value.contains("@"), F.concat(_digest(F.lower(value), key), F.regexp_extract(value, "@.*$", 0)))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .otherwise(_address(value, key)))


def replace_private(documents: DataFrame, key: str) -> DataFrame:
    """Every document with its private values replaced.

    Returns doc_id, text and replaced (how many values differ from before),
    one row per input row; texts without private values stay as they are, and
    null texts stay null with 0 replaced. ``key`` must be kept secret.
    """
    found = F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0))
    gaps = F.split("text", PRIVATE, -1)
    values = F.transform(found, lambda v: F.when(v.rlike(f"^{CARDS}$"), _bound(_cards(v, F.lit(key)), lambda x: F.struct(
        x["new"].alias("new"), x["replaced"].alias("replaced")))).otherwise(_bound(pseudonym(v, F.lit(key)), lambda new: F.struct(
            new.alias("new"), (new != v).cast("int").alias("replaced")))))
    woven = _bound(values, lambda v: F.struct(
        F.array_join(F.flatten(F.zip_with(gaps, v, lambda gap, x: F.array(gap, F.coalesce(x["new"], F.lit(""))))), "").alias("text"),
        F.aggregate(v, F.lit(0), lambda n, x: n + F.coalesce(x["replaced"], F.lit(0))).alias("replaced")))
    same = F.struct(F.col("text").alias("text"), F.lit(0).alias("replaced"))
    return documents.select("doc_id", F.when(F.col("text").rlike(_SIGNS), woven).otherwise(same).alias("result")
                            ).select("doc_id", "result.*")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The documents of a data folder without private values.

    Without a secret ``key`` of your own a new one is drawn, which nobody keeps:
    pseudonyms then link the documents of this call only.
    """
    return replace_private(texts.documents(spark, data_dir), key or secrets.token_hex(32))
