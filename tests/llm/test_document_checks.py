"""Quality measures, personal data and shards against plain-Python versions of their rules."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobtide.llm import personal_data, quality, sharding

SCHEMA = "doc_id long, text string"
# Texts made up for these tests, with odd ones among them.
TEXTS = [
    None, "", " \t\n", "one", "a b c a b c", "a b c\na b c\n\n a b c", "x " * 200, "the cat sat " + " ".join(f"w{i} of" for i in range(60)),
    "  is no space here \U0001f600 a \U0001f600", "#*$%&|<> ! a #tag", "line one\r\nline one\r\nline  one",
    # Invented personal data.
    "mail: a.b+c@ex-am.ple.org, b@c@d.e.f or x@y", "ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 000300.1.1.1 0255.0.0.256",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 12", "call +49 (0)30 1234-5678 or +1 +12 345 678 901 2 now",
    "IBAN DE89 3704 0044 0532 0130 00 account", "phone 555-123-4567 x", "\U0001f600 d@e.fg \U0001f600 +123456789 1.1.1.1",
    "@" * 5000 + " a@b.c", "1" * 30_000, "a." * 20_000 + "@", "+1" + " " * 20_000 + "x",
]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    own = [(-1 - i, t) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(own, SCHEMA).unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _counts(text):
    words = _words(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if _words(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: r for r in quality.document_quality(texts).collect()}
    for doc_id, text in texts.collect():
        want = _counts(text or "")
        assert tuple(got[doc_id][n] for n in names) == want, (doc_id, text and text[:80])
        bad = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert got[doc_id]["base_failed"] == bad and not (bad and got[doc_id]["kept"])


def test_good_documents_keep_all_their_columns(spark):
    good = "the story of a day and what is in it for us " * 1 + " ".join(f"word{i} of" for i in range(60))
    docs = spark.createDataFrame([(1, good, 5, None), (2, "short", 6, "x"), (3, None, None, None)], "doc_id long, text string, n_words int, _Q_words string")
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(1, good, 5, None)]
    assert quality.keep_good(docs.limit(0)).count() == 0


def _luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_spans(texts):
    got = {r["doc_id"]: r for r in personal_data.document_personal_data(texts).collect()}
    for doc_id, text in texts.collect():
        if text and max(Counter(text).values()) >= 20_000:
            text = "" if "@" not in text[-1] else text[-1]  # quadratic for the plain version; holds nothing
        want = _base_spans(text or "")
        row, written = got[doc_id], [f"{k}:{a}:{b}" for k, a, b in want]
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(w[0] == k for w in want) for k in ("email", "ip", "card", "phone")], doc_id
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row["spans"].split(","))


def test_context_and_checksums_decide_on_further_kinds(spark):
    # Invented account and phone numbers.
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00 account"), (2, "IBAN DE88 3704 0044 0532 0130 00"), (3, "phone 555-123-4567"), (4, "part 555-123-4567")]
    found = personal_data.document_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: {s.split(":")[0] for s in r["spans"].split(",")} - {""} for r in found} == {1: {"iban"}, 2: set(), 3: {"local_phone"}, 4: set()}


def test_masked_text(spark):
    # An invented address.
    docs = spark.createDataFrame([(1, "\U0001f600 to a@b.cd, 1.2.3.4!", 1), (2, None, 2), (3, "none", 3)], "doc_id long, text string, _spans int")
    assert [tuple(r) for r in personal_data.mask_documents(docs).orderBy("doc_id").collect()] == [(1, "\U0001f600 to <email>, <ip>!", 1), (2, None, 2), (3, "none", 3)]


def test_shards(spark, texts):
    copies = spark.range(3000).select((F.col("id") + 10_000).alias("doc_id"), F.lit("one text that many rows share").alias("text"))
    docs = texts.where("doc_id >= 0").unionByName(copies)
    rows, text = sharding.document_shards(spark, docs).collect(), dict(docs.collect())
    assert sorted(r["doc_id"] for r in rows) == sorted(text)
    for r in rows:
        data = (text[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
    sizes = Counter()
    for shard in range(40):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in rows)
    shards_of, size_of = defaultdict(set), Counter()
    for r in rows:
        shards_of[text[r["doc_id"]] or ""].add(r["shard"])
        size_of[text[r["doc_id"]] or ""] += r["size"]
    assert all(len(s) == 1 for t, s in shards_of.items() if size_of[t] <= sum(sizes.values()) // 40)


def test_shards_of_odd_tables(spark):
    assert sharding.document_shards(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert sharding.document_shards(spark, spark.createDataFrame([(1, None), (1, None), (None, "a")], SCHEMA)).count() == 3
