"""Ranked search, fixed phrases and repeated bytes against brute force on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from jobtide.llm import hot_groups, lexical_search, phrases, repeated_bytes


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(seed, n):
    """Invented texts from few words, with marks, odd characters, copies and empty rows."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(30)] + ["Ünd", "ünd", "É", "x-y", "\U0001f600", "don't"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "-", "\x00"]
    out = [None, "", " \t", ".", "w1", "W1 w2"]
    for _ in range(n):
        text = "".join(r.choice(words[: r.randint(3, len(words))]) + r.choice(marks) for _ in range(r.randint(1, 120)))
        out += [text] * r.choice([1, 1, 1, 3])
    return out


def _best_documents(docs, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _low(t))
    held = {i: Counter(terms(t)) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    total, size, df = len(held), sum(sum(c.values()) for c in held.values()), Counter(w for c in held.values() for w in c)
    out = []
    for q, text in queries:
        found = []
        for i, c in held.items():
            m = 25 + (75 * sum(c.values()) * total) // size
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text) if c[w]
            )
            found += [(-score, i)] if score > 0 else []
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 10])
def test_search_finds_the_best_documents(spark, k):
    docs = list(enumerate(_texts(1, 150)))
    queries = [(1, "w1 w2 w3"), (2, "W1 w1, é É ünd"), (3, None), (4, "nothing"), (5, docs[40][1]), (6, docs[40][1]), (7, "w29 " * 50)]
    found = lexical_search.search(spark, spark.createDataFrame(docs, "id long, text string").repartition(5), spark.createDataFrame(queries, "query_id int, text string"), k)
    assert sorted(tuple(r) for r in found.collect()) == _best_documents(docs, queries, k)


def test_search_in_sets_of_queries_and_in_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(_texts(2, 40)), (None, "w1")], "id long, text string")
    queries = spark.createDataFrame([(f"q{k}", f"w{k} w{k + 1}") for k in range(7)], "query_id string, text string")
    whole = sorted(tuple(r) for r in lexical_search.search(spark, docs, queries).collect())
    monkeypatch.setattr(lexical_search, "SET_QUERIES", 3)
    assert sorted(tuple(r) for r in lexical_search.search(spark, docs, queries).collect()) == whole
    assert lexical_search.search(spark, docs.limit(0), queries).count() == 0
    assert lexical_search.search(spark, docs, queries.limit(0)).count() == 0


def _fixed_phrases(docs, top, least):
    counts, sizes, out = {}, Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _low(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        rows = []
        for p in often.keys() - inside:
            score, k = min((1_000_000 * c[p] ** 2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_strongest_phrases(spark, top):
    docs = [([None, "und", "en", "de"][k % 4], t) for k, t in enumerate(_texts(3, 250))]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    assert sorted(tuple(r) for r in phrases.phrases(spark, frame, top, least=4).collect()) == _fixed_phrases(docs, top, 4)


def test_phrases_of_an_empty_table(spark):
    assert phrases.phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0


def _without_repeats(docs, length):
    data = {i: (t or "").encode() for i, t in docs}
    places = Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = {j for k in range(len(b) - length + 1) if places[b[k : k + length]] > 1 for j in range(k, k + length)}
        out[i] = bytes(x for j, x in enumerate(b) if j not in gone)
    return out


@pytest.mark.parametrize("length", [1, 12, 40, 150])
def test_repeated_bytes_are_removed(spark, length):
    r = random.Random(5)
    base = "".join(r.choice("abcdeé ") for _ in range(900))
    texts = [None, "", "a" * 200, base, base[:300] + "X" + base[300:], "ab" * 30, *[base[:160]] * 5]
    for _ in range(80):
        texts.append("".join(base[a : a + r.randint(1, 200)] + "".join(r.choice("xyzé") for _ in range(r.randint(0, 9))) for a in r.sample(range(900), 4)))
    docs = list(enumerate(texts))
    found = repeated_bytes.remove_repeated(spark, spark.createDataFrame(docs, "id long, text string").repartition(5), length).collect()
    want = _without_repeats(docs, length)
    assert {row["id"]: bytes(row["kept"]) for row in found} == want and len(found) == len(docs)
    for row in found:
        whole, gone = (texts[row["id"]] or "").encode(), row["removed"]
        assert row["n_bytes"] == len(whole) == len(row["kept"]) + sum(s["stop"] - s["start"] for s in gone)
        assert all(a["stop"] < b["start"] for a, b in zip(gone, gone[1:]))


def test_repeated_bytes_with_a_hot_string_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(hot_groups, "HOT_GROUPS", 100)  # so that the common string's blocks are hot
    r, common = random.Random(6), " ".join(f"c{k}" for k in range(130))
    docs = [(i, f"{r.random()}" + common + f"{r.random()}") for i in range(1500)]
    found = repeated_bytes.remove_repeated(spark, spark.createDataFrame(docs, "id long, text string"))
    assert {row["id"]: bytes(row["kept"]) for row in found.collect()} == _without_repeats(docs, 400)
    assert repeated_bytes.remove_repeated(spark, spark.createDataFrame([], "id long, text string")).count() == 0
