"""Near-duplicates, copied passages and benchmark items against brute force and planted cases."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import decontaminate, near_dedup, passage_dedup

SCHEMA = "doc_id long, text string"


def _prose(r, n, vocabulary=4000):
    """Invented prose: sentences of 6 to 14 words, some ending a line."""
    out = []
    while len(out) < n:
        size = r.randint(6, 14)
        out += [f"w{r.randrange(vocabulary)}" for _ in range(size - 1)] + [f"w{r.randrange(vocabulary)}." + ("\n" if r.random() < 0.2 else "")]
    return " ".join(out[:n])


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def _components(docs, width=4, percent=80):
    sets = {i: _shingles(t, width) for i, t in docs}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, a in enumerate(order):
        for b in order[k + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.fixture(scope="module")
def near_copies():
    """Texts with copies at many distances, chains of edits, a large group and odd rows."""
    r = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two three", "One  two\nthree", "é É", "É É", "a b c d", "a b c d e"]
    for _ in range(60):
        words = _prose(r, r.randint(20, 400)).split(" ")
        texts.append(" ".join(words))
        for _ in range(r.randint(1, 6)):  # a chain: each copy is made from the one before
            for _ in range(r.randint(0, max(1, len(words) // 40))):
                words[r.randrange(len(words))] = f"x{r.randrange(10**6)}"
            texts.append(" ".join(words))
    base = _prose(r, 300).split(" ")
    texts += [" ".join([*base[:k], f"y{k}", *base[k + 1 :]]) for k in range(0, 300, 2)] + [" ".join(base)] * 50
    r.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicate_groups(spark, near_copies, sf001):
    docs = near_copies + [(r[0] + 10_000, r[1]) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = near_dedup.document_near_duplicates(spark, spark.createDataFrame(docs, SCHEMA).repartition(8)).collect()
    want = _components(docs)
    assert len(got) == len(docs)
    wrong = [(r["doc_id"], r["n_shingles"], r["component_id"], want[r["doc_id"]]) for r in got if (r["n_shingles"], r["component_id"]) != want[r["doc_id"]]]
    assert not wrong
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_large_group_of_near_copies_makes_few_pairs(spark, monkeypatch):
    r = random.Random(5)
    base = _prose(r, 150).split(" ")
    docs = []
    for i in range(900):
        words = list(base)
        for _ in range(r.choice([2, 4, 5, 6, 7, 8, 10])):
            words[r.randrange(len(words))] = f"x{r.randrange(40)}"
        docs.append((i, " ".join(words)))
    made, pairs_across = [], near_dedup._pairs_across

    def counted(*args):
        pairs = pairs_across(*args)
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "_pairs_across", counted)
    got = near_dedup.document_near_duplicates(spark, spark.createDataFrame(docs, SCHEMA).repartition(8)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _components(docs)
    assert made[0] <= 6 * len(docs)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " 50", 2), (5, None, 3), (6, None, 4)], "doc_id long, text string, n int")
    assert sorted(tuple(r) for r in near_dedup.drop_near_duplicates(spark, docs).select("doc_id", "n").collect()) == [(2, 2), (5, 3), (6, 4)]
    assert near_dedup.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_copied_passages_are_cut(spark):
    r = random.Random(4)
    passage, own = _prose(r, 80), [_prose(r, 120) for _ in range(6)]
    texts = [
        (1, own[0] + ".\n" + passage), (2, own[1] + ".\n" + passage.upper() + "\n" + own[2]), (3, passage.replace(" ", "  ")), (4, own[3]),
        (5, None), (6, ""), (7, own[4] + "\nw1 w2 w3 w4.\n" + own[5]), (8, "w1 w2 w3 w4.\n\U0001f600"), (9, "\U0001f600 " + own[3]),
    ]
    out = {r["id"]: r for r in passage_dedup.remove_copied_passages(spark, spark.createDataFrame(texts, "id long, text string")).collect()}
    whole = {i: t or "" for i, t in texts}
    for i, row in out.items():
        kept, at = "", 0
        for s in row["removed"]:
            kept, at = kept + whole[i][at : s["start"]], s["stop"]
        assert row["text"] == kept + whole[i][at:]
    assert {i for i, row in out.items() if not row["removed"]} == {1, 4, 5, 6, 7}
    assert out[8]["text"] == "\n\U0001f600"
    assert out[2]["text"].split() == (own[1] + ".\n" + own[2]).split()
    assert out[3]["text"].split() == []
    assert len(out[9]["text"].split()) <= 1 + 14 + 3  # the sentence that the sign stands in is new, and a short last one stays
    assert passage_dedup.remove_copied_passages(spark, spark.createDataFrame([], "id long, text string")).count() == 0


def test_short_copied_lines_are_cut(spark):
    line, pair = "Read more on our page.", "Sign up. It is free."
    texts = [
        (1, f"a1 a2 a3 a4 a5\n{line}\n{pair}\nThe end."), (2, f"b1 b2 b3 b4 b5\n{line.upper()}\nb6 b7 b8 b9\n{pair}\nThe end."),
        (3, f"{line} c1 c2 c3 c4 c5"), (4, f"{line}\n{line}"), (5, f"{pair} d1 d2 d3 d4"),
    ]
    out = passage_dedup.remove_copied_passages(spark, spark.createDataFrame(texts, "id long, text string").repartition(3)).collect()
    want = dict(texts) | {2: "b1 b2 b3 b4 b5\n\nb6 b7 b8 b9\n\nThe end.", 4: ""}
    assert {r["id"]: r["text"] for r in out} == want


def test_passages_copied_from_inside_sentences_are_cut(spark):
    r = random.Random(9)
    source = [f"w{r.randrange(4000)}" for _ in range(2000)]  # one sentence
    texts, ends = [(0, " ".join(source))], {}
    for i in range(1, 60):
        n = r.randint(27, 120)
        at = r.randrange(len(source) - n)
        own = [[f"n{i}x{k}y{j}" for j in range(r.randint(1, 40))] for k in range(2)]
        texts.append((i, " ".join(own[0] + source[at : at + n] + own[1])))
        ends[i] = own
    out = {r["id"]: r["text"].split() for r in passage_dedup.remove_copied_passages(spark, spark.createDataFrame(texts, "id long, text string").repartition(4)).collect()}
    assert out[0] == source
    for i, (before, after) in ends.items():
        assert out[i][: len(before)] == before and out[i][-len(after) :] == after
        assert len(out[i]) - len(before) - len(after) <= 2 * (passage_dedup.NEAR - 1)
    same = spark.createDataFrame([(1, "la " * 500), (2, "la " * 30)], "id long, text string")
    assert {r["id"]: r["text"].split() for r in passage_dedup.remove_copied_passages(spark, same).collect()} == {1: ["la"] * 20, 2: []}


def _bm25(index, words):
    """Plain score of every item: the sum of its terms' scores."""
    own = np.searchsorted(index.terms, np.intersect1d(index.terms, words))
    total = []
    for rows, table in index.scores:
        total += table[np.isin(rows, own)].sum(axis=0).tolist()
    return total


def test_retrieval_finds_all_items_above_the_threshold():
    r = random.Random(6)
    items = [(i, _prose(r, 30, 300), _prose(r, 8, 300)) for i in range(50)]
    index = decontaminate.Index.build(items)
    texts = [_prose(r, 90, 300) + " " + " ".join(r.choice(items)[1].split()[r.randint(0, 12) :]) for _ in range(60)] + [""]
    hashes = decontaminate._hashes(texts)
    got = set(index.retrieve(np.concatenate(hashes), np.array([len(h) for h in hashes])))
    want, step = set(), decontaminate.STEP_WORDS
    for d, words in enumerate(hashes):
        for at in range(0, max(len(words), 1), step):
            want |= {(d, at, k) for k, s in enumerate(_bm25(index, words[at : at + 2 * step])) if s >= decontaminate.RETRIEVE}
    assert want and got == want


@pytest.mark.parametrize("n", [64, 65, 130, 220, 250, 1000])
def test_long_items_are_found_at_every_place(n):
    r = random.Random(n)
    items = [(i, _prose(r, n - 10), _prose(r, 10)) for i in range(20)]
    index = decontaminate.Index.build(items)
    own, other = " ".join(items[7][1:]), _prose(r, n)
    texts = [f"{_prose(r, before)} {own} {_prose(r, 150)}" for before in range(1, 130, 9)] + [f"{_prose(r, 50)} {other} {_prose(r, 150)}"]
    assert list(index.find(decontaminate.pa.array(texts))) == [(k, 7, 1.0, 1.0) for k in range(len(texts) - 1)]


def test_benchmark_items_in_documents(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    r = random.Random(7)
    texts = {row["item_id"]: row["text"] for row in items.collect()}
    odd = [(1, None), (2, ""), (3, _prose(r, 3000))]
    planted = [(100 + i, _prose(r, r.randint(0, 500)) + "\n" + re.sub("[a-z]", lambda m: m[0].upper(), t) + "\n" + _prose(r, r.randint(0, 300))) for i, t in texts.items() if t]
    docs = spark.createDataFrame([*odd, *planted], SCHEMA)
    found = {(row["doc_id"], row["item_id"]) for row in decontaminate.contaminated(spark, docs, items).collect()}
    assert found == {(i, i - 100) for i, _ in planted}
    clean = decontaminate.drop_contaminated(spark, docs.withColumn("item_id", F.lit("x")), items)
    assert sorted(row["doc_id"] for row in clean.collect()) == [1, 2, 3]
    none = items.limit(0)
    assert decontaminate.contaminated(spark, docs, none).count() == 0 and decontaminate.drop_contaminated(spark, docs, none).count() == docs.count()
    null_items = spark.createDataFrame([(None, "a b c"), (1, None), (2, "")], "item_id long, text string")
    assert decontaminate.contaminated(spark, docs, null_items).count() == 0
