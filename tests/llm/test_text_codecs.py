"""Token ids, binary records and chat formatting: equality with the tokenizers and exact round trips."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import chat_format, sentencepiece_codec, token_records, word_tokens
from jobtide.llm.queries import tokenizer_file

# Made-up texts that tokenizers treat in special ways.
ODD = [
    "", " ", "  ", "a", " a", "a  b", "a   b ", "tab\tand\nnew line\r\n", "▁", "a▁b", "▁▁", "aaaa" * 50, "日本語のテキスト。", "\U0001f600\U0001f600 x", "é é  x",
    "<s> </s> <unk> <0x41>", "don't we'll I'M", "a 　b", "x\u0085y   z", "\x00\x01", "12345 6,789.0", "﻿bom", "<|endoftext|>", " " * 1000, "word" * 5000,
]


def _random_texts(n=300):
    r = random.Random(5)
    parts = ["the", "ing", " ", "  ", "é", "▁", "\n", "日", "\U0001f600", "un", "able", "zz", "a", "'s", "1", "-", " "]
    return ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(n)]


def test_long_words_are_cut_without_effect():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    codec = sentencepiece_codec.Codec(tokenizer_file("piece_bpe_32k.model"))
    r = random.Random(8)
    letters = ["thein\u00e9rd", "\u4e00\u7684\u4eba\u5927\u3002\u4f60\u9fa5", "ab\u7684\U0001f600\u0e01.,1"]
    texts = ["".join(r.choice(k) for _ in range(n)) for k in letters for n in (1, 63, 64, 65, 130, 5000)]
    texts += [" ".join(texts), "a" * 3000, "\U0001f600" * 300]
    assert any(len(codec._parts(t)) > 1 for t in texts)
    for text, ids in zip(texts, codec.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == model.encode(text)
        assert codec.decode(ids) == text


def test_pieces_equal_the_library(sf001, spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    codec = sentencepiece_codec.Codec(tokenizer_file("piece_bpe_32k.model"))
    texts = ODD + _random_texts() + [r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    for text, ids in zip(texts, codec.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == model.encode(text), repr(text[:80])
        assert codec.decode(ids) == text.replace("▁", " ")


def test_encoded_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, None), (2, "", "y")], "doc_id long, text string, Token_ids string")
    out = sentencepiece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    assert out.columns == ["doc_id", "text", "token_ids"] and sorted(len(r["token_ids"]) for r in out.collect()) == [0, 0, 2]
    assert [r["text"] for r in out.orderBy("doc_id", "text").collect()] == ["a b", None, ""]


# Invented texts that hold the tokenizer's control token.
CONTROL = ["a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|>b<|endoftext|>  c", " <|endoftext|><|endoftext|> \n d"]


def test_token_records(spark, sf001):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    own = spark.createDataFrame([(-1 - i, t) for i, t in enumerate([None, *ODD, *CONTROL, *_random_texts()])], "doc_id long, text string")
    docs = own.unionByName(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"))
    got = {r["doc_id"]: r for r in token_records.document_tokens(spark, docs, path).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(docs.collect()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = got.pop(doc_id)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))), repr(text and text[:80])
        start += len(ids)
    assert not got


def test_words_are_encoded_once():
    calls = []

    def encode(pieces):
        calls.append(pieces)
        return np.array([len(p) for p in pieces]), np.ones(len(pieces), np.int64)

    pieces = lambda text: re.split("(?<=[^ ])(?= )", text)
    texts = ["a bcd", "a  bcd e", "", "bcd", "e  a", "e bcd fg"]
    want = [[len(p) for p in pieces(t)] for t in texts]
    words = word_tokens.WordTokens(encode, "<i4", "  ", pieces)
    for _ in range(2):
        assert [ids.tolist() for ids in words(pa.array(texts))] == want
    assert len(calls) == 1 and len(set(calls[0])) == len(calls[0])
    forgetful = word_tokens.WordTokens(encode, "<i4", "  ", pieces, limit=0)
    for _ in range(2):
        assert [ids.tolist() for ids in forgetful(pa.array(texts))] == want


def test_next_task_knows_the_words_of_the_one_before(tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(definition), encoding="utf-8")
    first = word_tokens.byte_level(str(path), "<u2")
    assert len(next(first(pa.array(["the"])))) == 1
    assert word_tokens.byte_level(str(path), "<u2") is first
    # Another tokenizer at the same path is noticed.
    definition["model"]["merges"] = []
    path.write_text(json.dumps(definition), encoding="utf-8")
    assert len(next(word_tokens.byte_level(str(path), "<u2")(pa.array(["the"])))) == 3


def test_damaged_records_are_noticed(tmp_path):
    data = bytearray(token_records.frame(b"payload one") + token_records.frame(b""))
    path = tmp_path / "x.rec"
    for at in (None, 0, 9, 14, 25):
        bad = bytearray(data)
        if at is not None:
            bad[at] ^= 1
        path.write_bytes(bad)
        with open(path, "rb") as source:
            if at is None:
                assert token_records.read_record(source, 0) == b"payload one" and token_records.read_record(source, 27) == b""
            else:
                with pytest.raises(ValueError):
                    token_records.read_record(source, 0)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_records.document_tokens(spark, none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert sentencepiece_codec.document_pieces(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert os.path.exists(tokenizer_file("piece_bpe_32k.model"))


# Invented chat turns that imitate the template's own marks.
CHATS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
    (2, 0, "system", None), (2, 1, "user", "<\\|im_end|>\n"), (2, 2, "assistant", "a\n\nb<|"), (2, 3, "assistant", ""), (2, 4, "user", "<\\\\|nl|>$1\\"),
    (3, 5, "assistant", "\U0001f600"), (4, 0, None, "no role"), (5, 0, "a\nb<|nl|>", "odd role"), (6, None, "user", "a"), (6, None, "user", "a"),
]


def test_conversations_read_back(spark, sf001):
    rows = spark.createDataFrame([(-c, *rest) for c, *rest in CHATS], "conv_id long, turn long, role string, text string")
    rows = rows.unionByName(spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text"))
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(rows).collect()}
    turns: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r[0], r[1] or -1, r[2] or "", r[3] or "")):
        turns.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    assert got.keys() == turns.keys()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv_id, own in turns.items():
        learned = "".join(t for role, t in own if role == "assistant")
        row = got[conv_id]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (
            len(own), sha("".join(f"{role}\n{t}\n" for role, t in own)), len(learned), sha(learned)), conv_id


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies: 1 is answered by 2 and 3; 3 by 4; 9 answers a message that is missing.
    rows = [("t", 1, None, 1.0, "user", "q"), ("t", 2, 1, 2.0, "assistant", "a"), ("t", 3, 1, 0.0, "assistant", "b"), ("t", 4, 3, 8.0, "user", "c"), ("t", 9, 7, None, "user", "z")]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double, role string, text string")
    out = chat_format.format_conversations(messages, branches=3).orderBy("branch").collect()
    assert [[s["text"] for s in r["segments"]][1::3] for r in out] == [["q", "b", "c"], ["q", "a"], ["z"]]
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in out)
    circle = spark.createDataFrame([("t", 1, 2, 0.0), ("t", 2, 1, 0.0)], "tree string, node long, parent long, score double")
    with pytest.raises(ValueError):
        chat_format.best_paths(circle)
