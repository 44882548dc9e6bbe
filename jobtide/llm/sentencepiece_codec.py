"""SentencePiece encoding and decoding over a suffix array of the text.

The distinct words of a batch are joined to one text and all its suffixes are
sorted. Binary search then finds, for every piece of the vocabulary, the range
of suffixes that begin with it: all its occurrences at once. Each occurrence is
an edge from its first to its last byte; relaxing the edges in order of their
position gives the segmentation.

For a byte-pair model, a prefix of a word has one valid last piece: the one
that follows a valid segmentation and that merging would leave standing beside
the piece before it. Relaxing with this test gives exactly the pieces that
merging by rank gives. Characters outside the vocabulary become their bytes.

Long words, as in languages written without spaces, are cut between characters
that stand side by side in no piece. Merging never joins such neighbours, so the
cuts change nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from jobtide.llm.word_tokens import WordTokens

SEPARATOR = 0xFF  # in no UTF-8 text
BLOCK_CHARS = 200_000  # that are indexed at once, or one longer word
LONG = 64  # characters of a word that is cut where its pieces can't cross
NEIGHBOURS = 400_000  # pairs of pieces whose test is remembered


class Codec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(len(names))]
        if any(" " in n.lstrip(" ") for n, s in zip(names, special, strict=True) if not s):
            raise ValueError("pieces that hold a space after a word are not supported")
        self.rank = {n: -model.get_score(i) for i, n in enumerate(names) if not special[i]}
        self.bytes_of = [b"" if s else n.encode() for n, s in zip(names, special, strict=True)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.bytes_of[i] = bytes([b])
        order = sorted((n.encode(), i) for i, n in enumerate(names) if not special[i])
        self.names, self.unknown = names, len(names)
        self.width = max(len(n) for n, _ in order)
        kind = f"S{self.width}"
        self.piece_ids = np.array([i for _, i in order])
        self.piece_bytes = np.array([len(n) for n, _ in order])
        self.piece_low = np.array([n for n, _ in order], kind)
        # The least string above all that begin with the piece.
        self.piece_high = np.array([n[:-1] + bytes([n[-1] + 1]) for n, _ in order], kind)
        inside = [self._pairs(n) for n, s in zip(names, special, strict=True) if not s]
        self.inside = np.unique(np.concatenate(inside))
        self.stands: dict[int, bool] = {}
        self.words = WordTokens(self.encode_words, "<i4", "  |^ |^$", self._pieces, first_space=True)

    def _pieces(self, text: str) -> list[str]:
        return re.split("(?<=[^ ])(?= )", " " + text) if text else []

    @staticmethod
    def _pairs(text: str) -> np.ndarray:
        """Every character with the one after it, as one number."""
        chars = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        return (chars[:-1] << 21) | chars[1:]

    def _parts(self, word: str) -> list[str]:
        """A long word in parts of at least ``LONG`` characters that merging never joins."""
        cuts, at = [0], 0
        places = np.flatnonzero(~np.isin(self._pairs(word), self.inside)) + 1
        while (at := int(np.searchsorted(places, cuts[-1] + LONG))) < len(places):
            cuts.append(int(places[at]))
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)], strict=True)]

    def _merge(self, text: str) -> list[str]:
        """Byte-pair merging by rank of a short text, for the test of neighbours."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=np.inf)
            if best == np.inf:
                return parts
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces as it is; ``unknown`` merges with nothing."""
        pair = left * (self.unknown + 1) + right
        distinct, back = np.unique(pair, return_inverse=True)
        if len(self.stands) > NEIGHBOURS:
            self.stands.clear()
        out = np.ones(len(distinct), bool)
        for k, p in enumerate(distinct.tolist()):
            known = self.stands.get(p)
            if known is None:
                a, b = divmod(p, self.unknown + 1)
                known = a == self.unknown or b == self.unknown or self._merge(self.names[a] + self.names[b]) == [self.names[a], self.names[b]]
                self.stands[p] = known
            out[k] = known
        return out[back]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, piece and byte length of every occurrence of every piece, and of every unknown character."""
        n = len(text)
        starts = np.flatnonzero(((text & 0xC0) != 0x80) & (text != SEPARATOR))
        padded = np.concatenate([text, np.full(self.width, SEPARATOR, np.uint8)])
        suffixes = padded[starts[:, None] + np.arange(self.width)].view(f"S{self.width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.piece_low), np.searchsorted(suffixes, self.piece_high)
        count = high - low
        end = np.cumsum(count)
        at = starts[order[np.repeat(low - (end - count), count) + np.arange(end[-1])]]
        piece, size = np.repeat(self.piece_ids, count), np.repeat(self.piece_bytes, count)
        char_bytes = np.diff(np.append(np.flatnonzero((text & 0xC0) != 0x80), n))
        whole = np.zeros(n, np.int64)
        whole[np.flatnonzero((text & 0xC0) != 0x80)] = char_bytes
        alone = np.zeros(n, bool)
        alone[at[size == whole[at]]] = True
        odd = starts[~alone[starts]]
        return np.append(at, odd), np.append(piece, np.full(len(odd), self.unknown)), np.append(size, whole[odd])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, each given with its leading space, and the number of ids of each."""
        cut = [self._parts(w) if len(w) > LONG else [w] for w in words]
        parts = [p for word in cut for p in word]
        size = np.cumsum([len(p) for p in parts])
        blocks, at = [], 0
        while at < len(parts):
            end = max(int(np.searchsorted(size, (size[at - 1] if at else 0) + BLOCK_CHARS, "right")), at + 1)
            blocks.append(self._encode_block([p.encode("utf-8", "replace") for p in parts[at:end]]))
            at = end
        ids, counts = (np.concatenate(c) for c in zip(*blocks, strict=True))
        return ids.astype("<i4"), np.add.reduceat(counts, np.cumsum([0, *map(len, cut[:-1])]))

    def _encode_block(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
        ends = np.flatnonzero(text == SEPARATOR)
        firsts = np.append(0, ends[:-1] + 1)
        at, piece, size = self._edges(text)
        # Edges by position within their word, so one step relaxes all words at once.
        offset = at - firsts[np.searchsorted(ends, at)]
        order = np.argsort(offset, kind="stable")
        at, piece, size, offset = at[order], piece[order], size[order], offset[order]
        last = np.full(len(text) + 1, -1)
        length = np.zeros(len(text) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(offset)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(at)), strict=True):
            s, p, z = at[a:b], piece[a:b], size[a:b]
            if a:
                reached = np.flatnonzero(last[s] >= 0)
                s, p, z = s[reached], p[reached], z[reached]
                fits = self._neighbours(last[s], p)
                s, p, z = s[fits], p[fits], z[fits]
            last[s + z], length[s + z] = p, z
        # Walk all words back from their ends at once.
        word, here, steps = np.arange(len(words)), ends.copy(), []
        while True:
            left = here > firsts[word]
            word, here = word[left], here[left]
            if not len(word):
                break
            steps.append((word, here - length[here], last[here], length[here]))
            here = here - length[here]
        if not steps:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word, start, ids, size = (np.concatenate(c) for c in zip(*steps, strict=True))
        order = np.argsort(start)
        word, start, ids, size = word[order], start[order], ids[order], size[order]
        repeat = np.where(ids == self.unknown, size, 1)
        first = np.repeat(np.cumsum(repeat) - repeat, repeat)
        byte_at = np.repeat(start, repeat) + np.arange(repeat.sum()) - first
        flat = np.repeat(ids, repeat)
        flat = np.where(flat == self.unknown, self.byte_ids[text[byte_at]], flat)
        return flat, np.bincount(np.repeat(word, repeat), minlength=len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; ``▁`` stands for a space in the model and so counts as one."""
        return self.words(pc.replace_substring(texts, "▁", " "))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the space put before the first word is taken off again."""
        out = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return out[out[:1] == b" " :].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array column, in place of one of that name.

    A null text counts as empty and has no ids.
    """

    def run(batches):
        codec = Codec(model_file)
        for batch in batches:
            found = list(codec.encode(batch.column(batch.num_columns - 1)))
            sizes = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int32), *found]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(sizes), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*batch.schema.names[:-1], ids])

    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != ids.lower()])
    schema = StructType([*others.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    return docs.select(*others.columns, F.coalesce(F.col(text).cast("string"), F.lit("")).alias(ids)).mapInArrow(run, schema)


def document_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_crc32 (ids in 4 bytes each) and restored.

    ``restored`` says that decoding the ids gives the text back. A null text counts as empty.
    """

    def run(batches):
        codec = Codec(model_file)
        for batch in batches:
            rows = []
            for doc_id, text, ids in zip(batch.column(0).to_pylist(), batch.column(1), codec.encode(batch.column(1)), strict=True):
                rows.append((doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), codec.decode(ids) == text.as_py()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()), strict=True)],
                    names=["doc_id", "n_tokens", "ids_crc32", "restored"],
                )

    content = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long"), content).mapInArrow(
        run, "doc_id long, n_tokens long, ids_crc32 long, restored boolean"
    )
