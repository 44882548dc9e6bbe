"""Token ids of whole texts, put together from the ids of their distinct words.

Subword tokenizers never join a word to the text before its leading space. So
a text can be cut there, each distinct piece encoded once, and the ids
gathered for every place where the piece stands.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 4_000_000


class WordTokens:
    """Encode texts by their words, remembering up to ``limit`` words between calls.

    ``encode`` turns a list of distinct pieces into all their ids in a row and
    the number of ids of each. A text that matches ``odd`` may not be cut at every space; ``pieces`` cuts it
    instead. ``first_space`` says that the first word counts as preceded by a space.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kind: str, odd: str,
        pieces: Callable[[str], list[str]], first_space: bool = False, limit: int = 600_000,
    ):
        self.encode, self.kind, self.odd, self.pieces = encode, np.dtype(kind), odd, pieces
        self.lead, self.limit = " " if first_space else "", limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, self.kind)
        self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Position of every piece in the store; new ones are encoded and added."""
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            unknown = [pieces[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            found, counts = self.encode(new)
            first = len(self.counts)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids = np.concatenate([self.ids, found.astype(self.kind, copy=False)])
            self.counts = np.concatenate([self.counts, counts])
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            places[missing] = np.fromiter(map(self.known.__getitem__, unknown), np.int64, len(unknown))
        return places

    def _texts(self, places: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, given the places of all pieces in a row and the number of pieces of each text."""
        counts = self.counts[places]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[places] - (ends - counts), counts) + np.arange(counts.sum())]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))].tolist()
        return (ids[a:b] for a, b in pairwise(bounds))

    def _slice(self, texts: pa.Array, odd: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of every text; all words of all texts are looked up at once."""
        words = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        sizes = np.asarray(pc.list_value_length(words)).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        spaced = [" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        first = [] if self.lead else pc.list_element(words, 0).to_pylist()
        cut = [self.pieces(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        places = self._places([*spaced, *first, *chain.from_iterable(cut)])
        plain = places[np.asarray(coded.indices)]
        if first:
            plain[np.cumsum(sizes) - sizes] = places[len(spaced) : len(spaced) + len(first)]
        plain = self._texts(plain, sizes)
        others = self._texts(places[len(spaced) + len(first) :], np.array([len(c) for c in cut], np.int64))
        return (next(others if o else plain) for o in odd.tolist())

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order. Texts must not be null."""
        texts = texts.cast(pa.large_string())
        odd = np.asarray(pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)).astype(bool)
        size = np.cumsum(np.asarray(pc.binary_length(texts)))
        at = 0
        while at < len(texts):
            if len(self.known) > self.limit:
                self._forget()
            end = max(int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_CHARS, "right")), at + 1)
            yield from self._slice(texts[at:end], odd[at:end])
            at = end


# White space as the split pattern of byte-level tokenizers sees it.
WHITE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TOGETHER = 200  # words given to the tokenizer as one text


def byte_level(tokenizer_json: str, kind: str) -> WordTokens:
    """Encoder with a byte-level tokenizer; equal to encoding whole texts with it.

    As the tokenizer does, it gives control tokens that stand in a text their own ids.
    A process keeps its last encoder, so a worker's next task knows the words of the one before.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        return _byte_level(file.read(), kind)


@lru_cache(maxsize=1)
def _byte_level(definition: str, kind: str) -> WordTokens:
    # Each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    control = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()) or "$^"
    # A byte-level tokenizer writes a space as this character.
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with a space before a word and no other are joined: ids that begin with a space part them again."""
        alone = [i for i, p in enumerate(pieces) if not word(p)]
        groups, at = [], 0
        for i in [*alone, len(pieces)]:
            groups += [(a, min(a + TOGETHER, i)) for a in range(at, i, TOGETHER)] + [(i, i + 1)] * (i < len(pieces))
            at = i + 1
        found = tokenizer.encode_batch_fast(["".join(pieces[a:b]) for a, b in groups], add_special_tokens=False)
        ids, counts = [np.array(f.ids, kind) for f in found], np.zeros(len(pieces), np.int64)
        for (a, b), own in zip(groups, ids, strict=True):
            counts[a:b] = np.diff(np.flatnonzero(opens_word[own]), append=len(own)) if b - a > 1 else len(own)
        return np.concatenate([np.empty(0, kind), *ids]), counts

    word = re.compile(f" [^{WHITE}][^ ]*").fullmatch
    cut, parts = re.compile(f"(?= [^{WHITE}])"), re.compile(f"({control})")
    return WordTokens(encode, kind, f" (?:[{WHITE}]|$)|{control}", lambda text: [p for part in parts.split(text) for p in cut.split(part)])
