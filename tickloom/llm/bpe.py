"""Byte-pair encoding and decoding of whole texts with a published word-end vocabulary.

A tokenizer file gives the vocabulary and its merges. A batch's new words are laid
out side by side, and an index maps each mergeable pair to all its positions. The
pairs are then applied in ascending rank: all positions of the lowest rank merge
at once, and only the pairs around them change in the index. Words already
encoded are looked up, so the work per batch follows its new words.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickloom.llm.tables import ship_package

# Texts encoded at a time, in bytes, and words remembered between them.
_SLICE = 4 << 20
_REMEMBERED = 150_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        import regex

        spec = json.loads(tokenizer)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words_of = regex.compile(steps[0]["pattern"]["Regex"]).findall
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        self.n = max(vocab.values()) + 1
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        if len(np.unique(merges[:, 2])) != len(merges):
            raise ValueError("each merge must make a token of its own, or ranks do not only rise in a word")
        self.left, self.right, self.made = merges.T
        pairs = self.left * self.n + self.right
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.known: dict[str, bytes] = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}

    def words(self, text: str) -> list[str]:
        """A text's special tokens and words, in order."""
        found = []
        for part in self.split_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append(part)
            else:
                # Letters are lowered one by one: a final sigma is like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.words_of(part)
        return found

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where it never merges."""
        pair = a * self.n + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, all together."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        token = self.inner[data]
        token[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            rank = self._ranks(token[at], token[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, places in zip(rank[np.concatenate([[0], cuts])].tolist() if len(rank) else (), np.split(at, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places)

        note(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            places = index.pop(rank)
            at = np.unique(np.concatenate(places)) if len(places) > 1 else np.sort(places[0])
            a, b = self.left[rank], self.right[rank]
            at = at[(token[at] == a) & (after[at] >= 0)]
            at = at[token[after[at]] == b]
            if a == b:  # in a run of one token, pairs are taken from the left
                free, taken = -1, []
                for p in at.tolist():
                    if p != free:
                        taken.append(p)
                        free = after[p]
                at = np.array(taken, np.int64)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.made[rank], -1
            follow = after[gone]
            after[at] = follow
            before[follow[follow >= 0]] = at[follow >= 0]
            ahead = before[at]
            note(np.concatenate([ahead[ahead >= 0], at[follow >= 0]]))
        left = token >= 0
        count = np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], ends])] * 4
        ids = token[left].astype("<u4").tobytes()
        self.known.update(zip(words, (ids[i:j] for i, j in zip(count[:-1].tolist(), count[1:].tolist()))))

    def forget(self) -> None:
        """Keep only the special tokens' encodings."""
        self.known = {s: self.known[s] for s in self.special}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; None is an empty text."""
        split = [self.words(t) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.forget()
        if new := list({w for words in split for w in words} - self.known.keys()):
            self.learn(new)
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between them, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _loaded(tokenizer: str) -> WordBpe:
    return WordBpe(tokenizer)


def _slices(batch, column: str) -> Iterator:
    """Runs of rows whose column holds about _SLICE bytes."""
    import pyarrow.compute as pc

    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(total):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + _SLICE, "right")))
        yield batch.slice(at, to - at)
        at = to


def _with(batch, name: str, values):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _encoding(tokenizer):
    def run(batches):
        import pyarrow as pa

        bpe = _loaded(tokenizer.value)
        for batch in batches:
            for part in _slices(batch, "text"):
                yield _with(part, "ids", pa.array(bpe.encode(part.column("text").to_pylist()), pa.binary()))
        bpe.forget()

    return run


def _decoding(tokenizer):
    def run(batches):
        import pyarrow as pa

        bpe = _loaded(tokenizer.value)
        for batch in batches:
            for part in _slices(batch, "ids"):
                texts = [None if ids is None else bpe.decode(ids) for ids in part.column("ids").to_pylist()]
                yield _with(part, "decoded", pa.array(texts, pa.string()))

    return run


def _read(df: DataFrame, tokenizer_path: str):
    """The tokenizer file, read once and sent to every executor (under two megabytes)."""
    ship_package(df.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _without(df: DataFrame, *names: str) -> DataFrame:
    """df without columns of these names, which results take."""
    return df.drop(*[c for c in df.columns if c.lower() in names])


def _schema(df: DataFrame, **added: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """docs with ids: each whole text's token ids, little-endian unsigned 32-bit. A NULL text is an empty one.

    A column of docs named ids is replaced.
    """
    docs = _without(docs, "ids")
    return docs.mapInArrow(_encoding(_read(docs, tokenizer_path)), _schema(docs, ids=T.BinaryType()))


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """tokens with decoded: the text of each row's ids as the tokenizer gives it. NULL ids give NULL.

    A column of tokens named decoded is replaced.
    """
    tokens = _without(tokens, "decoded")
    return tokens.mapInArrow(_decoding(_read(tokens, tokenizer_path)), _schema(tokens, decoded=T.StringType()))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """decode(encode(docs)) in one pass over the texts."""
    docs = _without(docs, "ids", "decoded")
    tokenizer = _read(docs, tokenizer_path)
    there, back = _encoding(tokenizer), _decoding(tokenizer)
    schema = _schema(docs, ids=T.BinaryType(), decoded=T.StringType())
    return docs.mapInArrow(lambda batches: back(there(batches)), schema)
