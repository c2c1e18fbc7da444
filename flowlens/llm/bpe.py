"""Encode texts with a byte-pair vocabulary and decode them again.

Distinct words form a trie, and a walk through it, depth first, finds the last token of
every prefix.  A prefix's tokens are those of the prefix before its last token, then that
token, so words that begin alike share the work for their common beginning.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.sources.tables import read_table

PIECE = 1 << 20  # characters split at once; bounds memory for very long texts
REMEMBERED = 1 << 18  # words, pairs of tokens and runs between spaces that a task remembers
ROWS = 1000  # rows encoded at once
LAST = 1 << 10  # added to the code of a word's last symbol, which has tokens of its own
NEVER = 1 << 60


class Vocabulary:
    """Tokens of a byte-pair vocabulary, each known by the symbols it stands for."""

    def __init__(self, model: dict):
        suffix, ids = model["end_of_word_suffix"] or "", model["vocab"]
        symbols = {token: token for token in ids if len(token) == 1}
        symbols |= {s + suffix: chr(ord(s) + LAST) for s in symbols if suffix and s + suffix in ids}
        self.ranks: dict[tuple[int, int], int] = {}  # when two tokens are merged
        self.halves: dict[int, tuple[int, int, int]] = {}  # when and of what a token is made
        for rank, (left, right) in enumerate(model["merges"]):
            symbols[left + right] = symbols[left] + symbols[right]
            self.ranks[ids[left], ids[right]] = rank
            self.halves[ids[left + right]] = rank, ids[left], ids[right]
        self.tokens = {s: ids[token] for token, s in symbols.items()}
        self.longest = max(map(len, self.tokens))
        self.ends_words = bool(suffix)
        self.met: dict[tuple[int, int], bool] = {}  # answers of can_meet

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that are at one edge of a token while it is being made, with the merge that ends each."""
        until = NEVER
        while True:
            yield token, until
            if token not in self.halves:
                return
            until, token = self.halves[token][0], self.halves[token][side]

    def can_meet(self, left: int, right: int) -> bool:
        """Whether two tokens can follow each other: no merge across their border comes before those that made them."""
        if len(self.met) > REMEMBERED:
            self.met.clear()
        ends = list(self._edge(left, 2))
        known = self.met[left, right] = not any(
            (rank := self.ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
            for b, b_until in self._edge(right, 1) for a, a_until in ends)
        return known


class WordTrie:
    """Distinct words as a trie in preorder: sorted, each with the length of the beginning it shares with the one before."""

    def __init__(self, words: Iterable[str]):
        self.words = sorted(set(words))
        self.shared = [0] * len(self.words)
        for k in range(1, len(self.words)):
            before, word = self.words[k - 1], self.words[k]
            size = min(len(before), len(word))
            self.shared[k] = next((i for i in range(size) if before[i] != word[i]), size)

    def encode(self, vocabulary: Vocabulary) -> Iterator[tuple[str, list[int]]]:
        """Each word and its tokens.  Every node of the trie is visited once, to find its last token."""
        token_of, met, can_meet = vocabulary.tokens.get, vocabulary.met, vocabulary.can_meet
        path: list[int] = []  # the last token of each prefix on the way to the current node,
        begins: list[int] = []  # and where it begins
        for word, shared in zip(self.words, self.shared, strict=True):
            del path[shared:], begins[shared:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, max(-1, end - 1 - vocabulary.longest), -1):
                    token = token_of(word[begin:end])
                    if token is not None and (not begin or (can_meet(path[begin - 1], token) if (known := met.get((path[begin - 1], token))) is None else known)):
                        path.append(token)
                        begins.append(begin)
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the symbol {word[end - 1]!r}")
            found, end = [], len(word)
            while end:
                found.append(path[end - 1])
                end = begins[end - 1]
            yield word, found[::-1]


def token_names(definition: str) -> np.ndarray:
    """The name of each token id."""
    rules = json.loads(definition)
    named = [*rules["model"]["vocab"].items(), *((t["content"], t["id"]) for t in rules["added_tokens"])]
    names = np.full(1 + max(token for _, token in named), "", object)
    for name, token in named:
        names[token] = name
    return names


def decode(ids: bytes, names: np.ndarray) -> str:
    """The tokens' names with spaces between them, as files without a decoder ask for."""
    return " ".join(names[np.frombuffer(ids, "<u4")])


class Encoder:
    """Encodes texts by the rules of a tokenizer file whose words hold no white space."""

    def __init__(self, definition: str):
        rules, self.library = json.loads(definition), Tokenizer.from_str(definition)
        model, added = rules["model"], rules["added_tokens"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("unk_token", "dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair vocabularies are supported")
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or steps[0]["behavior"] != "Removed" \
                or steps[1]["add_prefix_space"] or steps[1]["use_regex"] or self._split("a b") != ["a", "b"]:
            raise ValueError("only tokenizers that find words by one pattern and drop white space are supported")
        if rules["decoder"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("decoders and options of special tokens are not supported")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.vocabulary = Vocabulary(model)
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self._known = dict(self.special)  # tokens of runs of characters between spaces
        self._words: dict[str, bytes] = {}

    def _normal(self, text: str) -> str:
        return self.library.normalizer.normalize_str(text) if self.library.normalizer else text

    def _split(self, run: str) -> list[str]:
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self._normal(run))]

    def _learn(self, runs: set[str]) -> None:
        """Encode runs of characters between spaces and remember their tokens."""
        # The pattern finds the same words as the library where no two versions of Unicode can differ.
        plain = [run for run in runs if run.isascii() and run.isprintable()]
        words = dict(zip(plain, map(self.pattern.findall, self._normal(" ".join(plain)).split(" ")), strict=bool(plain)))
        words |= {run: self._split(run) for run in runs - words.keys()}
        new = {word for found in words.values() for word in found if word not in self._words}
        if len(self._words) + len(new) > REMEMBERED:
            self._words, new = {}, {word for found in words.values() for word in found}
        last = LAST if self.vocabulary.ends_words else 0
        for word, tokens in WordTrie(w[:-1] + chr(ord(w[-1]) + last) for w in new).encode(self.vocabulary):
            self._words[word[:-1] + chr(ord(word[-1]) - last)] = array("I", tokens).tobytes()
        self._known.update((run, b"".join([self._words[w] for w in found])) for run, found in words.items())

    def _pieces(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
        """Special tokens and the texts between them, long ones cut at spaces, with the number of the text."""
        for k, text in enumerate(texts):
            for part in self.specials.split(text or "") if self.specials else [text or ""]:
                begin = 0
                while begin < len(part):
                    end = part.find(" ", begin + PIECE)
                    end = len(part) if end < 0 else end
                    yield k, part[begin:end]
                    begin = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0

        def finish() -> None:
            runs = {run for _, piece in waiting for run in piece}
            if len(self._known) > REMEMBERED:
                self._known = dict(self.special)
            self._learn(runs - self._known.keys())
            for k, piece in waiting:
                encoded[k].append(b"".join(map(self._known.__getitem__, piece)))
            waiting.clear()

        for k, piece in self._pieces(texts):
            waiting.append((k, [piece] if piece in self.special else piece.replace("\n", " ").split(" ")))
            size += len(piece)
            if size > PIECE:
                finish()
                size = 0
        finish()
        return [b"".join(parts) for parts in encoded]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def read_definition(tokenizer: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Each row's ``doc_id``, the token ``ids`` of its whole ``text``, and the text ``decoded`` from these.

    The ids are little-endian unsigned 32-bit integers.  ``definition`` is the text of a
    tokenizer file (a few megabytes), which every task gets.  Special tokens count where
    a text spells them out; none are added.  A null or empty text has no tokens.  Rows
    with equal or null ids stay apart; other columns are not read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, names = _encoder(definition), token_names(definition)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                rows = batch[begin:begin + ROWS]
                ids = encoder.encode(list(rows["text"]))
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "ids": ids, "decoded": [decode(i, names) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    return encode_texts(read_table(spark, root, "documents"), read_definition(tokenizer)).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
