"""Byte-level BPE through an index of where each pair of neighbouring tokens stands."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from functools import cache
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame

from panelcast.llm.batches import map_batches, texts_of, utf8
from panelcast.llm.byte_bpe import decode_lists, id_lists, split_pieces

NEVER = 1 << 30
MAX_PIECES = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a tokenizer file: itself where Latin-1 shows
    it, and the next free code point from 256 on for the others."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


class PairIndex:
    """Merges applied to many pieces at once, in the order of their ranks.

    All pieces stand in one sequence, and the index tells for every position which merge joins
    the pair that stands there. Pieces do not touch one another, so each step takes the
    earliest merge that every piece has left, joins that pair at all of its positions in the
    piece, and enters the pairs that this makes with the neighbours.
    """

    def __init__(self, first: np.ndarray, merges: list[tuple[int, int, int]]):
        """`first` holds the token id of every byte; merges are (left, right, joined) ids."""
        left, right, joined = np.array(merges, np.int64).reshape(-1, 3).T
        keys, self.ranks = np.unique(left << 32 | right, return_index=True)
        self.keys, self.ranks = np.append(keys, NEVER << 32), np.append(self.ranks, NEVER)
        self.first, self.joined = first.astype(np.int64), joined
        self.pairs = self._merge_of(self.first[:, None], self.first)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.keys, pair)
        return np.where(self.keys[at] == pair, self.ranks[at], NEVER)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, four bytes each; no piece is empty."""
        if not pieces:
            return []
        sizes = np.array([len(p) for p in pieces], np.int64)
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        tokens, piece = self.first[letters], np.repeat(np.arange(len(pieces)), sizes)
        merges = np.append(self.pairs[letters[:-1], letters[1:]], NEVER)
        merges[np.cumsum(sizes) - 1] = NEVER
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lengths = np.diff(starts, append=len(piece))
            earliest = np.repeat(np.minimum.reduceat(merges, starts), lengths)
            open_ = earliest < NEVER
            done.append((piece[~open_], tokens[~open_]))
            tokens, piece, merges, earliest = (x[open_] for x in (tokens, piece, merges, earliest))
            at = _apart(np.flatnonzero(merges == earliest))
            tokens[at] = self.joined[merges[at]]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            tokens, piece, merges = tokens[stays], piece[stays], merges[stays]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            follower = np.minimum(changed + 1, len(tokens) - 1)
            merges[changed] = np.where((piece[changed] == piece[follower]) & (changed < follower),
                                       self._merge_of(tokens[changed], tokens[follower]), NEVER)
        piece, tokens = (np.concatenate(x) for x in zip(*done))
        packed = tokens[np.argsort(piece, kind="stable")].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


def _apart(at: np.ndarray) -> np.ndarray:
    """Of ascending positions that follow one another directly, every other one."""
    nth = np.arange(len(at))
    run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, nth))
    return at[(nth - run) % 2 == 0]


class Tokenizer:
    """Texts to packed ids by a tokenizer file for byte-level BPE.

    Every piece gets a number when it is first met. The new pieces of a batch are merged
    together; texts are then put together from the ids kept by number.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        ids, letters = rules["model"]["vocab"], byte_letters()
        self.index = PairIndex(np.array([ids[x] for x in letters]), [
            (ids[a], ids[b], ids[a + b]) for a, b in rules["model"]["merges"]])
        self.reserved = {t["content"]: t["id"] for t in rules["added_tokens"]}
        longest_first = sorted(self.reserved, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.reserved.values()]))
        for token, at in ids.items():
            self.tokens[at] = bytes(map(byte_of.__getitem__, token))
        for token, at in self.reserved.items():
            self.tokens[at] = token.encode()
        self.forget()

    def forget(self) -> None:
        self.number = defaultdict(count().__next__)
        self.ids = [array("i", [self.reserved[t]]).tobytes() for t in self.reserved if self.number[t] + 1]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, four bytes each; reserved tokens in it are found as well."""
        numbered = []
        for text in texts:
            numbers = array("I")
            for i, part in enumerate(self.cut(text.decode())):
                numbers.extend(map(self.number.__getitem__, (part,) if i % 2 else split_pieces(part)))
            numbered.append(numbers)
        if len(self.number) > len(self.ids):
            self.ids += self.index.encode([p.encode() for p in islice(self.number, len(self.ids), None)])
        packed = [b"".join(map(self.ids.__getitem__, numbers)) for numbers in numbered]
        if len(self.ids) > MAX_PIECES:
            self.forget()
        return packed


@cache
def _tokenizer(path: str) -> Tokenizer:
    """One per worker process and file."""
    return Tokenizer(path)


def encode_and_decode(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None) -> DataFrame:
    """(key, token_ids, decoded): every whole text as ids, and the text that those stand for.

    `vocabulary` is a tokenizer file, by default the 50k one in the folder that TOKENIZER_DIR
    names. Its reserved tokens are recognised in texts; none is added. Null and empty texts
    have no ids. One output row per input row, repeated rows too, in any order.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = docs.schema[key].dataType.simpleString()

    def both(batch):
        ids = id_lists(_tokenizer(path).encode([*texts_of(batch.column(1))]))
        return [batch.column(0), ids, decode_lists(ids, _tokenizer(path).tokens)]

    return map_batches(docs.select(key, utf8(text).alias("body")), both,
                       f"`{key}` {kind}, token_ids array<int>, decoded string")
