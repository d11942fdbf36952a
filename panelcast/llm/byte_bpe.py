"""Byte-level BPE: texts to token ids through a finite-state transducer, and back."""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import RecentEntries, map_batches, texts_of, utf8

# The published split pattern of the 50k byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# In texts of ASCII and Latin letters only, the standard module finds the same pieces faster.
LATIN_ONLY = re.compile("[\x00-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*").fullmatch
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_PATTERN = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{LATIN}0-9]").replace(
    r"\p{L}", f"[{LATIN}]").replace(r"\p{N}", "[0-9]")
BLANK_AFTER_SIGN = re.compile(r"\S(?=[ \t\n])").search
LETTERS_AT_ONCE = 1 << 21
NEVER = 1 << 60
MAX_STATES = 200_000
MAX_PIECES = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Merge ranks compiled into a transducer over bytes, determinised while it runs.

    For every prefix of a piece exactly one token can end there: the one whose start is
    the end of an encoded prefix and which does not merge across that boundary. A state is
    the undecided tail: the last emitted token, the bytes since, and the token ending at
    each of them. Once every token that may still grow into the future starts behind a
    common boundary, the tokens up to it are emitted; no token is longer than the longest
    entry, so this lookahead is bounded. States and transitions are created on first use
    and dropped together when there are `MAX_STATES` of them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every beginning of a token: its rank if it is one itself, and whether it can grow.
        grows = {token[:i] for token in ranks for i in range(1, len(token))}
        self.parts = {part: (ranks.get(part, -1), part in grows) for part in grows | ranks.keys()}
        self.spines: dict[int, tuple[list, list]] = {}
        self.apart: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple] = [(-1, b"", (), (0,))]
        self.ids = {self.states[0][:3]: 0}
        self.moves: dict[int, tuple[int, tuple]] = {}
        self.apart.clear()

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of the split pattern."""
        if len(self.states) > MAX_STATES:
            self.forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            key = state << 8 | byte
            if key not in moves:
                moves[key] = self._move(self.states[state], byte)
            state, emitted = moves[key]
            if emitted:
                out += emitted
        _, tail, ends, _ = self.states[state]
        return out + self._path(ends, len(tail))

    def _path(self, ends: tuple, stop: int) -> list[int]:
        path = []
        while stop:
            path.append(ends[stop - 1])
            stop -= len(self.tokens[ends[stop - 1]])
        return path[::-1]

    def _move(self, state: tuple, byte: int) -> tuple[int, tuple]:
        """starts: where a token that reaches past the tail may begin."""
        last, tail, ends, starts = state
        tail += bytes((byte,))
        ending, growing = -1, []
        for start in starts:
            if part := self.parts.get(tail[start:]):
                rank, grows = part
                if grows:
                    growing.append(start)
                if ending < 0 <= rank:
                    left = ends[start - 1] if start else last
                    known = self.apart.get(left << 32 | rank)
                    if known or known is None and self._stay_apart(left, rank):
                        ending = rank
        ends += (ending,)
        growing.append(len(tail))
        emitted = ()
        if growing[0]:
            done = self._common_boundary(ends, growing)
            if done:
                emitted = tuple(self._path(ends, done))
                last, tail, ends = emitted[-1], tail[done:], ends[done:]
                growing = [start - done for start in growing]
                if growing[0] or self._cannot_merge(last, tail):
                    last = -1
        after = self.ids.setdefault((last, tail, ends), len(self.states))
        if after == len(self.states):
            self.states.append((last, tail, ends, tuple(growing)))
        return after, emitted

    def _cannot_merge(self, last: int, tail: bytes) -> bool:
        """Whether no part of `last` can merge with what follows it. Nothing longer than
        the tail can take part, or a token across the boundary could still grow."""
        return not any(self.ranks.get(part + tail[:size], NEVER) < above
                       for part, above in self._spine(last)[1] for size in range(1, len(tail) + 1))

    def _common_boundary(self, ends: tuple, starts: list[int]) -> int:
        """The last boundary that the encodings up to all of `starts` share."""
        low = starts[0]
        for high in starts[1:]:
            while high != low:
                if high < low:
                    low, high = high, low
                high -= len(self.tokens[ends[high - 1]])
            if not low:
                break
        return low

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens survive: no merge across their boundary comes
        before the merges that absorb the parts on either side of it."""
        known = left < 0
        if not known:
            a, b, i, j = self._spine(left)[1], self._spine(right)[0], 0, 0
            while True:
                (part, above), (other, beyond) = a[i], b[j]
                across = self.ranks.get(part + other, NEVER)
                if across < above and across <= beyond:
                    break
                if above == beyond == NEVER:
                    known = True
                    break
                if above <= beyond:
                    i += 1
                else:
                    j += 1
        self.apart[left << 32 | right] = known
        return known

    def _spine(self, rank: int) -> tuple[list, list]:
        """Along the token's left and right edge: each part and the rank that absorbs it."""
        if rank not in self.spines:
            token = self.tokens[rank]
            parts = [token[i:i + 1] for i in range(len(token))]
            left, right = [], []
            while len(parts) > 1:
                by, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i)
                               for i in range(len(parts) - 1))
                if at == 0:
                    left.append((parts[0], by))
                if at == len(parts) - 2:
                    right.append((parts[-1], by))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.spines[rank] = (left + [(token, NEVER)], right + [(token, NEVER)])
        return self.spines[rank]


@cache
def _splitters() -> tuple[Callable[[str], list[str]], Callable[[str], list[str]]]:
    import regex

    return re.compile(LATIN_PATTERN, re.ASCII).findall, regex.compile(SPLIT_PATTERN).findall


def split_pieces(text: str) -> Iterable[str]:
    """The pieces of a text that are encoded separately.

    A long text is split block by block; no piece reaches over a blank that follows a letter
    or sign.
    """
    latin, other = _splitters()
    split = latin if LATIN_ONLY(text) else other
    return split(text) if len(text) <= LETTERS_AT_ONCE else chain.from_iterable(map(split, _blocks(text)))


def _blocks(text: str) -> Iterator[str]:
    start = 0
    while cut := BLANK_AFTER_SIGN(text, start + LETTERS_AT_ONCE):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class Encoder:
    """Texts to packed ids; the pieces met recently are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.transducer = ranks, Transducer(ranks)
        self.pieces = RecentEntries(MAX_PIECES, self._piece)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)
        return array("i", [rank] if rank is not None else self.transducer.encode(data)).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, four bytes each."""
        return b"".join(map(self.pieces.__getitem__, split_pieces(text.decode())))


def decode_stream(ids: Iterable[int], tokens: list[bytes], at_once: int = 1 << 16) -> Iterator[str]:
    """Text of a stream of ids. The UTF-8 decoder keeps its state between steps, so a
    character split over tokens appears once its last byte has come."""
    utf8_state = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while step := list(islice(ids, at_once)):
        yield utf8_state.decode(b"".join(map(tokens.__getitem__, step)))
    yield utf8_state.decode(b"", final=True)


@cache
def _encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(read_ranks(path))


@cache
def _token_table(path: str) -> list[bytes]:
    """The bytes of each token id, one table per worker process and file."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k rank file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def id_lists(packed: list[bytes]) -> pa.Array:
    """Packed ids as an array of lists."""
    sizes = np.array([0] + [len(p) // 4 for p in packed], np.int64).cumsum()
    return pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)),
                                    pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """(key, token_ids): every whole text as byte-level BPE ids, without special tokens.

    Null and empty texts have no ids. One output row per input row, in any order.
    """
    path = vocabulary or vocabulary_path()
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(
        docs.select(key, utf8(text).alias("body")),
        lambda b: [b.column(0), id_lists([*map(_encoder(path).encode,
                                                texts_of(b.column(1)))])],
        f"`{key}` {kind}, token_ids array<int>")


def decode_lists(ids: pa.Array, tokens: list[bytes]) -> list[str]:
    """The text of every list of ids; null gives empty text."""
    return ["".join(decode_stream(v.values.to_numpy().tolist() if v.is_valid else (), tokens))
            for v in ids]


def decode_ids(rows: DataFrame, key: str = "doc_id", ids: str = "token_ids",
               vocabulary: str | None = None) -> DataFrame:
    """(key, ids, text): the text that each id list stands for; null ids give empty text.

    Ids that do not form valid UTF-8 give replacement characters.
    """
    path = vocabulary or vocabulary_path()
    kind = rows.schema[key].dataType.simpleString()
    return map_batches(
        rows.select(key, F.col(ids).alias("token_ids")),
        lambda b: [b.column(0), b.column(1), decode_lists(b.column(1), _token_table(path))],
        f"`{key}` {kind}, token_ids array<int>, text string")


def encode_and_decode(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None) -> DataFrame:
    """(key, token_ids, text): what `decode_ids` gives for the rows of `encode_texts`.

    Both steps share one Python worker, which halves the workers that an executor holds.
    """
    path = vocabulary or vocabulary_path()
    kind = docs.schema[key].dataType.simpleString()

    def both(batch):
        ids = id_lists([*map(_encoder(path).encode, texts_of(batch.column(1)))])
        return [batch.column(0), ids, decode_lists(ids, _token_table(path))]

    return map_batches(docs.select(key, utf8(text).alias("body")), both,
                       f"`{key}` {kind}, token_ids array<int>, text string")
