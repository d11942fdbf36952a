"""Token ids in wavelet-matrix files: one succinct, searchable file per shard."""

from __future__ import annotations

import json
import os
import string
import struct
import unicodedata
import zlib
from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import RecentEntries, materialise, texts_of, utf8

MAGIC = b"WVMX"
BLOCK_WORDS = 8
MAX_WORDS = 300_000
SIGNS = string.punctuation.encode()
_encoders: dict[str, WordEncoder] = {}


class WaveletMatrix:
    """A sequence of ids as bit planes, the highest bit first.

    In each plane the ids stand in the order left by the plane above: those with bit 0
    first, those with bit 1 after them, both in their old order. Counts of ones before every
    512 bits make rank and select a look into one block.
    """

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray] | None = None):
        self.length, self.planes = length, planes
        self.ones = ones or [np.concatenate([[0], np.bitwise_count(p).reshape(-1, BLOCK_WORDS)
                                             .sum(axis=1, dtype=np.int64).cumsum()]) for p in planes]
        self.zeros = [length - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        highest = int(ids.max(initial=0))
        levels, rest = max(1, highest.bit_length()), pa.array(ids.astype(np.min_scalar_type(highest)))
        planes, padding = [], -len(ids) % (64 * BLOCK_WORDS)
        for level in range(levels - 1, -1, -1):
            bits = (rest.to_numpy() & (1 << level)).astype(bool)
            packed = np.packbits(np.pad(bits, (0, padding)), bitorder="little")
            planes.append(packed.view(np.uint64))
            ones = pa.Array.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(packed)])
            rest = pa.concat_arrays([pc.filter(rest, pc.invert(ones)), pc.filter(rest, ones)])
        return cls(len(ids), planes)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].view(np.uint8), count=self.length,
                             bitorder="little").view(bool)

    def rank(self, plane: int, stop: np.ndarray) -> np.ndarray:
        """Ones before each position of `stop`."""
        block = stop // (64 * BLOCK_WORDS)
        count, words = self.ones[plane][block].copy(), self.planes[plane]
        for i in range(BLOCK_WORDS):
            bits = np.clip(stop - (block * BLOCK_WORDS + i) * 64, 0, 64).astype(np.uint64)
            word = words[np.minimum(block * BLOCK_WORDS + i, max(len(words) - 1, 0))]
            keep = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << bits % 64) - np.uint64(1))
            count += np.bitwise_count(word & keep)
        return count

    def select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the n-th ones (or zeros), counted from 0."""
        before = self.ones[plane]
        if not bit:
            before = np.arange(len(before)) * 64 * BLOCK_WORDS - before
        block = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane].reshape(-1, BLOCK_WORDS)[block].view(np.uint8),
                             axis=1, bitorder="little") == bit
        return block * 64 * BLOCK_WORDS + (
            bits.cumsum(axis=1) == (nth - before[block] + 1)[:, None]).argmax(axis=1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        ids = np.zeros(len(at), np.int64)
        for plane in range(len(self.planes)):
            ones = self.rank(plane, at)
            bit = self.rank(plane, at + 1) - ones
            ids = ids << 1 | bit
            at = np.where(bit == 1, self.zeros[plane] + ones, at - ones)
        return ids

    def _range(self, token: int) -> tuple[int, int]:
        """Where all copies of a token stand below the last plane."""
        span = np.array([0, self.length])
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            ones = self.rank(plane, span)
            bit = token >> (len(self.planes) - 1 - plane) & 1
            span = self.zeros[plane] + ones if bit else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int) -> int:
        first, stop = self._range(token)
        return stop - first

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        at = np.arange(*self._range(token))
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            at = self.select(plane, bit, at - (self.zeros[plane] if bit else 0))
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            bits, below = self._bits(plane), out
            out = np.empty_like(below)
            out[~bits] = below[:self.zeros[plane]]
            out[bits] = below[self.zeros[plane]:] | np.uint32(1 << len(self.planes) - 1 - plane)
        return out


def pack(matrix: WaveletMatrix, keys: list, sizes: list[int]) -> bytes:
    """One shard file: magic, header length, JSON header, then each part compressed."""
    parts = [json.dumps([keys, sizes]).encode()]
    for plane, ones in zip(matrix.planes, matrix.ones):
        parts += [plane.astype("<u8").tobytes(), ones.astype("<u4").tobytes()]
    packed = [pa.compress(p, codec="zstd", asbytes=True) for p in parts]
    header = json.dumps({"length": matrix.length,
                         "parts": [[len(p), len(raw)] for p, raw in zip(packed, parts)]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *packed])


def unpack(data: bytes) -> tuple[WaveletMatrix, list, list[int]]:
    """(matrix, document keys, ids per document) of a shard file; bytes after it are ignored."""
    if data[:4] != MAGIC:
        raise ValueError("not a token shard")
    at = 8 + struct.unpack("<I", data[4:8])[0]
    header = json.loads(data[8:at])
    parts = []
    for size, whole in header["parts"]:
        parts.append(pa.decompress(data[at:at + size], whole, codec="zstd", asbytes=True))
        at += size
    planes = [np.frombuffer(p, "<u8") for p in parts[1::2]]
    ones = [np.frombuffer(p, "<u4").astype(np.int64) for p in parts[2::2]]
    return WaveletMatrix(header["length"], planes, ones), *json.loads(parts[0])


class ByteLetters(dict):
    """How the tokenizer spells a letter's UTF-8 bytes, by code point, for str.translate."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        spelt = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))
        self[code] = "".join(piece for piece, _ in spelt)
        return self[code]


class WordEncoder:
    """Ids by a tokenizer that ignores case and takes blank-separated words one by one."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge, self.letters = self.tokenizer.model.tokenize, ByteLetters(self.tokenizer)
        self.words = RecentEntries(MAX_WORDS, self._word)

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, four bytes each; words met recently are remembered."""
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def _word(self, data: bytes) -> bytes:
        """Signs after a letter are split off by the tokenizer, so they are looked up apart.
        Lower-case letters are already normal and go straight to the merges; other words take
        all steps."""
        body = data.rstrip(SIGNS)
        if len(body) < len(data) and body.decode()[-1:].isalpha():
            return self.words[body] + self.words[data[len(body):]]
        word = data.decode()
        if not (word.isalpha() and word.islower()):
            return self._whole(word)
        if not word.isascii():
            if not unicodedata.is_normalized("NFC", word):
                return self._whole(word)
            word = word.translate(self.letters)
        return array("I", [token.id for token in self.merge(word)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_shards(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                 text: str = "text", end_id: int = 1, ids_per_shard: int = 1 << 22) -> None:
    """Encode every whole text, end it with `end_id` and write shard files in key order.

    Null texts are empty. A shard ends at the first document that brings it to
    `ids_per_shard`, so memory is bounded by that and the longest text. Files go through
    Spark's text writer, whose commit keeps those of finished tasks only, to any storage.
    """
    end = struct.pack("<I", end_id)
    # Texts are put in order before they are encoded: finding the ranges reads rows twice.
    ordered = (docs.select(key, utf8(text).alias("body")).repartitionByRange(F.col(key))
               .sortWithinPartitions(key, "body"))

    def shards(batches):
        keys, parts, total = [], [], 0

        def close():
            ids = np.frombuffer(b"".join(parts), "<u4")
            data = pack(WaveletMatrix.build(ids), keys, [len(p) // 4 for p in parts])
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for k, body in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                keys.append(k)
                parts.append(_encoder(tokenizer).encode(body) + end)
                total += len(parts[-1]) // 4
                if total >= ids_per_shard:
                    yield close()
                    keys, parts, total = [], [], 0
        if keys:
            yield close()

    (ordered.mapInArrow(shards, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_shards(spark: SparkSession, path: str, key: str = "doc_id",
                kind: str = "long") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) per document, from the shard files alone.

    start counts the ids of all documents before it, over all shards in key order.
    """
    def read(batches):
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                matrix, keys, sizes = unpack(data)
                ids = matrix.ids().astype("<u4")
                stops = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip([0, *stops], stops)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in ([*repeat(name, len(keys))], keys, stops - sizes, sizes,
                                           sums)], ["shard", key, "offset", "n_tokens", "ids_crc32"])

    rows = materialise(
        spark.read.format("binaryFile").load(path).select("path", "content")
        .mapInArrow(read, f"shard string, `{key}` {kind}, offset long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "shard").rowsBetween(
        Window.unboundedPreceding, -1)
    shards = (rows.groupBy("shard").agg(F.min(key).alias("first"), F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return rows.join(shards, "shard").select(
        key, (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
