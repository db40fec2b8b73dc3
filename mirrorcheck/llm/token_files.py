"""Token ids in wavelet-matrix files, one for each shard of documents.

A wavelet matrix keeps a sequence of ids as one plane of bits for each binary digit.
After each plane the sequence is split: ids with a 0 there first, then those with a 1, both in
their order.  With the number of ones before each place, ids can be read anywhere, counted in
any range and located, without unpacking the rest.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mirrorcheck.llm.text import Memo, column, hash_spans, ragged, slices, sums
from mirrorcheck.session import checkpointed, fresh_path
from mirrorcheck.sources.store import read_table

#: Tokens after which a shard is closed.
SHARD_TOKENS = 4_000_000
_MAGIC = b"WAVELET1"
SHARDS = "shard string, content binary"


class WaveletMatrix:
    """Bit-planes, highest digit first, as 64-bit words with the number of ones before each word."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in planes]
        self.zeros = [size - int(x[-1]) for x in self.ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        top = int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(top))
        for digit in reversed(range(max(1, top.bit_length()))):
            bits = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.zeros(len(ids) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ids) // 8)] = np.packbits(bits, bitorder="little")
            planes.append(packed)
            ids = ids.take(np.concatenate((np.flatnonzero(~bits), np.flatnonzero(bits))))
        return cls(len(ids), planes)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.ones[level][word] + np.bitwise_count(self.planes[level][word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, plane in enumerate(self.planes):
            one = (plane[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._rank(level, at)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            ids = ids * 2 + one
        return ids

    def _range(self, token: int, first: int, last: int) -> np.ndarray:
        """Where the occurrences of an id in a range lie below the last plane."""
        edges = np.array([first, last])
        if token >> len(self.planes):
            return edges * 0
        for level in range(len(self.planes)):
            ones = self._rank(level, edges)
            edges = self.zeros[level] + ones if token >> len(self.planes) - 1 - level & 1 else edges - ones
        return edges

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """Occurrences of an id from ``first`` to before ``last``."""
        return int(np.diff(self._range(token, first, self.size if last is None else last))[0])

    def locate(self, token: int) -> np.ndarray:
        """All places of an id, ascending: from its run below the last plane back up by selecting bits."""
        at = np.arange(*self._range(token, 0, self.size))
        for level in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - level & 1
            before = self.ones[level] if one else np.arange(len(self.ones[level])) * 64 - self.ones[level]
            rank = at - self.zeros[level] * one
            word = np.searchsorted(before, rank, "right") - 1
            bits = np.unpackbits(self.planes[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == one
            at = word * 64 + (np.cumsum(bits, axis=1) > (rank - before[word])[:, None]).argmax(axis=1)
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        ids = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            upper = np.empty_like(ids)
            upper[np.flatnonzero(~bits)] = ids[: self.zeros[level]]
            upper[np.flatnonzero(bits)] = ids[self.zeros[level] :] | np.uint32(1 << len(self.planes) - 1 - level)
            ids = upper
        return ids


def pack(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file: keys and token counts of its documents, then the planes, each part compressed."""
    matrix = WaveletMatrix.of(ids)
    parts = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (keys.astype("<i8"), sizes.astype("<i8"), *matrix.planes)]
    return b"".join((_MAGIC, struct.pack(f"<3q{len(parts)}q", len(keys), len(ids), len(parts), *map(len, parts)), *parts))


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Keys and token counts of a shard's documents, and its wavelet matrix."""
    if data[:8] != _MAGIC:
        raise ValueError("not a token file")
    docs, size, count = struct.unpack_from("<3q", data, 8)
    at, parts = 32 + 8 * count, []
    for k, length in enumerate(struct.unpack_from(f"<{count}q", data, 32)):
        raw = 8 * (docs if k < 2 else size // 64 + 1)
        parts.append(np.frombuffer(pa.decompress(data[at : at + length], raw, "zstd", asbytes=True), "<i8" if k < 2 else "<u8"))
        at += length
    return parts[0], parts[1], WaveletMatrix(size, parts[2:])


# Bytes by what the tokenizer's pattern makes of them: it never joins a sign to the letter before it, nor a blank to what stands before it.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_INK = np.zeros(256, bool)
_INK[0x21:0x7F] = True
_SIGN = _INK & ~_LETTER & ~np.isin(np.arange(256), range(48, 58))
#: First bytes of characters that are no white space.
_SOLID = _INK.copy()
_SOLID[0xC3:0xE0] = True


#: How the byte-level tokenizers spell bytes: printable ones as themselves, the others as characters from 256 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLED = dict(zip((b for b in range(256) if b not in _PRINTED), range(256, 512)))


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Where a single blank or line end stands between two characters of text, and after that line end."""
    before = np.concatenate(([32, 32], data[:-1])).astype(np.uint8)
    last, lead = before[1:], before[:-1]
    accented = (last >= 128) & (lead >= 0xC3) & (lead < 0xE0)
    lone = (_INK[last] | accented) & np.append(_SOLID[data[1:]], False)
    line = lone & (data == 10)
    cut = lone & (data == 32) | line
    cut[1:] |= line[:-1]
    return cut


class UnitEncoder:
    """Encode whole texts, but equal words only once.

    Texts are cut where the byte-level BPE tokenizers' pattern always ends a match, so the
    parts have the same tokens alone as together.  Tokens added to the vocabulary, such as
    ``<|endoftext|>``, are parts of their own, or plain text if ``plain``.  Up to ``most`` parts stay known.
    """

    def __init__(self, tokenizer: str, most: int = 2_000_000, plain: bool = False):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.tokenizer.encode_special_tokens = plain
        added = [] if plain else sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        self.clear()

    def clear(self) -> None:
        self.known = Memo()
        self.first, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents, and their number in each."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        before = np.concatenate(([32, 32], data[:-1])).astype(np.uint8)
        last, lead = before[1:], before[:-1]
        letter = _LETTER[last] | (last >= 128) & (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
        cut = word_cuts(data) | letter & _SIGN[data]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        found = self.added.search(data)
        while found:
            first, last = found.span()
            inside = np.searchsorted(offsets, first, "right") == np.searchsorted(offsets, last - 1, "right")
            if inside:  # not the end of one text and the start of the next
                cut[first:last] = False
                cut[first] = True
                cut[last : last + 1] = True
            found = self.added.search(data, last if inside else first + 1)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, where, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = self._known(keys, data, starts[where], ends[where])
        size = self.size[at].astype(np.int64)
        ids = self.ids[ragged(self.first[at][which].astype(np.int64), size[which])]
        return ids, sums(size[which], np.diff(np.searchsorted(starts, offsets)))

    def _known(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of the parts with these ascending hashes, after encoding those that are new."""
        if len(self.size) + len(keys) > self.most:
            self.clear()
        numbers = self.known.find(keys)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            found = self._tokens([data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            size = np.array(list(map(len, found)), np.int32)
            numbers[new] = self.known.add(keys[new])
            self.first = np.concatenate((self.first, (len(self.ids) + np.cumsum(size) - size).astype(np.uint32)))
            self.size = np.concatenate((self.size, size))
            self.ids = np.concatenate((self.ids, np.fromiter((i for x in found for i in x), np.uint32)))
        return numbers

    def _tokens(self, parts: list[bytes]) -> list[list[int]]:
        """Tokens of each part; a single word goes straight to the tokenizer's merges, as its pattern would find just that."""
        merge, out, rest = self.tokenizer.model.tokenize, [], []
        for number, part in enumerate(parts):
            if part.removeprefix(b" ").decode().isalpha() and not self.added.fullmatch(part):
                spelled = part.decode().replace(" ", chr(_SPELLED[32])) if part.isascii() else part.decode("latin-1").translate(_SPELLED)
                out.append([token.id for token in merge(spelled)])
            else:
                out.append([])
                rest.append(number)
        for first in range(0, len(rest), 2000):
            some = rest[first : first + 2000]
            for number, found in zip(some, self.tokenizer.encode_batch([parts[n].decode() for n in some], add_special_tokens=False)):
                out[number] = found.ids
        return out


_encoders: dict[str, UnitEncoder] = {}


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", end: int = 0) -> None:
    """Write the token ids of all whole texts, in ascending order of ``key``, to shard files in ``folder``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer, ``folder`` a new folder on any storage
    that Spark can write to.  Every document ends with the id ``end``; null and empty
    texts have only that.  Repeated rows are written each.  ``key`` must be an integer and not null.  A file is a
    Parquet file with one row: the ``shard``, whose names ascend with the keys, and its packed ``content``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer, None) or UnitEncoder(tokenizer)
        _encoders[tokenizer] = encoder  # words stay known to the tasks that follow in this process
        held: list[tuple[np.ndarray, ...]] = []
        shard = 0

        def close() -> pa.RecordBatch:
            content = pack(*map(np.concatenate, zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([f"{TaskContext.get().partitionId():07d}-{shard:05d}"]), pa.array([content], pa.binary())], ["shard", "content"])

        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, sizes = encoder.encode(data, offsets)
                held.append((rows.column("key").to_numpy(), sizes + 1, np.insert(ids, np.cumsum(sizes), end)))
                if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                    yield close()
                    shard += 1
        if held:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("key"), column(docs, "text", "string")).repartitionByRange("key").sortWithinPartitions("key")
    shards = ordered.mapInArrow(write, SHARDS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of all shard files: ``shard``, ``number`` in it, ``key``, ``n_tokens`` and ``ids`` as little-endian 32-bit bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                keys, sizes, matrix = unpack(content.as_buffer().to_pybytes())
                ids, ends = matrix.ids().astype("<u4"), np.cumsum(sizes)
                for first in range(0, len(keys), 1000):
                    part = slice(first, first + 1000)
                    rows = [ids[b - n : b].tobytes() for b, n in zip(ends[part], sizes[part])]
                    yield pa.RecordBatch.from_arrays([pa.array([shard] * len(rows)), pa.array(np.arange(first, first + len(rows))), pa.array(keys[part]), pa.array(sizes[part]), pa.array(rows, pa.binary())], ["shard", "number", "key", "n_tokens", "ids"])

    files = spark.read.schema(SHARDS).parquet(folder)
    return files.mapInArrow(read, "shard string, number long, key long, n_tokens long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document starts among all tokens of a folder, its number of tokens and a checksum of its ids."""
    rows = read_tokens(spark, folder).select("shard", "number", F.col("key").alias("doc_id"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
    rows = checkpointed(rows)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row for millions of tokens
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("number")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "shard")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to files and describe what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs, target = read_table(spark, folder, "documents"), fresh_path(spark, "tokens")
    write_tokens(docs, tokenizer, target)
    return token_index(spark, target)
