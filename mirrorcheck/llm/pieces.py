"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merges of a given SentencePiece model, best first.  A keyed hash skips some
of the candidate merges, so that one text can be cut in many ways, the same
way again for the same seed.  Whatever was skipped, decoding gives the text back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import column, hash_spans, mix, ragged, slices, sums
from mirrorcheck.sources.store import read_table

_NEVER = np.int32(2**31 - 1)
_BLANK = "▁"
#: Words that are cut at once with dropout, which bounds a task's memory.
BLOCK_WORDS = 50_000


class Pieces:
    """A SentencePiece BPE model with byte fallback as arrays; made on the driver, unpacked in tasks."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes_from = next(i for i in ids if model.is_byte(i))
        self.names = [None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) else model.id_to_piece(i) for i in ids]
        self.scores = np.array([model.get_score(i) for i in ids])

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("bytes_from", "names", "scores")}

    @cached_property
    def characters(self) -> np.ndarray:
        """The piece of each code point, or -1 - code point where only bytes can stand for it."""
        table = -1 - np.arange(0x110000, dtype=np.int32)
        for i, name in enumerate(self.names):
            if name and len(name) == 1:
                table[ord(name)] = i
        table[32], table[ord(_BLANK)] = table[ord(_BLANK)], -1 - ord(_BLANK)
        return table

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of pieces that join to a piece, as sorted codes, with the rank (0 is best) and the id of that piece."""
        ids = {name: i for i, name in enumerate(self.names) if name}
        rank = np.unique(-self.scores, return_inverse=True)[1].astype(np.int32)
        found = sorted((ids[n[:k]] * len(self.names) + ids[n[k:]], i) for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids)
        codes, joined = (np.array(x, np.int64) for x in zip(*found))
        return codes, rank[joined], joined.astype(np.int32)

    @cached_property
    def spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces, and where each piece starts in them and its length."""
        texts = [(name or "").replace(_BLANK, " ").encode() for name in self.names]
        texts[self.bytes_from : self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        size = np.array(list(map(len, texts)))
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size, size

    def candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair joins to."""
        codes, ranks, joined = self.merges
        code = left.astype(np.int64) * len(self.names) + right
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        known = (codes[at] == code) & (left >= 0) & (right >= 0)
        return np.where(known, ranks[at], _NEVER), joined[at]

    def segment(self, symbols: np.ndarray, sizes: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge the characters of many words at once; returns pieces, word after word, and their number in each.

        In every round each word's best candidate (the leftmost of equals) is merged.  A
        candidate whose hash with the word's key falls under ``dropout`` is never merged.
        """
        limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))

        def agenda(at: np.ndarray) -> None:
            rank, piece = self.candidates(symbols[at], symbols[at + 1])
            if dropout:
                salt = (place[at].astype(np.uint64) << np.uint64(32)) + piece.astype(np.uint64)
                rank = np.where(mix(keys[word[at]] ^ mix(salt)) < limit, _NEVER, rank)
            ranks[at] = np.where(word[at] == word[at + 1], rank, _NEVER)
            pieces[at] = piece

        word = np.repeat(np.arange(len(sizes)), sizes)
        place = ragged(np.zeros_like(sizes), sizes).astype(np.int32)
        ranks, pieces = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int32)
        agenda(np.arange(len(symbols) - 1))
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(ranks, first), length)
            over = best == _NEVER
            done.append((word[over], symbols[over]))
            merged = np.flatnonzero((ranks == best) & ~over)
            merged = merged[np.concatenate(([True], word[merged[1:]] != word[merged[:-1]]))] if len(merged) else merged
            symbols[merged] = pieces[merged]
            keep = ~over
            keep[merged + 1] = False
            new = np.cumsum(keep) - 1
            symbols, word, place, ranks, pieces = (x[keep] for x in (symbols, word, place, ranks, pieces))
            changed = new[merged]
            if len(symbols):
                ranks[changed] = _NEVER
                near = np.zeros(len(symbols), bool)
                near[changed] = near[np.maximum(changed - 1, 0)] = True
                agenda(np.flatnonzero(near[:-1]))
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        return self._spelled(symbols[order], np.bincount(word, minlength=len(sizes)))

    def _spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the bytes of characters without a piece in their place."""
        odd = symbols < 0
        if not odd.any():
            return symbols, sizes
        points = -1 - symbols[odd]
        length = np.ones(len(symbols), np.int64)
        length[odd] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        out = np.repeat(symbols, length)
        text = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(odd, length)] = np.frombuffer(text, np.uint8).astype(np.int32) + self.bytes_from
        return out, sums(length, sizes)

    def encode(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all documents and their number in each.

        With ``dropout`` every word is cut by its document's salt and its place there; without, equal words are cut once.
        """
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)  # a text starts like a word after a blank
        begins = offsets[full] + np.arange(len(full))
        if not len(full):
            return np.zeros(0, np.int32), np.zeros(len(salts), np.int64)
        blank, line = data == 32, data == 10
        cut = line.copy()
        cut[1:] |= blank[1:] & ~blank[:-1] | line[:-1]
        cut[begins] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        words = np.zeros(len(salts), np.int64)
        words[full] = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
        if dropout:
            keys = mix(np.repeat(salts, words) + ragged(np.zeros_like(words), words).astype(np.uint64))
            parts = []
            for a in range(0, len(starts), BLOCK_WORDS):
                some = slice(a, a + BLOCK_WORDS)
                own = data[starts[some][0] : ends[some][-1]]
                parts.append(self._cut(own, (ends - starts)[some], keys[some], dropout))
            pieces, sizes = map(np.concatenate, zip(*parts))
            return pieces, sums(sizes, words)
        keys, where, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        length = (ends - starts)[where]
        pieces, sizes = self._cut(data[ragged(starts[where], length)], length, keys, dropout)
        first = np.cumsum(sizes) - sizes
        return pieces[ragged(first[which], sizes[which])], sums(sizes[which], words)

    def _cut(self, data: np.ndarray, length: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of consecutive words of so many bytes, and their number in each."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        return self.segment(self.characters[points], sums((data & 0xC0 != 0x80).astype(np.int64), length), keys, dropout)

    def decode(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts, and their offsets."""
        data, first, length = self.spellings
        text = data[ragged(first[pieces], length[pieces])]
        offsets = np.concatenate(([0], np.cumsum(sums(length[pieces], sizes))))
        blank = offsets[:-1][sizes > 0]  # the one that encoding puts before the text
        return np.delete(text, blank), offsets - np.concatenate(([0], np.cumsum(sizes > 0)))


def encode(docs: DataFrame, model: Pieces, key: str = "doc_id", dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Add ``pieces``, the piece ids of every whole text.

    ``dropout`` is the share of candidate merges to skip; with 0 the pieces are those of
    the library.  Which merges are skipped depends on ``seed``, the document's ``key`` and text, and the
    word's place in it, so that each occurrence of a word is cut anew.  Null and empty texts have no pieces.  All rows and other columns are
    kept; a column named ``pieces`` is replaced.
    """
    names = [c for c in docs.columns if c != "pieces"]
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                salts = rows.column("salt of pieces").to_numpy().view(np.uint64)
                pieces, sizes = model.encode(data, offsets, salts, dropout)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.ListArray.from_arrays(pa.array(ends), pa.array(pieces))], [*names, "pieces"])

    salted = docs.drop("pieces").withColumn("salt of pieces", F.xxhash64(key, "text", F.lit(seed)))
    return salted.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", pieces array<int>")


def decode(docs: DataFrame, model: Pieces) -> DataFrame:
    """Add ``decoded``, the text of the ids in ``pieces``; null and empty lists give an empty text."""
    names = [c for c in docs.columns if c != "decoded"]
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            ids, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                before = ends[first] - sizes[first]
                last = max(first + 1, int(np.searchsorted(ends, before + 500_000, "right")))
                data, offsets = model.decode(ids[before : ends[last - 1]], sizes[first:last])
                text = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, last - first) for c in names), text.cast(pa.string())], [*names, "decoded"])
                first = last

    return docs.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", decoded string")


def piece_model(folder: str | None = None) -> Pieces:
    """The model ``piece_bpe_32k.model`` of a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, with a check that they decode to the text."""
    model = piece_model()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode(encode(docs, model), model)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"), "pieces")
