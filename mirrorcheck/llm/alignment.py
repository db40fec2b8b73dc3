"""How the tokens of two tokenizers line up, with corpus-wide counts of linked tokens.

Two tokens are linked where their bytes overlap.  A first pass aligns all documents and counts, for
each pair of ids, the documents that hold it linked.  The distinct pairs get a minimal perfect hash
function, so that each batch of counts is a dense vector without keys, and the vectors are summed
up in a tree.  A second pass aligns the documents anew and looks the counts up; stored keys
verify every look-up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.pieces import Pieces, piece_model
from mirrorcheck.llm.text import Memo, column, hash_spans, mix, ragged, slices, sums
from mirrorcheck.llm.token_files import UnitEncoder, word_cuts
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table

#: Parts into which pairs are dealt by their first id, and vectors that one task adds up.
BLOCKS, FAN_IN = 16, 64
#: Bytes of counts that a task looks up at once; more are looked up in further passes.
TABLE_BYTES = 256_000_000
#: Distinct words that stay aligned in a task.
KNOWN_WORDS = 500_000


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1``: each level places the keys that meet no other there."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = 2 * len(keys) + 64
            at = self._place(keys, size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(np.append(alone, np.zeros(-size % 64, bool)), bitorder="little").view(np.uint64)
            before = taken + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before))
            taken += int(alone.sum())
            keys = keys[~alone[at]]

    def _place(self, keys: np.ndarray, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(len(self.levels) << 40)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; other keys get that of any, or -1."""
        found = np.full(len(keys), -1)
        for level, (size, words, before) in enumerate(self.levels):
            at = (mix(keys + np.uint64(level << 40)) % np.uint64(size)).astype(np.int64)
            bit, word = (at & 63).astype(np.uint64), words[at >> 6]
            here = (found < 0) & (word >> bit & np.uint64(1) == 1)
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found = np.where(here, rank, found)
        return found


class PairCounts:
    """The documents of each pair of ids by perfect hash, and whether no pair with the same first id has more."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, width: int):
        self.hash = PerfectHash(keys.astype(np.uint64))
        self.keys, self.counts = keys, counts
        _, first = np.unique(keys // width, return_inverse=True)
        most = np.zeros(int(first.max(initial=-1)) + 1, np.int64)
        np.maximum.at(most, first, counts)
        self.best = counts == most[first]

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and rank-one mark of each pair; unknown pairs have the count 0."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.hash.find(pairs.astype(np.uint64))
        known = (at >= 0) & (self.keys[at] == pairs)
        return np.where(known, self.counts[at], 0), known & self.best[at]


class Aligner:
    """Tokens of whole texts by both tokenizers.

    Texts are cut into words where both tokenizers always end a token, so equal words are aligned once.
    For each known word there are its numbers of tokens, groups and links, its linked pairs as
    ``first id * width + second id``, and its groups as text.
    """

    def __init__(self, tokenizer: str, pieces: Pieces):
        self.encoder, self.pieces, self.width = UnitEncoder(tokenizer, KNOWN_WORDS, plain=True), pieces, len(pieces.names)
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)  # one character stands for one byte
        digits = [b"%d" % k for k in range(max(len(self.lengths), self.width))]
        self.digit_size = np.array(list(map(len, digits)))
        self.digits, self.digit_first = np.frombuffer(b"".join(digits), np.uint8), np.cumsum(self.digit_size) - self.digit_size
        self.clear()

    def clear(self) -> None:
        self.known = Memo()
        self.sizes = np.zeros((6, 0), np.int64)  # first ids, second ids, groups, links, characters of text, bytes that differ
        self.pairs, self.text = np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all documents, and the number of words in each document.

        Every text that isn't empty gets a blank before it.
        """
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
        data = np.insert(data, offsets[full], 32)
        begins = offsets[full] + np.arange(len(full))
        cut = word_cuts(data)
        cut[begins] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, where, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if self.known.size + len(keys) > KNOWN_WORDS:
            self.clear()
        numbers = self.known.find(keys)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            length = (ends - starts)[where[new]]
            self._align(data[ragged(starts[where[new]], length)], length)
            numbers[new] = self.known.add(keys[new])
        words = np.zeros(len(offsets) - 1, np.int64)
        words[full] = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
        return numbers[which], words

    def _align(self, data: np.ndarray, length: np.ndarray) -> None:
        """Add new words of so many bytes."""
        ids, counts = self.encoder.encode(data, np.concatenate(([0], np.cumsum(length))))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols = self.pieces.characters[points]
        pieces, cuts = self.pieces.segment(symbols, sums((data & 0xC0 != 0x80).astype(np.int64), length), np.zeros(len(length), np.uint64), 0.0)
        _, _, spelled = self.pieces.spellings
        one, other = np.cumsum(self.lengths[ids]), np.cumsum(spelled[pieces])
        word = np.repeat(np.arange(len(length)), length)

        ends = np.union1d(one, other)
        pairs = ids[np.searchsorted(one, ends)].astype(np.int64) * self.width + pieces[np.searchsorted(other, ends)]
        both = np.intersect1d(one, other, assume_unique=True)
        links, groups = (np.bincount(word[x - 1], minlength=len(length)) for x in (ends, both))

        # The tokens of all groups in order, each with the sign that follows it.
        group = np.concatenate((np.searchsorted(both, one) * 2, np.searchsorted(both, other) * 2 + 1))
        order = np.argsort(group, kind="stable")
        group, token = group[order], np.concatenate((ids.astype(np.int64), pieces))[order]
        last = np.append(group[1:] != group[:-1], True)
        size = self.digit_size[token] + 1
        after = np.cumsum(size)
        text = np.empty(int(size.sum()), np.uint8)
        text[ragged(after - size, size - 1)] = self.digits[ragged(self.digit_first[token], size - 1)]
        text[after - 1] = np.where(last, np.where(group % 2, ord(";"), ord("|")), ord(","))
        characters = np.bincount(word[both - 1][group // 2], size, len(length)).astype(np.int64)

        # A piece spells a blank as U+2581, so that character itself doesn't come back as it was.
        odd = np.flatnonzero(points == 0x2581)
        mistaken = np.bincount(np.repeat(np.arange(len(length)), sums((data & 0xC0 != 0x80).astype(np.int64), length))[odd], minlength=len(length))
        self.sizes = np.concatenate((self.sizes, np.stack((counts, cuts, groups, links, characters, mistaken))), axis=1)
        self.pairs, self.text = np.concatenate((self.pairs, pairs)), np.concatenate((self.text, text))


class WordCounts:
    """For each word that an aligner knows, the summed counts of its links and the number of best ones."""

    def __init__(self, aligner: Aligner, tables: dict[int, PairCounts]):
        self.aligner, self.tables = aligner, tables
        self.memo, self.values = aligner.known, np.zeros((2, 0), np.int64)

    def current(self) -> np.ndarray:
        """The values of all words known by now."""
        if self.memo is not self.aligner.known:
            self.memo, self.values = self.aligner.known, self.values[:, :0]
        links = self.aligner.sizes[3][self.values.shape[1] :]
        if len(links):
            pairs = self.aligner.pairs[len(self.aligner.pairs) - int(links.sum()) :]
            block = pairs // self.aligner.width % BLOCKS
            found = np.zeros((2, len(pairs)), np.int64)
            for number, table in self.tables.items():
                here = np.flatnonzero(block == number)
                found[:, here] = table.find(pairs[here])
            self.values = np.concatenate((self.values, sums(found, links)), axis=1)
        return self.values


_aligners: dict[str, Aligner] = {}
_word_counts: dict[str, WordCounts] = {}


def _aligner(tokenizer: str, pieces: Pieces) -> Aligner:
    """Words stay known to the tasks that follow in this process."""
    if tokenizer not in _aligners:
        _aligners[tokenizer] = Aligner(tokenizer, pieces)
    return _aligners[tokenizer]


def _counted(docs: DataFrame, tokenizer: str, pieces: Pieces) -> DataFrame:
    """The linked pairs of each task's documents by block, with the number of documents that hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, pieces)
        total: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _added(*map(np.concatenate, zip(*total)))

        for batch in batches:
            for _, data, offsets in slices(batch):
                words, counts = aligner.words(data, offsets)
                doc = np.repeat(np.arange(len(counts)), counts)
                odd = sums(aligner.sizes[5][words], counts) > 0
                once = np.unique(doc[~odd[doc]] << 32 | words[~odd[doc]])
                links = aligner.sizes[3]
                word, first = once & 0xFFFFFFFF, np.cumsum(links) - links
                pairs = aligner.pairs[ragged(first[word], links[word])]
                known, which = np.unique(pairs, return_inverse=True)
                both = np.unique(np.repeat(once >> 32, links[word]) * len(known) + which)
                total.append((known, np.bincount(both % max(1, len(known)), minlength=len(known))))
                held += len(known)
                if held > 4_000_000:
                    total = [merged()]
                    held = 0
        if total:
            pairs, found = merged()
            block = pairs // aligner.width % BLOCKS
            rows = [(pairs[block == k].tobytes(), found[block == k].tobytes()) for k in range(BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([TaskContext.get().partitionId()] * BLOCKS, pa.int64()), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["block", "part", "pairs", "counts"])

    return docs.select(column(docs, "text", "string")).mapInArrow(count, "block int, part long, pairs binary, counts binary")


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int64) for x in column]


def _tree(rows: DataFrame, parts: int, name: str, combine: object) -> DataFrame:
    """Combine the arrays ``name`` of each block, up to ``FAN_IN`` in a task, until each block has one."""

    def merge(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1)
        found = pa.array([combine(_numbers(table.column(name))).tobytes()], pa.binary())
        return pa.Table.from_arrays([first.column("block"), pa.array([first.column("part")[0].as_py() // FAN_IN]), found], ["block", "part", name])

    rows = rows.select("block", "part", name)
    while True:
        rows = rows.groupBy("block", F.expr(f"part DIV {FAN_IN}").alias("next")).applyInArrow(merge, f"block int, part long, {name} binary")
        parts = -(-parts // FAN_IN)
        if parts <= 1:
            return rows


def count_pairs(docs: DataFrame, tokenizer: str, pieces: Pieces) -> DataFrame:
    """For each block, its distinct linked pairs in the order of their perfect hash, and the documents that hold each.

    Columns are ``block``, ``pairs`` and ``counts``, the latter two as 64-bit numbers.
    """
    parts = checkpointed(_counted(docs, tokenizer, pieces))
    number = (parts.agg(F.max("part")).first()[0] or 0) + 1

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for keys in _numbers(batch.column("pairs")):
                placed = np.empty_like(keys)
                placed[PerfectHash(keys.astype(np.uint64)).find(keys.astype(np.uint64))] = keys
                out.append(placed.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(out, pa.binary())], ["block", "pairs"])

    distinct = _tree(parts, number, "pairs", lambda found: np.unique(np.concatenate(found)))
    keys = checkpointed(distinct.select("block", "pairs").mapInArrow(order, "block int, pairs binary"))

    def spread(key: tuple, some: pa.Table, all_keys: pa.Table) -> pa.Table:
        pairs = _numbers(all_keys.column("pairs"))[0].astype(np.uint64)
        places, vector = PerfectHash(pairs), np.zeros(len(pairs), np.int64)
        for held, counts in zip(_numbers(some.column("pairs")), _numbers(some.column("counts"))):
            vector[places.find(held.astype(np.uint64))] += counts
        return pa.Table.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int64()), pa.array([vector.tobytes()], pa.binary())], ["block", "part", "counts"])

    groups = -(-number // FAN_IN)
    left = parts.withColumn("group", F.expr(f"part DIV {FAN_IN}")).groupBy("block", "group")
    right = keys.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).groupBy("block", "group")
    vectors = left.cogroup(right).applyInArrow(spread, "block int, part long, counts binary")
    return keys.join(_tree(vectors, groups, "counts", lambda found: np.sum(found, axis=0)).select("block", "counts"), "block")


def align(docs: DataFrame, tokenizer: str, pieces: Pieces, key: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Align the tokens of every whole text and hold its links against the whole corpus.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Returns ``key``, ``n_a`` and ``n_b`` (tokens
    by each), ``n_groups`` (runs of tokens that end together), ``n_links``, ``n_best`` (links to the partner that
    most documents have for that first token), ``count_sum`` (documents of all links' pairs) and
    ``groups_sha256`` (of the groups' ids).  Null and empty texts, and those with a U+2581, which the
    second tokenizer takes for a blank, have no tokens.  Repeated rows are kept and count each; other columns are ignored.

    The number of pairs is bounded by the vocabularies, not by the corpus.  If their counts
    take more than ``table_bytes``, further passes look up the rest.
    """
    kind = dict(docs.dtypes)[key]
    counted = checkpointed(count_pairs(docs, tokenizer, pieces))
    sizes = [(r.block, r.size) for r in counted.select("block", F.octet_length("pairs").alias("size")).orderBy("block").collect()]
    passes: list[list[int]] = [[]]
    held = 0
    for block, size in sizes:
        if held and held + 2 * size > table_bytes:
            passes.append([])
            held = 0
        passes[-1].append(block)
        held += 2 * size
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = docs.select(F.col(key).alias("key"), column(docs, "text", "string"))

    def look_up(blocks: list[int]) -> DataFrame:
        table = counted.where(F.col("block").isin(blocks)).toArrow()
        found = dict(zip(table.column("block").to_pylist(), zip(_numbers(table.column("pairs")), _numbers(table.column("counts")))))
        own = uuid4().hex

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(tokenizer, pieces)
            if own not in _word_counts:  # the tasks that follow in this process find it there
                _word_counts.clear()
                _word_counts[own] = WordCounts(aligner, {block: PairCounts(*x, aligner.width) for block, x in found.items()})
            for batch in batches:
                for some, data, offsets in slices(batch):
                    words, counts = aligner.words(data, offsets)
                    total = sums(np.concatenate((aligner.sizes, _word_counts[own].current()))[:, words], counts)
                    total *= total[5] == 0
                    first = np.cumsum(aligner.sizes[4]) - aligner.sizes[4]
                    text = memoryview(aligner.text[ragged(first[words], aligner.sizes[4][words])])
                    ends = np.cumsum(sums(aligner.sizes[4][words], counts))
                    begins = np.concatenate(([0], ends[:-1]))
                    digests = [sha256(text[a : b - 1]).hexdigest() if n else "" for a, b, n in zip(begins.tolist(), ends.tolist(), total[0].tolist())]
                    yield pa.RecordBatch.from_arrays([some.column("key"), *(pa.array(total[k]) for k in (0, 1, 2, 3, 7, 6)), pa.array(digests, pa.string())], names)

        return rows.mapInArrow(run, f"key {kind}, {', '.join(f'{c} long' for c in names[1:-1])}, groups_sha256 string")

    out = look_up(passes[0])
    if len(passes) > 1:
        for blocks in passes[1:]:
            out = checkpointed(out.union(look_up(blocks)))
        same = [c for c in names if c not in ("n_best", "count_sum")]
        copies = (F.count("*") / len(passes)).cast("int")  # equal rows share all sums
        out = out.groupBy(*same).agg(copies.alias("copies"), *(F.expr(f"sum({c}) DIV (count(*) DIV {len(passes)})").alias(c) for c in ("n_best", "count_sum")))
        out = out.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*names)
    return out.withColumnRenamed("key", key)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of all documents line up."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return align(read_table(spark, folder, "documents"), file.read(), piece_model())
