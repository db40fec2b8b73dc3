"""Language-model scores from a weighted backoff automaton.

The model is a smoothed n-gram model over words.  As an automaton it has a state for each history of
up to ``order - 1`` words, the empty one being the root.  An arc for each n-gram of the corpus carries
its log-probability.  Every other state has a failure arc, with the backoff weight, to the history without its
first word, for words that never followed it.

The corpus' n-grams need not fit anywhere.  Documents are dealt into batches.
Each batch asks for the counts of just its own n-grams: packed arrays of n-gram hashes go
to blocks of the hash range, each block adds them up and answers the batches that asked, and
the batch builds the part of the automaton that its documents can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import LOWER, SPACE, column, hash_spans, mix, ragged, slices, spans, sums
from mirrorcheck.sources.store import read_table

#: Bytes of text in a batch, on average.
BATCH_BYTES = 9_000_000

#: Words in the longest n-grams.
ORDER = 3
#: How many observations the estimate of the shorter history counts for in a state's successors.
PRIOR = 500.0

#: Bits by which n-grams are told apart.
HASH_BITS = 54
_END = np.uint64(0x2545F4914F6CDD1D)
_LONGER = np.uint64(1 << 63)


class Batch:
    """The tokens of some documents and their distinct n-grams.

    ``grams[k]`` numbers the n-gram of ``k + 1`` words that ends at each token, among all distinct
    n-grams, words first; it is -1 where the text has too few words before it.
    """

    def __init__(self, table: pa.Table, order: int):
        parts, sizes = [], []
        for _, data, offsets in slices(table):
            data = LOWER[data]
            starts, ends, words = spans(~SPACE[data], offsets)
            tokens = np.full(len(starts) + len(words), _END)
            inside = np.ones(len(tokens), bool)
            inside[np.cumsum(words + 1) - 1] = False
            tokens[inside] = hash_spans(data, starts, ends)
            parts.append(tokens)
            sizes.append(words + 1)
        tokens, self.sizes = np.concatenate(parts), np.concatenate(sizes)
        trained = np.repeat(table.column("trained").to_numpy(), self.sizes)
        place = ragged(np.zeros_like(self.sizes), self.sizes)
        words, word = np.unique(tokens & ~_LONGER, return_inverse=True)
        self.words, self.grams = len(words), [word]
        hashes, ends, value = [], [], tokens
        for k in range(1, order):
            value = np.concatenate((value[:1], mix(value[:-1] * np.uint64(3) + tokens[1:])))
            ends.append(np.flatnonzero(place >= k))
            hashes.append(value[ends[-1]] | _LONGER)
        longer, which = np.unique(np.concatenate(hashes), return_inverse=True) if hashes else (words[:0], word[:0])
        for at, some in zip(ends, np.split(which, np.cumsum([*map(len, ends)])[:-1])):
            self.grams.append(np.full(len(tokens), -1))
            self.grams[-1][at] = self.words + some
        self.keys = np.concatenate((words, longer))
        self.counts = sum(np.bincount(x[x >= 0], trained[x >= 0], len(self.keys)) for x in self.grams).astype(np.int64)

    def requests(self, batch: int, bits: int) -> pa.Table:
        """A row for each block that has some: the n-gram hashes, and their counts in the batch's training texts."""
        cuts = np.searchsorted(self.keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
        blocks = np.flatnonzero(np.diff(cuts))
        inside = self.keys << np.uint64(bits) >> np.uint64(bits + 64 - HASH_BITS)
        rows = [(*_packed_keys(inside[a:b]), *_packed(self.counts[a:b])) for a, b in zip(cuts[blocks], cuts[blocks + 1])]
        columns = [pa.array([batch] * len(rows), pa.int64()), pa.array(blocks, pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*rows))]
        return pa.Table.from_arrays(columns, ["batch", "block", "keys", "steps", "counts", "large"])


def _packed_keys(keys: np.ndarray) -> tuple[bytes, bytes]:
    """The low 32 bits of ascending keys, which look random, and the small steps between their high bits."""
    return keys.astype(np.uint32).tobytes(), pa.compress(np.diff(keys >> np.uint64(32), prepend=np.uint64(0)).astype(np.uint32).tobytes(), "zstd", asbytes=True)


def _unpacked_keys(keys: bytes, steps: bytes) -> np.ndarray:
    high = np.cumsum(np.frombuffer(pa.decompress(steps, len(keys), "zstd", asbytes=True), np.uint32), dtype=np.uint64)
    return (high << np.uint64(32)) + np.frombuffer(keys, np.uint32)


def _packed(counts: np.ndarray) -> tuple[bytes, bytes]:
    """One byte for each count, compressed; those of 255 or more follow in full."""
    return pa.compress(np.minimum(counts, 255).astype(np.uint8).tobytes(), "zstd", asbytes=True), counts[counts >= 255].astype(np.int64).tobytes()


def _unpacked(counts: bytes, large: bytes, size: int) -> np.ndarray:
    out = np.frombuffer(pa.decompress(counts, size, "zstd", asbytes=True), np.uint8).astype(np.int64)
    out[out == 255] = np.frombuffer(large, np.int64)
    return out


def _answers(table: pa.Table) -> pa.Table:
    """Add up a block's counts over all batches and tell each batch those of its own n-grams."""
    keys = [_unpacked_keys(k.as_py(), x.as_py()) for k, x in zip(table.column("keys"), table.column("steps"))]
    sizes = [*map(len, keys)]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = [_unpacked(c.as_py(), x.as_py(), n) for c, x, n in zip(table.column("counts"), table.column("large"), sizes)]
    totals = np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)
    rows = [_packed(totals[part]) for part in np.split(which, np.cumsum(sizes)[:-1])]
    return pa.Table.from_arrays([table.column("batch"), table.column("block"), pa.array(sizes), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["batch", "block", "size", "counts", "large"])


def _vocabulary(docs: DataFrame) -> tuple[int, int]:
    """The number of distinct tokens in training texts, and of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = np.zeros(0, np.uint64), 0
        for batch in batches:
            for _, data, offsets in slices(batch):
                starts, ends, words = spans(~SPACE[data], offsets)
                known = np.union1d(known, hash_spans(LOWER[data], starts, ends))
                total += len(starts) + len(words)
        if total:  # the end token is known, too
            known = np.append(known, _END)
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(np.append(np.zeros(len(known) - 1, np.int64), total))], ["word", "n"])

    words = docs.where("trained").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known, seen = words.agg(F.count("*"), F.sum("n")).first()
    return known, seen or 0


class Automaton:
    """The part of the automaton that a batch's documents can reach, from the whole corpus' counts.

    For each n-gram of the batch, ``arcs`` has the log-probability of its last word after the others (not a
    number if the corpus lacks it) and ``fails`` the weight of its failure arc as a state.
    """

    def __init__(self, batch: Batch, counts: np.ndarray, known: int, seen: int, prior: float):
        self.grams = batch.grams
        chance = (counts + 0.5) / (seen + 0.5 * (known + 1))
        for shorter, longer in zip(batch.grams, batch.grams[1:]):
            at = np.flatnonzero(longer >= 0)
            gram, state, rest = longer[at], shorter[at - 1], shorter[at]
            chance[gram] = np.where(counts[gram] > 0, (counts[gram] + prior * chance[rest]) / (counts[state] + prior), np.nan)
        self.arcs, self.fails = np.log10(chance), np.log10(prior / (counts + prior))

    def score(self, first: int, last: int) -> float:
        """Read a document's tokens from left to right and add up the weights of all arcs taken."""
        arcs = [np.where(x[first:last] < 0, np.nan, self.arcs[x[first:last]]).tolist() for x in self.grams]
        fails = [self.fails[x[first:last]].tolist() for x in self.grams[:-1]]
        state, top, total = 0, len(arcs) - 1, 0.0
        for k in range(last - first):
            weight = arcs[state][k]
            while weight != weight:  # no such arc: fail to the state with one word less
                state -= 1
                total += fails[state][k - 1]
                weight = arcs[state][k]
            total += weight
            if state < top:
                state += 1
        return total


def score_texts(docs: DataFrame, trained: F.Column, key: str = "doc_id", prior: float = PRIOR, order: int = ORDER) -> DataFrame:
    """Score every whole text with a model of all texts for which ``trained`` is true.

    Tokens are runs of non-space characters with A-Z in lower case, and one end
    token.  ``order`` is the number of words in the longest n-grams.  Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by words alone) and ``score``
    (log10 probability by the automaton).  A null text is empty: just the end
    token.  A null ``trained`` is false.  Repeated rows are kept and counted each; other
    columns are ignored.
    """
    kind = dict(docs.dtypes)[key]
    docs = docs.select(F.col(key).alias("key"), column(docs, "text", "string"), F.coalesce(trained, F.lit(False)).alias("trained"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = ceil((size + 1) / BATCH_BYTES)
    bits = 1 + max(1, ceil(log2(batches)))
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches)))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return Batch(table, order).requests(key[0].as_py(), bits)

    known, seen = _vocabulary(docs)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        batch, answers = Batch(table, order), answers.sort_by("block")
        counts = np.concatenate([_unpacked(c.as_py(), x.as_py(), n.as_py()) for c, x, n in zip(answers.column("counts"), answers.column("large"), answers.column("size"))])
        automaton = Automaton(batch, counts, known, seen, prior)
        ends = np.cumsum(batch.sizes)
        scores = [automaton.score(a, b) for a, b in zip((ends - batch.sizes).tolist(), ends.tolist())]
        base = sums(automaton.arcs[batch.grams[0]], batch.sizes)
        n_known = sums((counts[batch.grams[0]] > 0).astype(np.int64), batch.sizes)
        return pa.Table.from_arrays([table.column("key"), pa.array(batch.sizes), pa.array(n_known), pa.array(np.full(len(base), seen)), pa.array(base), pa.array(scores, pa.float64())], names)

    names = [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    requests = dealt.groupBy("batch").applyInArrow(ask, "batch long, block int, keys binary, steps binary, counts binary, large binary")
    answers = requests.groupBy("block").applyInArrow(_answers, "batch long, block int, size long, counts binary, large binary")
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of the four fifths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
