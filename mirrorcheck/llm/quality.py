"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label for the whole bag.  Every passage
is encoded, gated attention weighs the passages, and a logistic unit scores the
weighted sum.  All weights are learned from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import LOWER, SPACE, column, hash_spans, ragged, slices, spans, sums
from mirrorcheck.sources.store import read_table

PASSAGE_WORDS = 100

#: Kinds of bytes: 0 other signs, 1 a-z, 2 A-Z, 3 digits, 4 blanks, 5 line ends, 6 beyond ASCII, 7 punctuation of prose.
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[SPACE], _KIND[10], _KIND[128:] = 1, 2, 3, 4, 5, 6
_KIND[list(b".,;:'\"()-?")] = 7

#: Slots that words are hashed to, whatever their case, and their weight beside the other features, which keeps chance words from being learned.
WORD_SLOTS, WORD_WEIGHT = 64, 0.1
#: Pairs of neighbouring kinds, then repeated words, word length, passage length and hashed words.
WIDTH = 64 + 3 + WORD_SLOTS


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage and the number of passages of each document.

    A document without words is one passage.
    """
    starts, ends, words = spans(~SPACE[data], offsets)
    first_word = np.cumsum(words) - words
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.cumsum(counts) - counts
    order = np.arange(counts.sum()) - np.repeat(first, counts)
    word = np.repeat(first_word, counts) + order * PASSAGE_WORDS
    held = np.minimum(PASSAGE_WORDS, np.repeat(words, counts) - order * PASSAGE_WORDS)
    begins = np.repeat(offsets[:-1], counts)
    later = order > 0
    begins[later] = starts[word[later]]
    size = np.diff(np.append(begins, offsets[-1]))

    kind = _KIND[data]
    pair = np.concatenate(([4], kind[:-1])) * 8 + kind if len(kind) else kind
    table = np.bincount(np.repeat(np.arange(len(size)) * 64, size) + pair, minlength=len(size) * 64).reshape(-1, 64)
    hashes = hash_spans(data, starts, ends)
    again = np.concatenate(([False], hashes[1:] == hashes[:-1])).astype(np.float32)[: len(hashes)]
    per_word = np.maximum(held, 1)
    features = np.empty((len(size), WIDTH), np.float32)
    features[:, :64] = np.sqrt(table / np.maximum(size, 1)[:, None])
    features[:, 64] = sums(again, held) / per_word
    features[:, 65] = sums((ends - starts).astype(np.float32), held) / per_word / 10
    features[:, 66] = np.log1p(held) / 5
    slot = (hash_spans(LOWER[data], starts, ends) % np.uint64(WORD_SLOTS)).astype(np.int64)
    found = np.bincount(np.repeat(np.arange(len(size)) * WORD_SLOTS, held) + slot, minlength=len(size) * WORD_SLOTS)
    features[:, 67:] = np.sqrt(found.reshape(-1, WORD_SLOTS) / per_word[:, None]) * WORD_WEIGHT
    return features, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and scoring unit with their weights."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)
        self.weights = {
            "encode": draw(0, WIDTH**-0.5, (WIDTH, hidden)), "shift": np.zeros(hidden),
            "value": draw(0, hidden**-0.5, (hidden, hidden)), "gate": draw(0, hidden**-0.5, (hidden, hidden)),
            "attend": draw(0, hidden**-0.5, hidden), "score": draw(0, hidden**-0.5, hidden), "bias": np.zeros(1),
        }

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        return self._forward((features - self.mean) / self.scale, counts)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code = np.tanh(x @ w["encode"].astype(np.float32) + w["shift"])
        value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
        raw = np.exp(np.clip((value * gate) @ w["attend"], -30, 30))
        attention = raw / np.repeat(sums(raw, counts), counts)
        bag = sums(code.T * attention, counts).T
        return {"x": x, "code": code, "value": value, "gate": gate, "attention": attention, "bag": bag, "p": _sigmoid(bag @ w["score"] + w["bias"])}

    def gradients(self, f: dict[str, np.ndarray], counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, from the scores back to the encoder."""
        w, error = self.weights, (f["p"] - labels) / len(labels)
        bag = np.repeat(np.outer(error, w["score"]), counts, axis=0)
        gain = (f["code"] * bag).sum(axis=1)
        logit = f["attention"] * (gain - np.repeat(sums(gain * f["attention"], counts), counts))
        gated = np.outer(logit, w["attend"])
        value, gate = gated * f["gate"] * (1 - f["value"] ** 2), gated * f["value"] * f["gate"] * (1 - f["gate"])
        code = (bag * f["attention"][:, None] + value @ w["value"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": f["x"].T @ code.astype(np.float32), "shift": code.sum(axis=0), "value": f["code"].T @ value, "gate": f["code"].T @ gate,
            "attend": logit @ (f["value"] * f["gate"]), "score": error @ f["bag"], "bias": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Learn all weights with Adam over the whole sample at once."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + np.float32(0.05)
        x = (features - self.mean) / self.scale
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self.gradients(self._forward(x, counts), counts, labels).items():
                g = g + decay * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", sample_rows: int = 4000) -> AttentionModel:
    """Fit a model on the labelled documents.

    At most about ``sample_rows`` labelled rows, picked by a hash of their key,
    are encoded in Spark and gathered to fit the few thousand weights; this is the
    only place where a sample is used.  Null labels are skipped.  Without any
    labelled document all scores are near one half.
    """
    labels = labels.select(F.col(key), F.col(label).cast("double").alias("label")).where(F.col("label").isNotNull())
    share = min(1.0, sample_rows / max(1, labels.count()))
    picked = F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                features, counts = passages(data, offsets)
                parts = np.split(features, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array([x.tobytes() for x in parts], pa.binary())], ["label", "features"])

    rows = docs.select(key, column(docs, "text", "string")).join(picked, key).select("label", "text").mapInArrow(encode, "label double, features binary").collect()
    model = AttentionModel()
    if rows:
        bags = [np.frombuffer(r.features, np.float32).reshape(-1, WIDTH) for r in rows]
        model.fit(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r.label for r in rows]))
    return model


def score(docs: DataFrame, model: AttentionModel, key: str = "doc_id") -> DataFrame:
    """The quality of every whole text, 0 to 1.

    Returns ``key``, ``score``, ``top_passage`` (the number of the passage that
    had the most attention) and ``passages``.  Null and empty texts are scored as
    one empty passage.  Repeated rows are kept; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                features, counts = passages(data, offsets)
                f = model.forward(features, counts)
                first = np.cumsum(counts) - counts
                order = np.lexsort((ragged(np.zeros_like(counts), counts), -f["attention"], np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(f["p"].astype(np.float64)), pa.array((order[first] - first).astype(np.int32)), pa.array(counts.astype(np.int32))], [key, "score", "top_passage", "passages"])

    return docs.select(F.col(key).alias("key"), column(docs, "text", "string")).mapInArrow(predict, f"`{key}` {dict(docs.dtypes)[key]}, score double, top_passage int, passages int")


#: Scores from here on count as good.
GOOD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), "top_passage", "passages")
