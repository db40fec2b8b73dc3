"""Language identification by inference of each document's language mixture."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import LOWER, column, slices, spans, sums
from mirrorcheck.sources.store import read_table

#: n-grams of three bytes are hashed into so many features.
FEATURES = 1 << 15
UNKNOWN = "und"
#: Log-likelihood of an n-gram where all are equally likely: the background that languages are held against.
BACKGROUND = -np.log(FEATURES)

#: Bytes of words: ASCII letters and all bytes of other characters.
_WORD = np.zeros(256, bool)
_WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_FOLD = np.where(_WORD, LOWER, 32).astype(np.uint8)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The three-byte n-gram around each byte of the words, and the number in each word."""
    padded = np.concatenate(([32], _FOLD[data], [32])).astype(np.uint32)
    gram = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (gram >> np.uint32(17))[_WORD[data]], ends - starts


@dataclass
class LanguageModel:
    """Languages and, a row for each, the log-likelihood of every n-gram feature.

    ``usual`` and ``spread`` are the mean and the standard deviation of that over all n-grams of the language's texts.
    """

    languages: list[str]
    logs: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def word_likelihoods(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likelihood of each word (column) in each language (row), relative to the word's best language; the log-likelihood in that one, and the number of n-grams."""
        grams, counts = _grams(data, starts, ends)
        logs = np.stack([sums(row[grams], counts) for row in self.logs])
        best = logs.max(axis=0)
        return np.exp(np.maximum(logs - best, -20)), best, counts

    def explains(self, shares: np.ndarray, fit: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Whether texts are in known languages, by their log-likelihood and number of n-grams.

        An n-gram must gain at least half as much over the background as in the tagged texts of
        the same languages; short texts may miss that by two standard errors.
        """
        grams = np.maximum(grams, 1)
        return fit / grams >= (self.usual @ shares + BACKGROUND) / 2 - 2 * (self.spread @ shares) / np.sqrt(grams)


def train(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of all texts of each language.

    ``docs`` needs ``text`` and ``lang``; rows without either are skipped.  The
    counts of each task are added before the shuffle, so the model has at most
    ``FEATURES`` counts for each language, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, data, offsets in slices(batch):
                starts, ends, words = spans(_WORD[data], offsets)
                grams, size = _grams(data, starts, ends)
                codes = rows.column("lang").dictionary_encode()
                code = np.repeat(np.repeat(codes.indices.to_numpy(), words), size)
                table = np.bincount(code * FEATURES + grams, minlength=len(codes.dictionary) * FEATURES).reshape(-1, FEATURES)
                for lang, row in zip(codes.dictionary.to_pylist(), table):
                    totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "gram": used.astype(np.int32), "n": row[used]})

    known = docs.select(column(docs, "text", "string"), column(docs, "lang", "string")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), FEATURES), 0.5)
    for k, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        table[k, rows["gram"].to_numpy()] += rows["n"].to_numpy()
    logs = np.log(table / table.sum(axis=1, keepdims=True))
    seen = (table - 0.5) / (table - 0.5).sum(axis=1, keepdims=True)
    usual = (seen * logs).sum(axis=1)
    spread = np.sqrt((seen * (logs - usual[:, None]) ** 2).sum(axis=1))
    return LanguageModel(languages, logs.astype(np.float32), usual, spread)


def _mixture(likely: np.ndarray, words: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every document's language shares; also the log-likelihood of its words."""
    for _ in range(rounds):
        weights = np.repeat(shares, words, axis=1)
        weights *= likely
        total = np.maximum(weights.sum(axis=0), np.float32(1e-30))
        weights /= total
        shares = sums(weights, words) / np.maximum(words, 1).astype(np.float32)
    return shares, sums(np.log(total), words)


def mixtures(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares (rows) of each document (column), and whether they explain it; languages outside the selected set have share 0.

    All languages are fitted first.  Then the one, two, ... largest are fitted alone, as
    long as the likelihood, less half the log of the number of words for each further
    language, grows.
    """
    starts, ends, words = spans(_WORD[data], offsets)
    docs, kinds = len(words), len(model.languages)
    if not kinds or not len(starts):
        return np.zeros((kinds, docs), np.float32), np.zeros(docs, bool)
    likely, fit_of_best, grams = model.word_likelihoods(data, starts, ends)
    full, _ = _mixture(likely, words, np.full((kinds, docs), 1 / kinds, np.float32), rounds)
    order = np.argsort(-full, axis=0, kind="stable")
    best, chosen, better = np.full(docs, -np.inf), np.zeros_like(full), words > 0
    for size in range(1, kinds + 1):
        shares = np.zeros_like(full)
        np.put_along_axis(shares, order[:size], np.maximum(np.take_along_axis(full, order[:size], 0), 1e-3), 0)
        shares /= shares.sum(axis=0)
        shares, fit = _mixture(likely, words, shares, rounds if size > 1 else 1)
        fit = fit - (size - 1) * np.log(np.maximum(words, 2)) / 2
        better &= fit > best
        if not better.any():
            break
        best[better], chosen[:, better] = fit[better], shares[:, better]
    shares = np.where(words > 0, chosen, 0)
    return shares, (words > 0) & model.explains(shares, sums(fit_of_best, words), sums(grams, words))


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", rounds: int = 5) -> DataFrame:
    """The languages of every whole text.

    Returns ``key``, ``lang_pred`` (the language with the largest share),
    ``score`` (its share, 0 to 1), ``languages`` (all selected languages with
    their shares) and ``known``, whether these languages explain the text (see
    :meth:`LanguageModel.explains`).  A text that is null or has no letter is ``und`` with score 0
    and no languages, and not known.  Repeated rows are kept; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                shares, known = mixtures(model, data, offsets, rounds)
                ascii_letter = sums((_WORD & (np.arange(256) < 128))[data].astype(np.int32), np.diff(offsets)) > 0
                for k in np.flatnonzero(~ascii_letter):  # other bytes may be signs, not letters
                    if not any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode())):
                        shares[:, k] = known[k] = 0
                score = shares.max(axis=0, initial=0)
                top = np.where(score > 0, shares.argmax(axis=0) if len(shares) else 0, len(model.languages))
                row, lang = np.nonzero(shares.T)
                cuts = np.searchsorted(row, np.arange(len(score) + 1)).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(shares[lang, row].astype(np.float64))], ["lang", "share"])
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(names[top], pa.string()), pa.array(np.minimum(score, 1).astype(np.float64)), pa.ListArray.from_arrays(pa.array(cuts), parts), pa.array(known)], [key, "lang_pred", "score", "languages", "known"])

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("key"), column(docs, "text", "string")).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>, known boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
