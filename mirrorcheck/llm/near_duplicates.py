"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles.  Each set gets a signature of slots with
b bits each; two sets differ in a slot about as often as their similarity is short
of one.  Signatures are split into chunks.  If two differ in fewer than twice as
many slots as there are chunks, some chunk differs in one slot at most (the
pigeonhole principle), so both share one of the keys made by leaving out each slot of each
chunk in turn.  Pairs that share a key are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import LOWER, SPACE, column, hash_spans, mix, ragged, slices, spans, sums
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table

#: Chunks of a signature and slots of a chunk; at a similarity of 0.8 all chunks differ in two slots or more for 2 pairs in 100,000.
CHUNKS, SLOTS = 8, 5
_FACTORS = mix(np.arange(1, CHUNKS * SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_SHINGLE = np.uint64((1 << 52) - 1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes (52 bits, ascending) of up to 4,096 documents, and the number in each.

    Upper-case A-Z count as lower case.  A text with fewer words than a shingle
    has one shingle, the whole sequence; one without words has none.
    """
    data = LOWER[data]
    starts, ends, counts = spans(~SPACE[data], offsets)
    word = np.append(hash_spans(data, starts, ends), np.uint64(0))
    size = np.where(counts, np.maximum(1, counts - words + 1), 0)
    first = ragged(np.cumsum(counts) - counts, size)
    held = np.repeat(np.minimum(counts, words), size)
    value = np.zeros(len(first), np.uint64)
    for k in range(words):
        value = np.where(k < held, mix(value * np.uint64(3) + word[np.minimum(first + k, len(word) - 1)]), value)
    distinct = np.sort(np.repeat(np.arange(len(counts), dtype=np.uint64), size) << np.uint64(52) | value & _SHINGLE)
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])[: len(distinct)]]
    return distinct & _SHINGLE, np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=len(counts))


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """16 bits for each slot of each set: a hash of the smallest of its values in that slot's order."""
    out = np.zeros((len(counts), len(_FACTORS)), np.uint16)
    full = counts > 0
    if full.any():
        first = (np.cumsum(counts) - counts)[full]
        spread = mix(values)
        for k, factor in enumerate(_FACTORS):
            out[full, k] = mix(np.minimum.reduceat(spread * factor, first)) >> np.uint64(48)
    return out


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and signature of each document's set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, most=4096):
                values, counts = shingles(data, offsets, words)
                digests = [sums(mix(values + np.uint64(k)), counts).view(np.int64) for k in (1, 2)]
                packed = [x.tobytes() for x in signatures(values, counts)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(counts), *map(pa.array, digests), pa.array(packed, pa.binary())], ["id", "n_shingles", "one", "two", "signature"])

    return docs.mapInArrow(summarise, f"id {dict(docs.dtypes)['id']}, n_shingles long, one long, two long, signature binary")


def _keys(sets: DataFrame) -> DataFrame:
    """A key for each chunk and each slot left out of it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, SLOTS).astype(np.uint64)
            for chunk in range(CHUNKS):
                for out in range(SLOTS):
                    key = np.full(len(slots), chunk * SLOTS + out + 1, np.uint64)
                    for k in range(SLOTS):
                        key = key if k == out else mix(key * np.uint64(3) + slots[:, chunk, k])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("id")], ["key", "id"])

    return sets.select("id", "signature").mapInArrow(cut, f"key long, id {dict(sets.dtypes)['id']}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``100 * intersection >= percent * union``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                small, large = sorted((len(one), len(other)))
                both = len(np.intersect1d(one, other, assume_unique=True)) if 100 * small >= percent * large else 0
                keep.append(100 * both >= percent * (small + large - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = dict(pairs.dtypes)["a"]
    rows = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    return rows.select("a", "b", "one", "other").mapInArrow(compare, f"a {kind}, b {kind}")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, so many that two sets alike by ``percent`` share one at least.

    Any fixed order of all shingles keeps that promise.  The order here is by a
    table of rough counts, whose size doesn't depend on the data.
    """
    slots = 1 << 16

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for packed in batch.column("shingles"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint64).astype(np.int64) & slots - 1, minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    counts = np.zeros(slots, np.int64)
    for row in sets.select("shingles").mapInArrow(tally, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row.slot] = row.n

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [np.zeros(0, np.int64)], []
            for packed in batch.column("shingles"):
                values = np.frombuffer(packed.as_buffer(), np.uint64).astype(np.int64)
                order = np.lexsort((values, counts[values & slots - 1]))
                found.append(values[order[: len(values) - -(-percent * len(values) // 100) + 1]])
                sizes.append(len(values))
            picked = np.array([len(x) for x in found[1:]], np.int64)
            row = pa.array(np.repeat(np.arange(len(picked)), picked))
            place, size = ragged(np.zeros_like(picked), picked), np.repeat(np.array(sizes, np.int64), picked)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), batch.column("id").take(row), batch.column("group").take(row), pa.array(place), pa.array(size)], ["key", "id", "group", "place", "size"])

    kind = dict(sets.dtypes)["id"]
    return sets.select("id", "group", "shingles").mapInArrow(pick, f"key long, id {kind}, group {kind}, place long, size long")


def _across_groups(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a rare shingle and may be alike by ``percent``.

    Members of a shingle's largest group are held against those outside it only.  A pair is
    left out if the shingles from the shared one on are too few for that likeness: before
    their first shared shingle, two sets have none in common.
    """
    largest = rare.groupBy("key").agg(F.mode("group").alias("largest"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    outside = rare.join(largest.select("key", "largest"), "key").where("group != largest")
    outside = outside.select("key", "largest", *(F.col(c).alias(f"o_{c}") for c in ("id", "group", "place", "size")))
    alike = (F.col("group") != F.col("o_group")) & ((F.col("group") == F.col("largest")) | (F.col("id") > F.col("o_id")))
    enough = F.least(F.col("size") - F.col("place"), F.col("o_size") - F.col("o_place")) * (100 + percent) >= (F.col("size") + F.col("o_size")) * percent
    pairs = rare.join(outside.withColumnRenamed("key", "o_key"), (F.col("key") == F.col("o_key")) & alike & enough)
    return pairs.select(F.least("id", "o_id").alias("a"), F.greatest("id", "o_id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: each linked ``a`` with ``b``, the smallest id it reaches.

    Every step ties the neighbours of each id to the smallest of them, first those
    above the id, then those below, until only stars are left.  The smallest
    ids themselves have no row.  An id with a thousandth of all links or more, of which there
    can be only some thousands, is looked up where its links lie instead of gathering them in one task.
    """

    def tie(near: DataFrame, side: str) -> DataFrame:
        low = near.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        hot = F.col("n") > max(100, now[0] // 1000)
        marked = near.join(F.broadcast(low.where(hot).drop("n")), "a", "left")
        joined = marked.where("low IS NOT NULL").unionByName(marked.where("low IS NULL").drop("low").join(low.where(~hot).drop("n"), "a"))
        if side == "above":
            return joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        return joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.drop("n"))

    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = checkpointed(stars)
    before, now = None, state(stars)
    while before != now and now[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = checkpointed(tie(tie(both, "above"), "below").distinct())
        before, now = now, state(stars)
    return stars


def find_duplicates(docs: DataFrame, key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike by ``percent`` or more, directly or through others.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key that a
    document reaches, itself included) and ``kept`` (it is that document).  Documents
    with a null text or no word stay alone.  Repeated rows are
    kept and share their group; other columns are ignored.  ``key`` must not be null and
    names one text: of several texts with one key, any may be the one that is compared.

    Documents with equal sets are one candidate.  All members of a shared key are
    held against its smallest, which settles almost all groups.  Where a key still has
    several groups, as when many texts quote one long passage, an exact join by rare shingles
    finds the pairs that are left to join two groups.
    """
    docs = docs.select(F.col(key).alias("id"), column(docs, "text", "string"))
    summaries = checkpointed(_summaries(docs, words))
    filled = summaries.where("n_shingles > 0")
    classes = filled.groupBy("one", "two").agg(F.min("id").alias("class"), F.first("signature").alias("signature"))
    keys = checkpointed(_keys(classes.select(F.col("class").alias("id"), "signature")))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = checkpointed(keys.join(shared, "key"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, most=4096):
                values, counts = shingles(data, offsets, words)
                packed = [x.tobytes() for x in np.split(values, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(packed, pa.binary())], ["id", "shingles"])

    wanted = docs.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = checkpointed(wanted.mapInArrow(pack, f"id {dict(docs.dtypes)['id']}, shingles binary"))

    pairs = shared.where("id > lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    groups = components(_confirmed(pairs, sets, percent))
    own = groups.select(F.col("a").alias("id"), F.col("b").alias("group"))
    members = shared.where("id > lead").join(own, "id", "left").withColumn("group", F.coalesce("group", "id"))
    unsettled = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    unsettled = shared.join(unsettled, "key", "left_semi").select("id").distinct().join(own, "id", "left")
    rare = _rare_shingles(checkpointed(sets.join(unsettled.withColumn("group", F.coalesce("group", "id")), "id")), percent)
    groups = components(groups.union(_confirmed(_across_groups(checkpointed(rare), percent), sets, percent)))

    settled = classes.join(groups.select(F.col("a").alias("class"), F.col("b").alias("group")), "class", "left")
    settled = settled.select("one", "two", F.coalesce("group", "class").alias("group"))
    reached = filled.join(settled, ["one", "two"]).groupBy("id").agg(F.min("group").alias("group"))
    component = F.coalesce("group", "id")
    return summaries.join(reached, "id", "left").select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words."""
    return find_duplicates(read_table(spark, folder, "documents"), words=2)
