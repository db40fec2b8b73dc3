"""Near-duplicate documents by SimHash fingerprints, with a pigeonring filter for the candidates.

A fingerprint has 64 bits; each is the majority vote of that bit over the hashes of a text's word
shingles.  To find fingerprints that differ in at most ``d`` bits, their bits are laid out as a ring
of ``d + 1`` segments.  Going round the ring from a suitable segment, the first ``k`` segments
together differ in fewer than ``k`` bits, for every ``k`` (the pigeonring principle).  So the
first segment is equal and the second differs in one bit at most: both fingerprints share a key
made of two neighbouring segments without one bit of the second.  Longer chains prune the pairs
that share a key, and the whole ring is the Hamming distance itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mirrorcheck.llm.near_duplicates import components
from mirrorcheck.llm.text import LOWER, SPACE, column, ragged, slices, spans, sums
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table

BITS = 64
#: Seed of the shingles' XXH64.
SEED = 42
#: Each fingerprint is held against so many before it, in ascending order, of those that share a key.
NEIGHBOURS = 4


def fingerprints(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """The fingerprint of each document: bits that are set in over half of its shingles' hashes.

    Shingles are joined by one space and count each time they occur.  A text with fewer words has
    one shingle, the whole sequence; one without words has the fingerprint 0.
    """
    starts, ends, counts = spans(~SPACE[data], offsets)
    joined = np.full(int((ends - starts).sum()) + len(starts), 32, np.uint8)
    after = np.cumsum(ends - starts + 1)
    before = after - (ends - starts + 1)
    joined[ragged(before, ends - starts)] = LOWER[data[ragged(starts, ends - starts)]]
    size = np.where(counts, np.maximum(1, counts - words + 1), 0)
    first = ragged(np.cumsum(counts) - counts, size)
    last = first + np.repeat(np.minimum(counts, words), size) - 1
    text = memoryview(joined.tobytes())
    hashes = np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in zip(before[first].tolist(), (after[last] - 1).tolist())), np.uint64, len(first))
    found = np.zeros(len(counts), np.uint64)
    for bit in range(BITS):
        set_bits = sums((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), size)
        found |= (2 * set_bits > size).astype(np.uint64) << np.uint64(bit)
    return found


def segments(distance: int) -> list[range]:
    """The bits of each segment of the ring."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def chain(ring: list[range], start: int, length: int) -> int:
    """The bits of ``length`` segments from ``start`` on, as a signed 64-bit mask."""
    bits = sum(1 << bit for k in range(length) for bit in ring[(start + k) % len(ring)])
    return bits - (bits >> BITS - 1 << BITS)


def _keys(values: DataFrame, ring: list[range]) -> DataFrame:
    """A key for each bit: its segment without it, and the segment before."""
    masks = [chain(ring, start - 1, 2) & ~chain([range(bit, bit + 1)], 0, 1) for start, part in enumerate(ring) for bit in part]
    return values.select("value", F.posexplode(F.array(*(F.col("value").bitwiseAND(F.lit(mask)) for mask in masks))).alias("bit", "rest"))


def _differ(one: str, other: str, mask: F.Column | None = None) -> F.Column:
    bits = F.col(one).bitwiseXOR(F.col(other))
    return F.bit_count(bits if mask is None else bits.bitwiseAND(mask))


def _across_groups(members: DataFrame, ring: list[range]) -> DataFrame:
    """Links between fingerprints of different groups that share a key.

    Members of a key's largest group are held against those outside it only.
    """
    by_group = members.groupBy("bit", "rest", "group").agg(F.count("*").alias("n"))
    largest = by_group.groupBy("bit", "rest").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"))
    open_keys = largest.where("groups > 1 AND n > 3").select("bit", "rest", "largest")  # up to three members have all met as leads
    inside = checkpointed(members.join(open_keys, ["bit", "rest"]))
    outside = inside.where("group != largest").select("bit", "rest", F.col("value").alias("other"), F.col("group").alias("other_group"))
    start = F.lit([(k - 1) % len(ring) for k, part in enumerate(ring) for _ in part])[F.col("bit")]
    viable = F.lit(True)
    for length in range(3, len(ring) + 1):
        viable &= _differ("value", "other", F.lit([chain(ring, k, length) for k in range(len(ring))])[start]) < length
    new = (F.col("group") != F.col("other_group")) & ((F.col("group") == F.col("largest")) | (F.col("value") > F.col("other")))
    return inside.join(outside, ["bit", "rest"]).where(new & viable & (_differ("value", "other") < len(ring))).select(F.col("value").alias("a"), F.col("other").alias("b")).distinct()


def link(found: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id`` to rows of ``id`` and fingerprint ``value``: the smallest id that links within ``distance`` reach.

    Equal fingerprints are one candidate.  All that share a key are first held against the least and
    the greatest of them and against their neighbours in ascending order.  That joins large groups of
    near copies by a number of links in proportion to their size.  Then only fingerprints of groups
    that are still apart are held against each other.
    """
    ring = segments(distance)
    first = checkpointed(found.groupBy("value").agg(F.min("id").alias("first")))
    keys = _keys(first.select("value"), ring)
    ordered = Window.partitionBy("bit", "rest").orderBy("value")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leads = {"low": F.first("value").over(whole), "high": F.last("value").over(whole)}
    leads |= {f"before_{k}": F.lag("value", k).over(ordered) for k in range(1, NEIGHBOURS + 1)}
    shared = checkpointed(keys.withColumns(leads).where("low < high"))
    near = [shared.where(_differ("value", lead) <= distance).select(F.col("value").alias("a"), F.col(lead).alias("b")) for lead in leads]
    groups = components(reduce(DataFrame.union, near).where("a != b"))
    own = groups.select(F.col("a").alias("value"), F.col("b").alias("group"))
    members = shared.select("bit", "rest", "value").join(own, "value", "left").withColumn("group", F.coalesce("group", "value"))
    groups = components(groups.union(_across_groups(members, ring)))

    settled = first.join(groups.select(F.col("a").alias("value"), F.col("b").alias("group")), "value", "left")
    settled = checkpointed(settled.withColumn("group", F.coalesce("group", "value")))
    reached = settled.join(settled.groupBy("group").agg(F.min("first").alias("component_id")), "group")
    return found.join(reached.select("value", "component_id"), "value")


def find_duplicates(docs: DataFrame, key: str = "doc_id", words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits (1 to 31), directly or through others.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest key that a
    document reaches, itself included.  Null texts and those without a word have the fingerprint 0
    and are linked like any other.  Repeated rows are kept and share their group; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(fingerprints(data, offsets, words).view(np.int64))], ["id", "value"])

    docs = docs.select(F.col(key).alias("id"), column(docs, "text", "string"))
    found = checkpointed(docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, value long"))
    digits = F.lower(F.lpad(F.hex("value"), 16, "0"))
    return link(found, distance).select(F.col("id").alias(key), digits.alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four words differ in four bits at most."""
    return find_duplicates(read_table(spark, folder, "documents"))
