"""SimHash groups against a comparison of all pairs.  The texts and fingerprints are made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from mirrorcheck.llm import near_duplicates, simhash


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """The smallest id that each id reaches over links between any two fingerprints."""
    group = {v: v for v in values.values()}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    distinct = sorted(group)
    for k, one in enumerate(distinct):
        for other in distinct[k + 1 :]:
            if (one ^ other).bit_count() <= distance:
                group[top(other)] = top(one)
    first = {}
    for key in sorted(values):
        first.setdefault(top(values[key]), key)
    return {key: first[top(v)] for key, v in values.items()}


def test_documents(spark):
    rng = random.Random(4)
    words = "the and that with from this have which their Über Ärger".split()
    texts = [None, "", " \n ", "Only THREE words", "only three\twords", "日本語 テキスト 😀 ▁ x", "word " * 20_000]
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(15)]
    texts += [t + " end" for t in texts[-10:]] * 2
    rows = [(k, t, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value long, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.find_duplicates(docs).collect()}
    values = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    groups = plain_groups(values, 4)
    assert got == {k: (f"{v:016x}", groups[k]) for k, v in values.items()}
    assert got[1] == ("0" * 16, 0) and got[4][1] == 3
    assert simhash.find_duplicates(docs.union(docs)).count() == 2 * len(texts)
    assert simhash.find_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [1, 4])
def test_dense_groups(spark, distance):
    """Groups that no single centre holds together, and one whose members share many bits but stay apart."""
    rng, values = random.Random(distance), []
    for low, high, first in ((0, 7, 0), (0, 7, 0), (6, 14, 26)):
        centre = rng.getrandbits(64)
        for _ in range(250):
            flips = sum(1 << bit for bit in rng.sample(range(first, 64), rng.randint(low, high)))
            values.append(centre ^ flips)
    rows = [(k, v - (v >> 63 << 64)) for k, v in enumerate(values)]
    got = simhash.link(spark.createDataFrame(rows, "id long, value long"), distance)
    assert {r.id: r.component_id for r in got.collect()} == plain_groups(dict(enumerate(values)), distance)


def test_links_of_near_copies(spark, monkeypatch):
    """Near copies are joined by few links, also where the least and the greatest of each key are far from all of them."""
    ring, found, across = simhash.segments(4), [], simhash._across_groups
    centre = random.Random(7).getrandbits(64)
    flips = [1 << bit for part in ring for bit in part[:4]]
    near = {centre ^ one ^ other for one in flips for other in flips} | {centre ^ one for one in flips}
    kept = [simhash.chain(ring, k, 2) % (1 << 64) for k in range(len(ring))]
    far = {(value & mask | rest) ^ (1 << 63 & ~mask) for value in near for mask in kept for rest in (0, ~mask % (1 << 64))}  # ascending as signed numbers

    def counted(*args):
        links = across(*args)
        found.append(links.count())
        return links

    monkeypatch.setattr(simhash, "_across_groups", counted)
    values = dict(enumerate(sorted(near | far)))
    rows = [(k, v - (v >> 63 << 64)) for k, v in values.items()]
    got = simhash.link(spark.createDataFrame(rows, "id long, value long"), 4)
    assert {r.id: r.component_id for r in got.collect()} == plain_groups(values, 4)
    assert found[0] < len(near)


def test_components_with_a_hot_centre(spark):
    """A star of 3,000 links, a chain and a pair."""
    links = spark.range(1, 3001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(5000, 5040).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = near_duplicates.components(links.union(chain).union(spark.sql("SELECT 9001L, 9000L")))
    want = {k: 0 for k in range(1, 3001)} | {k: 5000 for k in range(5001, 5041)} | {9001: 9000}
    assert {r.a: r.b for r in found.collect()} == want
