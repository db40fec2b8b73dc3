"""Find benchmark items inside documents, up to a few edits.

An item that may differ by k edits is split into k + 1 pieces.  Wherever the item
occurs with at most k edits, one piece at least is unchanged (the pigeonhole
principle).  One automaton finds all pieces of all items in a single pass over a text,
and Myers' bit-parallel edit distance confirms each place.  Items are compared with whole
words only: "no" is not in "another".
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import column
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table

#: Share of an item's characters that may be edited.
EDITS = 0.06
#: Characters, counted without signs, from which an item in a document proves a leak; shorter ones also occur by chance.
PROOF_CHARS = 50
#: Items are sent to the tasks in blocks of about so many characters; a larger benchmark takes more passes.
BLOCK_CHARS = 5_000_000

_SIGNS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normalised(text: str) -> str:
    """Lower-case words and numbers with one space between them; ASCII signs are dropped."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_SIGNS).split()).decode()


def least_distance(pattern: str, text: str, words: bool = False) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and any part of ``text``, and where the first such part ends.

    With ``words`` only parts from the start of ``text`` to before a space count.
    """
    masks: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        masks[char] |= 1 << k
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << size - 1
    plus, minus, now, best = full, 0, size, (size, 0)
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        more, less = minus | ~(across | plus) & full, plus & across
        now += bool(more & last) - bool(less & last)
        more, less = (more << 1 | words) & full, less << 1 & full
        plus, minus = less | ~(down | more) & full, more & down
        if now < best[0] and (not words or text[at : at + 1] == " "):
            best = now, at
    return best


class Items:
    """Normalised benchmark items of at least ``shortest`` characters, with a space on both sides, and the automaton of their pieces."""

    def __init__(self, items: list[tuple[object, str]], edits: float, shortest: int = 1):
        self.items = [(name, f" {text} ", int(len(text) * edits)) for name, text in ((n, normalised(t)) for n, t in items) if len(text) >= max(shortest, 1)]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for first, last in zip(cuts, cuts[1:]):
                places[text[first:last]].append((number, first))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Items found in a normalised text, with their smallest distance from whole words."""
        text = f" {text} "
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                start = end + 1 - length - offset
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                _, item, budget = self.items[number]
                if text.startswith(item, max(start, 0)):
                    found[number] = 0
                elif budget:
                    most = min(budget, found.get(number, budget))
                    if least_distance(item, text[max(0, start - budget) : start + len(item) + budget])[0] <= most:
                        firsts = [k + 1 for k in range(max(0, start - budget), start + budget + 1) if text[k : k + 1] == " "]
                        distance = min((least_distance(item[1:-1], text[k : k + len(item) + budget], words=True)[0] for k in firsts), default=most + 1)
                        if distance <= most:
                            found[number] = distance
        return found


def search_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", edits: float = EDITS, shortest: int = 1) -> DataFrame:
    """The benchmark items inside each whole document.

    Returns ``key`` and ``items`` for every row: an array with the ``item`` and its
    ``distance``, the fewest edits between the item and whole words of the text.  Case, white
    space and ASCII signs don't count.  Items with fewer than ``shortest`` characters, counted
    without signs, are not searched.  Items with the same text are all
    reported.  Null or empty texts match nothing on either side; an empty benchmark
    gives empty arrays.  Repeated rows are kept; other columns are ignored.
    """
    items = benchmark.select(F.col(item).alias("item"), column(benchmark, "text", "string")).where("text IS NOT NULL").distinct()
    blocks = max(1, ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    types = {"key": dict(docs.dtypes)[key], "text": "string", "items": f"array<struct<item:{dict(benchmark.dtypes)[item]},distance:int>>"}
    found = pa.list_(pa.struct([("item", items.select("item").limit(0).toArrow().schema.field("item").type), ("distance", pa.int32())]))

    def scan(rows: DataFrame, block: list[tuple[object, str]], kept: list[str]) -> DataFrame:
        """Add a block's items to those that each row has already."""

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(block, edits, shortest)
            for batch in batches:
                lists = batch.column("items").to_pylist()
                if len(known.pieces):
                    for text, list_ in zip(batch.column("text"), lists):
                        list_ += [{"item": known.items[n][0], "distance": d} for n, d in known.search(normalised(text.as_py() or "")).items()]
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(lists, found)], [*kept, "items"])

        return rows.mapInArrow(search, ", ".join(f"{c} {types[c]}" for c in [*kept, "items"]))

    rows = docs.select(F.col(key).alias("key"), column(docs, "text", "string"), F.array().cast(types["items"]).alias("items"))
    for k in range(blocks):
        block = [(r.item, r.text) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()]
        # Written between passes, so that a task holds one block of items at a time.
        rows = checkpointed(scan(rows, block, ["key", "text"])) if k + 1 < blocks else scan(rows, block, ["key"])
    return rows.withColumnRenamed("key", key)


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", edits: float = EDITS) -> DataFrame:
    """A row with ``key``, ``item`` and ``distance`` for each document row and item found in it; see :func:`search_items`."""
    return search_items(docs, benchmark, key, item, edits).select(key, F.inline("items").alias(item, "distance"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
