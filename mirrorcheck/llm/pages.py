"""Main text of web pages from the container that a host's pages agree on.

Every page gives one vote to each path of tags and classes: the share of the page's clean text that the
containers there hold together.  Articles count for more, and containers that are named like a sidebar or a form for
less.  The votes are added up for each host, and of paths with equal votes the deepest wins.  The pages
are then read again, and the text is taken from the winning path, without the parts inside it that look like no
main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorcheck.llm.text import column
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table, small

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?>\"[^\"]*\"|'[^']*'|[^\"'>])*+(?<=/)>"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b(?>\"[^\"]*\"|'[^']*'|[^\"'>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?>\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|</?[a-z!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_CLASS = re.compile(r"\bclass\s*=\s*[\"']?\s*([^\s\"'>]+)", re.IGNORECASE)

#: Tags that hold other blocks; their nesting makes a container's path.
CONTAINERS = frozenset("article aside blockquote body button center datalist dd details dialog div dl dt fieldset figure footer form head header html li main menu nav ol section select table tbody td tfoot th thead tr ul".split())
#: Tags that belong to a line of text and don't part words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose whole content is never main text.
ASIDE_TAGS = frozenset("aside button datalist dialog footer head menu nav select".split())
#: Words in class, id or role that containers beside the main text have.  A container around it may have them too.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertisements advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: First and last words of names that state a property, as in "has-sidebar" and "comments-open".
PROPERTY_STARTS, PROPERTY_ENDS = frozenset("has is no show with without".split()), frozenset("active closed disabled enabled off on open".split())
#: What a vote counts for by the container's tag, and for each doubtful container around the text.
WEIGHTS, DOUBT = {"article": 1.5, "main": 1.25}, 0.1


@dataclass
class Page:
    """Blocks of text, each with the number of doubtful containers around it, and the page's containers.

    Of each container there are its path, tag, depth, first block, the block after its last, and the number of
    doubtful containers around its text, itself included.
    """

    blocks: list[str] = field(default_factory=list)
    doubts: list[int] = field(default_factory=list)
    containers: list[tuple[str, str, int, int, int, int]] = field(default_factory=list)

    def votes(self) -> dict[str, tuple[int, float]]:
        """Depth and vote of each path with text of its own: blocks that no doubtful container inside it holds."""
        before = {level: [0, *accumulate(len(x) * (d == level) for x, d in zip(self.blocks, self.doubts))] for level in {*self.doubts}}
        total = sum(x[-1] * DOUBT**level for level, x in before.items())
        held: dict[str, tuple[int, float]] = {}
        for path, tag, depth, a, b, level in self.containers:
            chars = before[level][b] - before[level][a] if level in before else 0
            if chars:
                vote = WEIGHTS.get(tag, 1.0) * DOUBT**level * chars / total
                held[path] = depth, held.get(path, (0, 0.0))[1] + vote
        return held

    def text(self, path: str | None) -> str:
        """The text of all containers at ``path``; of a page without text there, that at its own best path."""
        for wanted in (path, self.best()):
            parts, after = [], 0
            for a, b, level in sorted((a, b, level) for p, _, _, a, b, level in self.containers if p == wanted):
                parts += [self.blocks[k] for k in range(max(a, after), b) if self.doubts[k] == level]
                after = max(after, b)
            if parts:
                return " ".join(parts)
        return ""

    def best(self) -> str | None:
        votes = self.votes()
        return min(votes, key=lambda path: (-round(votes[path][1], 6), -votes[path][0], path), default=None)


def _is_doubtful(tag: str, more: str) -> bool:
    """Whether a container is a form or is named like something beside the main text; names that only state a property don't count."""
    if tag in ("html", "body", "article", "main") or "=" not in more:
        return tag in ("form", "fieldset")
    names = [re.split(r"[^a-z]+", name) for found in _NAMES.findall(more) for name in "".join(found).lower().split()]
    return tag in ("form", "fieldset") or any(not ASIDE_WORDS.isdisjoint(name) for name in names if name[0] not in PROPERTY_STARTS and name[-1] not in PROPERTY_ENDS)


def read_page(source: str) -> Page:
    """Split a page into blocks and containers; unclosed and misplaced tags are put up with."""
    page = Page()
    # Each open container: tag, path, first block, doubtful ones so far, whether an article is around, whether it is never main text.
    stack: list[tuple[str, str, int, int, bool, bool]] = []
    line: list[str] = []

    def end_block() -> None:
        if line:
            block = " ".join(html.unescape("".join(line)).split())
            line.clear()
            if block:
                page.blocks.append(block)
                page.doubts.append(stack[-1][3] if stack else 0)

    def close(count: int) -> None:
        while len(stack) > count:
            tag, path, first, doubts, _, aside = stack.pop()
            if not aside:
                page.containers.append((path, tag, len(stack), first, len(page.blocks), doubts))

    for token in _TOKENS.finditer(source):
        if token.lastgroup == "text":
            if not (stack and stack[-1][5]):
                line.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        if token["end"]:
            at = next((k for k in reversed(range(len(stack))) if stack[k][0] == tag), None)
            if at is not None:
                close(at)
        elif not token["more"].endswith("/"):
            if tag == "body":
                close(next((k for k, x in enumerate(stack) if x[0] == "head"), len(stack)))
            elif tag == "li" and stack and stack[-1][0] == "li":
                close(len(stack) - 1)
            _, path, _, doubts, article, aside = stack[-1] if stack else ("", "", 0, 0, False, False)
            name = _CLASS.search(token["more"])
            path = f"{path}/{tag}" + (f".{re.sub(r'\d+', '#', name[1].lower())}" if name else "")
            aside = aside or tag in ASIDE_TAGS or tag == "header" and not article
            stack.append((tag, path, len(page.blocks), doubts + _is_doubtful(tag, token["more"]), article or tag in ("article", "main"), aside))
    end_block()
    close(0)
    page.containers.append(("", "", -1, 0, len(page.blocks), 0))
    return page


def extract_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """The main text of every whole page.

    ``pages`` needs ``key``, ``url`` and ``html``.  Returns ``key``, ``url``, ``text`` (blocks in
    page order with one space between them, empty if there is no text) and ``path``, the path that the
    page's host agreed on (empty for the whole page).  A null html is empty.  Pages with a null url, or without
    text at the winning path, are read by their own votes.  Repeated rows are kept, and each votes;
    other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), column(pages, "url", "string"), F.coalesce(column(pages, "html", "string"), F.lit("")).alias("html"))
    rows = rows.withColumn("host", F.lower(F.regexp_extract("url", r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(host, path, *vote) for host, source in zip(batch.column("host").to_pylist(), batch.column("html")) for path, vote in read_page(source.as_py()).votes().items()]
            yield pa.RecordBatch.from_pylist([dict(zip(ballot.names, x)) for x in found], ballot)

    ballot = pa.schema([("host", pa.string()), ("path", pa.string()), ("depth", pa.int32()), ("vote", pa.float64())])
    votes = rows.where("host != ''").select("host", "html").mapInArrow(vote, "host string, path string, depth int, vote double")
    best = Window.partitionBy("host").orderBy(F.round("vote", 6).desc(), F.desc("depth"), "path")
    ranked = votes.groupBy("host", "path").agg(F.sum("vote").alias("vote"), F.max("depth").alias("depth")).withColumn("n", F.row_number().over(best))
    winners = checkpointed(ranked.where("n = 1").select("host", "path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(source.as_py()).text(path) for source, path in zip(batch.column("html"), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string()), batch.column("path")], [key, "url", "text", "path"])

    joined = rows.join(small(winners), "host", "left").select("key", "url", "html", "path")
    return joined.mapInArrow(extract, f"`{key}` {dict(pages.dtypes)[key]}, url string, text string, path string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
