"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at block elements. A linear classifier weighs each block's
evidence: the elements and class names around it, its length, the share of text in links. The
weight becomes the block's capacity to the content or the boilerplate terminal; neighbours in
page order, and the more so the more elements they share, are joined by smoothness edges. The
minimum cut, found by maximum flow, is the labelling that disagrees least with both.

Character references are decoded, white space inside a block becomes one space, and content
blocks are joined in page order by line breaks. Null and empty pages have an empty text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm import spans

# elements that are no text of the page, whatever stands around them
UNREAD = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "button", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul""".split())
AROUND = {"nav": -8, "footer": -8, "aside": -8, "form": -8, "menu": -8, "dialog": -8, "head": -8, "header": -5,
          "article": 4, "main": 3}
NAMES = dict.fromkeys("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo
promoted related reply replies share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget
contentinfo complementary search""".split(), -8) | dict.fromkeys("article content entry main post story".split(), 2)
SMOOTHNESS = 1.5
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""",
                  re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLOSE = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in UNREAD}


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]  # numbers of the elements around it, outermost first
    weight: float          # evidence for content; below 0 for boilerplate


def _weigh(name: str, attributes: str, inside: float) -> float:
    """Evidence of an element for all text in it, added to that of the elements around it."""
    weight = AROUND.get(name, 0)
    if name == "header" and inside > 0:
        weight = 0  # an article's own header holds its title
    if attributes:
        for found in _NAMED.finditer(attributes):
            for word in re.split(r"[^a-z0-9]+", next(filter(None, found.groups()), "").lower()):
                weight = min(weight, NAMES[word]) if NAMES.get(word, 0) < 0 else weight + NAMES.get(word, 0)
    return weight


def split_blocks(page: str) -> list[Block]:
    """The page's text blocks; unclosed and stray tags are allowed."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, float]] = [("", 0, 0.0)]
    parts: list[str] = []
    linked = number = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            size = min(text.count(" ") / 20, 2) - 0.5
            blocks.append(Block(text, tuple(x[1] for x in open_), open_[-1][2] + size - 4 * min(linked / len(text), 1)))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            if any(x[0] == "a" for x in open_[-3:]):
                linked += len(text.strip())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            flush()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
        elif name in UNREAD:
            end = _CLOSE[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in BLOCK and (i := next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] in BLOCK), 0)) \
                    and open_[i][0] == "p":
                del open_[i:]  # a paragraph ends where the next block starts
            number += 1
            open_.append((name, number, open_[-1][2] + _weigh(name, tag[3], open_[-1][2])))
    flush()
    return blocks


def minimum_cut(weights: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it is on the side of the first terminal.

    Positive weights are capacities from that terminal, negative ones to the other; edges join two
    nodes both ways. Flow is sent along shortest paths until none is left.
    """
    supply, demand = [max(x, 0.0) for x in weights], [max(-x, 0.0) for x in weights]
    room: list[dict[int, float]] = [{} for _ in weights]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        came: dict[int, int] = {i: -1 for i, x in enumerate(supply) if x > 1e-9}
        queue, end = deque(came), None
        while queue:
            node = queue.popleft()
            if demand[node] > 1e-9:
                end = node
                break
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if end is None:
            return [i in came for i in range(len(weights))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False))])
        supply[path[-1]] -= flow
        demand[end] -= flow
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The page's content blocks, one a line."""
    blocks = split_blocks(page or "")
    edges = []
    for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False)):
        shared = sum(x == y for x, y in zip(a.path, b.path, strict=False))
        edges.append((i, i + 1, SMOOTHNESS * shared / max(len(a.path), len(b.path))))
    kept = minimum_cut([x.weight for x in blocks], edges)
    return "\n".join(x.text for x, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """The rows with their main text instead of the markup."""
    kept = pages.drop("text")
    schema = T.StructType([*(x for x in kept.schema.fields if x.name != markup), T.StructField("text", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, markup):
            rest = block.drop_columns([markup])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(map(main_text, block[markup].to_pylist()), pa.string())],
                                             [*rest.schema.names, "text"])

    return kept.mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
