"""Main text of web pages, by wrappers learnt for each host.

Pages are read as trees of blocks.  Every page is aligned with one page of its host
by simple tree matching, which tells which of its texts stand in the same place.  A
text that most of the host's pages have in one place belongs to the host's template.
A page's main text is all the rest, without the blocks that HTML or their class names
mark as navigation, adverts, comments and the like.

Texts are counted over all pages, as fingerprints and with partial sums, so a host
with most of the pages costs no task more than any other.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import slices
from lectio.operators.common import stage_table

# A text is a template's if so large a share of a host's different pages, and so many at least, have it in one place.
TEMPLATE_SHARE = 0.75
TEMPLATE_PAGES = 3
# Elements that make a block of their own; the text of all others runs on inside its block.
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
                   "blockquote pre figure figcaption hr address details summary header footer nav aside form fieldset menu dialog "
                   "head title button select option textarea noscript template iframe object svg canvas".split())
EMPTY = frozenset(["hr"])
# Elements closed by the next one of their kind, and where that stops.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
NEVER_CONTENT = frozenset("head title nav footer aside form menu dialog button select textarea noscript template iframe object svg canvas".split())
# Words in a class or id that mark a block as something else than the article.
MARKS = frozenset("ad ads advert advertisement sponsor sponsored banner promo nav navbar navigation menu breadcrumb breadcrumbs sidebar "
                  "footer header masthead cookie cookies consent notice popup modal newsletter subscribe signup login comment comments "
                  "respond replies disqus share sharing social related recommended widget pagination pager skip".split())
# A tag that is never closed ends where the next one begins.
PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>=]++|=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)>?|<[!?/][^<>]*+>?", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WHITE = re.compile(r"\s+")


class Block:
    """An element with its label, whether it can hold content, and its texts and blocks in page order."""

    __slots__ = ("tag", "label", "content", "parts")

    def __init__(self, tag: str, named: str, inside: Block | None):
        self.tag, self.label, self.parts = tag, f"{tag}.{named}" if named else tag, []
        in_article = inside is not None and inside.content > 1
        marked = tag in NEVER_CONTENT or (tag == "header" and not in_article) or not MARKS.isdisjoint(re.split(r"[^a-z]+", named))
        # 0: never content, 1: may be, 2: inside the element that names itself the article.
        held = 1 if inside is None else inside.content
        self.content = 0 if marked or not held else 2 if in_article or tag in ("article", "main") else 1


def parse(page: str | None) -> Block:
    """The tree of blocks of a page, however broken its markup."""
    root = Block("page", "", None)
    stack, text, at, opened = [root], [], 0, Counter()

    def end_text() -> None:
        if text:
            words = WHITE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if words:
                stack[-1].parts.append(words)

    page = page or ""
    for m in PIECE.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_text()
        if m[2]:
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        if len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in CLOSED_BY_NEXT.get(tag, "").split()):
            opened[stack.pop().tag] -= 1
        named = " ".join(x for g in NAMED.findall(m[4]) for x in g if x).lower() if m[4] else ""
        block = Block(tag, named, stack[-1])
        stack[-1].parts.append(block)
        if tag not in EMPTY:
            stack.append(block)
            opened[tag] += 1
    text.append(page[at:])
    end_text()
    return root


@dataclass
class Tree:
    """A page's elements and texts in page order: each one's label, and the number of the element around it."""

    labels: list[str]
    parents: list[int]

    @classmethod
    def read(cls, text: str | None) -> Tree | None:
        return cls(*json.loads(text)) if text else None

    def write(self) -> str:
        return json.dumps([self.labels, self.parents])


TEXT = "#text"


def flatten(root: Block) -> tuple[Tree, list[tuple[int, str, int]]]:
    """The tree of a page, and its texts: how surely each is content, the text, and a number for the labels around it."""
    tree, found = Tree([], []), []
    todo: list[tuple[Block | str, int, int, int]] = [(root, -1, 0, 0)]
    while todo:
        part, parent, around, content = todo.pop()
        tree.parents.append(parent)
        if isinstance(part, str):
            tree.labels.append(TEXT)
            found.append((content, part, around))
        else:
            own = len(tree.labels)
            tree.labels.append(part.label)
            place = xxhash.xxh3_64_intdigest(f"{around}/{part.label}".encode())
            todo.extend((p, own, place, part.content) for p in reversed(part.parts))
    return tree, found


class Matching:
    """Simple tree matching: the largest alignment of two trees that keeps order, depth and labels.

    Its size depends on the trees' shapes only, and pages repeat few shapes, so each
    pair of shapes is matched once.
    """

    def __init__(self, a: Tree, b: Tree):
        self.ids: dict[tuple, int] = {}
        self.labels: list[str] = []
        self.inside: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self.known: dict[tuple[int, int], int] = {}
        self.a, self.b = self._shapes(a), self._shapes(b)

    def _shapes(self, tree: Tree) -> tuple[list[int], list[list[int]]]:
        """The shape of each node, and the nodes directly inside it."""
        shapes, inside = [0] * len(tree.labels), [[] for _ in tree.labels]
        for i in range(len(tree.labels) - 1, -1, -1):
            inside[i].reverse()
            parts = tuple(shapes[k] for k in inside[i])
            shapes[i] = self.ids.setdefault((tree.labels[i], parts), len(self.ids))
            if shapes[i] == len(self.labels):
                self.labels.append(tree.labels[i])
                self.inside.append(parts)
                self.sizes.append(1 + sum(self.sizes[k] for k in parts))
            if i:
                inside[tree.parents[i]].append(i)
        return shapes, inside

    @staticmethod
    def _ends(x: Sequence[int], y: Sequence[int]) -> tuple[int, int]:
        """How many shapes are equal at the beginning and at the end; matching those is always best."""
        short = min(len(x), len(y))
        head = next((i for i in range(short) if x[i] != y[i]), short)
        tail = next((i for i in range(short - head) if x[-1 - i] != y[-1 - i]), short - head)
        return head, tail

    def _totals(self, x: Sequence[int], y: Sequence[int]) -> Iterator[np.ndarray]:
        """The greatest matches of each beginning of ``x`` with all beginnings of ``y``."""
        kinds, which = np.unique(np.array(y, np.int64), return_inverse=True)
        gains = {p: np.array([self.sizes[p] if p == q else self.known.get((p, q), 0) for q in kinds.tolist()], np.int64)[which] for p in set(x)}
        best = np.zeros(len(y) + 1, np.int64)
        for p in x:
            best = np.concatenate([[0], np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gains[p]))])
            yield best

    def size(self, a: int = 0, b: int = 0) -> int:
        """How many nodes the largest alignment of node ``a`` of the first tree and ``b`` of the second pairs."""
        todo = [(self.a[0][a], self.b[0][b])]
        if self.labels[todo[0][0]] != self.labels[todo[0][1]]:
            return 0
        while todo:
            p, q = todo[-1]
            if p == q or (p, q) in self.known:
                todo.pop()
                continue
            x, y = self.inside[p], self.inside[q]
            head, tail = self._ends(x, y)
            equal = sum(self.sizes[k] for k in (*x[:head], *x[len(x) - tail:]))
            x, y = x[head:len(x) - tail], y[head:len(y) - tail]
            missing = [(k, m) for k in set(x) for m in set(y) if k != m and self.labels[k] == self.labels[m] and (k, m) not in self.known]
            if missing:
                todo += missing
                continue
            best = 0
            if x and y:
                for totals in self._totals(x, y):
                    best = int(totals[-1])
            self.known[p, q] = 1 + equal + best
        p, q = self.a[0][a], self.b[0][b]
        return self.sizes[p] if p == q else self.known[p, q]

    def pairs(self) -> list[tuple[int, int]]:
        """The aligned nodes."""
        if not self.size():
            return []
        found, todo = [], [(0, 0)]
        while todo:
            pair = todo.pop()
            found.append(pair)
            x, y = self.a[1][pair[0]], self.b[1][pair[1]]
            shapes_x, shapes_y = [self.a[0][k] for k in x], [self.b[0][k] for k in y]
            head, tail = self._ends(shapes_x, shapes_y)
            todo += zip(x[:head], y[:head], strict=True)
            todo += zip(x[len(x) - tail:], y[len(y) - tail:], strict=True)
            x, y = x[head:len(x) - tail], y[head:len(y) - tail]
            if not x or not y:
                continue
            # Where a total stays the same without the last node of one side, that node is left out.
            without_x, without_y, last = [], [], np.zeros(len(y) + 1, np.int64)
            for totals in self._totals(shapes_x[head:len(shapes_x) - tail], shapes_y[head:len(shapes_y) - tail]):
                without_x.append(np.packbits(totals[1:] == last[1:]))
                without_y.append(np.packbits(totals[1:] == totals[:-1]))
                last = totals
            bit = lambda rows, i, j: rows[i][j >> 3] >> (7 - (j & 7)) & 1
            i, j = len(x) - 1, len(y) - 1
            while i >= 0 and j >= 0:
                if bit(without_x, i, j):
                    i -= 1
                elif bit(without_y, i, j):
                    j -= 1
                else:
                    todo.append((x[i], y[j]))
                    i, j = i - 1, j - 1
        return found


def placed_texts(root: Block, reference: Tree | None = None) -> list[tuple[int, str, int]]:
    """What may be content, in page order: how surely, the text, and a fingerprint of the text in its place.

    The place is that of the text aligned with it in ``reference``, and the labels
    around it where none is.
    """
    tree, found = flatten(root)
    aligned = {b: a for a, b in Matching(reference, tree).pairs()} if reference else {}
    nodes = [i for i, label in enumerate(tree.labels) if label == TEXT]
    return [(level, text, xxhash.xxh3_64_intdigest(f"{place}\n{aligned.get(i, '')}\n{text}".encode()) - 2**63)
            for i, (level, text, place) in zip(nodes, found, strict=True) if level]


def main_text(root: Block, template: set[int], reference: Tree | None = None) -> str:
    """The texts of a page that are not its host's, in page order, blocks parted by an empty line."""
    found = [(level, text) for level, text, name in placed_texts(root, reference) if name not in template]
    # An element that names itself the article holds all of it.
    top = max((level for level, _ in found), default=0)
    return "\n\n".join(text for level, text in found if level == top)


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        trees = [flatten(parse(page))[0].write() for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(trees, pa.string())], ["host", "tree"])


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        names = [sorted({name for _, _, name in placed_texts(parse(page), Tree.read(tree))}) for page, tree in zip(
            batch["html"].to_pylist(), batch["tree"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(names, pa.list_(pa.int64()))], ["host", "names"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(parse(page), set(names or ()), Tree.read(tree)) for page, tree, names in zip(
            *(batch[c].to_pylist() for c in ("html", "tree", "template")), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages (page_id, url, html)``.

    ``text`` has the article's blocks, character references decoded and white
    space single, parted by ``\\n\\n``; it is empty where there is none and for null
    or empty pages.  Pages without a host share one template, copies get equal
    texts and count once for the template, and other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit("")).alias("host"))
    # Any page serves as the reference: what it lacks is still counted, by the labels around it.
    picked = rows.groupBy("host").agg(F.min(F.struct(F.xxhash64("page_id"), "page_id")).alias("least")).select("host", "least.page_id")
    references = stage_table(rows.join(picked, ["host", "page_id"], "left_semi").select("host", "html").mapInArrow(
        _references, "host string, tree string").groupBy("host").agg(F.min("tree").alias("tree")), "page-references")
    different = stage_table(rows.select("host", "html").join(references, "host", "left").mapInArrow(
        _names, "host string, names array<long>").where("size(names) > 0").distinct(), "page-names")
    held = different.groupBy("host").agg(F.count("*").alias("pages"))
    shared = different.select("host", F.explode("names").alias("name")).groupBy("host", "name").agg(F.count("*").alias("uses"))
    templates = stage_table(shared.where(F.col("uses") >= TEMPLATE_PAGES).join(held, "host").where(
        F.col("uses") >= template_share * F.col("pages")).groupBy("host").agg(F.collect_list("name").alias("template")).join(references, "host", "left"), "page-templates")
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "tree", "template").mapInArrow(
        _texts, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
