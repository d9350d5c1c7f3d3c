"""Main text of web pages by wrappers learned from pages of the same host.

Each page becomes a small tree of its block elements, in which repeated siblings are one node (a list of paragraphs is
one slot).  Pages of a host are aligned with the host's most common tree by simple tree matching.  Over all different pages of the host, a
node with one and the same text is template, a node with varying text is a slot; the element that holds most of the varying text is the
host's content, and what lies in it is each page's main text, without elements whose role is menu, advert, form, comment and the like.

Pages are parsed once.  Trees are few: only distinct trees of a host are aligned, and texts never leave their rows.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.storage import stored

#: Elements that never hold main text, wherever they stand.
ASIDE_TAGS = frozenset("nav aside footer form button select menu dialog iframe noscript".split())
#: Words in class, id or role that name such elements.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer form menu nav navbar navigation newsletter notice notices popup promo related reply replies share sidebar social sponsored subscribe toolbar widget".split())
#: Elements whose content is not text.
SILENT_TAGS = frozenset("script style title template svg textarea annotation annotation-xml object".split())
#: Those whose content is no markup either: it ends at the element's own end tag, whatever stands before.
RAW_TAGS = frozenset("script style title textarea".split())
CONTENT_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset("address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html iframe legend li main menu nav noscript ol p pre section select summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body center details div fieldset figure header html main section table tbody td tr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A start tag ends an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Nodes of a host are template by their text from so many different pages on.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW_TAGS}
_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")


@dataclass
class Node:
    """An element of a page tree; ``label`` is its tag, marked with ``!`` if its role is not main text.

    The mark is ``?`` if only one word of a longer name says so: such an element may still be the frame around the main text.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    number: int = -1

    def child(self, label: str) -> Node:
        """The node for one more child: the last of that label, so repeated siblings share it."""
        for node in reversed(self.children):
            if node.label == label:
                return node
        self.children.append(Node(label))
        return self.children[-1]

    def nodes(self, barred: str = "") -> Iterator[Node]:
        """The tree in page order, without elements marked with one of ``barred``; pages may nest without limit."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if not node.label.endswith(tuple(barred)):
                yield node
                waiting.extend(reversed(node.children))

    def spelled(self) -> str:
        """The tree as text: a node's children follow it in brackets."""
        parts: list[str] = []
        waiting: list[Node | str] = [self]
        while waiting:
            node = waiting.pop()
            if isinstance(node, str):
                parts.append(node)
                continue
            parts.append(node.label)
            if node.children:
                waiting.append(")")
                for child in reversed(node.children):
                    waiting += [child, " "]
                waiting[-1] = "("
        return "".join(parts)


def read_tree(spelled: str) -> Node:
    """A tree from its :meth:`Node.spelled` form, numbered in that order."""
    top = Node("")
    stack, last = [top], top
    for token in re.findall(r"[^() ]+|[()]", spelled):
        if token == "(":
            stack.append(last)
        elif token == ")":
            stack.pop()
        else:
            last = Node(token)
            stack[-1].children.append(last)
    tree = top.children[0]
    for k, node in enumerate(tree.nodes()):
        node.number = k
    return tree


def _label(tag: str, attributes: str, in_content: bool) -> str:
    if tag in ASIDE_TAGS or tag == "header" and not in_content:
        return f"{tag}!"
    if not attributes or tag in ("html", "body", *CONTENT_TAGS):
        return tag
    partly = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        # The id of a heading is made of its words and says nothing about its role.
        if name.lower() in ("class", "role") or name.lower() == "id" and tag not in HEADINGS:
            value = "".join(values).lower()
            if not ASIDE_NAMES.isdisjoint(value.split()):
                return f"{tag}!"
            partly = partly or not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value))
    return f"{tag}?" if partly and not in_content else tag


def _tokens(page: str) -> Iterator[re.Match[str]]:
    """Tags, comments and texts of a page, without the content of raw elements."""
    at = 0
    while at < len(page):
        for token in _TOKEN.finditer(page, at):
            yield token
            closing, tag, attributes, _ = token.groups()
            if tag and not closing and tag.lower() in RAW_TAGS and not attributes.endswith("/"):
                end = _RAW_END[tag.lower()].search(page, token.end())
                at = end.start() if end else len(page)
                break
        else:
            return


def parse(page: str) -> tuple[str, list[tuple[int, str]], int]:
    """The page's tree, its text blocks, each with the number of its node, and a hash of the texts outside asides.

    Copies of a page have the same hash, whatever adverts and menus stand around them.
    """
    root = Node("html")
    # Open elements: tag, node, and whether one of them is an article or the like.
    stack: list[tuple[str, Node, bool]] = [("html", root, False)]
    opened: Counter[str] = Counter()
    blocks: list[tuple[Node, str]] = []
    text: list[str] = []
    silent = ""

    def flush() -> None:
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                blocks.append((stack[-1][1], joined))
            text.clear()

    for token in _tokens(page):
        closing, tag, attributes, chars = token.groups()
        if silent:
            if tag and tag.lower() == silent and closing:
                silent = ""
            continue
        if chars is not None:
            text.append(chars)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in SILENT_TAGS:
            if not closing and not attributes.endswith("/"):
                silent = tag
        elif tag in VOID_TAGS:
            if tag == "hr":
                flush()
            text.append(" ")
        elif tag not in BLOCK_TAGS:
            continue
        elif closing:
            flush()
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in ("html",):
            flush()
            while len(stack) > 1 and stack[-1][0] in CLOSES.get(tag, {"p"}):
                opened[stack.pop()[0]] -= 1
            _, parent, content = stack[-1]
            stack.append((tag, parent.child(_label(tag, attributes, content)), content or tag in CONTENT_TAGS))
            opened[tag] += 1
    flush()
    for k, node in enumerate(root.nodes()):
        node.number = k
    seen = {node.number for node in root.nodes("!")}
    shown = "\n".join(words for node, words in blocks if node.number in seen)
    content = hashlib.blake2b(shown.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return root.spelled(), [(node.number, words) for node, words in blocks], int.from_bytes(content, "little", signed=True)


def match_trees(a: Node, b: Node) -> dict[int, int]:
    """Simple tree matching: the largest order-preserving mapping from nodes of ``b`` to nodes of ``a``."""
    if a.label != b.label:
        return {}
    # Pairs of equal label below equal pairs, parents first; their sizes are found in the opposite order.
    pairs = [(a, b)]
    for x, y in pairs:
        pairs.extend((p, q) for p in x.children for q in y.children if p.label == q.label)
    sizes: dict[tuple[int, int], tuple[int, list[tuple[Node, Node]]]] = {}
    for x, y in reversed(pairs):
        best: list[list[tuple[int, list]]] = [[(0, [])] * (len(y.children) + 1) for _ in range(len(x.children) + 1)]
        for i, p in enumerate(x.children):
            for j, q in enumerate(y.children):
                options = [best[i][j + 1], best[i + 1][j]]
                if p.label == q.label:
                    options.append((best[i][j][0] + sizes[p.number, q.number][0], [*best[i][j][1], (p, q)]))
                best[i + 1][j + 1] = max(options, key=lambda o: o[0])
        sizes[x.number, y.number] = (best[-1][-1][0] + 1, best[-1][-1][1])

    found: dict[int, int] = {}
    waiting = [(a, b)]
    while waiting:
        x, y = waiting.pop()
        found[y.number] = x.number
        waiting.extend(sizes[x.number, y.number][1])
    return found


def content_nodes(tree: Node, varying: dict[int, int], template: set[int]) -> list[int]:
    """Nodes whose text is main text: those inside the element that holds most of the varying text."""
    weight: dict[int, int] = {}
    for node in reversed(list(tree.nodes())):
        inside = sum(weight[c.number] for c in node.children if not c.label.endswith("?"))
        weight[node.number] = 0 if node.label.endswith("!") else varying.get(node.number, 0) + inside

    def contents(barred: str) -> list[Node]:
        return [n for n in tree.nodes(barred) if n.label in CONTENT_TAGS and weight[n.number]]

    # An article in a frame named like "with-sidebar" counts if there is no other and it outweighs all text outside such frames.
    named = contents("!?") or [n for n in contents("!") if n.label == "main" or weight[n.number] > weight[tree.number]]
    if named:
        top = max(named, key=lambda n: weight[n.number])
    else:
        top = tree
        while heavy := [c for c in top.children if c.label in CONTAINERS and weight[c.number] * 10 >= weight[top.number] * 9 > 0]:
            top = heavy[0]
    return [n.number for n in top.nodes("!?") if named or n.number not in template]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            found = [parse(page or "") for page in batch.column("html").to_pylist()]
            blocks = pa.array([[{"node": n, "text": t} for n, t in own] for _, own, _ in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array([tree for tree, _, _ in found]), pa.array([content for _, _, content in found], pa.int64()), blocks], ["page_id", "url", "host", "tree", "content", "blocks"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tree of a host, the number of the matching node in the host's common tree (-1: none)."""
    for batch in batches:
        maps = []
        for common, tree in zip(batch.column("common").to_pylist(), batch.column("tree").to_pylist()):
            own = read_tree(tree)
            found = match_trees(read_tree(common), own)
            maps.append([found.get(k, -1) for k in range(sum(1 for _ in own.nodes()))])
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(maps, pa.list_(pa.int32()))], ["host", "tree", "matches"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tree of a host, the numbers of the nodes that hold main text."""
    for batch in batches:
        out = []
        for tree, matches, slots in zip(batch.column("tree").to_pylist(), batch.column("matches").to_pylist(), batch.column("slots").to_pylist()):
            known = {s["node"]: s for s in slots or []}
            template = {k for k, m in enumerate(matches) if m in known and known[m]["fixed"]}
            # A node without a counterpart counts as varying: nothing is known against it.
            varying = {k: 1 if m not in known else 0 if known[m]["fixed"] else max(known[m]["chars"], 1) for k, m in enumerate(matches)}
            out.append(content_nodes(read_tree(tree), varying, template))
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(out, pa.list_(pa.int32()))], ["host", "tree", "kept"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    Blocks stand in page order, one a line, with white space collapsed and character references decoded.  A page without main text
    (null, empty, or all template) has an empty text.  Pages without a usable url form a host of their own.  A host with fewer than
    five different pages has no template texts, only roles.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col("url").cast("string")), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    parsed = stored(pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(_parsed, "page_id long, url string, host string, tree string, content long, blocks array<struct<node: int, text: string>>"), "page-blocks")
    trees = parsed.groupBy("host", "tree").count()
    common = trees.groupBy("host").agg(F.max_by("tree", F.struct("count", "tree")).alias("common"))
    aligned = stored(trees.join(common, "host").mapInArrow(_aligned, "host string, tree string, matches array<int>"), "page-trees")
    texts = parsed.select("host", "tree", "content", F.explode("blocks").alias("block")).select("host", "tree", "content", "block.node", F.xxhash64("block.text").alias("text"), F.length("block.text").alias("chars"))
    # A sketch of so few different pages counts exactly, and it stays small however many pages a host has.
    used = texts.groupBy("host", "tree", "node").agg(F.min("text").alias("low"), F.max("text").alias("high"), F.sum("chars").alias("chars"), F.hll_sketch_agg("content", 8).alias("pages"))
    slots = (
        used.join(aligned, ["host", "tree"])
        .withColumn("node", F.get("matches", F.col("node")))
        .where("node >= 0")
        .groupBy("host", "node")
        .agg(((F.min("low") == F.max("high")) & (F.hll_sketch_estimate(F.hll_union_agg("pages")) >= TEMPLATE_PAGES)).alias("fixed"), F.sum("chars").alias("chars"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("node", "fixed", "chars")).alias("slots"))
    )
    kept = stored(aligned.join(slots, "host", "left").mapInArrow(_chosen, "host string, tree string, kept array<int>"), "page-wrappers")
    main = F.filter("blocks", lambda b: F.array_contains("kept", b["node"]))
    return parsed.join(kept, ["host", "tree"], "left").select("page_id", "url", F.array_join(F.transform(main, lambda b: b["text"]), "\n").alias("text"))
