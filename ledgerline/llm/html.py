"""Extract the main text of web pages by what pages of one host have in common.

Pages of a host share a template. Each page's tree of text blocks is aligned
with that of one reference page of the host by simple tree matching. A node
that nearly all pages have, always with the same text, belongs to the template;
other nodes are slots for content. Of these, blocks in navigation, adverts, forms,
comments and the like are left out by their elements and names.
"""

from __future__ import annotations

import json
import re
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.urls import host_of

BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
SPACES = {"br", "td", "th", "img", "wbr"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "menu", "select"}

LEFT_OUT = set("""aside button canvas datalist dialog footer form head iframe input menu nav noscript object
    script select style svg template textarea""".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Classes and ids of blocks that aren't the article, also when joined to each other or to a word of PLACES.
NAMES = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs byline comment comments consent cookie
    cookies disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice notices notification pager pagination
    popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split())
PLACES = set("""area block bottom box container global inner left list main outer page primary right secondary section site top
    wrap wrapper""".split())
MAIN = {"article", "main"}
NEARLY_ALL = 0.9  # share of a host's pages that have each part of the template
DEPTH = 60  # deeper blocks share the slot of their ancestor at this depth


def _words(name: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())


def _means(name: str, parts: set[str]) -> bool:
    """Whether a class or id as a whole names one of ``parts``: for a footer, site-footer does and has-footer doesn't."""
    words = set(_words(name))
    return bool(words & parts) and words <= parts | PLACES


class _Page(HTMLParser):
    """The text blocks of a page, without those left out: (path, text, whether in the article).

    A path holds (label, number) of each block element above, by a number for each element.
    With ``any_name``, the names of an article and of what it is in don't count.
    """

    def __init__(self, html: str, any_name: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.any_name = any_name
        self.named_main = False  # whether an article was left out by a name
        self.stack: list[tuple[str, tuple[str, int], int, bool]] = []  # tag, label and number, left out (1 by name, 2 by element), in the article
        self.blocks: list[tuple[tuple[tuple[str, int], ...], str, bool]] = []
        self.elements = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            path = tuple(label for tag, label, *_ in self.stack if tag in BLOCKS)[:DEPTH]
            self.blocks.append((path, text, bool(self.stack) and self.stack[-1][3]))
        self.text = []

    def pop(self, size: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.stack[size:]):
            self.flush()
        del self.stack[size:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            if tag != "tr" and tag not in ENDED_BY:  # a block ends an open paragraph
                for i in range(len(self.stack) - 1, -1, -1):
                    if self.stack[i][0] == "p":
                        self.pop(i)
                        break
                    if self.stack[i][0] in BLOCKS:
                        break
        for i in range(len(self.stack) - 1, -1, -1) if tag in ENDED_BY else ():
            if self.stack[i][0] in ENDED_BY[tag]:
                self.pop(i)
                break
            if self.stack[i][0] in LISTS:
                break
        if tag == "body":  # also ends an open head
            self.pop(next((i for i, x in enumerate(self.stack) if x[0] == "head"), len(self.stack)))
        if tag in SPACES:
            self.text.append(" ")
        if tag in VOID:
            return
        attrs = {name: value or "" for name, value in attrs}
        above_out, above_main = self.stack[-1][2:] if self.stack else (0, False)
        tokens = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        names = set(_words(" ".join(tokens)))
        is_main = tag in MAIN or attrs.get("role") == "main"
        out = above_out
        if (tag in LEFT_OUT or attrs.get("role", "").lower() in ROLES or "hidden" in attrs
                or re.search(r"display\s*:\s*none", attrs.get("style", "")) is not None
                or not above_main and tag == "header"):  # an article's own header has its title
            out = 2
        elif not out and tag not in ("html", "body"):
            out = int(any(_means(name, NAMES if above_main else NAMES | {"header"}) for name in tokens))
        if is_main and not above_main and out == 1:
            self.named_main = True
            out = 0 if self.any_name else 1
        self.elements += 1
        self.stack.append((tag, (" ".join([tag, *sorted(names)]), self.elements), out, above_main or is_main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in {"script", "style"}:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self.pop(i)
                break
            if tag not in BLOCKS and self.stack[i][0] in BLOCKS:
                break

    def handle_data(self, data):
        if not self.stack or not self.stack[-1][2]:
            self.text.append(data)


def _blocks(html: str | None) -> list:
    """The text blocks of a page. Articles with names of other parts, such as comments, only count if there is no other."""
    page = _Page(html or "")
    if page.named_main and not any(inside for *_, inside in page.blocks):
        page = _Page(html or "", any_name=True)
    return page.blocks


def _tree(blocks: list) -> tuple[list, list[tuple[int, ...]]]:
    """The tree of labels, [label, children], with runs of equal siblings as one node; and each block's node."""
    root, above = ["", [], 0], []
    numbers: dict[int, list] = {}
    for path, *_ in blocks:
        nodes = [root]
        for label, number in path:
            if number not in numbers:
                numbers[number] = [label, [], 0]
                nodes[-1][1].append(numbers[number])
            nodes.append(numbers[number])
        above.append(nodes[1:])

    def fold(node: list) -> list:
        kids: list = []
        for child in node[1]:
            kid = fold(child)
            if not kids or kids[-1] != kid:
                kids.append(kid)
            child[2] = len(kids) - 1
        return [node[0], kids]

    return fold(root), [tuple(place for *_, place in nodes) for nodes in above]


def match_trees(left: list, right: list) -> dict[tuple[int, ...], tuple[int, ...]]:
    """Simple tree matching: the nodes of ``left`` with their partners in ``right``, by places.

    Partners have equal labels and matched parents and keep the order of
    siblings; the match has as many pairs as possible.
    """
    def match(a: list, b: list) -> tuple[int, list]:
        if a[0] != b[0]:
            return 0, []
        # Equal siblings at both ends are partners, which leaves little to compare on long pages.
        short = min(len(a[1]), len(b[1]))
        head = next((i for i in range(short) if a[1][i] != b[1][i]), short)
        tail = next((i for i in range(short - head) if a[1][-1 - i] != b[1][-1 - i]), short - head)
        ends = [(i, i) for i in range(head)] + [(len(a[1]) - i, len(b[1]) - i) for i in range(tail, 0, -1)]
        equal = [(i, j, match(a[1][i], b[1][j])) for i, j in ends]
        rows = [[(0, None)] * (len(b[1]) - head - tail + 1)]
        for i, x in enumerate(a[1][head:len(a[1]) - tail], head):
            row = [(0, None)]
            for j, y in enumerate(b[1][head:len(b[1]) - tail]):
                best = max(rows[-1][j + 1], row[-1], key=lambda cell: cell[0])
                if x[0] == y[0]:
                    size, inner = match(x, y)
                    if rows[-1][j][0] + size > best[0]:
                        best = rows[-1][j][0] + size, (rows[-1][j], i, head + j, inner)
                row.append(best)
            rows.append(row)
        size, last = rows[-1][-1]
        size += sum(found for *_, (found, _) in equal)
        pairs = [(i, j, inner) for i, j, (_, inner) in equal]
        while last:
            cell, i, j, inner = last
            pairs.append((i, j, inner))
            last = cell[1]
        return size + 1, pairs

    found, todo = {(): ()}, [((), (), match(left, right)[1])]
    while todo:
        a, b, pairs = todo.pop()
        for i, j, inner in pairs:
            found[a + (i,)] = b + (j,)
            todo.append((a + (i,), b + (j,), inner))
    return found


class _Aligner:
    """Aligns trees and remembers the last results, as most pages of a host have the same tree."""

    def __init__(self) -> None:
        self.known: dict[tuple[str, str], dict] = {}

    def slots(self, blocks: list, reference: str) -> list[str | None]:
        """The reference's node of each block, or None."""
        tree, places = _tree(blocks)
        key = json.dumps(tree), reference
        if key not in self.known:
            if len(self.known) >= 1000:
                self.known.clear()
            self.known[key] = match_trees(tree, json.loads(reference))
        return ["/".join(map(str, self.known[key][place])) if place in self.known[key] else None for place in places]


def _references(batches):
    """For mapInArrow: the tree of each host's reference page."""
    for batch in batches:
        trees = [json.dumps(_tree(_blocks(html))[0]) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], ["host", "tree"])


def _slot_texts(batches):
    """For mapInArrow: the text of each slot of each page, for comparison.

    ``page`` is a hash of the whole text, the same for copies. Each page also has a row without a slot.
    """
    aligner = _Aligner()
    for batch in batches:
        hosts, pages, slots, texts = [], [], [], []
        for host, html, tree in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "tree"))):
            blocks, own = _blocks(html), {}
            for slot, (_, text, *_) in zip(aligner.slots(blocks, tree), blocks):
                own[slot] = own.get(slot, "") + "\n" + text
            own[None] = ""
            page = blake2b("\n".join(text for _, text, _ in blocks).encode("utf-8", "surrogatepass"), digest_size=8).digest()
            hosts += [host] * len(own)
            pages += [int.from_bytes(page, "big", signed=True)] * len(own)
            slots += own.keys()
            texts += own.values()
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(slots, pa.string()), pa.array(texts, pa.string())],
                                         ["host", "page", "slot", "text"])


def main_text(blocks: list, slots: list[str | None], template: set[str]) -> str:
    """The blocks of the article, one a line.

    Pages that mark their article have it there, with headings that others share;
    other pages have it in what isn't template.
    """
    marked = any(inside for *_, inside in blocks)
    return "\n".join(text for (_, text, inside), slot in zip(blocks, slots) if (inside if marked else slot not in template))


def _extractor(batches):
    """For mapInArrow: the main text of each page."""
    aligner = _Aligner()
    for batch in batches:
        texts = []
        for html, tree, template in zip(*(batch.column(c).to_pylist() for c in ("html", "tree", "template"))):
            blocks = _blocks(html)
            texts.append(main_text(blocks, aligner.slots(blocks, tree), set(template)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for each row of ``pages``.

    White space within a block becomes one space, and blocks are joined by line
    breaks. A null or empty page has an empty text. Pages without a host form a
    group of their own. If nothing varies between the pages of a host, as with
    one page or copies of it, there is no template to take away.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.coalesce(host_of(F.col(url_col)), F.lit("")).alias("host"))
    id_type = rows.schema["id"].dataType.simpleString()
    chosen = (rows.where("html is not null").groupBy("host").agg(F.min(F.struct(F.xxhash64("html"), "id")).alias("chosen"))
              .select(F.col("host").alias("of"), "chosen.*").toDF("of", "key", "of_id"))
    trees = (rows.join(chosen, (F.col("host") == F.col("of")) & (F.xxhash64("html") == F.col("key")) & F.col("id").eqNullSafe(F.col("of_id")), "left_semi")
             .select("host", "html").mapInArrow(_references, "host string, tree string"))
    trees = stored(trees.groupBy("host").agg(F.min("tree").alias("tree")), "trees")
    empty = json.dumps(["", []])

    slots = (rows.where("html is not null").join(trees, "host").select("host", "html", "tree")
             .mapInArrow(_slot_texts, "host string, page long, slot string, text string")
             .select("host", "page", "slot", F.xxhash64("text").alias("text")).distinct()
             .groupBy("host", "slot").agg(F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("n")))
    templates = (slots.groupBy("host").agg(F.collect_list(F.when((F.col("low") == F.col("high")) & F.col("slot").isNotNull(), F.struct("slot", "n"))).alias("constant"),
                                           F.max(F.when(F.col("slot").isNull(), F.col("n"))).alias("pages"),
                                           F.max((F.col("low") != F.col("high")).cast("int")).alias("varies"))
                 .select("host", F.expr(f"filter(constant, x -> varies = 1 AND x.n >= {NEARLY_ALL} * pages).slot").alias("template")))
    wrappers = stored(trees.join(templates, "host", "left"), "wrappers")
    texts = (rows.join(wrappers, "host", "left")
             .select("id", "url", "html", F.coalesce("tree", F.lit(empty)).alias("tree"), F.coalesce("template", F.array()).alias("template"))
             .mapInArrow(_extractor, f"id {id_type}, url string, text string"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
