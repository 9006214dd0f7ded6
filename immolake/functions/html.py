"""The page pass: parse each stored page once and pull out text arrays and links.

Pages are parsed in Arrow batches inside executor tasks with the standard
library's ``html.parser`` (tolerant of unclosed tags, entities, comments and
markup inside scripts).  The pass returns raw texts and link attributes per
page; which card is valid, how texts split into fields and how cards meet
their detail pages is decided afterwards by Spark expressions and joins.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import types as T

from immolake.profiles import PROFILES, SourceProfile

# Elements that never have content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def descendants(self):
        """Element descendants in document order (iterative: nesting depth is unbounded)."""
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, Node):
                    yield c
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()

    def find_all(self, tag: str | None = None, cls: str | None = None, cls_part: str | None = None):
        """Descendants by tag, class token (``cls``) or class substring (``cls_part``)."""
        for d in self.descendants():
            if tag is not None and d.tag != tag:
                continue
            if cls is not None and cls not in d.classes():
                continue
            if cls_part is not None and cls_part not in (d.attrs.get("class") or ""):
                continue
            yield d

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def texts(self) -> list[str]:
        """Descendant text nodes in document order."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, str):
                    out.append(c)
                else:
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()
        return out

    def nth_child(self, n: int, tag: str) -> Node | None:
        """The n-th element child (1-based) when it is a ``tag`` (CSS ``tag:nth-child(n)``)."""
        els = self.elements()
        return els[n - 1] if len(els) >= n and els[n - 1].tag == tag else None

    def nth_of_type(self, n: int, tag: str) -> Node | None:
        """The n-th ``tag`` child (1-based), as XPath ``tag[n]``."""
        els = [e for e in self.elements() if e.tag == tag]
        return els[n - 1] if len(els) >= n else None


class _TreeBuilder(HTMLParser):
    """Builds a ``Node`` tree, closing elements the way browsers do for common cases.

    Counts of open elements per tag make an end tag without an open element
    cost O(1), so pages full of stray end tags stay linear.
    """

    def __init__(self):
        self.after_comment = False
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open: list[Node] = [self.root]
        self.open_count: dict[str, int] = {}

    def _push(self, node: Node) -> None:
        self.open.append(node)
        self.open_count[node.tag] = self.open_count.get(node.tag, 0) + 1

    def _pop_to(self, i: int) -> None:
        for node in self.open[i:]:
            self.open_count[node.tag] -= 1
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open("p", stop_at=("div", "section", "article", "main", "body", "td", "li"))
        if tag == "li":
            self._close_open("li", stop_at=("ul", "ol"))
        node = Node(tag, {}, self.open[-1])
        for k, v in attrs:
            node.attrs.setdefault(k, v if v is not None else "")
        self.open[-1].children.append(node)
        if tag not in VOID:
            self._push(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag:
            self._pop_to(len(self.open) - 1)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        # The parser hands over a text with a bare "<" in pieces; only a tag or a comment ends a text.
        siblings = self.open[-1].children
        if siblings and isinstance(siblings[-1], str) and not self.after_comment:
            siblings[-1] += data
        else:
            siblings.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True

    def _close_open(self, tag: str, stop_at: tuple[str, ...]):
        if not self.open_count.get(tag):
            return
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in stop_at:
                return


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _unique(nodes):
    seen = set()
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            yield n


def _first(texts: list[str]) -> str | None:
    return texts[0] if texts else None


# ---- output of the page pass ------------------------------------------------------

CARD = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("spans", T.ArrayType(T.StringType())),
        T.StructField("badge", T.StringType()),
        T.StructField("paragraphs", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
LINK = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("aria_disabled", T.StringType()),
    ]
)
PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
PARSED_FIELDS = [
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("pager", T.ArrayType(LINK)),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("pairs", T.ArrayType(PAIR)),
    T.StructField("equipments", T.ArrayType(T.StringType())),
    T.StructField("errors", T.ArrayType(T.StringType())),
]
KEEP = ["page_id", "source", "page_kind", "url", "batch_file", "fetched_at"]


def parsed_schema(input_schema: T.StructType) -> T.StructType:
    return T.StructType([input_schema[c] for c in KEEP] + PARSED_FIELDS)


def _link(a: Node) -> dict:
    return {"href": a.attrs.get("href"), "class": a.attrs.get("class"), "aria_disabled": a.attrs.get("aria-disabled")}


def _result_a(root: Node, m: dict, out: dict) -> None:
    cards = []
    anchors = _unique(a for d in root.find_all("div", m["cards"]) for a in d.find_all("a"))
    for a in anchors:
        third = a.nth_of_type(3, "div")
        spans = [] if third is None else ["".join(s.texts()).strip() for s in third.find_all("span", cls_part=m["card_span"])]
        cards.append({"href": a.attrs.get("href"), "spans": spans, "badge": None, "paragraphs": None})
    out["cards"] = cards
    out["pager"] = [_link(a) for a in _unique(a for d in root.find_all("div", m["pager"]) for a in d.find_all("a"))]


def _result_b(root: Node, m: dict, out: dict) -> None:
    cards = []
    anchors = _unique(a for d in root.find_all("div", m["cards"]) for a in d.find_all("a"))
    for a in anchors:
        inner = [d for d in a.elements() if d.tag == "div"]
        badge_texts = [t for d in inner for first in [d.nth_child(1, "div")] if first is not None for t in first.texts()]
        paragraphs = [
            p.texts() for d in inner for second in [d.nth_child(2, "div")] if second is not None for p in second.find_all("p")
        ]
        if len(paragraphs) < 3 or len(paragraphs[1]) < 2:
            out["errors"].append("card without type, price and place")
        cards.append({"href": a.attrs.get("href"), "spans": None, "badge": _first(badge_texts), "paragraphs": paragraphs})
    out["cards"] = cards
    out["pager"] = [_link(a) for a in _unique(a for n in root.find_all("nav", m["pager"]) for a in n.find_all("a"))]


def _detail_a(root: Node, m: dict, out: dict) -> None:
    headers = list(root.find_all("div", m["header"]))
    if not headers:
        out["errors"].append("no header")

    def first_text(nodes) -> str | None:
        for n in nodes:
            for t in n.direct_texts():
                return t
        return None

    out["title"] = first_text(h for hd in headers for h in hd.find_all("h1"))
    out["price"] = first_text(p for hd in headers for p in hd.find_all("p"))
    out["city"] = first_text(
        s for hd in headers for second in [hd.nth_child(2, "div")] if second is not None for s in second.find_all("span")
    )
    out["time"] = first_text(t for hd in headers for t in hd.find_all("time"))
    out["seller"] = first_text(p for d in root.find_all("div", m["seller"]) for p in d.find_all("p"))
    pairs = []
    for li in _unique(li for d in root.find_all("div", m["attributes"]) for li in d.find_all("li")):
        texts = [t for s in li.find_all("span") for t in s.direct_texts()]
        if len(texts) == 2:
            pairs.append({"key": texts[0], "value": texts[1]})
        else:
            out["errors"].append("attribute item without exactly a key and a value")
    out["pairs"] = pairs
    out["equipments"] = [
        t
        for d in root.find_all("div", m["equipment"])
        for cell in d.elements()
        if cell.tag == "div"
        for first in [cell.nth_child(1, "div")]
        if first is not None
        for t in first.texts()
    ]


def _sections(root: Node, m: dict, heading: str):
    for d in root.find_all("div", m["detail"]):
        for section in d.elements():
            if section.tag != "div":
                continue
            h2 = next(section.find_all("h2"), None)
            if h2 is not None and _first(h2.texts()) == heading:
                yield section


def _detail_b(root: Node, m: dict, out: dict) -> None:
    details = list(root.find_all("div", m["detail"]))
    if not details:
        out["errors"].append("no detail block")
    out["title"] = next(
        (
            t
            for d in details
            for second in [d.nth_child(2, "div")]
            if second is not None
            for h in second.find_all("h1")
            for t in h.direct_texts()
        ),
        None,
    )
    pairs = []
    for section in _sections(root, m, "Informations générales"):
        for grid in section.find_all("div", m["attribute_grid"]):
            for cell in grid.elements():
                if cell.tag != "div":
                    continue
                second = cell.nth_of_type(2, "div")
                for item in [] if second is None else [e for e in second.elements() if e.tag == "div"]:
                    texts = [t for p in item.find_all("p") for t in p.direct_texts()]
                    if len(texts) >= 2:
                        pairs.append({"key": texts[0], "value": texts[1]})
                    else:
                        out["errors"].append("attribute cell without a key and a value")
    out["pairs"] = pairs
    out["equipments"] = [
        t for section in _sections(root, m, "Caractéristiques du bien") for p in section.find_all("p") for t in p.direct_texts()
    ]


_PASSES = {
    ("avito", "result"): _result_a,
    ("avito", "detail"): _detail_a,
    ("yakeey", "result"): _result_b,
    ("yakeey", "detail"): _detail_b,
}


def parse_page(source: str, kind: str, html: str, profiles: dict[str, SourceProfile] = PROFILES) -> dict:
    """Texts and links of one page; problems are listed in ``errors`` instead of raised."""
    out = {f.name: None for f in PARSED_FIELDS}
    out["errors"] = []
    handler = _PASSES.get((source, kind))
    if handler is None:
        out["errors"].append(f"unknown page type {source}/{kind}")
        return out
    try:
        handler(parse(html), profiles[source].markup, out)
    except Exception as exc:  # a malformed page is quarantined, never fatal
        out["errors"].append(f"parse failure: {type(exc).__name__}: {exc}")
    if kind == "result" and not out["pager"]:
        out["errors"].append("no pager")
    if kind == "detail" and out["equipments"] is None:
        out["equipments"] = []
    return out


# Pages taken out of an Arrow batch at once: they are large (inline images, long text).
PAGES_AT_ONCE = 64


def page_pass(batches, out_schema_arrow):
    """``mapInArrow`` body: one output row per input page."""
    import pyarrow as pa

    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(at, PAGES_AT_ONCE).to_pylist()
            rows = [{c: page[c] for c in KEEP} | parse_page(page["source"], page["page_kind"], page["html"]) for page in pages]
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema_arrow)
