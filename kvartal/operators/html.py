"""Page elements: each fetched page flattened into an ordered array of nodes.

This is the only Python stage of the page jobs. One `mapInArrow` pass parses
each page with the standard library's `html.parser` and returns, per page, an
array of nodes in document order (elements and text nodes). Every extraction
rule afterwards is a native higher-order expression (`filter`, `transform`,
`exists`) over that array, so it stays in the JVM and needs no shuffle.

Each node carries:
  pos      document-order index (pre-order), 0-based
  tag      lower-case tag name, or '#text' for a text node
  parent   pos of the parent element, -1 at the top
  last     pos of the last node inside this one (descendants are pos+1..last)
  next     pos of the next sibling element, -1 if none
  attrs    attribute map (last duplicate wins)
  text     stripped text nodes inside, joined with no separator
  text_sp  the same joined with single spaces
  raw      raw content of script and style elements

Markup is repaired the way browsers do for the cases crawled pages need: void
elements never open, a block start closes an open paragraph, a new list item
closes the previous one, and stray end tags are ignored. Script and style
text never counts as element text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# Start tags that close an open <p> first.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "dialog", "dd", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
    "table", "ul",
}
# Start tag -> open tags it closes when one of them is the nearest such element.
CLOSES_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Elements that bound the search for an open sibling to close.
SCOPE = {"ul", "ol", "dl", "table", "select", "div", "section", "body", "html"}
RAW_TEXT = {"script", "style", "template"}
# Pages whose nodes a task holds as Python objects at one time.
PAGES_AT_ONCE = 100

NODE_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("last", T.IntegerType()),
        T.StructField("next", T.IntegerType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("text_sp", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)
ELEMENTS_TYPE = T.ArrayType(NODE_TYPE)

_ARROW_NODE = pa.struct(
    [
        ("pos", pa.int32()),
        ("tag", pa.string()),
        ("parent", pa.int32()),
        ("last", pa.int32()),
        ("next", pa.int32()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("text", pa.string()),
        ("text_sp", pa.string()),
        ("raw", pa.string()),
    ]
)


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[int] = []

    def _open_tags(self) -> list[str]:
        return [self.nodes[i]["tag"] for i in self.stack]

    def _close_through(self, index: int) -> None:
        del self.stack[index:]

    def _implied_closes(self, tag: str) -> None:
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.nodes[self.stack[i]]["tag"]
                if t == "p":
                    self._close_through(i)
                    break
                if t in SCOPE or t in {"button"}:
                    break
        closes = CLOSES_SIBLING.get(tag)
        if closes:
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.nodes[self.stack[i]]["tag"]
                if t in closes:
                    self._close_through(i)
                    break
                if t in SCOPE:
                    break

    def _add(self, tag: str, attrs, text: str | None = None) -> int:
        pos = len(self.nodes)
        parent = self.stack[-1] if self.stack else -1
        amap: dict[str, str] = {}
        for k, v in attrs or []:
            amap[k] = "" if v is None else v
        self.nodes.append({"pos": pos, "tag": tag, "parent": parent, "attrs": amap, "data": text, "raw": None})
        return pos

    def handle_starttag(self, tag, attrs):
        self._implied_closes(tag)
        pos = self._add(tag, attrs)
        if tag not in VOID:
            self.stack.append(pos)

    def handle_startendtag(self, tag, attrs):
        self._implied_closes(tag)
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.nodes[self.stack[i]]["tag"] == tag:
                self._close_through(i)
                return

    def handle_data(self, data):
        if self.stack and self.nodes[self.stack[-1]]["tag"] in RAW_TEXT:
            top = self.nodes[self.stack[-1]]
            top["raw"] = (top["raw"] or "") + data
            return
        self._add("#text", None, data)

    def parse_marked_section(self, i, report=1):
        """Skip sections the base parser refuses or finds no end of up to the next '>', as browsers do."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i, report)


def parse_nodes(html: str | None) -> list[dict]:
    """Parse one page into its node list (see the module docstring)."""
    tree = _Tree()
    if html:
        tree.feed(html)
        tree.close()
    nodes = tree.nodes
    n = len(nodes)
    children: list[list[int]] = [[] for _ in range(n)]
    for nd in nodes:
        if nd["parent"] >= 0:
            children[nd["parent"]].append(nd["pos"])
    last = list(range(n))
    pieces: list[list[str]] = [[] for _ in range(n)]
    for i in range(n - 1, -1, -1):
        nd = nodes[i]
        if nd["tag"] == "#text":
            s = nd["data"].strip()
            if s:
                pieces[i] = [s]
        elif nd["tag"] not in RAW_TEXT:
            acc: list[str] = []
            for c in children[i]:
                acc.extend(pieces[c])
            pieces[i] = acc
        if children[i]:
            last[i] = max(last[children[i][-1]], i)
    nxt = [-1] * n
    for i in range(n):
        elems = [c for c in children[i] if nodes[c]["tag"] != "#text"]
        for a, b in zip(elems, elems[1:]):
            nxt[a] = b
    top = [nd["pos"] for nd in nodes if nd["parent"] < 0 and nd["tag"] != "#text"]
    for a, b in zip(top, top[1:]):
        nxt[a] = b
    out = []
    for nd in nodes:
        i = nd["pos"]
        out.append(
            {
                "pos": i,
                "tag": nd["tag"],
                "parent": nd["parent"],
                "last": last[i],
                "next": nxt[i],
                "attrs": list(nd["attrs"].items()),
                "text": "".join(pieces[i]),
                "text_sp": " ".join(pieces[i]),
                "raw": nd["raw"],
            }
        )
    return out


def page_elements(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html column by `els`, the page's node array, in one Arrow pass.

    This module is pickled by value into the task, so executors run the parser
    without the package being installed on them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keep = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType([*keep, T.StructField("els", ELEMENTS_TYPE)])
    names = [f.name for f in keep]

    def parse_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                els = pa.array([parse_nodes(h) for h in part.column(html_col).to_pylist()], type=pa.list_(_ARROW_NODE))
                cols = [part.column(n) for n in names] + [els]
                yield pa.RecordBatch.from_arrays(cols, names=[*names, "els"])

    return pages.mapInArrow(parse_batches, schema)
