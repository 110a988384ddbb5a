"""Post containers of a stored search page, parsed with the standard HTML parser.

A post container is any element whose classes include ``post`` and ``card``
(any order, extra classes allowed).  For each container the parser records
its first descendant ``a.permalink`` and the text of every ``span`` inside
its ``body`` element, in document order, where a span's text is all its
descendant text with entities decoded and ``<br>`` as a newline.  Script and
style contents are never text; unclosed elements end at the end of the page,
and a page cut off inside a tag loses only that tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from hazardlens.functions.pieces import in_pieces

CONTAINER_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("has_link", T.BooleanType()),
    T.StructField("text", T.StringType()),
]))
ARROW_CONTAINERS = pa.list_(pa.struct([
    ("pos", pa.int32()), ("href", pa.string()), ("has_link", pa.bool_()), ("text", pa.string())]))

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_RAW_TEXT = {"script", "style"}


class _Container:
    __slots__ = ("href", "has_link", "spans")

    def __init__(self):
        self.href = None
        self.has_link = False
        self.spans: list[list[str]] = []


class _Element:
    __slots__ = ("tag", "container", "body", "span", "raw")

    def __init__(self, tag):
        self.tag = tag
        self.container = None
        self.body = False
        self.span = None
        self.raw = tag in _RAW_TEXT


class PostPageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.containers: list[_Container] = []

    def _innermost(self) -> tuple[_Container | None, bool]:
        """The innermost open container, and whether we are inside its body element."""
        in_body = False
        for el in reversed(self.stack):
            if el.body:
                in_body = True
            if el.container is not None:
                return el.container, in_body
        return None, False

    def _in_raw(self) -> bool:
        return any(el.raw for el in self.stack)

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            if tag == "br":
                self.handle_data("\n")
            return
        attrs = dict(attrs)
        classes = set((attrs.get("class") or "").split())
        el = _Element(tag)
        if not self._in_raw():
            container, in_body = self._innermost()
            if "post" in classes and "card" in classes:
                el.container = _Container()
                self.containers.append(el.container)
            elif container is not None:
                if tag == "a" and "permalink" in classes and not container.has_link:
                    container.has_link = True
                    container.href = attrs.get("href")
                if "body" in classes:
                    el.body = True
                if tag == "span" and (in_body or el.body):
                    el.span = []
                    container.spans.append(el.span)
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self._in_raw():
            return
        for el in self.stack:
            if el.span is not None:
                el.span.append(data)


def _cut_open_tag(html: str) -> str:
    """Drop a tag left open at the very end of a truncated page."""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0:
        return html[:last]
    return html


def assemble_text(spans: list[str]) -> str:
    """Spans 0, 2, 4, ...: each stripped of Unicode white space, blanks dropped, joined by one space."""
    lines = (s.strip() for s in spans[0::2])
    return " ".join(line for line in lines if line)


def parse_page(html: str | None) -> list[dict]:
    """All post containers of one page, in document order."""
    if not html:
        return []
    parser = PostPageParser()
    parser.feed(_cut_open_tag(html))
    parser.close()
    return [{"pos": i, "href": c.href, "has_link": c.has_link,
             "text": assemble_text(["".join(s) for s in c.spans])}
            for i, c in enumerate(parser.containers)]


@arrow_udf(CONTAINER_SCHEMA)
def _containers(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in in_pieces(html):
        yield pa.array(map(parse_page, pages), ARROW_CONTAINERS)


def page_containers(html: Column) -> Column:
    """Array of (pos, href, has_link, text) structs, one per post container."""
    return _containers(html)
