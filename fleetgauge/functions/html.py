"""Marked-up documents as arrays that Spark expressions can pick from.

Spark has no tolerant HTML parser.  Here the standard library's cuts each
document into a flat list of events (a tag opens, a tag closes, text), inside
Arrow-batched pandas UDFs, and two small readers arrange the events:

* ``page_parts``: every text run outside script, style and noscript, with the
  number of the title element it stands in (1 for the first; 0 outside one),
  and the attributes of every meta tag;
* ``page_anchors``: class, href and text of every anchor.

What a page's title, description or links are is decided by the operators.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

# Ship this module's code with its UDFs, so executors run them without the
# package being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNSEEN = ("script", "style", "noscript")


def _rows(*fields: T.StructField) -> T.ArrayType:
    return T.ArrayType(T.StructType(list(fields)))


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


PARTS = T.StructType([
    T.StructField("runs", _rows(_text("text"), T.StructField("title_no", T.IntegerType()))),
    T.StructField("metas", _rows(_text("name"), _text("property"), _text("content")))])
ANCHORS = _rows(_text("class"), _text("href"), _text("text"))


class _Events(HTMLParser):
    """A document as ``(kind, value, attributes)``; kind is open, close or text."""

    def __init__(self, document: str | None):
        super().__init__()
        self.found: list[tuple[str, str, dict]] = []
        self.feed(document or "")
        self.close()

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` is a comment in HTML, whatever its keyword."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        self.found.append(("open", tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.found.append(("close", tag, {}))

    def handle_data(self, data):
        self.found.append(("text", data, {}))


def enclosed_texts(events: list, tag: str) -> list[tuple[dict, list[int]]]:
    """Each element ``tag`` as its attributes and the positions of the texts in
    it.  It ends at the next tag of that name, as these elements do not nest."""
    marks = [i for i, (kind, value, _) in enumerate(events) if kind != "text" and value == tag]
    return [(events[start][2], [i for i in range(start, end) if events[i][0] == "text"])
            for start, end in zip(marks, marks[1:] + [len(events)]) if events[start][0] == "open"]


@F.pandas_udf(PARTS)
def page_parts(html: pd.Series) -> pd.DataFrame:
    rows = []
    for document in html:
        events = _Events(document).found
        unseen = {i for tag in UNSEEN for _, texts in enclosed_texts(events, tag) for i in texts}
        title_no = {i: n for n, (_, texts) in enumerate(enclosed_texts(events, "title"), 1) for i in texts}
        runs = [{"text": value.strip(), "title_no": title_no.get(i, 0)}
                for i, (kind, value, _) in enumerate(events) if kind == "text" and i not in unseen and value.strip()]
        metas = [{key: attrs.get(key) for key in ("name", "property", "content")}
                 for kind, value, attrs in events if kind == "open" and value == "meta"]
        rows.append((runs, metas))
    return pd.DataFrame(rows, columns=["runs", "metas"])


@F.pandas_udf(ANCHORS)
def page_anchors(html: pd.Series) -> pd.Series:
    found = []
    for document in html:
        events = _Events(document).found
        found.append([{"class": attrs.get("class"), "href": attrs.get("href"),
                       "text": "".join(events[i][1] for i in texts)}
                      for attrs, texts in enclosed_texts(events, "a")])
    return pd.Series(found, dtype=object)
