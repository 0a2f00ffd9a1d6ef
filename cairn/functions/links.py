"""Link extraction from page HTML.

Only the XML parse runs in Python (an Arrow-batched function over the standard library's
expat parser); escaping, URL decoding and the link pattern are JVM expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

# A link names a page when its decoded href is a relative path to a .html file whose name has
# no '~'; group 1 is the page name. \z (not $) so that the whole text must match.
LINK_PATTERN = r"^\..*/([^~]+)\.html\z"
# Pages whose text and links are held as Python objects at a time.
PAGES_AT_ONCE = 100


def escape_ampersands(html: Column) -> Column:
    """Escape every ``&`` so entities are never expanded and bare ``&`` does not break parsing."""
    return F.replace(html, F.lit("&"), F.lit("&amp;"))


def _make_scope_hrefs_udf(scope_tag: str, scope_id: str, link_tag: str):
    scope_tag, scope_id, link_tag = scope_tag.lower(), scope_id.lower(), link_tag.lower()

    @arrow_udf("array<string>")
    def scope_hrefs(documents: pa.Array) -> pa.Array:
        from xml.parsers import expat

        def hrefs(text):
            if text is None:
                return None
            found = []
            state = {"depth": 0, "scope": None}

            def start(name, attrs):
                state["depth"] += 1
                if state["scope"] is None:
                    if name.lower() == scope_tag and attrs.get("id", "").lower() == scope_id:
                        state["scope"] = state["depth"]
                elif name.lower() == link_tag and "href" in attrs:
                    found.append(attrs["href"])

            def end(name):
                if state["scope"] == state["depth"]:
                    state["scope"] = None
                state["depth"] -= 1

            # the encoding given here overrides any declaration inside the document
            parser = expat.ParserCreate(encoding="UTF-8")
            parser.StartElementHandler = start
            parser.EndElementHandler = end
            try:
                parser.Parse(text, True)
            except expat.ExpatError:
                return None
            return found

        found = [
            pa.array([hrefs(text) for text in documents.slice(i, PAGES_AT_ONCE).to_pylist()], pa.list_(pa.string()))
            for i in range(0, len(documents), PAGES_AT_ONCE)
        ]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.string()))

    # Spark may copy a deterministic function into filters and parse every page again there
    return scope_hrefs.asNondeterministic()


def scope_hrefs(xml: Column, scope_tag: str = "div", scope_id: str = "bodyContent", link_tag: str = "a") -> Column:
    """``href`` values of the ``link_tag`` elements inside ``<scope_tag id=scope_id>``, in order.

    Tag names and the id value ignore case; attribute names do not. A scope closes at its
    matching end tag and a later such element opens it again. NULL when ``xml`` is not
    well-formed XML 1.0; an empty list when it is but has no such link. External DTDs are
    never loaded.
    """
    return _make_scope_hrefs_udf(scope_tag, scope_id, link_tag)(xml)


def scope_text(xml: Column, scope_tag: str = "div", scope_id: str = "bodyContent") -> Column:
    """The character data inside ``<scope_tag id=scope_id>``; a line break stands for every tag and comment.

    The scope is that of ``scope_hrefs``. NULL when ``xml`` is not well-formed.
    """

    @pandas_udf("string")
    def texts(documents):
        from xml.parsers import expat

        def text_of(document):
            if document is None:
                return None
            parts, depth, scope = [], 0, None

            def read(data):
                if scope is not None:
                    parts.append(data)

            def start(name, attrs):
                nonlocal depth, scope
                depth += 1
                if scope is None and name.lower() == scope_tag.lower() and attrs.get("id", "").lower() == scope_id.lower():
                    scope = depth
                read("\n")

            def end(name):
                nonlocal depth, scope
                read("\n")
                if scope == depth:
                    scope = None
                depth -= 1

            parser = expat.ParserCreate(encoding="UTF-8")
            parser.StartElementHandler, parser.EndElementHandler = start, end
            parser.CharacterDataHandler, parser.CommentHandler = read, lambda _: read("\n")
            try:
                parser.Parse(document, True)
            except expat.ExpatError:
                return None
            return "".join(parts)

        return documents.map(text_of)

    return texts.asNondeterministic()(xml)


def href_target(href: Column, pattern: str = LINK_PATTERN) -> Column:
    """Page name an href links to, or NULL.

    The href is decoded as form-urlencoded UTF-8 (``+`` is a space), left as written when
    decoding fails, and must wholly match ``pattern``.
    """
    decoded = F.coalesce(F.try_url_decode(href), href)
    name = F.regexp_extract(decoded, pattern, 1)
    return F.when(name != "", name)
