"""Strict XML scan of page markup for anchor targets, run inside ``mapInArrow``.

A page counts only if its markup is a well-formed XML 1.0 document as a
whole. No external DTD or entity is loaded, so undeclared entities such as
``&nbsp;`` make a page ill-formed even when it names an external DTD.

Content scope: any element whose tag name is ``div`` in any case and whose
attribute named exactly ``id`` equals ``bodyContent`` ignoring case, with
everything nested in it; a later such ``div`` opens a scope again. Inside a
scope, the ``href`` attribute of every ``a`` element (any case) is harvested
in document order, without URL decoding.

This module is self-contained (standard library and pyarrow only) so it can
be shipped to executors by value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa

CONTAINER_ID = "bodycontent"

OUTPUT_SCHEMA = "line_id long, name string, n_chars int, hrefs array<string>, well_formed boolean"

#: Pages whose markup and links are held as Python objects at a time.
PAGES_AT_ONCE = 100


#: A document type declaration with its external identifier apart.
_EXTERNAL_TYPE = re.compile(
    r"""(<!DOCTYPE\s+[^\s>\[]+)\s+(?:PUBLIC\s+(?:"[^"]*"|'[^']*')|SYSTEM)\s+(?:"[^"]*"|'[^']*')""")


def _without_external_type(markup: str) -> str:
    """The markup without the external identifier of its document type.

    With one, the parser would silently skip undeclared entities in attributes.
    """
    at = markup.find("<")
    while at >= 0:  # comments and processing instructions may come first
        close = "-->" if markup.startswith("<!--", at) else "?>" if markup.startswith("<?", at) else None
        if close is None:
            break
        end = markup.find(close, at + 4 if close == "-->" else at + 2)
        at = markup.find("<", end + len(close)) if end >= 0 else -1
    found = _EXTERNAL_TYPE.match(markup, at) if at >= 0 else None
    return markup[:found.end(1)] + markup[found.end():] if found else markup


class _IllFormed(Exception):
    pass


def scan_markup(markup: str | None, container_id: str = CONTAINER_ID,
                text: list[str] | None = None) -> tuple[list[str] | None, bool]:
    """(hrefs, well_formed) for one page; hrefs is None when ill-formed.

    A list given as ``text`` receives the character data inside the scope, with a line feed for
    each tag and comment.
    """
    if markup is None:
        return None, False
    markup = _without_external_type(markup)
    hrefs: list[str] = []
    scopes: list[bool] = []
    open_scopes = 0
    target = container_id.lower()

    def start(tag: str, attrs: dict[str, str]) -> None:
        nonlocal open_scopes
        if text is not None:
            gap()
        lowered = tag.lower()
        if lowered == "a" and open_scopes > 0:
            href = attrs.get("href")
            if href is not None:
                hrefs.append(href)
        opens = lowered == "div" and (attrs.get("id") or "").lower() == target \
            and attrs.get("id") is not None
        scopes.append(opens)
        if opens:
            open_scopes += 1

    def end(tag: str) -> None:
        nonlocal open_scopes
        if text is not None:
            gap()
        if scopes.pop():
            open_scopes -= 1

    def skipped(entity: str, is_parameter: bool) -> None:
        raise _IllFormed(entity)

    def characters(data: str) -> None:
        if open_scopes > 0:
            text.append(data)

    def gap(*args: object) -> None:
        if open_scopes > 0:
            text.append("\n")

    parser = expat.ParserCreate()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.SkippedEntityHandler = skipped
    if text is not None:
        parser.CharacterDataHandler = characters
        parser.CommentHandler = gap
    parser.ExternalEntityRefHandler = lambda *args: 0
    try:
        parser.Parse(markup, True)
    except (expat.ExpatError, _IllFormed, UnicodeError, ValueError):
        return None, False
    return hrefs, True


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``PAGES_AT_ONCE`` rows, so that memory does not grow with the batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (line_id, name, html, n_chars) batches to (line_id, name, n_chars, hrefs, well_formed)."""
    for batch in _few_pages(batches):
        results = [scan_markup(m.as_py()) for m in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_id"), batch.column("name"), batch.column("n_chars"),
             pa.array([r[0] for r in results], pa.list_(pa.string())),
             pa.array([r[1] for r in results], pa.bool_())],
            names=["line_id", "name", "n_chars", "hrefs", "well_formed"])


def scan_batches_with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As ``scan_batches``, with the text of each page's content (null when ill-formed) in ``text``."""
    for batch in _few_pages(batches):
        rows: list[tuple] = []
        for markup in batch.column("html"):
            text: list[str] = []
            hrefs, well_formed = scan_markup(markup.as_py(), text=text)
            rows.append((hrefs, well_formed, "".join(text) if well_formed else None))
        hrefs, well_formed, texts = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_id"), batch.column("name"), batch.column("n_chars"), pa.array(hrefs, pa.list_(pa.string())),
             pa.array(well_formed, pa.bool_()), pa.array(texts, pa.string())],
            names=["line_id", "name", "n_chars", "hrefs", "well_formed", "text"])
