"""Reading one RSS/Atom document into plain values (a per-row helper).

This is the small per-document step of feed ingestion: it checks that a body
is well-formed XML, recognises the dialect by its root element and pulls out
the raw text of the elements an entry needs. It does no typing: dates and
lengths stay text and are converted by Spark expressions
(``feedlens.sources.feeds``). Spark runs it over Arrow batches of polls.

Dialects: RSS 0.9x/2.0 (root ``rss``, entries ``channel/item`` or root-level
``item``), RSS 1.0 (root ``rdf:RDF``, entries ``item`` beside the
``channel``) and Atom 1.0 (root ``feed`` in the Atom namespace, entries
``entry``).
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from xml.parsers import expat

ATOM = "http://www.w3.org/2005/Atom"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
DC = "http://purl.org/dc/elements/1.1/"
CONTENT = "http://purl.org/rss/1.0/modules/content/"
BOM = "﻿"

ANY = "*"


def _ns(tag: str) -> tuple[str, str]:
    if tag.startswith("{"):
        uri, local = tag[1:].split("}", 1)
        return uri, local
    return "", tag


def _local(el: ET.Element) -> str:
    return _ns(el.tag)[1] if isinstance(el.tag, str) else ""


def _text(el: ET.Element | None) -> str | None:
    """Decoded text of an element (CDATA unwrapped), outer white space removed; None if missing."""
    if el is None:
        return None
    return "".join(el.itertext()).strip()


def _first(parent: ET.Element, local: str, ns: str | None = None) -> ET.Element | None:
    return next(iter(_all(parent, local, ns)), None)


def _all(parent: ET.Element, local: str, ns: str | None = None) -> list[ET.Element]:
    """Children by name; without ``ns``, those in the parent's own namespace, so ``media:title`` is no ``title``."""
    ns, out = _ns(parent.tag)[0] if ns is None else ns, []
    for child in parent:
        uri, name = _ns(child.tag) if isinstance(child.tag, str) else ("", "")
        if name == local and ns in (uri, ANY):
            out.append(child)
    return out


def _attr(el: ET.Element, name: str) -> str | None:
    v = el.get(name)
    return v.strip() if v is not None else None


def strip_prolog(body: str) -> str:
    """Drop a leading byte-order mark and white space."""
    if body.startswith(BOM):
        body = body[1:]
    return body.lstrip()


def classify(body: str) -> tuple[str, ET.Element | None]:
    """``('parsed' | 'malformed' | 'not_a_feed', root)``."""
    try:
        root = ET.fromstring(strip_prolog(body))
    except ET.ParseError:
        return "malformed", None
    uri, local = _ns(root.tag)
    if local == "rss" or (local == "RDF" and uri == RDF) or (local == "feed" and uri == ATOM):
        return "parsed", root
    return "not_a_feed", root


def _rss_person_lists(item: ET.Element) -> tuple[list[dict], list[dict]]:
    authors, contributors = [], []
    for child in item:
        uri, name = _ns(child.tag) if isinstance(child.tag, str) else ("", "")
        if name == "creator" and uri == DC:
            authors.append({"name": _text(child), "uri": None, "email": None})
        elif name == "author" and uri == "":
            authors.append({"name": None, "uri": None, "email": _text(child)})
        elif name == "contributor" and uri == DC:
            contributors.append({"name": _text(child), "uri": None, "email": None})
    return authors, contributors


def _rss_entry(item: ET.Element, rdf: bool) -> dict:
    link_el = _first(item, "link")
    guid = _first(item, "guid")
    link = _text(link_el)
    if rdf:
        uri = item.get(f"{{{RDF}}}about")
        primary = link
    else:
        uri = _text(guid) if guid is not None else link
        primary = link
        if primary is None and guid is not None and (guid.get("isPermaLink") or "").strip() != "false":
            primary = _text(guid)
    links = [{"href": primary, "title": ""}] if primary is not None else []
    desc_el = _first(item, "description")
    description = {"content_type": "text/html", "mode": None, "value": _text(desc_el)} if desc_el is not None else None
    content = [{"content_type": "html", "mode": None, "value": _text(c)} for c in _all(item, "encoded", CONTENT)]
    enclosures = [
        {"url": _attr(e, "url"), "enclosure_type": _attr(e, "type"), "length": _attr(e, "length")}
        for e in _all(item, "enclosure")
    ]
    pub = _first(item, "pubDate")
    dc_date = _first(item, "date", DC)
    authors, contributors = _rss_person_lists(item)
    return {
        "uri": uri, "title": _text(_first(item, "title")), "links": links, "content": content,
        "description": description, "enclosures": enclosures,
        "published": _text(pub), "published_alt": _text(dc_date), "updated": None,
        "authors": authors, "contributors": contributors,
    }


def _atom_people(entry: ET.Element, local: str) -> list[dict]:
    return [
        {"name": _text(_first(p, "name", ATOM)), "uri": _text(_first(p, "uri", ATOM)), "email": _text(_first(p, "email", ATOM))}
        for p in _all(entry, local, ATOM)
    ]


def _alternate(links: list[ET.Element]) -> str | None:
    for link in links:
        rel = link.get("rel")
        if rel is None or rel.strip() == "alternate":
            return _attr(link, "href")
    return None


def _xhtml_markup(body: str) -> list[str]:
    """The inner markup of the entries' xhtml contents as it stands in the document, in document order."""
    data, path, found, begun = body.encode("utf-8", "replace"), [], [], []
    parser = expat.ParserCreate("utf-8", "}")

    def inside(*_) -> None:
        """What follows a start tag shows where the tag ended."""
        if begun and begun[-1] is None:
            begun[-1] = parser.CurrentByteIndex

    def start(name: str, attributes: dict) -> None:
        inside()
        if name == f"{ATOM}}}content" and path == [f"{ATOM}}}feed", f"{ATOM}}}entry"] and attributes.get("type", "").strip() == "xhtml":
            begun.append(None)
        path.append(name)

    def end(name: str) -> None:
        inside()
        path.pop()
        if begun and len(path) == 2:
            found.append(data[begun.pop() : parser.CurrentByteIndex].decode().strip())

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = parser.CommentHandler = parser.ProcessingInstructionHandler = parser.StartCdataSectionHandler = inside
    parser.Parse(data, True)
    return found


def _atom_content(el: ET.Element, xhtml: list[str]) -> dict:
    """An xhtml content has its inner markup as value, the next in ``xhtml``."""
    kind = (el.get("type") or "text").strip()
    return {"content_type": kind, "mode": None, "value": xhtml.pop(0) if kind == "xhtml" else _text(el)}


def _atom_entry(entry: ET.Element, xhtml: list[str]) -> dict:
    link_els = _all(entry, "link", ATOM)
    primary = _alternate(link_els)
    links = ([{"href": primary, "title": ""}] if primary is not None else []) + [
        {"href": _attr(link, "href"), "title": link.get("title")} for link in link_els
    ]
    summary = _first(entry, "summary", ATOM)
    content = [_atom_content(c, xhtml) for c in _all(entry, "content", ATOM)]
    description = None
    if summary is not None:
        description = {"content_type": (summary.get("type") or "text").strip(), "mode": None, "value": _text(summary)}
    enclosures = [
        {"url": _attr(link, "href"), "enclosure_type": _attr(link, "type"), "length": _attr(link, "length")}
        for link in link_els if (link.get("rel") or "").strip() == "enclosure"
    ]
    return {
        "uri": _text(_first(entry, "id", ATOM)), "title": _text(_first(entry, "title", ATOM)), "links": links,
        "content": content, "description": description, "enclosures": enclosures,
        "published": _text(_first(entry, "published", ATOM)), "published_alt": None,
        "updated": _text(_first(entry, "updated", ATOM)),
        "authors": _atom_people(entry, "author"), "contributors": _atom_people(entry, "contributor"),
    }


def read_feed(body: str | None, error: str | None) -> dict:
    """One poll's document as ``{status, feed, entries}``; entries keep document order."""
    if error is not None or body is None:
        return {"status": "fetch_error", "feed": None, "entries": []}
    status, root = classify(body)
    if status != "parsed":
        return {"status": status, "feed": None, "entries": []}
    uri, local = _ns(root.tag)
    if local == "feed":
        xhtml = _xhtml_markup(strip_prolog(body)) if "xhtml" in body else []
        feed = {
            "feed_type": "atom_1.0",
            "title": _text(_first(root, "title", ATOM)),
            "description": _text(_first(root, "subtitle", ATOM)),
            "link": _alternate(_all(root, "link", ATOM)),
        }
        return {"status": "parsed", "feed": feed, "entries": [_atom_entry(e, xhtml) for e in _all(root, "entry", ATOM)]}
    if local == "RDF":
        channel = _first(root, "channel", ANY)
        feed = {
            "feed_type": "rss_1.0",
            "title": _text(_first(channel, "title")) if channel is not None else None,
            "description": _text(_first(channel, "description")) if channel is not None else None,
            "link": _text(_first(channel, "link")) if channel is not None else None,
        }
        return {"status": "parsed", "feed": feed, "entries": [_rss_entry(i, True) for i in _all(root, "item", ANY)]}
    channel = _first(root, "channel", ANY)
    version = (root.get("version") or "").strip()
    feed = {
        "feed_type": f"rss_{version}",
        "title": _text(_first(channel, "title")) if channel is not None else None,
        "description": _text(_first(channel, "description")) if channel is not None else None,
        "link": _text(_first(channel, "link")) if channel is not None else None,
    }
    items = (_all(channel, "item") if channel is not None else []) + _all(root, "item", ANY)
    return {"status": "parsed", "feed": feed, "entries": [_rss_entry(i, False) for i in items]}
