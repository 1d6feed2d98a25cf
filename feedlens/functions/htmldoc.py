"""Reading one HTML page into its anchors and visible body text (a per-row helper).

The page is parsed leniently with the standard library's HTML tokenizer:
unclosed tags are allowed, entities are decoded, and script and style content
is raw text (so a ``</p>`` inside a script does not end anything).

Body text: everything outside ``head`` (and ``title``), ``script``, ``style``
and comments; a boundary of a block element counts as white space; all runs of
white space, no-break space included, become one space; outer white space is
trimmed.

Anchors: ``a`` elements with an ``href`` attribute whose text, after white
space is collapsed and trimmed, is not empty. An anchor ends at its ``</a>``,
at the next ``<a>`` or at the end of the page.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements whose boundaries separate words in the visible text.
BLOCK_TAGS = frozenset(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 nav main header footer section article "
    "table tr td th pre blockquote".split()
)
HIDDEN_TAGS = frozenset({"script", "style"})


def collapse(text: str) -> str:
    """Runs of white space (Unicode, no-break space included) to one space; trimmed."""
    return " ".join(text.split())


HEAD_TAGS = {"head", "title", "base", "link", "meta", "style", "script", "noscript", "template", "object"}


class _PageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body: list[str] = []
        self.anchors: list[tuple[str, str]] = []
        self._anchor: list[str] | None = None
        self._href: str | None = None
        self._hidden = 0
        self._in_head = False
        self._in_title = False

    def _close_anchor(self) -> None:
        if self._anchor is not None:
            text = collapse("".join(self._anchor))
            if text:
                self.anchors.append((self._href, text))
        self._anchor, self._href = None, None

    def _emit(self, s: str) -> None:
        if self._in_head or self._in_title or self._hidden:
            return
        self.body.append(s)
        if self._anchor is not None:
            self._anchor.append(s)

    def handle_starttag(self, tag, attrs):
        if self._in_head and tag not in HEAD_TAGS:  # an unclosed head ends at the first element of the body
            self._in_head = False
        if tag in HIDDEN_TAGS:
            self._hidden += 1
        elif tag == "head":
            self._in_head = True
        elif tag == "body":
            self._in_head = False
        elif tag == "title":
            self._in_title = True
        elif tag == "a":
            self._close_anchor()
            hrefs = [v for k, v in attrs if k == "href"]
            if hrefs:
                self._anchor, self._href = [], hrefs[0] if hrefs[0] is not None else ""
        if tag in BLOCK_TAGS:
            self._emit(" ")

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self._close_anchor()
        elif tag in BLOCK_TAGS:
            self._emit(" ")

    def handle_endtag(self, tag):
        if tag in HIDDEN_TAGS:
            self._hidden = max(0, self._hidden - 1)
        elif tag == "head":
            self._in_head = False
        elif tag == "title":
            self._in_title = False
        elif tag == "a":
            self._close_anchor()
        if tag in BLOCK_TAGS:
            self._emit(" ")

    def handle_data(self, data):
        if self._in_head and not self._in_title and not self._hidden and data.strip():
            self._in_head = False
        self._emit(data)


def read_page(html: str | None) -> dict | None:
    """``{"anchors": [{"href", "text"}...], "body_text": str}`` for a page; None for no page."""
    if html is None:
        return None
    reader = _PageReader()
    reader.feed(html)
    reader.close()
    reader._close_anchor()
    return {
        "anchors": [{"href": h, "text": t} for h, t in reader.anchors],
        "body_text": collapse("".join(reader.body)),
    }
