"""Cleaning of short social-media text as native Column expressions.

Every function maps a string Column to a string Column and keeps null as
null. They compile to JVM regular expressions and higher-order array
functions, so cleaning runs inside the executors' JVM with no Python worker,
in batch and in streams alike.

The full cleaning (``normalize``) is, in order: delete ASCII apostrophes,
delete tags, delete @-mentions, cut link pieces, turn every character other
than an ASCII letter, digit or space into a space, keep tokens of three or
more characters, lower-case, keep tokens made only of a-z, shrink letter runs
in tokens that show a tripled letter or two adjacent doubled letters, and join
with single spaces. Cleaning is applied exactly once: a second pass can change
the text again (``aaa`` shrinks to ``a``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest <...> span within one line: Java's '.' excludes the line terminators.
TAG = r"<.*?>"
# '@', the run of '@', '_', digits and lower-case letters after it, and the one
# BMP character that ends the run (a character above U+FFFF ends it but stays).
MENTION = r"@[@_0-9a-z]*[^@_0-9a-z\x{10000}-\x{10FFFF}]?"
# Link markers, matched case-sensitively anywhere inside a space-separated piece.
LINK_MARKERS = ("http", "pic.twitter", "instagram", "bit.ly", "twitter")
# Any character that is not an ASCII letter, digit or space.
SYMBOL = r"[^A-Za-z0-9 ]"
# A tripled letter, or a doubled letter directly followed by another doubled letter.
REPEAT_GATE = r"([a-z])\1(?:\1|([a-z])\2)"
# A run of one repeated letter.
LETTER_RUN = r"([a-z])\1+"
ONLY_LOWER = r"^[a-z]+\z"
SUPPLEMENTARY = r"[^\x{10000}-\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pieces(c: Column) -> Column:
    """Split on U+0020, keeping empty pieces (also trailing ones)."""
    return F.split(c, " ", -1)


def _join(a: Column) -> Column:
    return F.array_join(a, " ")


def link_pattern(markers: Sequence[str] = LINK_MARKERS) -> str:
    escaped = "|".join(m.replace(".", r"\.") for m in markers)
    return f"(?:{escaped})[^ ]*"


def remove_apostrophes(c: Column | str) -> Column:
    """Delete ASCII apostrophes (U+0027); curly quotes stay."""
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def remove_tags(c: Column | str) -> Column:
    """Delete each shortest ``<...>`` span that does not cross a line end; no space is left."""
    return F.regexp_replace(_col(c), TAG, "")


def remove_mentions(c: Column | str) -> Column:
    """Delete @-mentions including the character that ends each one."""
    return F.regexp_replace(_col(c), MENTION, "")


def remove_links(c: Column | str, markers: Sequence[str] = LINK_MARKERS) -> Column:
    """Cut every space-separated piece from its first link marker to the piece's end.

    Only U+0020 separates pieces, so a newline does not end a link. The number
    of spaces does not change.
    """
    return F.regexp_replace(_col(c), link_pattern(markers), "")


def replace_symbols(c: Column | str) -> Column:
    """Turn each code point other than A-Z, a-z, 0-9 and space into one space."""
    return F.regexp_replace(_col(c), SYMBOL, " ")


def collapse_spaces(c: Column | str) -> Column:
    """Collapse runs of U+0020 to one and drop trailing ones; a leading run keeps one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), " +", " "), " \\z", "")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count twice."""
    return F.char_length(c) + F.char_length(F.regexp_replace(c, SUPPLEMENTARY, ""))


def keep_long_tokens(c: Column | str, min_length: int = 3) -> Column:
    """Keep pieces of at least ``min_length`` UTF-16 units, joined by single spaces."""
    return _join(F.filter(_pieces(_col(c)), lambda t: utf16_length(t) >= min_length))


def keep_letter_tokens(c: Column | str) -> Column:
    """Keep pieces made only of a-z, joined by single spaces."""
    return _join(F.filter(_pieces(_col(c)), lambda t: t.rlike(ONLY_LOWER)))


def _shrink_token(t: Column) -> Column:
    return F.when(t.rlike(ONLY_LOWER) & t.rlike(REPEAT_GATE), F.regexp_replace(t, LETTER_RUN, "$1")).otherwise(t)


def shrink_repeats(c: Column | str) -> Column:
    """In a-z pieces with a tripled letter or two adjacent doubles, shrink every letter run to one letter."""
    return _join(F.transform(_pieces(_col(c)), _shrink_token))


# A whole piece of three or more letters. Inside the full cleaning any character that is
# not an ASCII letter or digit ends a piece, as it would become a space.
LETTER_WORD = r"(?<![A-Za-z0-9])[A-Za-z]{3,}+(?![A-Za-z0-9])"


def normalize(c: Column | str, markers: Sequence[str] = LINK_MARKERS) -> Column:
    """Full cleaning of post text into lower-case ASCII word tokens joined by single spaces.

    Lower-casing changes no length of ASCII pieces, so keeping pieces of three or more
    characters and then pieces made only of a-z is one extraction of whole letter
    pieces. Only texts in which some piece needs it are taken apart for the repeat rule.
    """
    stripped = remove_links(remove_mentions(remove_tags(remove_apostrophes(_col(c)))), markers)
    words = F.lower(_join(F.regexp_extract_all(stripped, F.lit(LETTER_WORD), 0)))
    shrunk = lambda w: F.when(w.rlike(REPEAT_GATE), shrink_repeats(w)).otherwise(w)
    return F.transform(F.array(words), shrunk)[0]  # names the words, so that they are extracted once


def normalize_tokens(c: Column | str, markers: Sequence[str] = LINK_MARKERS) -> Column:
    """The cleaned text as an array of tokens (null for null input)."""
    return F.array_remove(_pieces(normalize(c, markers)), "")
