"""Cuts a web page into its leaf blocks of text, with what the markup says about each."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Attributes up to the end of a tag. Only a quote right after an equals sign opens a string, in which ">" is text.
_ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?+)*+"""
#: A comment, an empty drawing (only there does a slash close the element), an element whose content is no text,
#: or a tag with its attributes.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg(?:\s(?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+(?=[\s>])))*)?/>"
    rf"|<(script|style|template|noscript|svg|iframe|title|textarea|select|object)(?=[\s/>]){_ATTRIBUTES}>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+|(?<=[a-z])[A-Z][a-z]+")

#: Elements within a line; any other tag ends a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open element of the same kind.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    """One stretch of text without a block tag in it."""

    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    link_chars: int


def blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of a page in page order.

    Character references are decoded and white space is one space. Broken
    markup is read as browsers do in the main: a missing end tag ends with its
    parent, and an end tag without a start is ignored.
    """
    html = html or ""
    found: list[Block] = []
    open_: list[tuple[str, frozenset[str]]] = []
    pieces: list[str] = []
    links = linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, tuple(t for t, _ in open_), frozenset().union(*(n for _, n in open_)), linked))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if links:
                linked += len(text)

    end = 0
    for m in _MARKUP.finditer(html):
        add(html[end:m.start()])
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        links = 0
        if m[2]:
            at = next((i for i in reversed(range(len(open_))) if open_[i][0] == tag), None)
            if at is not None:
                del open_[at:]
        elif tag not in _EMPTY:
            if open_ and (open_[-1][0] == "p" or open_[-1][0] == tag and tag in _SIBLINGS):
                open_.pop()
            names = (w.lower() for n in _NAMES.finditer(m[4] or "") for w in _WORDS.findall(n[1] or n[2] or n[3] or ""))
            open_.append((tag, frozenset(names)))
    add(html[end:])
    close()
    return found
