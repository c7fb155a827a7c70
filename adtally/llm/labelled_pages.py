"""Made-up web pages whose main text is known, to train the extraction model on.

Each page is laid out anew from the parts that real sites have: an article in
one of the usual containers, and around it menus, headers, notices, adverts,
sidebars, forms, reader comments and footers under their usual names.
"""

from __future__ import annotations

import random

_LETTERS = "aeiou", "bcdfglmnprstv"
_ARTICLE = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"',
            'div class="entry-content"', 'div class="article-text"', 'section class="story"', 'div id="text"', "div"]
#: Element with its names, and what such parts hold.
_AROUND = [
    ("nav", "links"), ('div class="menu"', "links"), ('ul id="navigation"', "links"), ('div class="breadcrumb"', "links"),
    ("header", "short"), ('div id="header"', "short"), ('div class="top-bar"', "links"),
    ("aside", "mixed"), ('div class="sidebar"', "mixed"), ('div class="related"', "links"), ('div class="widget"', "mixed"),
    ('div class="ad"', "prose"), ('div class="advert"', "prose"), ('div id="sponsored"', "prose"), ('div class="promo banner"', "prose"),
    ('div class="cookie-notice"', "prose"), ('div id="consent"', "prose"), ('div class="notice"', "prose"), ('div role="alert"', "prose"),
    ("form", "form"), ('div class="newsletter subscribe"', "form"), ('div class="login"', "form"), ('div class="share social"', "links"),
    ('section class="comments"', "comments"), ('div id="comments"', "comments"), ('ol class="comment-list"', "comments"),
    ("footer", "short"), ('div id="footer"', "short"), ('div class="copyright legal"', "short"),
]
_INSIDE = [part for part in _AROUND if "ad" in part[0] or "promo" in part[0] or "share" in part[0] or "related" in part[0]]


def _words(rng: random.Random, n: int) -> str:
    made = ["".join(rng.choice(_LETTERS[(i + start) % 2]) for i in range(rng.randint(2, 9)))
            for start in (rng.randint(0, 1),) for _ in range(n)]
    return " ".join(w + ("," if rng.random() < 0.08 else "") for w in made).capitalize()


def _part(rng: random.Random, tag: str, kind: str) -> str:
    if kind == "links":
        body = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 8)))
        body = body if tag.startswith(("ul", "ol")) or rng.random() < 0.3 else f"<ul>{body}</ul>"
    elif kind == "short":
        body = f"&copy; {_words(rng, rng.randint(1, 12))}" + rng.choice(["", f" <a href='/'>{_words(rng, 2)}</a>", "."])
    elif kind == "form":
        body = f"<label>{_words(rng, 2)}</label><input name=q><p>{_words(rng, rng.randint(3, 15))}.</p><button>{_words(rng, 1)}</button>"
    elif kind == "comments":
        body = "".join(f'<div class="{rng.choice(["comment", "reply", "user"])}"><p>{_words(rng, 2)}</p>'
                       f"<p>{_words(rng, rng.randint(4, 60))}.</p></div>" for _ in range(rng.randint(1, 5)))
    elif kind == "mixed":
        body = f"<h3>{_words(rng, 3)}</h3><p>{_words(rng, rng.randint(5, 40))}.</p><a href=/y>{_words(rng, 3)}</a>"
    else:
        body = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(_words(rng, rng.randint(3, 40)) + ".")
    return f"<{tag}>{body}</{tag.split()[0]}>"


def labelled_page(seed: int) -> tuple[str, list[str]]:
    """A page and the blocks of its main text."""
    rng = random.Random(seed)
    around = [_part(rng, *rng.choice(_AROUND)) for _ in range(rng.randint(1, 7))]
    cut = rng.randint(0, len(around))
    text, body = [], []
    for i in range(rng.randint(1, 14)):
        kind = "h1" if not i and rng.random() < 0.7 else rng.choices(
            ["p", "h2", "li", "blockquote", "td", "pre", "figcaption"], [12, 2, 1, 1, 1, 0.5, 0.5])[0]
        sentence = _words(rng, rng.randint(1, 9) if kind[0] == "h" else rng.randint(1, 12) if rng.random() < 0.25
                          else rng.randint(8, 120)) + ("" if kind[0] == "h" else ".")
        text.append(sentence)
        if rng.random() < 0.15 and " " in sentence:
            first, rest = sentence.split(" ", 1)
            sentence = f'<a href="/z">{first}</a> {rest}'
        wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(kind, f"<{kind}>{{}}</{kind}>")
        body.append(wrap.format(sentence))
        if rng.random() < 0.07:
            body.append(_part(rng, *rng.choice(_INSIDE)))
    tag = rng.choice(_ARTICLE)
    article = f"<{tag}>{''.join(body)}</{tag.split()[0]}>"
    return (f"<html><head><title>{_words(rng, 4)}</title></head><body>{''.join(around[:cut])}{article}"
            f"{''.join(around[cut:])}</body></html>"), text
