"""Labelled web pages to train the page-text model on.

Real sites differ in markup more than in make-up: an article among menus, adverts,
side columns, notices, forms, reader comments and a footer. The pages are put together
from such parts with varied tags, class names, order and lengths. Content elements
carry the attribute ``MARK``.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MARK = "data-main-text"
PAGES = 400

# Ways in which sites mark the parts around an article.
AROUND = {
    "menu": ["<nav>", '<div class="menu">', '<ul id="nav">', '<div role="navigation">', '<div class="breadcrumb">'],
    "head": ["<header>", '<div id="header">', '<div class="masthead">'],
    "advert": ['<div class="ad">', '<div class="ads-box">', '<div class="sponsored">', '<aside class="banner">', '<section class="promo">'],
    "side": ["<aside>", '<div class="sidebar">', '<div id="related">', '<section class="widget">'],
    "notice": ['<div class="cookie-consent">', '<div id="notice">', '<div class="newsletter">', '<div class="share">'],
    "form": ["<form>", '<form class="search">', '<div class="subscribe">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<ol class="replies">'],
    "foot": ["<footer>", '<div class="footer">', '<div id="copyright">'],
}
ARTICLES = ["<article>", "<main>", '<div class="content">', '<div class="post-body">', '<div id="article">',
            '<section class="entry">', '<div class="story">', "<main><article>", '<div id="main"><div class="text">', "<div>"]


def _words(rng: random.Random, low: int, high: int) -> str:
    n = rng.randint(low, high)
    return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(n)) + "."


def _around(rng: random.Random, part: str) -> str:
    start = rng.choice(AROUND[part])
    tag = start[1:].split(">")[0].split()[0]
    linked = part in ("menu", "head", "side", "foot")
    item = "li" if tag in ("ul", "ol") or (part == "menu" and rng.random() < 0.6) else "p"
    items = []
    for _ in range(rng.randint(1, 6)):
        text = _words(rng, 4, 40) if part == "comments" else _words(rng, 1, 12)
        text = f'<a href="#">{text}</a>' if linked and rng.random() < 0.8 else text
        items.append(text if part in ("advert", "notice", "foot") and rng.random() < 0.5 else f"<{item}>{text}</{item}>")
    body = "".join(items)
    if item == "li" and tag not in ("ul", "ol"):
        body = f"<ul>{body}</ul>"
    return f"{start}{body}</{tag}>"


def _article(rng: random.Random) -> str:
    starts = rng.choice(ARTICLES).replace(">", f" {MARK}>")
    parts = [f"<h1 {MARK}>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(0, 12)):
        kind = rng.random()
        text = _words(rng, 1, rng.choice([15, 120, 900]))
        if kind < 0.1:
            parts.append(f"<h2 {MARK}>{_words(rng, 1, 8)}</h2>")
        elif kind < 0.18:
            parts.append(f"<ul {MARK}>" + "".join(f"<li {MARK}>{_words(rng, 1, 20)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.22:
            parts.append(f"<blockquote {MARK}><p {MARK}>{text}</p></blockquote>")
        elif kind < 0.25:
            parts.append(f"<table {MARK}><tr {MARK}><td>{text}</td></tr></table>")
        elif kind < 0.29:
            parts.append(_around(rng, rng.choice(["advert", "notice", "side"])))
        elif kind < 0.4:
            parts.append(f'<p {MARK}>{text} <a href="#">{_words(rng, 1, 5)}</a> {text}</p>')
        else:
            parts.append(f"<p {MARK}>{text}</p>")
    ends = "".join(f"</{s.split()[0].split('>')[0]}>" for s in reversed(starts.split("<")[1:]))
    return starts + "".join(parts) + ends


def labelled_pages(n: int = PAGES, seed: int = 7) -> Iterator[str]:
    """``n`` pages, the same ones for the same seed."""
    rng = random.Random(seed)
    for _ in range(n):
        before = [_around(rng, p) for p in ("notice", "head", "menu", "advert", "form") if rng.random() < 0.5]
        after = [_around(rng, p) for p in ("side", "advert", "comments", "form", "foot") if rng.random() < 0.5]
        rng.shuffle(before)
        yield f"<html><head><title>t</title></head><body>{''.join(before)}{_article(rng)}{''.join(after)}</body></html>"
