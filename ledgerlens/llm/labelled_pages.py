"""Labelled pages to train the page model on.

The pages are put together from common layouts: each region of a page has
several usual ways to be marked up, and the article and its surroundings are
labelled. Their words are made up; only markup and lengths carry meaning.
"""

from __future__ import annotations

import random

from ledgerlens.llm.html_crf import LABEL

# How sites open the element around each region; {} takes the label.
ARTICLES = ["<article{}>", "<main{}>", '<div class="content"{}>', '<div id="content"{}>', '<div class="post-body"{}>',
            '<div class="entry-content"{}>', '<section class="article"{}>', '<div class="article-body text"{}>',
            '<main class="main"{}>', '<div id="main" role="main"{}>']
BEFORE = ["<nav{}>", '<div class="nav menu"{}>', "<header{}>", '<div id="header"{}>', '<ul class="breadcrumb"{}>',
          '<div class="ad"{}>', '<div class="banner advert"{}>', '<div class="cookie notice"{}>',
          '<div class="consent popup"{}>', '<form class="search"{}>', '<div class="topbar"{}>']
WITHIN = ['<div class="ad"{}>', '<aside class="related"{}>', '<div class="share social"{}>', '<form class="newsletter"{}>',
          '<div class="advert sponsored"{}>', '<div class="promo notice"{}>', "<aside{}>", "<nav{}>"]
AFTER = ["<footer{}>", '<div class="footer"{}>', "<aside{}>", '<div class="sidebar"{}>', '<div id="sidebar" class="widget"{}>',
         '<section class="comments"{}>', '<div id="comments"{}>', '<div class="comment reply"{}>', '<div class="related"{}>',
         '<form class="contact"{}>', '<div class="ad"{}>', '<div class="copyright"{}>', '<div class="notice legal"{}>']


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeinorstlu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _element(opening: str, main: bool, inside: str) -> str:
    return f"{opening.format(f' {LABEL}={"yes" if main else "no"}')}{inside}</{opening[1:].split('{')[0].split(' ')[0]}>"


def _aside(rng: random.Random, opening: str) -> str:
    """A region that is no main text: links, a short text, a list, or comments as long as an article's."""
    kind = rng.randrange(5)
    if kind == 0:
        inside = "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
    elif kind == 1:
        inside = _words(rng, 3, 30) + "."
    elif kind == 2:
        inside = "".join(f"<p>{_words(rng, 4, 60)}.</p>" for _ in range(rng.randint(1, 4)))
    elif kind == 3:
        inside = f"<h3>{_words(rng, 1, 4)}</h3><p>{_words(rng, 5, 40)}.</p><a href='/'>{_words(rng, 1, 3)}</a>"
    else:
        inside = f"&copy; {_words(rng, 1, 12)}" if "foot" in opening else f"<label>{_words(rng, 1, 3)}</label> {_words(rng, 2, 9)}"
    return _element(opening, False, inside)


def _body(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 14)}</h1>"] * (rng.random() < 0.75)
    for _ in range(rng.randint(1, 9)):
        text = _words(rng, 1, 90) + rng.choice([".", ".", ".", "!", ""])
        form = rng.randrange(9)
        parts.append(f"<p>{text}</p>" if form < 4 else f"<p><b>{text}<br>" if form == 4 else f"<h2>{_words(rng, 1, 8)}</h2>"
                     if form == 5 else f"<ul><li>{text}</li><li>{_words(rng, 2, 20)}</li></ul>" if form == 6
                     else f"<blockquote>{text}</blockquote>" if form == 7 else f'<p>{text} <a href="/">{_words(rng, 1, 3)}</a></p>')
        if rng.random() < 0.12:
            parts.append(_aside(rng, rng.choice(WITHIN)))
    return "".join(parts)


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` whole pages, every region labelled."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = "".join(_aside(rng, o) for o in rng.sample(BEFORE, rng.randint(0, 4)))
        after = "".join(_aside(rng, o) for o in rng.sample(AFTER, rng.randint(0, 4)))
        main = _element(rng.choice(ARTICLES), True, _body(rng))
        if rng.random() < 0.3:
            main = f'<div class="wrapper">{main}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 14)}</title></head><body>{before}{main}{after}</body></html>")
    return pages
