"""Labelled pages from which the block model learns.

Layouts of common sites are combined at random: where the article stands, what
surrounds it and what is put into it. ``data-main`` marks whether a block and
those in it are content.
"""

from __future__ import annotations

import random

from quayside.llm.pages import Page, read_page

# {s}: a few words, {t}: a paragraph, {l}: links.
AROUND = """
<nav><ul>{l}</ul></nav>
<div class="menu"><ul>{l}</ul></div>
<div id="top-nav">{l}</div>
<header><h1>{s}</h1><p>{s}</p></header>
<div class="site-header"><h2>{s}</h2></div>
<div class="ad">{t}</div>
<div class="advertisement"><p>{t}</p></div>
<div class="sponsored-links"><p>{s}</p>{l}</div>
<aside><h3>{s}</h3><p>{t}</p><ul>{l}</ul></aside>
<div class="sidebar"><div><h3>{s}</h3><p>{t}</p></div><ul>{l}</ul></div>
<div class="cookie-notice"><p>{t}</p><button>{s}</button></div>
<div id="banner" role="alert">{t}</div>
<form><p>{s}</p><label>{s}</label><input name="q"><button>{s}</button></form>
<div class="newsletter"><h3>{s}</h3><p>{t}</p></div>
<section class="comments"><h2>{s}</h2><div><p>{t}</p></div><div><p>{t}</p><p>{t}</p></div></section>
<div id="comments"><ol><li><p>{t}</p></li><li><p>{t}</p></li></ol></div>
<div class="related"><h3>{s}</h3><ul>{l}</ul></div>
<div><ul>{l}</ul></div>
<ul>{l}</ul>
<div class="share">{l}</div>
<footer>{t}</footer>
<footer><p>{s}</p><ul>{l}</ul></footer>
<div class="footer"><p>{t}</p></div>
<div>{s}</div>
""".strip().splitlines()
ARTICLE = """
<article data-main="1">{body}</article>
<article class="post tag-news" data-main="1">{body}</article>
<main><article data-main="1">{body}</article></main>
<main data-main="1">{body}</main>
<div class="post-content" data-main="1">{body}</div>
<div class="wrap"><div id="content" data-main="1">{body}</div></div>
<div class="story"><div class="text" data-main="1">{body}</div></div>
<div><div data-main="1">{body}</div></div>
<table><tr><td data-main="1">{body}</td></tr></table>
<section data-main="1">{body}</section>
""".strip().splitlines()
# What a page's body, and a block around the article, may be called.
BODIES = ["<body>"] * 4 + ['<body class="nav-open">', '<body class="header-fixed">', '<body class="single post no-sidebar">']
WRAPPERS = ["{article}"] * 12 + ['<div class="with-sidebar">{article}</div>', '<div class="page has-comments">{article}</div>', '<div id="wrapper">{article}</div>']
WITHIN = ["<p>{t}</p>"] * 8 + """
<p>{s}</p>
<h2>{s}</h2><p>{t}</p>
<ul><li>{t}</li><li>{s}</li></ul>
<ol><li>{s}</li><li>{s}</li></ol>
<blockquote><p>{t}</p></blockquote>
<pre>{t}</pre>
<table><tr><th>{s}</th><td>{s}</td></tr></table>
<div>{t}</div>
<div><p>{t}</p><p>{t}</p></div>
<p>{t} <a href="#">{s}</a> {t}</p>
""".strip().splitlines()


def labelled_pages(n: int = 400, seed: int = 7) -> list[Page]:
    """``n`` pages with a label per block; the same for the same seed."""
    rng = random.Random(seed)

    def some(most: int) -> str:
        return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(1, most)))

    def filled(layout: str) -> str:
        while (at := layout.find("{")) >= 0:
            kind = layout[at + 1]
            text = some(6) if kind == "s" else ", ".join(some(15) for _ in range(rng.randint(1, 6))) + "."
            if kind == "l":
                text = "".join(f'<li><a href="#">{some(3)}</a></li>' for _ in range(rng.randint(2, 8)))
            layout = layout[:at] + text + layout[at + 3 :]
        return layout

    pages = []
    for _ in range(n):
        inner = [f"<h1>{some(10)}</h1>"] * rng.randint(0, 1) + rng.choices(WITHIN, k=rng.randint(1, 10))
        if rng.random() < 0.3:
            inner.insert(rng.randint(1, len(inner)), rng.choice(AROUND).replace(">", ' data-main="0">', 1))
        before, after = (rng.choices(AROUND, k=rng.randint(0, 4)) for _ in range(2))
        article = rng.choice(ARTICLE).replace("{body}", "".join(inner))
        article = rng.choice(WRAPPERS).replace("{article}", article)
        pages.append(read_page(filled(f"<html>{rng.choice(BODIES)}{''.join([*before, article, *after])}</body></html>")))
    return pages
