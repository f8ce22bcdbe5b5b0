"""Labelled web pages to train the block model on, composed from common layouts.

The pages are made up: their words say nothing, and only their markup and the form of
their texts teach. ``data-main`` marks what is main text (1) and what is not (0).
"""

from __future__ import annotations

import random

#: Containers of the main text: semantic tags, and class or id names in their place.
MAIN = (
    "<article>|</article>",
    "<main>|</main>",
    "<main><article>|</article></main>",
    '<article class="post">|</article>',
    '<div class="article-body">|</div>',
    '<div id="content">|</div>',
    '<div class="post-content">|</div>',
    '<div class="entry">|</div>',
    '<section class="story text">|</section>',
    "<div>|</div>",
    '<div class="x1 c2">|</div>',
    "<div><div>|</div></div>",
)
#: Containers around a page's main text: navigation, notices, adverts and the like.
AROUND = (
    "<nav>|</nav>",
    '<div class="menu">|</div>',
    '<ul class="nav navigation">|</ul>',
    "<header>|</header>",
    '<div id="header" class="top banner">|</div>',
    "<footer>|</footer>",
    '<div class="footer copyright legal">|</div>',
    "<aside>|</aside>",
    '<div class="sidebar widget">|</div>',
    '<div class="ad">|</div>',
    '<div class="ads advert sponsored promo">|</div>',
    '<div class="cookie consent notice">|</div>',
    '<div role="alert" class="banner popup modal">|</div>',
    "<form>|</form>",
    '<div class="newsletter subscribe signup">|</div>',
    '<div class="login search">|</div>',
    '<div class="breadcrumb breadcrumbs">|</div>',
)
#: Containers of other matter that also occur within the main text's container.
WITHIN = (
    '<section class="comments">|</section>',
    '<div id="comments" class="comment reply">|</div>',
    '<ol class="commentlist discussion responses">|</ol>',
    '<div id="disqus_thread">|</div>',
    '<div class="thread replies respond feedback">|</div>',
    "<aside>|</aside>",
    '<div class="related recommended more">|</div>',
    '<div class="share social">|</div>',
    '<div class="ad">|</div>',
    '<div class="tags meta byline author">|</div>',
    "<nav>|</nav>",
    "<footer>|</footer>",
    "<form>|</form>",
    '<div class="newsletter subscribe notice">|</div>',
)


def _words(source: random.Random, most: int) -> str:
    count = max(1, int(most ** source.random()))
    return " ".join(source.choice(("lorem", "ipsum", "dolor", "a", "sit")) for _ in range(count)) + source.choice("..., ")


def _wrap(container: str, label: int, inner: str) -> str:
    before, after = container.split("|")
    return before.replace(">", f' data-main="{label}">', 1) + inner + after


def _main_block(source: random.Random) -> str:
    tag = source.choices(("p", "h2", "li", "blockquote", "pre", "td", "h3", "div"), (20, 2, 2, 1, 1, 1, 1, 2))[0]
    text = _words(source, 200)
    if source.random() < 0.15:
        text += f'<a href="#">{_words(source, 6)}</a>'
    if source.random() < 0.1:
        text = f"<b>{text}<br>"
    return {"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(
        tag, f"<{tag}>{text}</{tag}>"
    )


def _other_block(source: random.Random) -> str:
    text = _words(source, 60)
    if source.random() < 0.5:
        text = f'<a href="#">{_words(source, 5)}</a>'
    return source.choice(("<p>|</p>", "<ul><li>|</li></ul>", "<div>|</div>", "|", "<h3>|</h3>", "<span>|</span>")).replace("|", text)


def labelled_pages(count: int = 600, seed: int = 7) -> list[str]:
    """``count`` pages with ``data-main`` labels, the same for the same seed."""
    source = random.Random(seed)

    def others(containers: tuple[str, ...], most: int) -> list[str]:
        return [
            _wrap(source.choice(containers), 0, "".join(_other_block(source) for _ in range(source.randint(1, 5))))
            for _ in range(source.randint(0, most))
        ]

    pages = []
    for _ in range(count):
        inner = ["<h1>" + _words(source, 15) + "</h1>"] * (source.random() < 0.8)
        inner += [_main_block(source) for _ in range(int(12 ** source.random()))]
        for extra in others(WITHIN, 2):
            inner.insert(source.choice((len(inner), source.randint(0, len(inner)))), extra)
        body = [*others(AROUND, 4), _wrap(source.choice(MAIN), 1, "".join(inner)), *others(AROUND + WITHIN, 4)]
        pages.append(f"<html><body>{''.join(body)}</body></html>")
    return pages
