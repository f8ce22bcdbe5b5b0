"""Page parsing and the block model, on made-up pages."""

import itertools
import time

import pytest

from epiframe.llm.block_labels import BlockLabeller, features
from epiframe.llm.main_text import default_labeller, extract_main_text, extract_text
from epiframe.llm.page_blocks import page_blocks
from epiframe.llm.training_pages import labelled_pages


def test_held_out_accuracy():
    model, right, total = default_labeller(), 0, 0
    for page in labelled_pages(200, seed=11):
        blocks = page_blocks(page)
        right += sum(a == (b.label == "1") for a, b in zip(model.label(blocks), blocks))
        total += len(blocks)
    assert right / total > 0.99


def test_blocks_of_broken_markup():
    html = "<p>a &amp;&eacute;\n b<p><b>c<br>d<li>e<li>f<script>x<p>y</script><!-- z --></article>g < h"
    assert [b.text for b in page_blocks(html)] == ["a &é b", "c d", "e", "f", "g < h"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


def test_a_head_without_end_tag_hides_no_text():
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><p>n</p></noscript><style>s</style>\n"
    for rest in ("<article><p>text</p></article></html>", "<b>text</b>", "text", "</head><p>text", "<body><p>text"):
        assert [b.text for b in page_blocks(head + rest)] == ["text"]


def test_main_text_of_pages(spark):
    html = (
        "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1>"
        "<p>First  paragraph &amp; more.</p><p>Second.</p><section class='comments'><p>Nice!</p></section></article>"
        "<aside><p>Side matter.</p></aside><footer>Footer</footer></body></html>"
    )
    rows = [(1, "u", html, 5), (2, None, None, None), (3, "u", "", 1), (1, "u", html, 5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    found = extract_main_text(pages).collect()
    text = "Title\n\nFirst paragraph & more.\n\nSecond."
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        (1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0),
    ]


@pytest.mark.parametrize(
    "page",
    [
        '<article class="ad-free"><h1>a title</h1><p>Some text here.</p><p>More text.</p></article>',
        '<div class="x1"><p>a title</p><p>Some text here.</p><p>More text.</p></div>',
        "<article><h1>a title</h1><p>Some text here.</p><button>Send now</button><p>More text.</p></article>",
        '<article><h1>a title</h1><p>Some text here.</p><p>More text.</p></article><div id="disqus_thread"><p>Nice one!</p></div>',
    ],
)
def test_odd_pages_keep_their_text(page):
    html = f"<html><body><nav><a href='/'>Home</a></nav>{page}<footer><p>Legal matter</p></footer></body></html>"
    assert extract_text(html, default_labeller()) == "a title\n\nSome text here.\n\nMore text."


def test_time_grows_with_the_length_of_nested_pages():
    times = []
    for count in (10_000, 90_000):  # up to 1.5 MB of tags without an end
        page = "".join(f"<div id=n{i % 997}>a b" for i in range(count))
        start = time.perf_counter()
        assert len(page_blocks(page)) == count and isinstance(extract_text(page, default_labeller()), str)
        times.append(time.perf_counter() - start)
    assert times[1] < 30 * times[0]


def test_labels_are_the_best_of_all():
    pages = [page_blocks(page)[:9] for page in labelled_pages(40, seed=5)]
    model = default_labeller()
    for blocks in pages:
        scores = [sum(model.weights.get(f, 0.0) for f in features(b)) for b in blocks]

        def value(labels):
            steps = sum(model.moves[a, b] for a, b in itertools.pairwise(labels))
            return steps + sum(s for s, label in zip(scores, labels) if label)

        best = max(map(value, itertools.product((0, 1), repeat=len(blocks))))
        assert value([int(x) for x in model.label(blocks)]) == pytest.approx(best)
    assert BlockLabeller({}, model.moves).label([]) == []
