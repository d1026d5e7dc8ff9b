import time

import pytest

from quayside.llm.labelled_pages import labelled_pages
from quayside.llm.pages import BlockModel, extract_texts, main_text, read_page, train_blocks
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return train_blocks(labelled_pages())


def test_held_out_blocks(model):
    right = total = 0
    for page in labelled_pages(200, seed=1):
        content = model.marginals(page.parents, (page.features() @ model.weights).tolist())
        right += sum((content[at] > 0.5) == page.labels[at] for at, _ in page.texts)
        total += len(page.texts)
    assert right / total > 0.94


def test_messages_match_sums_over_all_labelings():
    parents, own, a, b = [-1, 0, 0, 1, 1, 2], [0.3, -1.0, 0.8, 2.0, -0.5, 0.1], 0.9, 0.4
    import itertools
    import math

    weight = lambda x: math.exp(sum(o * v for o, v in zip(own, x)) + sum((a if x[i] else b) * (x[i] == x[parents[i]]) for i in range(1, 6)))
    every = {x: weight(x) for x in itertools.product((0, 1), repeat=6)}
    want = [sum(p for x, p in every.items() if x[i]) / sum(every.values()) for i in range(6)]
    assert BlockModel(None, a, b).marginals(parents, own) == pytest.approx(want)


def test_article_of_a_page(model):
    prose = "These are made-up words for a test, and they go on for a while. " * 3
    html = f"""<html><head><title>T</title><style>p{{}}</style></head><body><script>"</p>"</script><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class=ad>Buy now!</div><article><h1>A &amp; B</h1><p>{prose}<p>Short <b>one</b>.<br>More&nbsp;text<ul><li>First<li>Second &lt;x&gt;</ul></article>
    <div id="comments"><p>{prose}</p></div><footer>&copy; 2020"""
    assert main_text(read_page(html), model) == "\n".join(["A & B", " ".join(prose.split()), "Short one. More text", "First", "Second <x>"])


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><style>p{}</style>",
        "<html><head><title>T</title></head><body><svg/>",
        "<html><head><title>T</title></head><body><math />",
        "<html><head><title>T</title></head><body><svg><title>S</title><path d=M0/></svg>",
    ],
)
def test_text_after_an_open_head_or_a_closed_drawing(model, start):
    prose = " ".join(["These are made-up words for a test, and they go on for a while."] * 3)
    assert main_text(read_page(f"{start}<article><p>{prose}</p></article>"), model) == prose


@pytest.mark.parametrize(
    "page",
    [
        "<body class=nav-open><article>{}</article>",
        "<body class=header-fixed><article>{}</article>",
        "<body><div class=with-sidebar><article>{}</article></div>",
        "<body><article class='post tag-news'>{}</article>",
        "<body><div class='menu-page'><h1>T</h1><article>{}</article></div>",
        "<body><form><select><option>One<option>Two</form><article>{}</article>",
        "<body><canvas><article>{}</article>",
        "<body><nav><noscript>Off</nav><article>{}</article>",
    ],
)
def test_ordinary_names_and_open_elements_lose_no_article(model, page):
    prose = " ".join(["These are made-up words for a test, and they go on for a while."] * 3)
    text = main_text(read_page(page.format(f"<p>{prose}</p>" * 6)), model).removeprefix("T\n")
    assert text == "\n".join([prose] * 6)


def test_time_does_not_grow_with_the_square_of_nesting(model):
    start = time.process_time()
    main_text(read_page("<div>" * 20_000 + "x" + "</section>" * 20_000), model)
    assert time.process_time() - start < 5


def test_tables_of_pages(spark, model):
    for scale in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_dir(scale)}/pages.parquet")
        got = extract_texts(pages, model).collect()
        assert len(got) == pages.count() and all(r.n_chars == len(r.text) for r in got)
        assert {r.page_id for r in got if not r.text} == {r.page_id for r in pages.where("html is null").collect()}
    made = [(1, None, None), (2, "u", ""), (3, "u", "<p><<<"), (None, "u", "plain"), (5, "u", "<div>" * 3000 + "x")]
    odd = spark.createDataFrame([(*r, "x") for r in made], "page_id long, url string, html string, text string")
    assert extract_texts(odd, model).count() == 5 and extract_texts(odd.limit(0), model).count() == 0
