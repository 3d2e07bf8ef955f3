"""The page extractor on pages made up for the tests."""

import random

import numpy as np
import pytest

from panelkit.llm import recurrent
from panelkit.llm.queries import extract_articles
from panelkit.llm.webpages import extract_text, read_blocks, train_extractor


def _words(rng, least, most):
    return " ".join(rng.choice(["on", "river", "stone", "été", "green", "of", "under", "bridge."]) for _ in range(rng.randint(least, most)))


def _marked(rng):
    """A page whose article is an element, and its text."""
    texts = [_words(rng, 3, 8)] + [_words(rng, 10, 60) for _ in range(rng.randint(1, 8))]
    menu = "".join(f'<li><a href="/{i}">{_words(rng, 1, 2)}</a></li>' for i in range(5))
    page = (f"<html><head><title>{texts[0]}</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{_words(rng, 3, 20)}</div>"
            f"<article><h1>{texts[0]}</h1>{''.join(f'<p>{t}' for t in texts[1:])}</article><footer>&copy; {_words(rng, 2, 6)}</footer>")
    return page, "\n\n".join(texts)


def _plain(rng):
    """A page of divisions only, with comments and a form."""
    texts = [_words(rng, 10, 60) for _ in range(rng.randint(2, 8))]
    menu = "".join(f"<li><a href='/{i}'>{_words(rng, 1, 2)}</a></li>" for i in range(4))
    page = (f"<div class='cookie-notice'>{_words(rng, 5, 9)}</div><div id=header>{_words(rng, 1, 4)}</div><ul class=menu>{menu}</ul>"
            f"<div class='post'>{''.join(f'<p>{t}</p>' for t in texts)}</div><div class='comments'><p>{_words(rng, 5, 40)}</p><p>{_words(rng, 5, 40)}</p></div>"
            f"<form><div>{_words(rng, 1, 3)}</div><textarea>write</textarea></form><div class=footer>{_words(rng, 2, 6)}</div>")
    return page, "\n\n".join(texts)


def test_blocks():
    page = ("<!DOCTYPE html><title>no</title><script>var t='</p>';</script><p class='a-b c'>one\n <b>t&#119;o</b> &amp;<br>three<p>four <a>five</a>"
            "<ul><li>x<li>y</ul><!-- no --><table><tr><td>1<td>2</table>six")
    got = read_blocks(page)
    assert [t for _, t, _ in got] == ["one two & three", "four five", "x", "y", "1", "2", "six"]
    assert got[0][0] == ("p", ".a", ".b", ".c")
    assert [n for *_, n in got[:3]] == [0, 4, 0] and got[3][0] == ("ul", "li") and got[6][0] == ()
    assert read_blocks(None) == read_blocks("") == read_blocks("<div><p></p>") == []
    assert [t for _, t, _ in read_blocks("</p>a</div><p>b < c")] == ["a", "b < c"]
    assert read_blocks("<p>" + "x y  " * 100_000)[0][1] == "x y " * 99_999 + "x y"


def test_slopes():
    """Backpropagation agrees with small changes of the recurrent weights, for sequences of unequal length."""
    rng = np.random.default_rng(0)
    n = recurrent.HIDDEN
    z, u, goal = rng.normal(size=(5, 3, 4 * n)), rng.normal(size=(n, 4 * n)) / 4, rng.normal(size=(5, 3, n))
    _, states = recurrent._run(z, u)
    dz, du = recurrent._run_back(goal, states, u)
    value = lambda z, u: (recurrent._run(z, u)[0] * goal).sum()
    for at in [(0, 0), (3, n + 1), (n - 1, 4 * n - 1)]:
        step = np.zeros_like(u)
        step[at] = 1e-6
        assert (value(z, u + step) - value(z, u - step)) / 2e-6 == pytest.approx(du[at], rel=1e-4, abs=1e-6)
    step = np.zeros_like(z)
    step[1, 2, 5] = 1e-6
    assert (value(z + step, u) - value(z - step, u)) / 2e-6 == pytest.approx(dz[1, 2, 5], rel=1e-4, abs=1e-6)


def test_labels_do_not_depend_on_the_group(monkeypatch):
    rng = np.random.default_rng(1)
    make = lambda size: (rng.normal(size=(size, 4)), rng.integers(0, 2, size))
    model = recurrent.fit([make(s) for s in (3, 1, 9)])
    x, lengths = rng.normal(size=(31, 4)), [4, 0, 20, 1, 6]
    together = recurrent.label(model, x, lengths)
    monkeypatch.setattr(recurrent, "PADDED", 1)
    np.testing.assert_allclose(recurrent.label(model, x, lengths), together)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    pages = [_marked(rng)[0] for _ in range(150)]
    return train_extractor(spark.createDataFrame([(p,) for p in pages], "html string"))


def test_unseen_pages(spark, model):
    """Every page in known markup comes out whole; of pages in other markup, nearly all blocks are right."""
    rng = random.Random(9)
    pages = [(i, *(_marked if i < 60 else _plain)(rng), "x") for i in range(120)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, "page_id long, html string, text string, url string").repartition(3), model).collect()}
    assert all(got[i].main_text == text for i, _, text, _ in pages[:60])
    wrong = sum(len(set(got[i].main_text.split("\n\n")) ^ set(text.split("\n\n"))) for i, _, text, _ in pages[60:])
    assert wrong <= 0.05 * sum(len(text.split("\n\n")) for _, _, text, _ in pages[60:])


def test_odd_pages(spark, model):
    rows = spark.createDataFrame([(None,), ("",), ("<html>",), ("<script>x",)], "html string")
    assert [r.main_text for r in extract_text(rows, model).collect()] == [""] * 4
    assert train_extractor(rows) is None and train_extractor(rows.where("false")) is None
    assert extract_text(rows.where("false"), None).count() == 0


def test_job(spark, tmp_path):
    rng = random.Random(6)
    pages = [_marked(rng) for _ in range(120)]
    rows = [(i, f"u{i}", p) for i, (p, _) in enumerate(pages)] + [(120, None, None), (0, "u0", pages[0][0])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = extract_articles(spark, str(tmp_path)).collect()
    want = [(i, f"u{i}", t, len(t)) for i, (_, t) in enumerate(pages)] + [(120, None, "", 0), (0, "u0", pages[0][1], len(pages[0][1]))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
