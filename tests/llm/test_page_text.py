"""Main text of small pages; sites and their texts are made up for the test."""

import random

import pytest

from pipeworks.llm import page_text

PAGES = "page_id long, url string, html string, host string, text string, main int"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(n))


def texts(spark, pages):
    rows = [(i, url, html, "", "", 0) for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, PAGES)).collect()}


@pytest.mark.parametrize("html, wanted", [
    (None, ""), ("", ""), ("just  text", "just text"), ("<p>a &amp; b&nbsp;<br>c", "a & b c"),
    ("<nav>x</nav><article><h1>T</h1><p><b>one<br><p>t<i>w</i>o\n</article>late<footer>y", "T\none\ntwo"),
    ("<body><script>var t='</p><article>'</script><!-- <p>no --><p title='a > b'>yes</p><style>p{}", "yes"),
    ("<main><header><h1>Head</h1><p>By me</p></header><p>x</p><div class='post-comments'><p>first!</p></div></main>", "Head\nx"),
    ("<div id=cookie-notice>ok?</div><div class='page has-sidebar'><form>q</form><ul><li>1<li>2</ul></div>", "1\n2"),
    ("<article><p>a</p></div></span></p></article>", "a"), ("<article><p>a < b</p><p>\"c\"", "a < b\n\"c\""),
])
def test_single_pages(html, wanted):
    assert page_text.main_text(html, [], None) == wanted


def test_template_finds_unnamed_main_element(spark):
    """A site whose elements have meaningless names, with a line that all its pages share."""
    pages, wanted = [], []
    for i in range(14):
        body = [words(100 * i + j, 30) for j in range(1 + i % 4)]
        menu = "".join(f"<li><a href=/{j}>{words(j + i, 1)}</a></li>" for j in range(5))
        html = (f"<html><body><div class=q1><ul>{menu}</ul></div><div class=q2><p>Read more on our site</p>"
                + "".join(f"<p>{p}</p>" for p in body) + f"</div><div class=q3>{words(i, 3)}</div></body></html>")
        pages.append(("http://Made-up.example/%d" % i, html))
        wanted.append("\n".join(body))
    pages += [pages[0], (None, "<p>no host</p>"), ("http://made-up.example/x", None), ("http://other.example", pages[0][1])]
    got = texts(spark, pages)
    assert [got[i] for i in range(14)] == wanted
    assert got[14] == wanted[0] and got[15] == "no host" and got[16] == ""
    assert got[17].endswith(words(0, 3))


def test_copies_of_one_page_are_no_template(spark):
    page = "<article><h1>Title</h1><p>Same text</p></article>"
    assert set(texts(spark, [(f"http://a.example/{i}", page) for i in range(20)]).values()) == {"Title\nSame text"}


def test_broken_markup_takes_linear_time():
    for unit in ("<a \"", "<!--", "<script>", "<p class='", "<", "</", "<div>"):
        page_text.main_text(unit * 20_000, [], None)


def test_empty_table(spark):
    assert texts(spark, []) == {}
