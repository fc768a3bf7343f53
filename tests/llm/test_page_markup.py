"""Main text of valid but untidy HTML: end tags left out, and side matter with compound names."""

import time

import pytest

from ebbflow.llm.pages import page_lines


def text(html):
    lines = page_lines(html)
    return [line for line, article in lines if article or not any(a for _, a in lines)]


@pytest.mark.parametrize(("html", "lines"), [
    ("<article><ul><li class=ad>buy<li>main point</ul><p>end</p></article>", ["main point", "end"]),
    ("<td class=ad>buy<td>cell", ["cell"]),
    ("<article><table><tr class=promo><td>buy<tr><td>a<th>b</table>c", ["a", "b", "c"]),
    ("<article><table><tr><td class=ad><table><tr><td>x<td>y</table><td>kept</table>", ["kept"]),
    ("<article><dl><dt>a<dd class=promo>b<dt>c<dd>d</dl>e", ["a", "c", "d", "e"]),
    ("<article><ul><li>a<ul><li class=share>b</ul>c<li>d</ul>", ["a", "c", "d"]),
    ("<article><p class=ad>buy<p>kept<table><tr><td><div>x</div>y</table>", ["kept", "x", "y"]),
])
def test_elements_end_where_the_next_one_implies_it(html, lines):
    assert text(html) == lines


@pytest.mark.parametrize(("name", "side"), [
    *((n, True) for n in """comment-list comments-area user-comments site-menu sidebar-left cookie-bar newsletter-signup
                            ad-1 related-posts comment-body sidebar-content""".split()),
    *((n, False) for n in "content-sidebar-wrap elementor-widget has-sidebar article-content advice commentary".split())])
def test_compound_names_of_side_matter(name, side):
    html = f"<article><p>one</p><div class='x {name}'><p>two</p></div><p>three</p></article>"
    assert text(html) == ["one", "three"] if side else ["one", "two", "three"]


@pytest.mark.parametrize("pieces", [("<ul>", "<li>x"), ("<b>" * 50_000, "<li>x</li>"), ("", "<ul><li>x"), ("<table>", "<tr><td>x")])
def test_time_grows_with_the_number_of_open_elements(pieces):
    def seconds(n):
        start = time.process_time()
        assert len(text("<article>" + pieces[0] + pieces[1] * n)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 12 * seconds(20_000)
