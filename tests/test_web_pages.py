"""Reading saved listing pages."""

from html.parser import HTMLParser

import pytest

from shelfprice.sources.web_pages import _PageParser, parse_page

# Made up for the test: a listing page with two cards.
PAGE = """<!DOCTYPE html>
<html><head><title>Books &amp; more</title></head><body><div class="side_categories"><ul class="nav nav-list"><li>
<a href="all.html">Books</a><ul><li><a href="a_1/index.html"> Travel
 </a></li></ul></li></ul></div><div class="page-header"><h1>Travel &amp; maps</h1></div>
<article class="product_pod"><img src="1.jpg" alt="One"/><p class="star-rating Two"></p>
<h3><a href="one_1/index.html" title="One &amp; only">One...</a></h3><p class="price_color">&pound;5.10</p>
<p class="instock availability"><i></i> In stock </p></article>
<article class="product_pod"><h3><a href="two_2/index.html">Two <b>more</b></a></h3><p class="price_color">£7</p></article>
<ul><li class="next"><a href="page-2.html">next</a></li></ul></body></html>"""

# Markup in place of "<h1>", deliberately odd or broken.
ODD = ("<h1>", "<h1 id=x>", "<H1 title='a>b'>", "<h1><!-- <h1>no</h1> -->", "<h1>1 < 2 ", "<script>if (a<b) '<h1>'</script><h1>",
       "<h1><a href='?a=1&copy=2'>", "<h1><br/>&am", "<h1 a=\"1\"b>", "<!-- never closed <h1>", "<h1><script>x", "</h1 x><h1>")


def _read_by_html_parser(self, html):
    self.feed(html)
    self.finish()


@pytest.mark.parametrize("markup", ODD)
def test_pages_are_read_as_html_parser_reads_them(monkeypatch, markup):
    page = PAGE.replace("<h1>", markup)
    found = parse_page("https://shop.example/books/index.html", page)
    monkeypatch.setattr(_PageParser, "read", _read_by_html_parser)
    assert found == parse_page("https://shop.example/books/index.html", page)


def test_ordinary_tags_are_not_left_to_the_slower_parser(monkeypatch):
    pieces = []
    feed = HTMLParser.feed
    monkeypatch.setattr(HTMLParser, "feed", lambda self, piece: (pieces.append(piece), feed(self, piece)))
    page = parse_page("https://shop.example/books/index.html", PAGE)
    assert [(c["title"], c["price_text"]) for c in page["cards"]] == [("One & only", "£5.10"), ("Two more", "£7")]
    assert page["heading"] == "Travel & maps" and page["next_url"] == "https://shop.example/books/page-2.html"
    assert [p for p in pieces if p.strip()] == ["<!DOCTYPE html>", "<title>Books &amp; more</title>"]
