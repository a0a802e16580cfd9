"""Saved listing-site pages: HTML parsing, category links, crawl walk and robots rules.

HTML is parsed on the executors inside ``mapInArrow``, one page per row; the
page table is pruned to the columns the parser needs first.  One expression
finds ordinary tags, and the standard library's ``html.parser``, which takes
several times as long, reads all other markup.  Everything after parsing
(matching, walking, numbering) is plain DataFrame work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The parser runs inside Python workers; shipping this module by value means
# executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WANTED_CATEGORIES = ("Travel", "Mystery", "Poetry", "Science", "Business")
CRAWLER_AGENT = "price-collector"
PAGES_AT_ONCE = 100  # parsed pages that a task holds as Python objects

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_SPACES = re.compile(r"\s+")

# Elements whose content is text, whatever it looks like.
_TEXT_ONLY = "script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext"
_NAME, _VALUE = "[a-z][a-z0-9-]*", '[^"&]*(?:&(?:amp|lt|gt|quot|#39);[^"&]*)*'
_ATTRIBUTES = re.compile(rf'({_NAME})="({_VALUE})"', re.ASCII | re.IGNORECASE)
# An end tag, or a start tag with quoted attributes, and the text up to the next tag.
_ORDINARY = re.compile(
    rf'<(?:/([a-z][a-z0-9]*)|(?!(?:{_TEXT_ONLY})\b)([a-z][a-z0-9]*)((?:[ \t\n]+{_NAME}="{_VALUE}")*)[ \t\n]*(/?))>([^<]*)',
    re.ASCII | re.IGNORECASE)
# Any other piece of markup that is likely to be complete.
_OTHER = re.compile(rf"[^<]+|<({_TEXT_ONLY})\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>", re.ASCII | re.IGNORECASE | re.DOTALL)

_TEXT = pa.string()
_LINK = pa.struct({"position": pa.int32(), "name": _TEXT, "url": _TEXT})
_CARD = pa.struct({"card_no": pa.int32(), "title": _TEXT, "product_url": _TEXT, "price_text": _TEXT,
                   "availability_text": _TEXT, "rating_text": _TEXT, "image_url": _TEXT})
_PARSED = pa.schema({"landed_id": pa.int64(), "has_sidebar": pa.bool_(), "links": pa.list_(_LINK), "heading": _TEXT,
                     "next_url": _TEXT, "bad_cards": pa.int32(), "cards": pa.list_(_CARD)})
PARSED_SCHEMA = (
    "landed_id bigint, has_sidebar boolean, "
    "links array<struct<position:int, name:string, url:string>>, "
    "heading string, next_url string, bad_cards int, "
    "cards array<struct<card_no:int, title:string, product_url:string, price_text:string, "
    "availability_text:string, rating_text:string, image_url:string>>"
)


def _clean(text: str) -> str:
    return _SPACES.sub(" ", text).strip()


class _PageParser(HTMLParser):
    """Collects the sidebar links, heading, product cards and next link of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set[str]]] = []
        self.links: list[list[str]] = []
        self.has_sidebar = False
        self.heading: str | None = None
        self.next_href: str | None = None
        self.cards: list[dict] = []
        self.bad_cards = 0
        self._nav_depth: int | None = None      # depth of ul.nav-list inside div.side_categories
        self._sub_depth: int | None = None      # depth of the first nested list
        self._sub_done = False
        self._link: list[str] | None = None
        self._heading_parts: list[str] | None = None
        self._card: dict | None = None
        self._card_depth: int | None = None
        self._capture: str | None = None
        self._capture_depth: int | None = None
        self._h3_depth: int | None = None
        self._title_parts: list[str] | None = None

    def _inside(self, tag: str, cls: str | None = None) -> bool:
        return any(t == tag and (cls is None or cls in c) for t, c in self.stack)

    def read(self, html: str) -> None:
        """Handle a whole page, as ``feed`` and ``close`` would."""
        at = 0
        while at < len(html):
            if found := _ORDINARY.match(html, at):
                end, tag, attributes, closed, text = found.groups()
                if end:
                    self.handle_endtag(end.lower())
                else:
                    tag = tag.lower()
                    self._start(tag, {k.lower(): unescape(v) for k, v in _ATTRIBUTES.findall(attributes)}
                                if attributes else {})
                    if closed:
                        self.handle_endtag(tag)
                if text:
                    self.handle_data(unescape(text))
            elif found := _OTHER.match(html, at):
                self.feed(found.group())
                if self.rawdata or self.cdata_elem:  # it goes on after this piece
                    at = found.end()
                    break
            else:
                break
            at = found.end()
        self.feed(html[at:])
        self.finish()

    def handle_starttag(self, tag, attrs):
        self._start(tag, {k: (v or "") for k, v in attrs})

    def _start(self, tag: str, a: dict[str, str]) -> None:
        classes = set(a["class"].split()) if "class" in a else set()
        depth = len(self.stack)
        if tag == "ul" and self._nav_depth is None and "nav-list" in classes and self._inside("div", "side_categories"):
            self._nav_depth = depth
        elif (tag == "ul" and self._nav_depth is not None and self._sub_depth is None
              and not self._sub_done and depth > self._nav_depth):
            self._sub_depth = depth
            self.has_sidebar = True
        if tag == "a" and self._sub_depth is not None and depth > self._sub_depth and "href" in a \
                and self._inside("li"):
            self._link = [a["href"], ""]
        if tag == "h1" and self.heading is None and self._inside("div", "page-header"):
            self._heading_parts = []
        if tag == "article" and "product_pod" in classes and self._card is None:
            self._card = {"title": None, "href": None, "img": None, "price": "", "avail": "",
                          "rating": None, "has_link": False}
            self._card_depth = depth
        if self._card is not None:
            if tag == "h3" and self._h3_depth is None:
                self._h3_depth = depth
            elif tag == "a" and self._h3_depth is not None and "href" in a and not self._card["has_link"]:
                self._card["has_link"] = True
                self._card["href"] = a["href"]
                self._card["title"] = a.get("title") if "title" in a else None
                self._title_parts = []
            elif tag == "img" and self._card["img"] is None and "src" in a:
                self._card["img"] = a["src"]
            elif tag == "p" and "price_color" in classes and self._capture is None:
                self._capture, self._capture_depth = "price", depth
                self._card["price"] = ""
            elif tag == "p" and "availability" in classes and self._capture is None:
                self._capture, self._capture_depth = "avail", depth
                self._card["avail"] = ""
            elif tag == "p" and "star-rating" in classes and self._card["rating"] is None:
                others = [c for c in a.get("class", "").split() if c != "star-rating"]
                self._card["rating"] = others[0] if others else None
        if tag == "a" and "href" in a and self.next_href is None and self._inside("li", "next"):
            self.next_href = a["href"]
        if tag not in _VOID:
            self.stack.append((tag, classes))

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        if self.stack and self.stack[-1][0] == tag:
            self.stack.pop()
            self._close(len(self.stack), tag)
            return
        idx = None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                idx = i
                break
        if idx is None:
            return
        while len(self.stack) > idx:
            self._close(len(self.stack) - 1, self.stack.pop()[0])

    def _close(self, depth: int, tag: str):
        if tag == "a" and self._link is not None:
            self.links.append(self._link)
            self._link = None
        if tag == "a" and self._title_parts is not None:
            if self._card is not None and self._card["title"] is None:
                self._card["title"] = "".join(self._title_parts)
            self._title_parts = None
        if tag == "h1" and self._heading_parts is not None:
            self.heading = _clean("".join(self._heading_parts))
            self._heading_parts = None
        if self._capture is not None and depth == self._capture_depth:
            self._capture = None
        if tag == "h3" and depth == self._h3_depth:
            self._h3_depth = None
        if tag == "ul" and depth == self._sub_depth:
            self._sub_depth = None
            self._sub_done = True
        if tag == "ul" and depth == self._nav_depth:
            self._nav_depth = None
        if tag == "article" and depth == self._card_depth and self._card is not None:
            if self._card["has_link"]:
                self.cards.append(self._card)
            else:
                self.bad_cards += 1
            self._card = None
            self._card_depth = None

    def handle_data(self, data):
        if self._link is not None:
            self._link[1] += data
        if self._heading_parts is not None:
            self._heading_parts.append(data)
        if self._title_parts is not None:
            self._title_parts.append(data)
        if self._capture is not None and self._card is not None:
            self._card[self._capture] += data

    def finish(self):
        self.close()
        while self.stack:
            self._close(len(self.stack) - 1, self.stack.pop()[0])


def parse_page(url: str, html: str) -> dict:
    """Sidebar links, heading, next link and product cards of one saved page."""
    p = _PageParser()
    p.read(html or "")
    links = []
    for i, (href, text) in enumerate(p.links, start=1):
        name = _clean(text)
        if name:
            links.append({"position": i, "name": name, "url": urljoin(url, href)})
    cards = []
    for n, c in enumerate(p.cards, start=1):
        cards.append({
            "card_no": n,
            "title": _clean(c["title"] or ""),
            "product_url": urljoin(url, c["href"]),
            "price_text": _clean(c["price"]),
            "availability_text": _clean(c["avail"]),
            "rating_text": c["rating"],
            "image_url": urljoin(url, c["img"]) if c["img"] is not None else None,
        })
    return {
        "has_sidebar": p.has_sidebar,
        "links": links,
        "heading": p.heading,
        "next_url": urljoin(url, p.next_href) if p.next_href is not None else None,
        "bad_cards": p.bad_cards,
        "cards": cards,
    }


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"landed_id": page["landed_id"], **parse_page(page["url"], page["body"])} for page in pages],
                schema=_PARSED)


def web_pages(landed: DataFrame) -> DataFrame:
    """Saved web pages (not robots.txt) with their kind."""
    path = F.regexp_extract("url", r"^[A-Za-z]+://[^/]+(/[^?#]*)?", 1)
    return landed.filter((F.col("source") == "web") & ~F.col("url").endswith("/robots.txt")).select(
        "landed_id", "source", "pipeline_run_id", "source_run_id", "page_no", "url", "fetched_at",
        "http_status", "body",
        (path == "/index.html").alias("is_home"),
    )


def parse_web_pages(landed: DataFrame) -> DataFrame:
    """Every saved home or listing page with its parsed structure."""
    pages = web_pages(landed).filter(
        (F.col("http_status") == 200) & F.col("body").isNotNull()
        & (F.col("is_home") | F.col("page_no").isNotNull()))
    # Parsing is Python work per page; a table stored as one large row group would parse in one task.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pages.select("landed_id", "url", "body").repartition(tasks, "landed_id")
    parsed = spread.mapInArrow(_parse_batches, PARSED_SCHEMA)
    meta = pages.drop("body")
    return meta.join(parsed, ["landed_id"], "inner")


def extract_category_links(parsed: DataFrame) -> DataFrame:
    """Sidebar category names and absolute links of each home page; the last duplicate wins."""
    homes = parsed.filter(F.col("is_home"))
    links = homes.select("landed_id", "source_run_id", F.explode("links").alias("l")).select(
        "landed_id", "source_run_id", "l.position", "l.name", "l.url")
    return links.groupBy("landed_id", "source_run_id", "name").agg(
        F.min("position").alias("position"),
        F.max_by("url", "position").alias("url"),
    )


def select_categories(parsed: DataFrame, wanted: Sequence[str] = WANTED_CATEGORIES) -> DataFrame:
    """Match wanted names against each batch's sidebar, in the requested order."""
    homes = parsed.filter(F.col("is_home")).groupBy("source_run_id").agg(F.min("landed_id").alias("landed_id"))
    links = extract_category_links(parsed).join(homes, ["source_run_id", "landed_id"], "left_semi")
    want = F.array(*[F.struct(F.lit(i + 1).alias("seq"), F.lit(w).alias("wanted"))
                     for i, w in enumerate(wanted)])
    asked = homes.select("source_run_id", F.inline(want))
    matched = asked.join(
        links.select("source_run_id", F.col("name"), F.col("url"), "position", F.lower("name").alias("_k")),
        (asked["source_run_id"] == links["source_run_id"]) & (F.lower(asked["wanted"]) == F.col("_k")),
        "left",
    ).drop(links["source_run_id"])
    best = matched.groupBy("source_run_id", "seq", "wanted").agg(
        F.min_by(F.struct("name", "url"), "position").alias("m"))
    return best.select(
        "source_run_id", F.col("seq").cast("int"), "wanted",
        F.col("m.name").alias("name"), F.col("m.url").alias("url"),
        F.col("m.name").isNotNull().alias("found"),
    )


def walk_listing_pages(selected: DataFrame, parsed: DataFrame, max_pages: int = 3) -> DataFrame:
    """Follow next links from each found category's first page, up to the cap.

    One equi-join per step; the number of steps is the page cap.
    """
    listing = parsed.filter(F.col("page_no").isNotNull()).groupBy("source_run_id", "url").agg(
        F.min_by(F.struct("landed_id", "next_url"), "landed_id").alias("p"))
    listing = listing.select("source_run_id", "url", F.col("p.landed_id").alias("landed_id"),
                             F.col("p.next_url").alias("next_url"))
    start = selected.filter("found").select("source_run_id", "seq", F.col("name").alias("category"),
                                            F.col("url").alias("_want"))
    step = start.join(listing, (start["source_run_id"] == listing["source_run_id"])
                      & (start["_want"] == listing["url"]), "inner").select(
        start["source_run_id"], "seq", "category", "landed_id", "url", "next_url",
        F.lit(1).alias("page_index"))
    walked = [step]
    for i in range(2, max_pages + 1):
        nxt = listing.select(F.col("source_run_id").alias("_b"), F.col("url").alias("_u"),
                             F.col("landed_id").alias("_l"), F.col("next_url").alias("_n"))
        step = step.filter(F.col("next_url").isNotNull()).join(
            nxt, (F.col("source_run_id") == F.col("_b")) & (F.col("next_url") == F.col("_u")), "inner"
        ).select("source_run_id", "seq", "category", F.col("_l").alias("landed_id"),
                 F.col("_u").alias("url"), F.col("_n").alias("next_url"), F.lit(i).alias("page_index"))
        walked.append(step)
    out = walked[0]
    for w in walked[1:]:
        out = out.unionByName(w)
    return out.select("source_run_id", "seq", "category", F.col("page_index").cast("int"),
                      "landed_id", "url")


def extract_listings(parsed: DataFrame) -> DataFrame:
    """One row per product card of each listing page that has a heading."""
    pages = parsed.filter(F.col("page_no").isNotNull() & F.col("heading").isNotNull())
    return pages.select("landed_id", "source_run_id", "heading", F.explode("cards").alias("c")).select(
        "landed_id", "source_run_id", F.col("c.card_no").cast("int").alias("card_no"),
        F.col("c.title").alias("title"), F.col("c.product_url").alias("product_url"),
        F.col("c.price_text").alias("price_text"), F.col("c.availability_text").alias("availability_text"),
        F.col("c.rating_text").alias("rating_text"), F.col("c.image_url").alias("image_url"),
        F.col("heading").alias("category"))


def _decoded(path: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def robots_rules(robots: DataFrame, agent: str) -> DataFrame:
    """The rules for ``agent`` in each robots.txt (``source_run_id``, ``body``), in order: ``allow`` and ``path``.

    They are those of the first group that names the agent, or else of the first one for all
    agents.  A group is a run of User-agent lines and what follows up to the next such run.
    """
    lines = robots.select("source_run_id", F.posexplode(F.split("body", r"\r\n|\r|\n")).alias("line", "text"))
    parts = F.split(F.regexp_replace("text", "#.*", ""), ":", 2)
    lines = lines.select("source_run_id", "line", F.lower(F.trim(parts[0])).alias("field"),
                         F.trim(F.try_element_at(parts, F.lit(2))).alias("value"))
    lines = lines.filter(F.col("field").isin("user-agent", "allow", "disallow", "crawl-delay", "request-rate")
                         & F.col("value").isNotNull())
    order = Window.partitionBy("source_run_id").orderBy("line")
    names = F.col("field") == "user-agent"
    begins = names & (F.coalesce(F.lag("field").over(order), F.lit("")) != "user-agent")
    lines = lines.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(order))
    named = names & (F.col("value") != "*") & F.lit(agent.split("/")[0].lower()).contains(F.lower("value"))
    chosen = lines.groupBy("source_run_id").agg(F.coalesce(
        F.min(F.when(named, F.col("part"))), F.min(F.when(names & (F.col("value") == "*"), F.col("part")))).alias("part"))
    allow = (F.col("field") == "allow") | (F.col("value") == "")  # an empty Disallow allows everything
    rules = lines.filter(F.col("field").isin("allow", "disallow")).join(chosen, ["source_run_id", "part"])
    return rules.groupBy("source_run_id").agg(F.array_sort(F.collect_list(
        F.struct("line", allow.alias("allow"), _decoded(F.col("value")).alias("path")))).alias("rules"))


def flag_robots_allowed(landed: DataFrame, needed: DataFrame, agent: str = CRAWLER_AGENT) -> DataFrame:
    """Whether each needed URL (source_run_id, url) is allowed by its batch's robots.txt.

    A batch without a saved robots.txt has no restrictions.
    """
    robots = landed.filter((F.col("source") == "web") & F.col("url").endswith("/robots.txt")).groupBy(
        "source_run_id").agg(F.min_by(F.struct("http_status", "body"), "landed_id").alias("r")).select(
        "source_run_id", "r.*")
    rules = robots_rules(robots.filter("http_status = 200 AND body IS NOT NULL"), agent)
    joined = needed.select("source_run_id", "url").distinct().join(robots, ["source_run_id"], "left").join(
        rules, ["source_run_id"], "left")
    path = F.regexp_replace("url", "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    path = _decoded(F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))
    first = F.try_element_at(F.filter("rules", lambda rule: (rule["path"] == "*") | path.startswith(rule["path"])), F.lit(1))
    status = F.col("http_status")
    return joined.select(
        "source_run_id", "url",
        F.when(status.isNull() | status.isin(404, 410), True)
        .when((status != 200) | F.col("body").isNull(), False)
        .otherwise(F.coalesce(first["allow"], F.lit(True))).alias("allowed"))
