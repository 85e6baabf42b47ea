"""Main text of web pages, from the container that a host's pages agree on.

Pages of a host share a template. Each page votes for its article or, without
one, for the container that holds most of its text outside links and page
furniture; containers are named by their path of tags and classes, without
numbers, so that they compare between pages. The path with the most votes is the
host's.

An article with most of the text up to its own end is the page's text: what
follows it, however long, is comments or further reading. Other pages keep all
their text but links: what stands in the host's container, and what stands
beside it, unless it is mostly link text or its container is so on the host's
pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from . import textblocks as tb
from .tables import join_checked, schema_with
from .url_rules import url_parts

ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
#: Comments, elements whose content isn't markup, and single tags. A "<" outside
#: quotes ends an unclosed tag, so that no part of a page is searched twice.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|template|noscript|svg|iframe|title)\b(?:{ATTRIBUTES}>|[^<>]*+>).*?(?:</(?P=raw)\s*>|\Z)"""
    rf"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})>|<[!?][^<>]*+>""", re.I | re.S)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = frozenset("body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that hold text rather than other blocks.
PROSE = HEADINGS | frozenset("p li dt dd blockquote pre figcaption".split())
BLOCKS = CONTAINERS | PROSE | frozenset(
    "html head ul ol dl table thead tbody tfoot tr th caption figure address hr nav header footer aside form fieldset details summary".split())
NO_CONTENT = frozenset("br hr img input meta link area base col embed source track wbr".split())
FURNITURE_TAGS = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in classes, ids and roles of what isn't the article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget)(?:$|[\s_-])", re.I)
#: Names that say what stands beside the article: "has-sidebar", "content-with-banner".
BESIDE = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.I)
#: Furniture that is other people's text, and furniture that is never the article.
#: The other words also name layouts, with the article inside.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])", re.I)
NOTICES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|cookies?|consent|modal|newsletter|notices?|popup|promo\w*|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
#: A page's container holds at least this share of its text.
MAIN_SHARE = 0.6
#: An article with less of a page's text is a teaser, unless the host's pages agree on it.
TEASER_SHARE = 0.1
#: Containers nested deeper count as the one at this depth.
MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Container:
    """A path of tags and classes on a page. ``key`` is the same on every page;
    a container has a greater ``number`` than those around it."""
    number: int
    key: int
    parent: Container | None
    depth: int
    #: The outermost article around it, or itself.
    article: Container | None


Block = tuple[Container, str, int]


def furniture_rank(tag: str, names: str, in_article: bool = False) -> int | None:
    """None for an element that isn't furniture by its names; else 0 if they may
    name a layout, 1 for other people's text, 2 for notices and adverts. Text of
    an article is furniture only if one of its names says just that it is an advert
    or notice: "ad", not "ad-hoc" or "share-price"."""
    if tag in ("html", "body", "main") or not names:
        return None
    if in_article and (tag in PROSE or tag not in BLOCKS):
        return 2 if any((m := NOTICES.match(name)) and m[0] == name for name in names.split()) else None
    if not FURNITURE.search(names := BESIDE.sub("", names)):
        return None
    rank = 2 if NOTICES.search(names) else 1 if REPLIES.search(names) else 0
    return rank if tag != "article" else 0 if rank else None


def outside_furniture(blocks: list[Block], places: list[int], around: list[int], ranks: list[int]) -> list[Block]:
    """The blocks that aren't in furniture. ``places`` has the innermost element
    named as such for each, or -1; ``around`` the next one outwards; ``ranks`` the
    greatest rank up to there. One with most of the page's text isn't furniture.
    Replies count as the page's text only where there is no other."""
    for most in (0, 1):
        usable = [(block, e) for block, e in zip(blocks, places) if e < 0 or ranks[e] <= most]
        held = [0] * len(ranks)
        total = 0
        for (_, text, linked), e in usable:
            size = max(len(text) - 2 * linked, 0)
            total += size
            if e >= 0:
                held[e] += size
        for e in range(len(held) - 1, -1, -1):
            if around[e] >= 0:
                held[around[e]] += held[e]
        stays = []
        for e, size in enumerate(held):
            stays.append(size >= MAIN_SHARE * max(total, 1) and (around[e] < 0 or stays[around[e]]))
        if kept := [block for block, e in usable if e < 0 or stays[e]]:
            return kept
    return []


def text_blocks(html: str) -> list[Block]:
    """Blocks of text outside page furniture, in page order: the container, the
    text, and how many raw characters of it are link text. The time grows with the
    length of the page, however its tags are nested or left open."""
    out: list[Block] = []
    places: list[int] = []
    around: list[int] = []
    ranks: list[int] = []
    parts: list[str] = []
    root = Container(0, 0, None, 0, None)
    known: dict[tuple[int, str], Container] = {}
    # With container, skipping, in a link and furniture around as they were before.
    open_tags: list[tuple[str, Container, int, bool, int]] = []
    open_at: dict[str, list[int]] = defaultdict(list)
    open_blocks: list[int] = []
    # Skipping is 1 in an article's own header, whose headings stay, and 2 in other furniture.
    here, skipping, in_link, place, linked, last = root, 0, False, -1, 0, 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            out.append((here, text, linked))
            places.append(place)
        parts.clear()

    for m in MARKUP.finditer(html):
        if m.start() > last and not skipping:
            parts.append(html[last:m.start()])
            linked += in_link * (m.start() - last)
        last = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BLOCKS:
            end_block()
            linked = 0
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in NO_CONTENT:
            continue
        close = tag
        if not m["end"]:
            # A new block ends an open paragraph, a new list item or cell the one before it.
            close = tag if tag in ("li", "td", "th", "tr", "dt", "dd", "option") else "p" if tag in BLOCKS else ""
        # Only the end of a block closes blocks inside it.
        if (at := open_at.get(close)) and (open_blocks[-1:] <= at[-1:] or (close in BLOCKS and m["end"])):
            i = at[-1]
            _, here, skipping, in_link, place = open_tags[i]
            for name, *_ in reversed(open_tags[i:]):
                open_at[name].pop()
                if name in BLOCKS:
                    open_blocks.pop()
            del open_tags[i:]
        if m["end"]:
            continue
        open_at[tag].append(len(open_tags))
        if tag in BLOCKS:
            open_blocks.append(len(open_tags))
        open_tags.append((tag, here, skipping, in_link, place))
        names = " ".join(a or b or c for a, b, c in CLASS.findall(m["attributes"])) if m["attributes"] else ""
        rank = furniture_rank(tag, names, here.article is not None)
        if tag in FURNITURE_TAGS or (rank is not None and tag not in BLOCKS):
            skipping = max(skipping, 1 if tag == "header" and here.article else 2)
        elif tag in HEADINGS and skipping == 1:
            skipping = 0
        if rank is not None and not skipping:
            around.append(place)
            ranks.append(max(rank, ranks[place] if place >= 0 else 0))
            place = len(ranks) - 1
        in_link = in_link or tag == "a"
        if tag in CONTAINERS and here.depth < MAX_DEPTH:
            name = ".".join([tag, *re.sub(r"\d+", "", names).split()])
            if (here.number, name) not in known:
                key = int.from_bytes(blake2b(f"{here.key}/{name}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                inner = known[here.number, name] = Container(len(known) + 1, key, here, here.depth + 1, here.article)
                if tag == "article" and not here.article:
                    inner.article = inner
            here = known[here.number, name]
    if not skipping:
        parts.append(html[last:])
    end_block()
    return outside_furniture(out, places, around, ranks)


def containers(blocks: list[Block]) -> list[Container]:
    """The containers around the blocks, each after those around it."""
    found: dict[int, Container] = {}
    for c, _, _ in blocks:
        while c and c.number not in found:
            found[c.number] = c
            c = c.parent
    return [found[n] for n in sorted(found)]


def added_up(blocks: list[Block], *measures) -> dict[Container, list[int]]:
    """Sums of the measures of text and link text over all that a container holds."""
    order = containers(blocks)
    held = {c: [0] * len(measures) for c in order}
    for c, text, linked in blocks:
        for i, measure in enumerate(measures):
            held[c][i] += measure(text, linked)
    for c in reversed(order):
        if c.parent:
            held[c.parent] = [a + b for a, b in zip(held[c.parent], held[c])]
    return held


def unlinked(text: str, linked: int) -> int:
    return max(len(text) - 2 * linked, 0)


def main_article(blocks: list[Block], agreed: int | None = None) -> tuple[Container | None, int]:
    """The article with the most text among those that hold most of the text up to
    their own end, and its size. The host's agreed one comes first."""
    held: dict[Container, int] = defaultdict(int)
    up_to: dict[Container, int] = {}
    total = 0
    for c, text, linked in blocks:
        size = unlinked(text, linked)
        total += size
        if c.article:
            held[c.article] += size
            up_to[c.article] = total
    fit = [(a.key == agreed, n, -a.number, a) for a, n in held.items()
           if n and n >= MAIN_SHARE * up_to[a] and (a.key == agreed or n >= TEASER_SHARE * total)]
    _, size, _, article = max(fit, default=(False, 0, 0, None), key=lambda x: x[:3])
    return article, size


def main_container(blocks: list[Block]) -> tuple[Container | None, int]:
    """The page's article or, without one, the innermost container with most of
    the text; and its size. A container inside an article stands for the whole
    article, so that headings and paragraphs beside it stay."""
    article, size = main_article(blocks)
    if article or not blocks:
        return article, size
    held = {c: n for c, (n,) in added_up(blocks, unlinked).items()}
    total = max(held.values())
    main = max((c for c, n in held.items() if n >= MAIN_SHARE * total), key=lambda c: (c.depth, -c.number))
    main = main.article or main
    return main, held[main]


def page_text(blocks: list[Block], agreed: int | None, link_lists: list[int]) -> str:
    """Text of a page from its blocks and the keys of the host's container and of
    the host's containers of links."""
    links, inside = set(link_lists), {None: (False, False)}
    article, _ = main_article(blocks, agreed)
    if article:
        return "\n".join(text for c, text, _ in blocks if c.article is article)
    order = containers(blocks)
    if agreed not in {c.key for c in order}:
        own, _ = main_container(blocks)
        agreed = own.key if own else None
    for c in order:
        main, beside = inside[c.parent]
        inside[c] = main or c.key == agreed, beside or c.key in links
    return "\n".join(text for c, text, linked in blocks if inside[c][0] or not (inside[c][1] or 2 * linked >= len(text)))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with ``size`` and the ``keys`` down to it for each page's choice, and one
    for each container of a host's pages with its text, its link text and the
    number of pages."""
    for block in tb.blocks(batches, "html"):
        votes, held = [], defaultdict(lambda: [0, 0, 0])
        for host, html in zip(block.column("_host").to_pylist(), block.column("html").to_pylist()):
            blocks = text_blocks(html or "")
            main, size = main_container(blocks)
            if size:
                keys, c = [], main
                while c:
                    keys.append(c.key)
                    c = c.parent
                votes.append((host, main.key, keys, size, None, None, None))
            sums = added_up(blocks, lambda text, _: len(text), lambda text, linked: min(linked, len(text)))
            for c, (n_chars, linked) in sums.items():
                if c.parent:
                    total = held[host, c.key]
                    total[0] += n_chars
                    total[1] += linked
                    total[2] += 1
        rows = votes + [(host, key, None, None, *sums) for (host, key), sums in held.items()]
        kinds = [pa.string(), pa.int64(), pa.list_(pa.int64())] + [pa.int64()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                                         names=["_host", "key", "keys", "size", "n_chars", "linked", "n_pages"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches, "html"):
        texts = []
        for html, agreed, links in zip(*(block.column(c).to_pylist() for c in ("html", "_main", "_links"))):
            texts.append(page_text(text_blocks(html or ""), agreed, links or []))
        yield tb.with_columns(block, {"text": pa.array(texts, pa.string())})


def host_containers(pages: DataFrame) -> DataFrame:
    """``(_host, _main, _links)``: the container that most pages of a host chose,
    among equals the one with more text; and the containers on at least a
    hundredth of its pages whose text is at least half link text, without those
    around the chosen one. So a host's list follows its template, not its pages."""
    votes = checkpointed(
        pages.select("_host", "html")
        .mapInArrow(_vote, "_host string, key long, keys array<long>, size long, n_chars long, linked long, n_pages long")
        .groupBy("_host", "key")
        .agg(F.count("size").alias("n"), F.sum("size").alias("size"), F.first("keys", ignorenulls=True).alias("keys"),
             F.sum("n_pages").alias("n_pages"), (2 * F.sum("linked") >= F.sum("n_chars")).alias("links")))
    hosts = votes.where("n > 0").groupBy("_host").agg(
        F.max_by(F.struct("key", "keys"), F.struct("n", "size", "key")).alias("_chosen"), F.sum("n").alias("_n"))
    lists = (join_checked(votes.where("links").select("_host", "key", "n_pages"), hosts, "_host", "inner")
             .where((100 * F.col("n_pages") >= F.col("_n")) & ~F.array_contains("_chosen.keys", F.col("key")))
             .groupBy("_host").agg(F.collect_list("key").alias("_links")))
    return hosts.join(lists, "_host", "left").select("_host", F.col("_chosen.key").alias("_main"), "_links")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the article's ``text`` instead of ``html``.

    Menus, lists of links, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out; headings in an article's own header stay. Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds. Null and empty pages have an empty text.
    Unclosed tags count as text. An existing ``text`` is replaced.
    """
    pages = pages.drop("text", "_host", "_main", "_links").withColumn("_host", url_parts(F.col("url"))[0])
    joined = join_checked(pages, host_containers(pages), "_host")
    return joined.mapInArrow(_extract, schema_with(joined, "text string")).drop("html", "_host", "_main", "_links")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
