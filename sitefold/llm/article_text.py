"""The main text of web pages, found by the density of text in their elements.

A page is read into a tree of elements. Menus, adverts, forms and other parts that say by their element,
class or role what they are don't belong to the article. Of the rest, each element gets a composite text
density: characters per tag, more for text outside links than for text in them. The element whose
children have the highest sum of densities holds the article. Where nothing marks the article's bounds,
the lowest density on the way from there to the body is the threshold for what else belongs to it.

Spark hands out the pages; each is read by itself, in time that grows with its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sitefold.llm.words import slices

# Elements that flow within a line; all others start and end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that show nothing, and so don't part the text around them.
UNSEEN = frozenset("script style template".split())
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never part of an article.
OUTSIDE = frozenset("head script style title template noscript iframe object embed svg canvas audio video map nav aside "
                    "footer menu dialog button select option textarea input datalist noembed noframes".split())
# Roles of parts around the article.
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar "
                          "toolbar".split())
# Words in classes and ids that name parts around the article.
OUTSIDE_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription paywall menu nav "
    "navbar navigation breadcrumb breadcrumbs pager pagination sidebar footer share sharing social related recommended "
    "recommendations comment comments commentlist respond replies disqus widget widgets login signup search toolbar "
    "masthead copyright disclaimer".split())
# Elements that hold a page's own article, best first.
ARTICLE = ("article", "main")
# Elements that are menus if most of their text is in links, where nothing marks the article's bounds.
LISTS = frozenset("ul ol dl div table section".split())
# An open element on the left ends where one of those on the right begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "option": {"option"}}

_TAG = re.compile(r"<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"(?:^|\s)(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_ROLE = re.compile(r"(?:^|\s)role\s*=\s*[\"']?\s*([a-z]+)", re.I)
_SPACED = re.compile(r"[^a-z]+")


class Page(NamedTuple):
    """Elements in page order (parents before children), and the texts between tags."""

    parents: list[int]
    tags: list[str]
    outside: list[bool]                   # element is marked as no part of the article
    texts: list[tuple[int, int, str]]     # element, block and characters


def _marked(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it isn't part of the article."""
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main", "h1"):
        return False
    role = _ROLE.search(attributes)
    if role and role[1].lower() in OUTSIDE_ROLES:
        return True
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = _SPACED.split(name)
            # "with-sidebar" tells about the page around, not about this element
            if parts[0] not in ("has", "with", "no", "without", "is") and not OUTSIDE_NAMES.isdisjoint(parts):
                return True
    return False


def read_page(html: str) -> Page:
    """Tags and texts of a page; a tag that is cut off at the end is left out, as browsers do."""
    page = Page([-1], ["html"], [False], [])
    stack, opened = [0], Counter()
    block = position = 0

    def close(tag: str) -> None:
        while True:
            gone = page.tags[stack.pop()]
            opened[gone] -= 1
            if gone == tag:
                return

    def within(tag: str, bounds: tuple[str, ...]) -> bool:
        """Whether ``tag`` is open, and nearer than any of ``bounds``."""
        if not opened[tag]:
            return False
        for node in reversed(stack):
            if page.tags[node] == tag:
                return True
            if page.tags[node] in bounds:
                return False
        return False

    while position < len(html):
        at = html.find("<", position)
        text = html[position:at] if at >= 0 else html[position:]
        if text:
            page.texts.append((stack[-1], block, unescape(text) if "&" in text else text))
        if at < 0:
            break
        following = html[at + 1:at + 2]
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            position = end + 3 if end >= 0 else len(html)
        elif following == "/" or following in "!?" and following:
            end = html.find(">", at)
            position = end + 1 if end >= 0 else len(html)
            tag = html[at + 2:end].split(None, 1)[0].lower() if following == "/" and html[at + 2:end].strip() else ""
            if tag in INLINE:
                for node in reversed(stack):  # an inline element doesn't end the block around it
                    if page.tags[node] == tag:
                        close(tag)
                    if page.tags[node] not in INLINE or page.tags[node] == tag:
                        break
            elif tag:
                block += tag not in UNSEEN
                if opened[tag]:
                    close(tag)
        elif following.isascii() and following.isalpha():
            found = _TAG.match(html, at)
            if not found:
                break
            position = found.end()
            tag, attributes = (found[1] or found[3]).lower(), found[2] or found[4] or ""
            if tag in ("html", "body") and opened[tag]:
                continue
            if tag not in INLINE and tag not in UNSEEN:
                block += 1
                if within("p", ("td", "th", "button", "div", "section", "article", "li", "blockquote")):
                    close("p")
            for open_tag, next_tags in ENDS_AT.items():
                if tag in next_tags and within(open_tag, ("ul", "ol", "dl", "table", "select")):
                    close(open_tag)
            node = len(page.tags)
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.outside.append(_marked(tag, attributes, bool(opened["article"] or opened["main"])))
            if tag in RAW:
                end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, position)
                position = end.start() if end else len(html)
            if tag == "br":
                page.texts.append((stack[-1], block, " "))
            if tag not in EMPTY:
                stack.append(node)
                opened[tag] += 1
        else:
            page.texts.append((stack[-1], block, "<"))
            position = at + 1
    return page


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_share: float) -> float:
    """Composite text density: characters per tag, by how much of the text and of the tags are links."""
    if not chars:
        return 0.0
    links, plain = max(1, link_chars), max(1, chars - link_chars)
    base = log(chars * link_chars / plain + page_share * chars + e)
    return chars / max(1, tags) * log(chars / links * max(1, tags) / max(1, link_tags) + 1) / log(base + 1)


def _article_nodes(page: Page) -> list[bool]:
    """For every element whether its text belongs to the article."""
    n, parents, tags = len(page.tags), page.parents, page.tags
    holds = [t in ARTICLE or t == "h1" for t in tags]
    for k in range(n - 1, 0, -1):
        holds[parents[k]] |= holds[k]
    out, linked = [False] * n, [False] * n
    for k in range(n):
        above = parents[k] if k else 0
        # Some pages are one large form; others have a form beside the article.
        out[k] = out[above] or page.outside[k] or (tags[k] == "form" and not holds[k])
        linked[k] = linked[above] or tags[k] == "a"
    chars, link_chars, count, links = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, text in page.texts:
        if not out[node]:
            length = len(text) - text.count(" ")
            chars[node] += length
            link_chars[node] += length * linked[node]
    for k in range(n - 1, 0, -1):
        if not out[k]:
            above = parents[k]
            chars[above] += chars[k]
            link_chars[above] += link_chars[k]
            count[above] += count[k] + 1
            links[above] += links[k] + (tags[k] == "a")
    share = link_chars[0] / max(1, chars[0])
    density = [_density(*values, share) for values in zip(chars, count, link_chars, links)]
    sums = [0.0] * n
    for k in range(1, n):
        if not out[k]:
            sums[parents[k]] += density[k]
    menus = [False] * n
    for name in ARTICLE:
        marked = [k for k in range(n) if tags[k] == name and chars[k] and not out[k]]
        if marked:
            best, chosen = max(marked, key=lambda k: (sums[k] + density[k], -k)), []
            break
    else:
        best = max((k for k in range(n) if not out[k]), key=lambda k: (sums[k], -k))
        way = [best]
        while way[-1]:
            way.append(parents[way[-1]])
        threshold, on_way = min(density[k] for k in way), set(way[1:])
        chosen = [k for k in range(1, n) if parents[k] in on_way and k not in on_way and k != best
                  and (density[k] >= threshold or tags[k] in ("h1", "h2")) and 2 * link_chars[k] <= chars[k]]
        menus = [tags[k] in LISTS and links[k] > 1 and 2 * link_chars[k] > chars[k] for k in range(n)]
        for node, _, text in page.texts:  # text right beside the article's elements
            if node in on_way and text.strip():
                chosen.append(-node - 1)
    kept, wanted = [False] * n, {best, *chosen}
    for k in range(n):
        kept[k] = not out[k] and not menus[k] and (k in wanted or (k > 0 and kept[parents[k]]) or -k - 1 in wanted)
    return kept


def article_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line, with single spaces in them."""
    page = read_page(html or "")
    kept = _article_nodes(page)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_articles(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url"),
                     html_column: str = "html") -> DataFrame:
    """``columns`` of every page, and the ``text`` of its article.

    A page that is null or empty or has no article has an empty text. Pages are read whole, however long,
    and repeated rows are read each by itself. Other columns are left out.
    """
    kept = [pages[f"`{c}`"].alias(f"c{k}") for k, c in enumerate(columns)]
    rows = pages.select(*kept, pages[f"`{html_column}`"].alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([article_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    schema = rows.drop("html").schema.add("text", "string")
    return rows.mapInArrow(read, schema).toDF(*columns, "text")
