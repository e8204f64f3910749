"""Main text of web pages by composite text density.

A page becomes a tree of blocks.  Each block's density is its characters per tag,
lowered where links hold much of the text; the subtree whose child densities have the
largest sum is the core of the article (Sun, Song and Liao 2011).  What its enclosing
article or main element holds, or its surroundings up to the next part set aside, belongs
to the text too: headlines, lists and short sections.  The least density on the way from
the body to the core is the page's threshold for all other parts.
"""

from __future__ import annotations

import math
import re
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordercast.llm.common import map_texts, read

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))"""
                   r"""|<[!?/][^>]*(?:>|\Z)|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("""aside audio button canvas datalist dialog footer head iframe menu nav noscript
    object script select style svg template textarea title video""".split())
#: Those of them that are not shown as text beside the article; they do not end it.
UNSEEN = ASIDE - {"aside", "dialog", "footer", "menu", "nav"}
#: Names of classes, ids and roles that mark parts beside the article, unless they hold it.
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|breadcrumbs?|comments?|
    consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|modal|nav|navbar|navigation|newsletter|pagination|
    popup|sidebars?|signup|site-header|sponsored|subscribe|topbar)(?:$|[\s_-])""", re.I | re.X)
#: Names that an article's own sections have too.
SUBJECT_NAMES = re.compile(r"""(?:^|[\s_-])(?:banners?|complementary|discussion|menus?|notices?|promos?|recommended|
    related|replies|respond|search|share|sharing|social|toolbar|widgets?)(?:$|[\s_-])""", re.I | re.X)
#: Those of readers' comments, which may be longer than the article.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|discussion|disqus|replies|respond)(?:$|[\s_-])", re.I)
#: Elements that end an open element of the same kind, up to the element that holds both.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Blocks:
    """The blocks of a page: parents, sizes, and pieces of text in page order."""

    def __init__(self):
        self.parent, self.chars, self.tags, self.link_chars, self.link_tags = [-1], [0], [1], [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open: list[str] = []
        self.linked = 0
        # Article and main elements, blocks with a headline, and parts set aside in each block.
        self.articles: set[int] = set()
        self.headlines: set[int] = set()
        self.cuts = [0]

    def add(self, parent: int) -> int:
        for column, value in ((self.parent, parent), (self.chars, 0), (self.tags, 1),
                              (self.link_chars, 0), (self.link_tags, 0), (self.cuts, 0)):
            column.append(value)
        return len(self.parent) - 1

    def end_text(self, block: int) -> None:
        if self.open:
            if text := " ".join(unescape("".join(self.open)).split()):
                self.texts.append((block, text))
                self.chars[block] += len(text)
                self.link_chars[block] += min(self.linked, len(text))
            self.open, self.linked = [], 0


class Parts:
    """Forms, elements named as beside the article, and articles, with what they hold."""

    def __init__(self):
        self.parent, self.chars, self.kind, self.holds = [-1], [0], ["page"], [False]
        # Linked text, forms, dates and readers' comments in each part, and whether its name may
        # be that of an article's section.
        self.linked, self.forms, self.dates, self.comments, self.subject = [0], [0], [0], [0], [False]

    def add(self, parent: int, kind: str, subject: bool = False) -> int:
        for column, value in ((self.parent, parent), (self.chars, 0), (self.kind, kind), (self.holds, False),
                              (self.linked, 0), (self.forms, 0), (self.dates, 0), (self.subject, subject),
                              (self.comments, int(kind == "readers" and not subject))):
            column.append(value)
        return len(self.parent) - 1

    def sections(self) -> set[int]:
        """Parts of an article that only their names set apart.

        Those that are mostly links, hold a form or comments, or several dates, are beside it.
        """
        columns = chars, linked, forms, dates, comments = [
            c.copy() for c in (self.chars, self.linked, self.forms, self.dates, self.comments)]
        for i in range(len(self.parent) - 1, 0, -1):
            for column in columns:
                column[self.parent[i]] += column[i]
        inside = [False] * len(self.parent)
        for i in range(1, len(inside)):
            inside[i] = inside[self.parent[i]] or self.kind[self.parent[i]] in ("article", "main")
        return {i for i, subject in enumerate(self.subject) if subject and inside[i] and linked[i] <= chars[i]
                and not forms[i] and dates[i] < 2 and not comments[i]}

    def with_article(self) -> frozenset[int]:
        """The forms and named elements that hold the article, so they are not beside it.

        They hold a headline, a main element, the longest article element, or most of the
        page's unlinked text.  The last does not count for readers' comments, nor beside an
        article or main element with a headline.
        """
        if not {"named", "readers"} & set(self.kind):
            return frozenset()
        sections = self.sections()
        titled = self.holds.copy()
        for i in range(len(self.parent) - 1, 0, -1):
            self.chars[self.parent[i]] += self.chars[i]
            titled[self.parent[i]] |= titled[i]
        titled = [t and kind in ("article", "main") for t, kind in zip(titled, self.kind)]
        elsewhere = [any(titled)] * len(titled)
        for i in range(1, len(titled)):
            elsewhere[i] = elsewhere[self.parent[i]] and not titled[i]
        articles = [i for i, kind in enumerate(self.kind) if kind == "article"]
        if articles:
            self.holds[max(articles, key=self.chars.__getitem__)] = True
        self.holds = [h or kind == "main" for h, kind in zip(self.holds, self.kind)]
        for i in range(len(self.parent) - 1, 0, -1):
            self.holds[self.parent[i]] |= self.holds[i]
        return frozenset(i for i, kind in enumerate(self.kind) if kind in ("named", "readers") and (
            i in sections or self.holds[i] or kind == "named" and not elsewhere[i] and 2 * self.chars[i] > self.chars[0]))


def set_aside(tag: str, inside: list) -> bool:
    """Whether an element is a part beside the article whatever it holds."""
    return tag in ASIDE or tag == "header" and not any(name in ("article", "main") for name, *_ in inside)


def part_kind(tag: str, attributes: str) -> tuple[str | None, bool]:
    """``named`` or ``readers`` for what may be beside the article, or ``article`` or ``main``.

    The second value tells whether only a name that sections have too speaks for it.
    """
    if tag in ("html", "body", "main") or tag in HEADINGS:
        return "main" if tag == "main" else None, False
    names = ["".join(found) for found in ATTRIBUTE.findall(attributes)] if "=" in attributes else []
    certain = tag == "form" or any(map(ASIDE_NAMES.search, names))
    named = certain or any(map(SUBJECT_NAMES.search, names))
    if tag == "article":
        return None if named else "article", False
    if named:
        return "readers" if any(map(READERS.search, names)) else "named", not certain
    return None, False


def parse_blocks(html: str, with_article: frozenset[int] = frozenset()) -> Blocks:
    """Read a page's blocks, without the parts beside the article; tags may be left open.

    A page is read again if parts ``with_article`` turn out to hold the article.
    """
    page, parts, at, end = Blocks(), Parts(), 0, len(html)
    # Open elements: name, block, whether set aside, whether in a link, part (-1 where nothing counts).
    stack = [("", 0, False, False, 0)]

    def close(place: int) -> None:
        page.end_text(stack[-1][1])
        del stack[place:]

    while at < end:
        token = TOKEN.match(html, at)
        at = token.end()
        slash, tag, attributes = token.groups()
        _, block, aside, link, part = stack[-1]
        if tag is None:
            if part >= 0 and not token[0].startswith(("<!", "<?", "</")):
                (parts.linked if link else parts.chars)[part] += len(token[0].strip())
                if not aside:
                    page.open.append(token[0])
                    page.linked += len(token[0]) * link
            continue
        tag = tag.lower()
        if slash:
            for place in range(len(stack) - 1, 0, -1):
                if stack[place][0] == tag:
                    if tag in BLOCKS:
                        close(place)
                    else:
                        del stack[place:]
                    break
                if tag not in BLOCKS and stack[place][0] in BLOCKS:
                    break
            continue
        if tag in BLOCKS:
            kinds, within = SIBLINGS.get(tag, ({"p"}, BLOCKS - {"p"}))
            for place in range(len(stack) - 1, 0, -1):
                if stack[place][0] in kinds:
                    close(place)
                    break
                if stack[place][0] in within:
                    break
            _, block, aside, link, part = stack[-1]
            if not aside:
                page.end_text(block)
        if tag in VOID or attributes.endswith("/>") and tag not in BLOCKS:
            if not aside:
                page.tags[block] += 1
                if tag == "br":
                    page.open.append(" ")
            continue
        outer = aside
        if part >= 0:
            if set_aside(tag, stack):
                aside, part = True, -1
            else:
                parts.forms[part] += tag == "form"
                parts.dates[part] += tag == "time"
                kind, subject = part_kind(tag, attributes)
                if kind:
                    part = parts.add(part, kind, subject)
                    aside = aside or kind in ("named", "readers") and part not in with_article
            if tag == "h1" and part >= 0:
                parts.holds[part] = True
        if aside and not outer:
            page.cuts[block] += tag not in UNSEEN
        if tag in RAW:
            found = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = found.end() if found else end
            continue
        if not aside:
            if tag in BLOCKS:
                block = page.add(block)
                if tag in ("article", "main"):
                    page.articles.add(block)
                elif tag == "h1":
                    page.headlines.add(block)
            else:
                page.tags[block] += 1
            page.link_tags[block] += tag == "a"
        stack.append((tag, block, aside, link or tag == "a", part))
    page.end_text(stack[-1][1])
    if not with_article and (found := parts.with_article()):
        return parse_blocks(html, found)
    return page


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    page = parse_blocks(html or "")
    if not page.texts:
        return ""
    n, parent = len(page.parent), page.parent
    chars, tags, link_chars, link_tags = page.chars, page.tags, page.link_chars, page.link_tags
    cuts, has_headline = page.cuts, [i in page.headlines for i in range(n)]
    for i in range(n - 1, 0, -1):
        for column in (chars, tags, link_chars, link_tags, cuts):
            column[parent[i]] += column[i]
        has_headline[parent[i]] |= has_headline[i]
    body = link_chars[0] / max(chars[0], 1)

    def density(i: int) -> float:
        c, linked = chars[i], link_chars[i]
        if not c:
            return 0.0
        base = math.log(c / max(c - linked, 1) * linked + body * c + math.e)
        weight = c / max(linked, 1) * tags[i] / max(link_tags[i], 1)
        return c / tags[i] * max(math.log(max(weight, 1.0)) / max(math.log(base), 1.0), 0.0)

    densities = [density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parent[i]] += densities[i]
    direct = {block for block, _ in page.texts}
    sums = [max(s, densities[i]) if i in direct else s for i, s in enumerate(sums)]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path, whole, at = {best}, best, best
    headline = best if has_headline[best] else None
    while at:
        at = parent[at]
        path.add(at)
        if at in page.articles or cuts[at] == cuts[best]:
            whole = at
        if headline is None and has_headline[at]:
            headline = at
    threshold = min(densities[i] for i in path)
    # Between the core and the headline's block, only lists of links stay out.
    near = set()
    at = best
    while headline is not None and at != headline:
        at = parent[at]
        near.add(at)
    chosen = [False] * n
    for i in range(n):
        outside = i not in path and parent[i] in path
        beside = outside and (densities[i] >= threshold or parent[i] in near and 2 * link_chars[i] < chars[i])
        chosen[i] = i == whole or i > 0 and chosen[parent[i]] or beside
    return "\n\n".join(text for block, text in page.texts if chosen[block] or block in near)


def extract_main_text(pages: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """The main text of every page and its length, beside the columns ``keep``.

    Null, empty and textless pages give an empty text; repeated rows give a row each.
    """
    def extract(htmls: list[str]) -> list:
        texts = [main_text(html) for html in htmls]
        return [texts, [len(t) for t in texts]]

    found = map_texts(pages.select(*keep, html_col), html_col, extract,
                      T.StructType().add("text", "string").add("n_chars", "long"))
    return found.drop(html_col)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read(spark, root, "pages"), "html", ["page_id", "url"])
