"""Main text of web pages, read from the page's own structure.

Pages that repeat an article under one host are common, and menus or adverts
may appear on a single page only.  So what repeats says little about what is
boilerplate, and the markup decides instead: the article or main element, less
the elements and class names that hold page furniture.  Class names also
describe the layout around them, so an element that holds most of the text
stays whatever it is called.  Ids inside an article are places to link to, such
as "related-work", and say nothing about it, and headings always stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstats.llm.arrays import slices

#: Elements whose content is never text of the article.
FURNITURE = frozenset(
    "aside button datalist dialog footer header iframe menu nav noscript object select svg template".split()
)
#: Words in a class, id or role that mark page furniture.
MARKED = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies footer "
    "header menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored".split()
)
#: First words of class names that tell of the layout, such as "no-sidebar".
LAYOUT = frozenset("has no with without".split())
#: Names of readers' comments, which may be longer than the article.
REPLIES = frozenset("comment comments comment-list commentlist comments-area".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|xmp)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def main_text(page: str) -> str:
    """Blocks of the article, or of the body if no element is an article, joined by empty lines."""
    blocks: dict[bool, list[list[str]]] = {True: [[]], False: [[]]}
    inside = at = skipped = 0
    skip, article, shares = "", False, None
    tags = [*MARKUP.finditer(page), None]
    for number, tag in enumerate(tags):
        if not skip:
            blocks[inside > 0][-1].append(page[at : tag.start() if tag else None])
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if skip:
            if name == skip:
                skipped += -1 if tag["end"] else 1
            if skipped and not (name in MAIN and not tag["end"] and not inside and skip not in MAIN):
                continue
            skip = ""
            if tag["end"]:
                continue
        if not tag["end"] and name not in VOID:
            furniture = _furniture(name, tag["rest"], inside > 0)
            if not furniture and (name == "form" or _marked(name, tag["rest"], inside > 0)):
                shares = shares or _Shares(page, tags[:-1])
                furniture = not shares.most(number)
            if furniture:
                skip, skipped = name, 1
                if name in INLINE:
                    continue
        if name in MAIN and not skip:
            inside, article = max(0, inside + (-1 if tag["end"] else 1)), True
        if name == "br":
            blocks[inside > 0][-1].append(" ")
        elif name not in INLINE:
            for own in blocks.values():
                own.append([])
    return "\n\n".join(filter(None, (" ".join(html.unescape("".join(x)).split()) for x in blocks[article])))


def _names(attributes: str, ids: bool = True) -> list[str]:
    """Class names and roles of an element, and its id."""
    found = NAMED.findall(attributes) if attributes else []
    return [name for kind, value in found if ids or kind.lower() != "id" for name in value.strip("\"'").lower().split()]


def _furniture(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is page furniture however much text it holds.

    The header of an article holds its headline, so it is none.
    """
    if name in ("html", "body") or name in HEADINGS:
        return False
    return (name in FURNITURE and not (inside and name == "header")) or any(x in REPLIES for x in _names(attributes))


def _marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is named like page furniture; an article only by a whole name."""
    if name in ("html", "body") or name in HEADINGS:
        return False
    for own in _names(attributes, ids=not inside):
        words = [own] if name in MAIN else re.split(r"[^a-z]+", own)
        if words[0] not in LAYOUT and any(word in MARKED for word in words):
            return True
    return False


class _Shares:
    """How much of the text around it each element of a page holds.

    Text in paragraphs counts, or all text outside links where there are none.
    """

    def __init__(self, page: str, tags: list[re.Match]):
        self.before: list[tuple[int, int]] = []  # text in paragraphs and text outside links, up to each tag
        self.ends: dict[int, int] = {}
        self.around: list[int | None] = []  # the article or main element that holds each tag
        opened: dict[str, list[int]] = {}
        mains: list[int] = []
        paragraphs = outside = at = depth = 0
        hidden, paragraph, link = "", False, False
        for number, tag in enumerate(tags):
            if not hidden:
                size = len(page[at : tag.start()].strip())
                paragraphs += size if paragraph else 0
                outside += 0 if link else size
            self.before.append((paragraphs, outside))
            self.around.append(mains[-1] if mains else None)
            at, name, end = tag.end(), (tag["name"] or "").lower(), bool(tag["end"])
            if not name or name in VOID:
                continue
            if not end:
                opened.setdefault(name, []).append(number)
            elif opened.get(name):
                self.ends[opened[name].pop()] = number
            if name in MAIN:
                if not end:
                    mains.append(number)
                elif mains:
                    mains.pop()
            if hidden:
                depth += (-1 if end else 1) if name == hidden else 0
                if depth and not (name in MAIN and not end and len(mains) == 1 and hidden not in MAIN):
                    continue
                hidden = ""
            elif not end and _furniture(name, tag["rest"], bool(mains)):
                hidden, depth = name, 1
            if name == "a":
                link = not end
            elif name not in INLINE:
                paragraph = name == "p" and not end
        if not hidden:
            size = len(page[at:].strip())
            paragraphs += size if paragraph else 0
            outside += 0 if link else size
        self.before.append((paragraphs, outside))

    def _held(self, number: int | None) -> tuple[int, int]:
        start, end = (0, len(self.before) - 1) if number is None else (number, self.ends.get(number, len(self.before) - 1))
        return self.before[end][0] - self.before[start][0], self.before[end][1] - self.before[start][1]

    def most(self, number: int) -> bool:
        """Whether the element that starts at this tag holds over half of its article's or else the page's text."""
        own, all_text = self._held(number), self._held(self.around[number])
        kind = 0 if all_text[0] else 1
        return 2 * own[kind] > all_text[kind]


def extracted(page: Column | str = "html") -> Column:
    """The main text of a page; a null, empty or textless page gives an empty string."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(x.decode()) for part in slices(pages) for x in part], pa.string())

    return extract(page)
