"""Read the text blocks of an HTML page together with the containers they lie in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^<>]*>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements whose content is never read as markup or shown as text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th",
          "time", "tt", "u", "var", "wbr", "br"}
# Opening one of these ends an open element of the same list.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookiebar", "cookies", "disqus", "footer",
               "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination",
               "popup", "promo", "related", "search", "share",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Words that a name of page furniture may have before and after those: site-footer, comment-list.
BEFORE_ASIDE = {"article", "blog", "bottom", "entry", "global", "js", "left", "main", "mobile", "page", "post", "primary",
                "right", "secondary", "site", "sub", "top"}
AFTER_ASIDE = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content",
               "form", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "panel", "posts",
               "right", "section", "slot", "stories", "text", "thread", "top", "wrap", "wrapper"}
# Elements that hold the article whatever they are called.
NEVER_ASIDE = {"html", "body", "main", "article"}
# A header belongs to the article inside one of these and to the site elsewhere.
ARTICLE_TAGS = {"article", "main"}


@dataclass(eq=False)
class Element:
    tag: str
    path: str
    aside: bool
    hidden: bool
    in_article: bool


@dataclass
class Block:
    """A run of text between block borders; ``paths`` are its containers from the outside in."""
    paths: list[str]
    text: str
    link_share: float
    aside: bool


def _names_aside(name: str, in_article: bool) -> bool:
    """Whether a whole class name, id or role is one of page furniture; ``no-sidebar`` is not."""
    words = re.findall(r"[^\W\d_]+", name)
    while len(words) > 1 and (words[0] in BEFORE_ASIDE or len(words[0]) == 1):
        del words[0]
    aside = ASIDE_WORDS if in_article else ASIDE_WORDS | {"header"}
    return bool(words) and words[0] in aside and all(word in aside or word in AFTER_ASIDE for word in words)


def _opened(tag: str, attributes: str, parent: Element | None) -> Element:
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes or ""):
        found.setdefault(name.lower(), value.strip("\"'"))
    hidden = "hidden" in found or found.get("aria-hidden", "").strip().lower() == "true"
    names = " ".join(found.get(k, "") for k in ("class", "id", "role")).lower().split() if found else []
    in_article = tag in ARTICLE_TAGS or bool(parent and parent.in_article)
    aside = tag not in NEVER_ASIDE and (tag in ASIDE_TAGS or tag == "header" and not in_article
                                        or any(_names_aside(name, in_article) for name in names))
    # numbers in class names differ from page to page of a host
    name = ".".join([tag, *sorted(re.sub(r"\d+", "", found.get("class", "")).split())])
    return Element(tag, f"{parent.path if parent else ''}/{name}", aside, hidden, in_article)


def _leave_out(blocks: list[Block], stacks: list[list[Element]]) -> None:
    """Mark the blocks that are hidden or lie in page furniture.

    An element that holds most of the page's running text is no furniture, such
    as a form around the whole page, unless an article or a heading outside of
    it shows that it only adds to them, as long comments do.
    """
    shown = [(block, stack) for block, stack in zip(blocks, stacks) if not any(e.hidden for e in stack)]
    held: dict[Element, float] = {}
    total = 0.0
    for block, stack in shown:
        running = len(block.text) * (1 - block.link_share)
        total += running
        for element in stack:
            if element.aside:
                held[element] = held.get(element, 0.0) + running
    for element, running in held.items():
        if 2 * running > total and not any(
                (stack[-1].in_article or any(e.tag in ("h1", "h2") for e in stack))
                and element not in stack and not any(e.aside for e in stack) for _, stack in shown if stack):
            element.aside = False
    for block, stack in zip(blocks, stacks):
        block.aside = any(e.aside or e.hidden for e in stack)


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; missing and stray end tags are tolerated."""
    page = page or ""
    stack: list[Element] = []
    blocks: list[Block] = []
    stacks: list[list[Element]] = []
    pieces: list[tuple[str, bool]] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(piece for piece, _ in pieces)).split())
        if text:
            linked = sum(len(piece) for piece, link in pieces if link)
            blocks.append(Block([e.path for e in stack if e.tag not in INLINE], text,
                                linked / sum(len(piece) for piece, _ in pieces), False))
            stacks.append(stack[:])
        pieces.clear()

    at = 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            pieces.append((page[at:tag.start()], any(e.tag == "a" for e in stack)))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in ("br", "td", "th"):
            pieces.append((" ", False))
        elif name not in INLINE:
            flush()
        if tag[1]:
            if name in (open_tags := [e.tag for e in stack]):
                del stack[len(open_tags) - 1 - open_tags[::-1].index(name):]
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in CLOSES.get(name, ()):
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
            stack.append(_opened(name, tag[3], stack[-1] if stack else None))
    if at < len(page):
        pieces.append((page[at:], False))
    flush()
    _leave_out(blocks, stacks)
    return blocks
