"""A page's HTML as a tree of block elements with their texts."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from html import unescape

MARKUP = re.compile(r"<(?:(!--)|(/?)([A-Za-z][^\s/>]*)|[!?/])")
ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements whose text belongs to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no markup; none of them is part of the article.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: A new one of these ends the one before it, unless a list or table of its own lies between.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option", "p": "p"}
ENDED_BY = {tag: frozenset(ended.split()) for tag, ended in ENDED_BY.items()}
HOLDERS = frozenset("ul ol menu dl table select article aside div section main nav body".split())
VOID = frozenset("area base col embed hr input link meta param track".split())
#: Elements that never hold the article, and words in class, id or role that say the same.
SIDE_TAGS = frozenset("aside button dialog footer form head nav noscript object select svg template".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Elements within each other that are kept apart; deeper ones become siblings.
DEEPEST = 200


@dataclass
class Node:
    tag: str
    label: str
    side: bool = False
    main: bool = False
    holds_main: bool = False
    kids: list[Node | int] = field(default_factory=list)


@dataclass
class Page:
    """Texts of the blocks in page order, how many of their characters are links, and the tree, in which
    numbers stand for the texts."""

    root: Node
    texts: list[str]
    linked: list[int]


def named(tag: str, attributes: str) -> Node:
    """An element, labelled by its tag and those of its classes that have no digits."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)} if "=" in attributes else {}
    words = {w.lower() for v in found.values() for w in WORD.findall(v)} if found else ()
    classes = sorted({c for c in found.get("class", "").split() if not any(x.isdigit() for x in c)})
    side = tag in SIDE_TAGS or bool(words and not SIDE_WORDS.isdisjoint(words) and tag not in ("html", "body"))
    return Node(tag, ".".join([tag, *classes]), side, tag in ("article", "main") and not side)


def parse(html: str) -> Page:
    """Read whatever there is: open elements end with their parents, unknown ends are ignored,
    and a comment or script without an end runs to the end of the page."""
    root = Node("", "")
    page = Page(root, [], [])
    nodes, tags, open_tags = [root], [""], {"": 1}
    run, linked, in_link = [], 0, False
    at, end = 0, len(html)

    def flush() -> None:
        nonlocal linked, in_link
        if run and (text := " ".join("".join(run).split())):
            nodes[-1].kids.append(len(page.texts))
            page.texts.append(text)
            page.linked.append(min(linked, len(text)))
        run.clear()
        linked, in_link = 0, False

    def close(k: int) -> None:
        for tag in tags[k:]:
            open_tags[tag] -= 1
        del nodes[k:], tags[k:]

    while at < end:
        m = MARKUP.search(html, at)
        text = html[at : m.start() if m else end]
        if text:
            run.append(unescape(text) if "&" in text else text)
            linked += len(text) if in_link else 0
        if not m:
            break
        at = m.end()
        if m[1]:
            at = html.find("-->", at) + 3 if html.find("-->", at) >= 0 else end
            continue
        tag = (m[3] or "").lower()
        rest = ATTRIBUTES.match(html, at) if tag else None
        start, at = at, rest.end() if rest else html.find(">", at) + 1 or end
        if not tag:
            continue
        if tag in INLINE:
            in_link = tag == "a" and not m[2] if tag == "a" else in_link
            if tag == "br":
                run.append(" ")
            continue
        if m[2]:
            if open_tags.get(tag):
                flush()
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tag in RAW:
            over = re.compile(f"</{tag}[\\s/>]", re.IGNORECASE).search(html, at)
            at = over.start() if over else end
            continue
        flush()
        if tags[-1] == "p":
            close(len(tags) - 1)
        if tag in ENDED_BY:
            for k in range(len(tags) - 1, 0, -1):
                if tags[k] in ENDED_BY[tag]:
                    close(k)
                    break
                if tags[k] in HOLDERS:
                    break
        if tag not in VOID:
            node = named(tag, html[start : at - 1])
            if node.tag == "header" and not any(n.main for n in nodes):
                node.side = True
            nodes[min(len(nodes), DEEPEST) - 1].kids.append(node)
            nodes.append(node)
            tags.append(tag)
            open_tags[tag] = open_tags.get(tag, 0) + 1
            if node.main:
                for n in nodes:
                    n.holds_main = True
    flush()
    return page


def folded(node: Node) -> tuple[str, list[list[int]]]:
    """The shape of a tree as JSON, in which kids of equal shape count as one, and the texts at
    each of its places (the element itself first, then kid after kid)."""
    kids: dict[str, list[list[int]]] = {}
    for kid in node.kids:
        shape, places = ('"#"', [[kid]]) if isinstance(kid, int) else folded(kid)
        if shape in kids:
            for old, new in zip(kids[shape], places, strict=True):
                old += new
        else:
            kids[shape] = places
    return f"[{','.join([json.dumps(node.label), *kids])}]", [[], *(p for places in kids.values() for p in places)]
