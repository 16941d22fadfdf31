"""Split an HTML page into text blocks, each with its position in the DOM tree.

Like a browser, the parser tolerates unclosed elements, unmatched end tags and truncated pages. It
runs in linear time and does not use recursion.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page regions. FURNITURE is boilerplate that may wrap an article; MARGIN never contains one.
PLAIN, CONTENT, ARTICLE, FURNITURE, MARGIN = range(5)

# Inline elements don't break a block, void ones have no content, and non-text content is skipped.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to `p`.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
TAG_REGIONS = {
    "main": CONTENT,
    "article": ARTICLE,
    **dict.fromkeys(("form", "header", "menu"), FURNITURE),
    **dict.fromkeys(("aside", "dialog", "footer", "nav"), MARGIN),
}
# Keywords in a class, id or role attribute that identify a region.
KEYWORD_REGIONS = {
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
    **dict.fromkeys(
        """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
        consent contentinfo cookie cookies copyright foot footer gdpr header masthead menu modal nav
        navbar navigation newsletter notice pager pagination popup promo search share sharing side
        sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split(),
        FURNITURE,
    ),
    **dict.fromkeys(
        "comment comments complementary recommended related replies reply".split(),
        MARGIN,
    ),
}
# Names containing one of these, such as `has-sidebar`, describe an element's state, not its region.
STATE_KEYWORDS = frozenset("category closed enabled has no open with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An open HTML element.

    Among the element and its ancestors, `wrappers` counts those classified as `FURNITURE`, and
    `box` is the id of the nearest block-level element.
    """

    tag: str
    region: int
    wrappers: int
    is_link: bool
    is_unseen: bool
    box: int
    box_tag: str
    box_depth: int
    parent_box: int


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    link_share: float
    node: Node


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    keywords, is_hidden = set(), False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            token_sets = (
                {token.lower() for token in _NAME_TOKEN_PATTERN.findall(part)}
                for part in value.split()
            )
            keywords.update(
                *(tokens for tokens in token_sets if not tokens & STATE_KEYWORDS)
            )
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return keywords, is_hidden


def _classify_region(parent_region: int, tag: str, keywords: set[str]) -> int:
    """Return the region an element starts within `parent_region`, or `PLAIN` if it starts none."""
    if parent_region == MARGIN or tag in ("html", "body"):
        return PLAIN
    # A header inside an article holds its title, so it is not boilerplate.
    ignored = {"header"} if parent_region == ARTICLE else set()
    keyword_regions = [
        KEYWORD_REGIONS.get(keyword, PLAIN) for keyword in keywords - ignored
    ]
    region = PLAIN if tag in ignored else TAG_REGIONS.get(tag, PLAIN)
    if region not in (CONTENT, ARTICLE) or MARGIN in keyword_regions:
        region = max([region, *keyword_regions])
    return PLAIN if region == CONTENT and parent_region == ARTICLE else region


def _create_node(parent: Node, tag: str, attributes: str, node_id: int) -> Node:
    region = PLAIN
    is_unseen = parent.is_unseen or tag in NON_TEXT_TAGS
    if attributes or tag in TAG_REGIONS:
        keywords, is_hidden = _parse_attributes(attributes)
        region = _classify_region(parent.region, tag, keywords)
        is_unseen = is_unseen or is_hidden
    region_fields = parent.region if region == PLAIN else region, parent.wrappers + (
        region == FURNITURE
    )
    if tag in INLINE_TAGS:
        return Node(
            tag, *region_fields, parent.is_link or tag == "a", is_unseen, *parent[5:]
        )
    return Node(
        tag,
        *region_fields,
        parent.is_link,
        is_unseen,
        node_id,
        tag,
        parent.box_depth + 1,
        parent.box,
    )


def parse_blocks(html: str) -> list[Block]:
    """Extract visible text blocks in page order, decoding entities and collapsing whitespace."""
    stack = [Node("", PLAIN, 0, False, False, -1, "", 0, -2)]
    open_tags = Counter()
    blocks, pending = [], []

    def flush_block() -> None:
        if text := " ".join("".join([fragment for fragment, _ in pending]).split()):
            link_chars = sum(
                [len(fragment.strip()) for fragment, node in pending if node.is_link]
            )
            first_node = next(node for fragment, node in pending if fragment.strip())
            blocks.append(Block(text, min(link_chars / len(text), 1), first_node))
        pending.clear()

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    parts = [*_MARKUP_PATTERN.split(html), None, "/", "html", ""]
    for node_id, (text, _, slash, tag, attributes) in enumerate(
        zip(*[iter(parts)] * 5)
    ):
        prev_node = stack[-1]
        if text and not prev_node.is_unseen:
            pending.append((unescape(text), prev_node))
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            close_element(tag)
        elif tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            while tag not in INLINE_TAGS and stack[-1].box_tag in (
                "p",
                *IMPLICIT_CLOSE_RULES.get(tag, ()),
            ):
                close_element(stack[-1].box_tag)
            stack.append(_create_node(stack[-1], tag, attributes, node_id))
            open_tags[tag] += 1
        if pending and (tag not in INLINE_TAGS or stack[-1].region != prev_node.region):
            flush_block()
    return blocks
