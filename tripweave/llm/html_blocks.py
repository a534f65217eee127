"""Parse HTML into blocks of visible text, each with a role inferred from the markup. Tolerates malformed HTML."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Block roles in increasing order of precedence. FURNITURE marks boilerplate.
PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLIED_END_TAGS = {
    "p": BLOCK_TAGS - {"br"},
    **{tag: {tag} for tag in ("li", "option", "tr")},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright footer masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar siteheader social sponsor sponsored subscribe toolbar "
    "topbar".split()
)

# Minimum number of consecutive links, with no words between them, to count as a menu outside an article.
MIN_MENU_LINKS = 3

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names that describe an element's layout or topic rather than its role, such as "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|tag|category|topic)[-_]\S+|\bcomments[-_](?:open|closed)\b"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_NAME_WORD = re.compile("[a-z]+")
_WORD_CHARACTER = re.compile(r"\w")


class Block(NamedTuple):
    tag: str
    role: int
    text: str


def _has_boilerplate_name(names: str) -> bool:
    """Check for boilerplate keywords, matching camel case names both split ("cookieBar") and joined ("sideBar")."""
    for name in names.split():
        normalised = _DESCRIPTIVE_NAME.sub(
            "", _CAMEL_CASE_BOUNDARY.sub("-", name).lower()
        )
        words = _NAME_WORD.findall(normalised)
        if not BOILERPLATE_NAMES.isdisjoint([*words, "".join(words)]):
            return True
    return False


def _own_role(tag: str, attribute_text: str) -> int:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    if "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).lower().replace(" ", ""):
        return FURNITURE
    if tag in ("html", "body"):
        return PLAIN
    if "main" in (tag, role):
        return MAIN
    if tag in BOILERPLATE_TAGS or any(
        _has_boilerplate_name(attributes.get(name, ""))
        for name in ("class", "id", "role")
    ):
        return FURNITURE
    return ARTICLE if "article" in (tag, role) else PLAIN


def _count_bare_links(fragments: list[tuple[str, int]]) -> int:
    """Return the number of links in a block, or 0 if it has any words outside a link."""
    has_non_link_words = any(
        _WORD_CHARACTER.search(unescape(fragment))
        for fragment, link_id in fragments
        if not link_id
    )
    return (
        0
        if has_non_link_words
        else len({link_id for _, link_id in fragments if link_id})
    )


def _mark_menus(blocks: list[Block], link_counts: list[int]) -> list[Block]:
    """Mark menu blocks as boilerplate, given the `_count_bare_links` result for each block."""
    marked = []
    for _, group in groupby(zip(blocks, link_counts), key=lambda entry: entry[1] > 0):
        group_blocks, counts = zip(*group)
        marked += (
            [block._replace(role=FURNITURE) for block in group_blocks]
            if sum(counts) >= MIN_MENU_LINKS
            else group_blocks
        )
    return marked


class _Element(NamedTuple):
    """An open element, with the tag and role of its nearest block-level element (itself or an ancestor)."""

    tag: str
    role: int
    block_tag: str
    block_role: int


class _OpenElements:
    """Stack of open elements. An end tag also closes any unclosed descendants; unmatched end tags are ignored."""

    def __init__(self):
        self.top = _Element("", PLAIN, "", PLAIN)
        self._outer, self._counts = [], Counter()

    def start(self, tag: str, own_role: int) -> None:
        while tag in IMPLIED_END_TAGS.get(self.top.block_tag, ()):
            self.end(self.top.block_tag)
        if tag in VOID_TAGS:
            return
        parent = self.top
        if tag == "header" and parent.role == ARTICLE:
            role = ARTICLE
        elif own_role == MAIN and parent.role == FURNITURE:
            role = MAIN
        else:
            role = max(own_role, parent.role)
        block = (
            (tag, role) if tag in BLOCK_TAGS else (parent.block_tag, parent.block_role)
        )
        self._outer.append(parent)
        self._counts[tag] += 1
        self.top = _Element(tag, role, *block)

    def end(self, tag: str) -> None:
        remaining = self._counts[tag] - 1
        while self._counts[tag] > max(remaining, 0):
            self._counts[self.top.tag] -= 1
            self.top = self._outer.pop()


class BlockParser:
    """Reusable HTML block parser that caches the roles of start tags across pages."""

    def __init__(self):
        self._own_role = lru_cache(4096)(_own_role)

    def __call__(self, html: str) -> list[Block]:
        """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
        parts = _MARKUP.split(html)
        blocks = []
        link_counts = []
        elements = _OpenElements()
        # The current block's text as (fragment, link id) pairs. The id is 0 for text outside a link.
        fragments, link_id = [(parts[0], 0)], 0

        def flush_block() -> None:
            if text := " ".join(
                "".join([unescape(fragment) for fragment, _ in fragments]).split()
            ):
                block = Block(elements.top.block_tag, elements.top.block_role, text)
                blocks.append(block)
                link_counts.append(
                    _count_bare_links(fragments)
                    if block.role < ARTICLE and block.tag != "h1"
                    else 0
                )
            fragments.clear()

        markup = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5])
        for tag_index, (is_end, tag, attributes, text) in enumerate(markup, 1):
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS:
                link_id = 0
                if fragments:
                    flush_block()
            elif tag == "a":
                link_id = tag_index if "href" in attributes.lower() else 0
            if is_end:
                elements.end(tag)
            elif tag and (tag in BLOCK_TAGS or not attributes.endswith("/")):
                elements.start(tag, self._own_role(tag, attributes))
            # Drop inline boilerplate, such as a button, without splitting the enclosing block.
            if text and (
                elements.top.role != FURNITURE or elements.top.block_role == FURNITURE
            ):
                fragments.append((text, link_id))
        flush_block()
        return _mark_menus(blocks, link_counts)
