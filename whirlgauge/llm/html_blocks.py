"""Parse an HTML page into leaf text blocks, each with features derived from its ancestors and its text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), non-text (not rendered as text) and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Tags and class, id or role tokens that conventionally indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popular popup "
    "promo rail recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar topbar trending widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post prose story text".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Ignore names such as "has-sidebar" or "tag-legal", which do not describe the element itself.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S*")
_KNOWN_TAGS = BOILERPLATE_TAGS | frozenset(
    "article blockquote dl figure li main ol pre section table ul".split()
)


class Block(NamedTuple):
    text: str
    features: list[str]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    unseen: bool = False
    in_link: bool = False
    block: "_Element | None" = None
    # Non-link character counts: the subtree total, and a weighted total over children and grandchildren.
    n_chars: int = 0
    near_chars: float = 0
    holds_title: bool = False
    context: frozenset[str] = field(default_factory=frozenset)


class _Leaf(NamedTuple):
    element: _Element
    text: str
    link_share: float


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text between block-level tags in document order, with entities decoded and whitespace collapsed.

    Features prefixed with `in:` or `region:` rely on HTML sectioning tags. `named:` and `clutter` also rely on class,
    id and role attributes. The remaining features require neither.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    has_region = _assign_element_features(parser.elements, parser.leaves)
    title_index = next(
        (index for index, leaf in enumerate(parser.leaves) if leaf.element.tag == "h1"),
        -1,
    )

    blocks = []
    for index, (element, text, link_density) in enumerate(parser.leaves):
        length_bucket = min(text.count(" ").bit_length(), 7)
        flags = {
            "region:outside": has_region and "region:inside" not in element.context,
            "sentence": text[-1] in ".!?…。",
            "copyright": "©" in text,
            "before_title": index < title_index,
        }
        features = [
            "bias",
            f"tag:{element.tag}",
            f"words:{length_bucket}",
            f"links:{int(link_density * 3.99)}",
            *element.context,
        ]
        blocks.append(
            Block(text, features + [name for name, is_set in flags.items() if is_set])
        )
    return blocks


def _assign_element_features(elements: list[_Element], leaves: list[_Leaf]) -> bool:
    """Assign each element the features its blocks inherit, and return whether the page declares a main content region."""
    root, *descendants = elements
    _aggregate_subtree_stats(descendants, leaves)
    for element in descendants:
        element.context = element.parent.context
        if features := _extract_element_features(element, root.n_chars):
            element.context |= features

    for element in elements:
        element.n_chars = element.near_chars = 0
    _aggregate_subtree_stats(
        descendants, [leaf for leaf in leaves if "clutter" not in leaf.element.context]
    )
    non_empty = [element for element in elements if element.n_chars]
    # Teasers and comments often use `<article>` too, so exclude small elements without a title.
    candidates = [
        element
        for element in non_empty
        if element.holds_title or 4 * element.n_chars > root.n_chars
    ]
    articles = [element for element in candidates if element.tag == "article"]
    main_elements = [
        element
        for element in non_empty
        if element.tag == "main" or "role:main" in element.names
    ]
    region = max(
        articles or main_elements,
        key=lambda element: (element.holds_title, element.n_chars),
        default=None,
    )
    densest = max(non_empty, key=lambda element: element.near_chars, default=None)
    for subtree_root, feature in (
        (region, "region:inside"),
        (densest, "densest"),
        (_find_headline_container(leaves), "titled"),
    ):
        for element in elements:
            if element is subtree_root or (
                element.parent and feature in element.parent.context
            ):
                element.context |= {feature}
    return region is not None


def _find_headline_container(leaves: list[_Leaf]) -> _Element | None:
    """Return the smallest non-root element that contains the last headline and over twice as much other text."""
    headlines = [
        leaf.element
        for leaf in leaves
        if leaf.element.tag == "h1" and "clutter" not in leaf.element.context
    ]
    if not headlines:
        return None
    container = headlines[-1]
    while container.parent and container.n_chars <= 3 * headlines[-1].n_chars:
        container = container.parent
    return container if container.parent else None


def _aggregate_subtree_stats(elements: list[_Element], leaves: list[_Leaf]) -> None:
    for element, text, link_density in leaves:
        non_link_chars = round(len(text) * (1 - link_density))
        element.n_chars += non_link_chars
        if element.parent:
            element.parent.near_chars += non_link_chars
            (element.parent.parent or element.parent).near_chars += non_link_chars / 2
    for element in reversed(elements):
        element.holds_title |= element.tag in ("h1", "main")
        element.parent.holds_title |= element.holds_title
        element.parent.n_chars += element.n_chars


def _extract_element_features(element: _Element, page_chars: int) -> set[str]:
    features = {f"in:{element.tag}"} if element.tag in _KNOWN_TAGS else set()
    has_boilerplate_tag = element.tag in BOILERPLATE_TAGS
    has_boilerplate_name = not BOILERPLATE_WORDS.isdisjoint(element.names)
    # A form or "sidebar-layout" that wraps the whole page is not boilerplate, and neither is an article's own header.
    wraps_page = (
        element.holds_title
        and 2 * element.n_chars > page_chars
        and (element.tag == "form" or not has_boilerplate_tag)
    )
    has_article_title = (
        element.holds_title and "in:article" in features | element.parent.context
    )
    if (
        wraps_page
        and (has_boilerplate_tag or has_boilerplate_name)
        or has_article_title
    ):
        return features - {"in:form", "in:header"}
    if has_boilerplate_tag or has_boilerplate_name:
        features.add("clutter")
    elif not CONTENT_WORDS.isdisjoint(element.names):
        features.add("named:content")
    return features


class _BlockParser(HTMLParser):
    """Parse a page into elements and text leaves in linear time, tolerating malformed HTML."""

    def __init__(self):
        super().__init__()
        root = _Element("html", None)
        root.block = root
        self.elements = [root]
        self.current = root
        self.open_tags = Counter()
        self.leaves = []
        self.parts = []
        self.link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            self.end_block() if tag == "hr" else self.handle_data(" " * (tag == "br"))
            return
        attributes = {name: value or "" for name, value in attrs}
        is_invisible = (
            tag in NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        )
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_block:
            self.end_block()
            while (
                self.current.block.tag == "p"
                or self.current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self.current.block.tag)
        parent = self.current
        element = _Element(
            tag,
            parent,
            _extract_attribute_tokens(attributes) if is_block else frozenset(),
            is_invisible or parent.unseen,
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = element if is_block or tag in NON_TEXT_TAGS else parent.block
        self.elements.append(element)
        self.current = element
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            if tag == "p":
                self.end_block()
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.block is closed and not closed.unseen:
                self.end_block(closed)
            if closed.tag == tag:
                return

    def handle_data(self, data):
        if not self.current.unseen:
            self.parts.append(data)
            self.link_chars += self.current.in_link and len(data.strip())

    def parse_marked_section(self, start, report=1):
        """Parse `<![...>` as a comment, as HTML specifies. The base class raises on most marked sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self, element: _Element | None = None) -> None:
        if element is None and self.current.unseen:
            return
        if text := " ".join("".join(self.parts).split()):
            self.leaves.append(
                _Leaf(
                    element or self.current.block,
                    text,
                    min(self.link_chars / len(text), 1),
                )
            )
        self.parts, self.link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _extract_attribute_tokens(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    attribute_text = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return frozenset(
        [
            *map(str.lower, _NAME_TOKEN_PATTERN.findall(attribute_text)),
            f"role:{attributes.get('role')}",
        ]
    )
