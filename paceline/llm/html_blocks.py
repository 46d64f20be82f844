"""Split a web page into leaf text blocks, and extract features from each block's ancestors and text.

Parsing is as lenient as a browser's: tags may be unclosed, closed twice or truncated.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that end the preceding block. All others are treated as inline, as in a browser.
BLOCK_LEVEL_TAGS = frozenset(
    "address article aside audio blockquote body button canvas caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav object "
    "ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul video".split()
)
# Block-level elements that never define a page region.
UNTRACKED_TAGS = ("body", "head", "hr", "html")
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Text content elements, as opposed to layout containers.
TEXT_TAGS = frozenset(
    [*HEADING_TAGS, *"blockquote dd dl dt figcaption figure li ol p pre ul".split()]
)
# Elements whose content is never rendered as page text.
NON_RENDERED_TAGS = "annotation iframe noembed noframes noscript script style svg template textarea title".split()
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords that identify page regions in class, id and role attributes: first the unambiguous ones,
# then those that could also be the topic of an article.
REGION_KEYWORDS = {
    "comments": (
        "comment comments commentlist disqus",
        "discussion feedback replies reply respond responses thread",
    ),
    "advert": (
        "ad ads adsbygoogle adslot advert adverts advertisement promo sponsored",
        "advertising banner sponsor",
    ),
    "notice": (
        "cookiebar gdpr login newsletter paywall popup signup subscribe",
        "alert consent cookie cookies dialog modal notice subscription",
    ),
    "menu": (
        "breadcrumb breadcrumbs mainmenu menubar nav navbar pagination sidenav submenu toolbar topnav",
        "menu navigation pager search share sharing social",
    ),
    "side": (
        "sidebar teaser widget widgets",
        "aside complementary popular rail recommended related side trending",
    ),
    "frame": ("contentinfo footer masthead topbar", "copyright foot head header legal"),
    "content": ("article content entry maincontent post story", "body main text"),
}
# Words that only describe a region's position or shape.
LAYOUT_WORDS = (
    "area articles bar block bottom box buttons container form global icons inner item left links list message page "
    "panel posts primary right secondary section site stories this top wrap wrapper"
)
# Elements whose tag alone identifies a region.
TAG_REGIONS = {
    "nav": "menu",
    "menu": "menu",
    "aside": "side",
    "footer": "frame",
    "header": "frame",
    "form": "notice",
    "dialog": "notice",
    "article": "content",
    "main": "content",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(NON_RENDERED_TAGS)})(?=[\s>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SURE, _LOOSE = (
    {
        word: region
        for region, keywords in REGION_KEYWORDS.items()
        for word in keywords[tier].split()
    }
    for tier in (0, 1)
)
_KNOWN_WORDS = frozenset([*_SURE, *_LOOSE, *LAYOUT_WORDS.split()])
# Names with these prefixes describe the article or page rather than a region, as in "category-ads" and "has-sidebar".
_MODIFIER_WORDS = ("category", "has", "no", "tag", "topic", "with")
_LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{9,}")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]*(reader )?([ck]omm?ent(s|aires?|arios?|are?)?|replies|responses)[\W\d]*"
)
_HEADER_DEPTH = 6
_CONTENT_TAGS = frozenset([*HEADING_TAGS, "article", "main", "section"])
_FEATURE_TAGS = frozenset(
    [
        *TAG_REGIONS,
        "blockquote",
        "button",
        "figure",
        "label",
        "li",
        "section",
        "select",
        "table",
    ]
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``holder`` is its nearest layout container, skipping paragraphs, lists and quotes.

    ``cue`` is the page region that the element clearly declares, and ``hint`` is one that its name only suggests.
    """

    tag: str
    parent: Element | None
    cue: str | None = None
    hidden: bool = False
    names: str = ""
    hint: str | None = None
    holder: Element | None = None
    has_title: bool = False
    context: tuple[frozenset[str], str] | None = None


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float
    words: int


def _first_region(regions: set[str]) -> str | None:
    return next((region for region in REGION_KEYWORDS if region in regions), None)


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    """Create an element and infer its region from its tag and attributes.

    Keywords match whole words only. The id of a section or heading is usually an anchor generated from its title, so
    ambiguous keywords in it only count as hints.
    """
    element = Element(tag, parent, TAG_REGIONS.get(tag), parent.hidden)
    element.holder = parent.holder if tag in TEXT_TAGS else element
    if attributes or "-" in tag:
        element.hidden |= bool(_HIDDEN_PATTERN.search(attributes))
        cues, hints = set(), set()
        for attr_name, attr_value in [
            *_NAME_ATTRIBUTE_PATTERN.findall(attributes),
            *[("tag", tag)] * ("-" in tag),
        ]:
            is_anchor = attr_name.lower() == "id" and (
                tag == "section" or tag in HEADING_TAGS
            )
            element.names += attr_value * (attr_name.lower() == "class")
            for name in attr_value.split():
                words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
                if words and words[0] not in _MODIFIER_WORDS:
                    cues.update(map(_SURE.get, words))
                    (
                        cues
                        if _KNOWN_WORDS.issuperset(words) and not is_anchor
                        else hints
                    ).update(map(_LOOSE.get, words))
        element.hint = _first_region(hints - {"content"})
        element.cue = (
            _first_region(cues - {"content"}) or element.cue or _first_region(cues)
        )
    return element


def _is_container(tag: str, attributes: str, parent: Element) -> bool:
    """Return whether this is a custom element outside running text that identifies a page region or is hidden."""
    if "-" not in tag or parent.tag in TEXT_TAGS:
        return False
    element = _create_element(tag, attributes, parent)
    return bool(element.cue) or element.hidden


def _unescape_html(text: str) -> str:
    """Decode character references, truncating overlong decimal ones to eight significant digits first.

    Python refuses to convert a number with thousands of digits, and eight digits are already out of the Unicode range.
    """
    return (
        unescape(
            _LONG_CHARREF_PATTERN.sub(
                lambda match: match[0].lstrip("0")[:8] or "0", text
            )
        )
        if "&" in text
        else text
    )


def parse_text_blocks(html: str) -> list[Block]:
    """Return the text blocks between block-level tags, with character references decoded and whitespace collapsed."""
    current, open_tags = Element("page", None), Counter()
    current.holder = current
    blocks, parts, link_chars, link_parent, position = [], [], 0, None, 0

    def flush_block() -> None:
        nonlocal link_chars
        words = "".join(map(_unescape_html, parts)).split()
        if words and not current.hidden:
            blocks.append(
                Block(
                    " ".join(words),
                    current,
                    link_chars / sum(map(len, parts)),
                    len(words),
                )
            )
        parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current, link_parent
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        link_parent = None if link_parent is closed else link_parent
        return closed.tag

    html = html.removeprefix("﻿")
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parts.append(html[position : markup.start()])
            link_chars += len(parts[-1]) if link_parent else 0
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        tag = tag and tag.lower().rstrip("/")
        if tag == "a":
            link_parent = None if closing else current
        elif tag == "br":
            parts.append(" ")
        elif (
            tag in BLOCK_LEVEL_TAGS
            or tag
            and (open_tags[tag] if closing else _is_container(tag, attributes, current))
        ):
            if parts:
                flush_block()
            if closing:
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag not in UNTRACKED_TAGS:
                while current.tag == "p" or current.tag in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                current = _create_element(tag, attributes, current)
                open_tags[tag] += 1
    parts.append(html[position:])
    flush_block()
    return blocks


def _context_features(element: Element) -> tuple[frozenset[str], str]:
    """Return the combined features of an element and its ancestors, and the innermost cue among them."""
    pending = []
    while element and element.context is None:
        pending.append(element)
        element = element.parent
    features, cue = element.context if element else (frozenset(), "none")
    for element in reversed(pending):
        element_features = (
            {f"in:{element.tag}"} if element.tag in _FEATURE_TAGS else set()
        )
        if element.hint:
            element_features.add(
                f"hint:{element.tag in _CONTENT_TAGS or element.has_title}"
            )
        if element.cue:
            # A cue on an element that contains the title describes the page layout, as in "sidebar-right".
            cue = f"{element.cue}+title" if element.has_title else element.cue
            element_features |= (
                {f"cue:{cue}"}
                if element.has_title or cue == "content"
                else {f"cue:{cue}", "cue:any"}
            )
        features = (
            features if element_features <= features else features | element_features
        )
        element.context = (features, cue)
    return features, cue


def _get_table_container(cell: Element) -> Element:
    while cell.parent and cell.tag in ("td", "th", "tr", "tbody", "thead", "table"):
        cell = cell.parent
    return cell.holder


def _classify_relation(container: Element, core: Element | None) -> str:
    if core is None or container is core:
        return "none" if core is None else "same"
    if container.parent is core.parent:
        return (
            "twin"
            if (container.tag, container.names) == (core.tag, core.names)
            else "sibling"
        )
    if container.parent is core or core.parent is container:
        return "child" if container.parent is core else "parent"
    return (
        "cell"
        if container.tag in ("td", "th") and _get_table_container(container) is core
        else "far"
    )


def _is_site_heading(heading: Element) -> bool:
    """Return whether a heading is in the site header or menu rather than in an article header."""
    cues = []
    while heading and len(cues) < _HEADER_DEPTH:
        cues.append(heading.cue)
        heading = heading.parent
    return not {"frame", "menu"}.isdisjoint(cues[:3]) and "content" not in cues


def _find_branches(
    containers: list[Element], scope: Element | None
) -> list[Element | None]:
    """Map each container to the child of ``scope`` that contains it, to ``scope`` itself, or to None if outside it."""
    branch_cache: dict[Element | None, Element | None] = {None: None, scope: scope}
    for element in containers:
        path = []
        while element not in branch_cache:
            path.append(element)
            element = element.parent
        branch_cache.update(
            dict.fromkeys(
                path,
                (
                    path[-1]
                    if path and scope and element is scope
                    else branch_cache[element]
                ),
            )
        )
    return [branch_cache[container] for container in containers]


def extract_block_features(blocks: list[Block]) -> list[tuple[list[str], bool]]:
    """Return each block's features, and whether it shares a container with the previous block.

    The page's *title* is its longest ``h1`` that is not a site heading. The *core* is the container with the most
    prose, weighted towards text near the title and in paragraphs. The *scope* is the lowest common ancestor of the
    two.
    """
    heading_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and not _is_site_heading(block.element)
    ]
    title_index = max(
        heading_indices,
        key=lambda i: (blocks[i].link_share < 0.5, blocks[i].words),
        default=None,
    )
    ancestor = blocks[title_index].element if title_index is not None else None
    while ancestor:
        ancestor.has_title, ancestor = True, ancestor.parent

    containers = [block.element.holder for block in blocks]
    contexts = [_context_features(block.element) for block in blocks]
    prose_scores = Counter()
    paragraph_counts = Counter()
    for i, (block, container, (ancestor_features, _)) in enumerate(
        zip(blocks, containers, contexts)
    ):
        if block.link_share < 0.5 and "cue:any" not in ancestor_features:
            prose_scores[container] += (
                block.words
                if title_index is None or i >= title_index
                else block.words / 20
            )
            paragraph_counts[container] += block.element.tag in TEXT_TAGS
    title_container = (
        blocks[title_index].element.holder if title_index is not None else None
    )
    near_title = dict(
        zip(
            containers,
            _find_branches(
                containers,
                title_container if title_container and title_container.parent else None,
            ),
        )
    )
    core = max(
        prose_scores,
        key=lambda candidate: prose_scores[candidate]
        * (20 if near_title[candidate] else 1)
        * (1 + paragraph_counts[candidate]),
        default=None,
    )
    scope = core
    while scope and title_index is not None and not scope.has_title:
        scope = scope.parent
    branches = dict(zip(containers, _find_branches(containers, scope)))
    branch_after_title = (
        branches[containers[title_index + 1]]
        if title_index is not None and title_index + 1 < len(blocks)
        else None
    )
    has_article = any(
        "in:article" in ancestor_features or "in:main" in ancestor_features
        for ancestor_features, _ in contexts
    )

    block_features, comments_container = [], None
    for i, (block, container, (ancestor_features, cue)) in enumerate(
        zip(blocks, containers, contexts)
    ):
        length_bucket = min(block.words.bit_length(), 7)
        link_bucket = int(block.link_share * 3 + 0.6)
        position = (
            "untitled"
            if title_index is None
            else (
                "title"
                if i == title_index
                else "before" if i < title_index else "after"
            )
        )
        features = [
            *ancestor_features,
            "bias",
            f"tag:{block.element.tag}",
            f"holder:{container.tag}",
            f"nearest:{cue}",
            f"length:{length_bucket}",
            f"links:{link_bucket}",
            f"links:{link_bucket}:length:{length_bucket}",
            f"place:{position}",
            f"end:{block.text[-1] in '.!?。'}",
            f"beside title:{container.has_title}",
            f"core:{_classify_relation(container, core)}",
        ]
        features += [
            f"nearest:{cue}:core:{container is core}",
            f"nearest:{cue}:place:{position}",
        ]
        branch = branches[container]
        scope_relation = (
            "outside"
            if branch is None
            else "scope" if branch is scope else f"branch:{branch is branches[core]}"
        )
        features.append(
            f"within:{scope_relation}:{position}:{bool(scope and scope.parent)}"
        )
        features.append(f"paragraphs:{min(paragraph_counts[container], 3)}")
        if branch and branch is branch_after_title:
            features.append("follows title")
        if (
            block.words <= 3
            and block.element.tag in HEADING_TAGS
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comments_container = container
        if comments_container and comments_container in (
            container,
            container.parent,
            container.parent and container.parent.parent,
        ):
            features.append("under comments heading")
        if (
            has_article
            and "in:article" not in ancestor_features
            and "in:main" not in ancestor_features
        ):
            features.append("outside article")
        if "©" in block.text:
            features.append("copyright")
        block_features.append((features, i > 0 and container is containers[i - 1]))
    return block_features
