"""Tokenize possibly malformed HTML into tags and text nodes, and classify each token.

A token's kind is the full set of features available to the extractor: whether it is a tag, its
page zone, the role of its element, and the form of its block (link-heavy, short or long).
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, groupby, pairwise, takewhile
from typing import NamedTuple

# article / beside: inside / outside the explicitly marked article.
# core / around: inside / outside the densest text region, for pages with no marked article.
# inset / clutter: marked boilerplate (menus, ads, etc.) inside / outside the main content.
ZONES = ("article", "beside", "core", "around", "inset", "clutter")
ARTICLE, BESIDE, CORE, AROUND, INSET, CLUTTER = ZONES
FORMS = LINKS, SHORT, LONG = "links", "short", "long"

# HTML elements by role; unlisted elements are inline. Containers hold blocks, and the title,
# heading, paragraph and item roles are blocks.
_ELEMENTS_BY_ROLE = {
    "container": "html body div section article main nav header footer aside form fieldset center "
    "table thead tbody tfoot tr td th details dialog menu address hr",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p blockquote pre",
    "item": "ul ol li dl dt dd figure figcaption caption summary",
    "link": "a",
    "inline": "",
}
ROLES = tuple(_ELEMENTS_BY_ROLE)
_HEADING_ROLES = ("title", "heading")
_ROLE_BY_ELEMENT = {
    name: role for role, names in _ELEMENTS_BY_ROLE.items() for name in names.split()
}
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_INLINE_CONTENT_ELEMENTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_TABLE_ELEMENTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}

# Tag names and class/id/role keywords that identify boilerplate or main content.
_BOILERPLATE_ELEMENTS = set(
    "nav footer aside form menu dialog button select label noscript template svg object".split()
)
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager masthead "
    "footer foot contentinfo copyright sidebar side aside complementary widget related recommended "
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login "
    "share sharing social tags byline headerlink permalink "
    "comment comments commentlist replies reply disqus".split()
)
_CONTENT_WORDS = set("main content article post entry story".split())
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_QUALIFIERS = set("has with without no and tag category".split())
# Headings that introduce boilerplate after an article, such as comments or related posts.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:readers?'? |user |your )?comments(?: \(\d+\))?|\d+ (?:comments?|replies|responses)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)
# Classes that documentation pages use in place of the <section> element.
_SECTION_CLASS_PATTERN = re.compile(r"sect(?:ion|\d)|chapter", re.IGNORECASE)
_LONG_BLOCK_WORDS = 10
# Minimum number of consecutive similar siblings treated as a comment thread or teaser list.
_THREAD_LENGTH = 3

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!(?=--).*?(?:--!?>|\Z)"
    rf"|<(script|style|title|textarea|iframe)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?][^>]*+>?",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_FRAGMENT_LINK_PATTERN = re.compile(r"""href\s*+=\s*+["']?#[^\s"']""", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: eight digits already exceed the Unicode range, and
# Python raises an error when parsing integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

TokenKind = tuple[bool, str, str, str]


@dataclass
class Element:
    """A parsed HTML element.

    ``parent``, the nearest ``block`` and the nearest ``container`` are element indices.
    ``heading`` is the index of the heading that contains the element's first words, if any.
    """

    name: str
    role: str
    classes: str = ""
    hint: str | None = None
    parent: int = 0
    block: int = 0
    container: int = 0
    in_link: bool = False
    words: int = 0
    link_words: int = 0
    heading: int | None = None

    @property
    def plain_words(self) -> int:
        return self.words - self.link_words

    @property
    def look(self) -> tuple[int, str, str]:
        return self.parent, self.name, self.classes


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node. ``block`` is its text block's sequence number."""

    element: int
    block: int
    text: str | None
    size: int


class Page:
    """A tokenized HTML page. Skips scripts, styles and comments, and infers missing end tags."""

    def __init__(self, source: str):
        self.tokens: list[Token] = []
        self._elements = [Element("", "container")]
        self._open = [0]
        self._open_names = Counter()
        self._block = 0
        self._elements_at_last_word, position = 1, 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._begin(match["name"].lower(), match["attributes"])
        self._add_text(source[position:])

    def zones(self, bare: bool = False) -> list[str]:
        """Return the zone of each token. If ``bare``, ignore semantic hints in the markup."""
        elements = self._elements
        hints = [None] * len(elements) if bare else self._trusted_hints()
        boilerplate_mask = self._cluttered(hints)
        word_counts = [0] * len(elements)
        title_counts = [0] * len(elements)
        for element, is_boilerplate in zip(elements, boilerplate_mask):
            if element.words and not is_boilerplate:
                word_counts[element.container] += element.plain_words
                title_counts[element.container] += element.role == "title"

        densest = self._core(word_counts, title_counts, hints, openings={})
        subtree_words = self._with_descendants(word_counts)
        subtree_titles = self._with_descendants(title_counts)
        candidates = [
            i
            for i, hint in enumerate(hints)
            if hint == "article" and not boilerplate_mask[i]
        ]
        # Teasers also use <article>, so require a title or enough text.
        if candidates := [
            i
            for i in candidates
            if subtree_titles[i] or 2 * subtree_words[i] > word_counts[densest]
        ]:
            article = max(
                candidates, key=lambda i: (subtree_titles[i] > 0, subtree_words[i])
            )
            return self._article_zones(article, boilerplate_mask)
        openings = self._openings(boilerplate_mask)
        sections = set() if bare else self._sections(boilerplate_mask)
        core = self._outermost(
            self._core(word_counts, title_counts, hints, openings), sections
        )
        headline = max(
            (i for i in openings if i < core and not title_counts[core]), default=core
        )
        containers = self._text_containers(core, headline, hints, sections)
        return self._core_zones(
            containers | {i for i in openings if openings[i] in containers},
            boilerplate_mask,
        )

    def kinds(self, zones: list[str]) -> list[TokenKind]:
        kinds = []
        for token, zone in zip(self.tokens, zones):
            element = self._elements[token.element]
            is_tag = token.text is None
            block = self._elements[element.block]
            form = LONG if block.words >= _LONG_BLOCK_WORDS else SHORT
            form = LINKS if 2 * block.link_words > block.words else form
            kinds.append((is_tag, zone, element.role if is_tag else block.role, form))
        return kinds

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            element = self._elements[self._open[-1]]
            word_count = len(text.split())
            self._elements[element.block].words += word_count
            self._elements[element.block].link_words += word_count * element.in_link
            self.tokens.append(Token(self._open[-1], self._block, text, word_count))
            if word_count:
                self._heed_heading(element, text)
                self._elements_at_last_word = len(self._elements)

    def _heed_heading(self, element: Element, text: str) -> None:
        """Record the current heading on the open elements that start with it.

        A container that starts with a heading such as "12 comments" is flagged as boilerplate.
        """
        if self._elements[element.block].role not in _HEADING_ROLES:
            return
        for i in takewhile(
            lambda i: i >= self._elements_at_last_word, reversed(self._open)
        ):
            self._elements[i].heading = element.block
        container = self._elements[element.container]
        is_first = (
            element.container >= self._elements_at_last_word
            and container.name != "body"
        )
        is_heading = self._elements[element.block].role == "heading"
        if (
            is_first
            and is_heading
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(text.strip())
        ):
            container.hint = "clutter"

    def _begin(self, name: str, attributes: str) -> None:
        elements = self._elements
        role = _ROLE_BY_ELEMENT.get(name, "inline")
        if is_block := _is_block(name):
            self._block += 1
            while True:
                open_tag = elements[elements[self._open[-1]].block].name
                if (
                    open_tag not in _INLINE_CONTENT_ELEMENTS
                    and open_tag not in _IMPLIED_END_TAGS.get(name, ())
                ):
                    break
                self._end(open_tag)
        index = len(elements)
        parent = elements[self._open[-1]]
        is_link = role == "link" and _is_navigation_link(
            attributes, elements[parent.block]
        )
        is_code = not is_block and elements[parent.block].name == "pre"
        elements.append(
            Element(
                name,
                role,
                *_parse_classes_and_hint(name, attributes, is_code),
                parent=self._open[-1],
                block=index if is_block else parent.block,
                container=index if role == "container" else parent.container,
                in_link=parent.in_link or is_link,
            )
        )
        self.tokens.append(Token(index, self._block, None, 1))
        if name == "br":
            self._add_text(" ")
        elif name not in _VOID_ELEMENTS and (
            role == "link" or not attributes.endswith("/")
        ):
            self._open.append(index)
            self._open_names[name] += 1

    def _end(self, name: str) -> None:
        while self._open_names[name]:
            index = self._open.pop()
            self._open_names[self._elements[index].name] -= 1
            if self._elements[index].name == name:
                self.tokens.append(Token(index, self._block, None, 1))
                break
        self._block += _is_block(name)

    def _trusted_hints(self) -> list[str | None]:
        """Return each element's hint, discarding boilerplate hints on page-level wrappers.

        An element with an ambiguous name, such as "content-sidebar-wrap", is also not treated as
        boilerplate if it contains all of the page's titles.
        """
        elements = self._elements
        subtree_words = self._with_descendants(element.words for element in elements)
        subtree_titles = self._with_descendants(
            element.role == "title" for element in elements
        )
        main_counts = self._with_descendants(
            element.name == "main" or (element.name == "article" and title_count > 0)
            for element, title_count in zip(elements, subtree_titles)
        )
        hints = [element.hint for element in elements]
        for i, hint in enumerate(hints):
            if hint == "mixed":
                hint = hints[i] = (
                    None
                    if subtree_titles[i] == subtree_titles[0] > 0 and not main_counts[i]
                    else "clutter"
                )
            is_page_wrapper = (
                hint == "clutter"
                and subtree_titles[i]
                and 5 * subtree_words[i] > 4 * subtree_words[0]
            )
            if hint in ("clutter", "header") and (main_counts[i] or is_page_wrapper):
                hints[i] = "article" if elements[i].name == "article" else None
        return hints

    def _cluttered(self, hints: list[str | None]) -> list[bool]:
        """Return a mask of the elements that are boilerplate.

        Article headers are boilerplate apart from their headings. Nested articles are assumed to
        be comments.
        """
        labels = []
        for element, hint in zip(self._elements, hints):
            label = labels[element.parent] if labels else None
            if "clutter" in (label, hint) or label == hint == "article":
                label = "clutter"
            elif hint == "header":
                label = "header" if label else "clutter"
            elif label == "header":
                label = "content" if element.role in _HEADING_ROLES else label
            elif label != "article":
                label = hint or label
            labels.append(label)
        return [label in ("clutter", "header") for label in labels]

    def _article_zones(self, article: int, boilerplate_mask: list[bool]) -> list[str]:
        zones = [BESIDE] * len(self._elements)
        for i, element in enumerate(self._elements):
            if i == article or zones[element.parent] == ARTICLE:
                zones[i] = ARTICLE
        self._mark_clutter(zones, boilerplate_mask)
        return [
            BESIDE if i == article and not text else zones[i]
            for i, _, text, _ in self.tokens
        ]

    def _core_zones(
        self, core_elements: set[int], boilerplate_mask: list[bool]
    ) -> list[str]:
        """Return token zones for a page with no marked article.

        Container tags belong to the core only if they fall between its first and last word.
        """
        elements, tokens = self._elements, self.tokens
        zones = [
            CORE if e.container in core_elements or e.block in core_elements else AROUND
            for e in elements
        ]
        self._mark_clutter(zones, boilerplate_mask)
        zones = [zones[token.element] for token in tokens]
        core_indices = [i for i, zone in enumerate(zones) if zone == CORE]
        text_indices = [i for i in core_indices if tokens[i].text and tokens[i].size]
        span = range(text_indices[0], text_indices[-1] + 1) if text_indices else ()
        for i in core_indices:
            if i not in span and elements[tokens[i].element].role == "container":
                zones[i] = AROUND
        return zones

    def _mark_clutter(self, zones: list[str], boilerplate_mask: list[bool]) -> None:
        for i, element in compress(enumerate(self._elements), boilerplate_mask):
            zones[i] = (
                INSET if zones[element.parent] in (ARTICLE, CORE, INSET) else CLUTTER
            )

    def _openings(self, boilerplate_mask: list[bool]) -> dict[int, int]:
        """Map each headline to the container of the body text immediately after it.

        Falls back to the headline's own container if no body text follows. Headlines are the
        non-link <h1> elements or, if there are none, the first non-link <h2>.
        """
        elements = self._elements
        text_blocks = (
            elements[i].block for i, _, text, size in self.tokens if text and size
        )
        blocks = (
            i if elements[i].plain_words and not boilerplate_mask[i] else 0
            for i in text_blocks
        )
        headlines_by_tag = {"h1": {}, "h2": {}}
        for block, next_block in pairwise(
            [*(block for block, _ in groupby(blocks)), 0]
        ):
            name = elements[block].name
            if name == "h1" or (name == "h2" and not headlines_by_tag[name]):
                is_body_text = (
                    next_block and elements[next_block].role not in _HEADING_ROLES
                )
                headlines_by_tag[name][block] = elements[
                    next_block if is_body_text else block
                ].container
        return headlines_by_tag["h1"] or headlines_by_tag["h2"]

    def _core(
        self,
        word_counts: list[int],
        title_counts: list[int],
        hints: list[str | None],
        openings: dict[int, int],
    ) -> int:
        """Return the container with the highest weighted count of non-link words.

        A headline and a semantic hint each triple the container's score.
        """
        adjusted_counts = list(word_counts)
        headline_containers = set(openings.values())
        for headline, container in openings.items():
            element = self._elements[headline]
            adjusted_counts[element.container] -= element.plain_words
            adjusted_counts[container] += element.plain_words

        def score_container(i: int) -> int:
            return (
                adjusted_counts[i]
                * (3 if title_counts[i] or i in headline_containers else 1)
                * (3 if hints[i] else 1)
            )

        return max(range(len(adjusted_counts)), key=score_container)

    def _sections(self, boilerplate_mask: list[bool]) -> set[int]:
        """Return elements marked as a section or <main> that start with a non-link heading."""
        return {
            i
            for i, element in enumerate(self._elements)
            if element.heading and element.name in ("main", "section", "div")
            if element.name != "div" or _SECTION_CLASS_PATTERN.search(element.classes)
            if self._elements[element.heading].plain_words
            and not boilerplate_mask[element.heading]
        }

    def _outermost(self, core: int, sections: set[int]) -> int:
        """Return the outermost section containing ``core``, or ``core`` if there is none."""
        ancestor = core
        while ancestor := self._elements[ancestor].parent:
            core = ancestor if ancestor in sections else core
        return core

    def _text_containers(
        self, core: int, headline: int, hints: list[str | None], sections: set[int]
    ) -> set[int]:
        """Return the main text containers and their nested sections, code blocks and data tables.

        Sections are included in full, except for threads. The same applies to the common ancestor
        of the core and a headline outside it, if that ancestor has a content hint.
        """
        elements = self._elements
        root = self._common_ancestor(core, headline)
        full_subtrees = {root} if root != core and hints[root] == "content" else set()
        selected = self._parts_of_one_text(core) | full_subtrees
        subtree_words = self._with_descendants(element.words for element in elements)
        code_or_table_words = self._with_descendants(
            e.words * (e.name in ("pre", "td", "th")) for e in elements
        )
        threads = self._threads(subtree_words)
        row_and_header_counts = self._with_descendants(
            element.name in ("tr", "th") for element in elements
        )
        for i, element in enumerate(elements):
            container = elements[element.parent].container
            if element.name in _TABLE_ELEMENTS and (
                element.name != "table" or row_and_header_counts[i] > 1
            ):
                if container in selected:
                    selected.add(i)
            elif (i in sections and selected & {i, container}) or (
                container in full_subtrees and i not in threads
            ):
                full_subtrees.add(i)
                selected.add(i)
            elif (
                container in selected
                and element.name == "div"
                and code_or_table_words[i] == subtree_words[i] > 0
            ):
                selected.add(i)
        return selected

    def _threads(self, subtree_words: list[int]) -> set[int]:
        """Return elements in runs of consecutive non-empty siblings with the same tag and class."""
        elements = self._elements
        siblings = sorted(
            compress(range(len(elements)), subtree_words),
            key=lambda i: elements[i].parent,
        )
        runs = (list(run) for _, run in groupby(siblings, lambda i: elements[i].look))
        return {i for run in runs if len(run) >= _THREAD_LENGTH for i in run}

    def _common_ancestor(self, a: int, b: int) -> int:
        while a != b:
            a, b = min(a, b), self._elements[max(a, b)].parent
        return a

    def _parts_of_one_text(self, core: int) -> set[int]:
        """Return ``core`` and any siblings that continue its text.

        Siblings with the same tag and class are included if ``core`` is a section, has a class,
        or contains a single text block without line breaks.
        """
        element = self._elements[core]
        text_tokens = (token for token in self.tokens if token.text and token.size)
        blocks = {
            token.block
            for token in text_tokens
            if self._elements[token.element].container == core
        }
        has_breaks = any(
            other.name == "br" and other.block == core for other in self._elements
        )
        if not (
            element.name == "section"
            or element.classes
            or (len(blocks) == 1 and not has_breaks)
        ):
            return {core}
        return {
            i for i, other in enumerate(self._elements) if other.look == element.look
        }

    def _with_descendants(self, values: Iterable[int]) -> list[int]:
        sums = list(values)
        for i in range(len(sums) - 1, 0, -1):
            sums[self._elements[i].parent] += sums[i]
        return sums


def extract_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace trimmed and collapsed."""
    by_block = groupby(
        (token for token in tokens if token.text), lambda token: token.block
    )
    block_words = (
        (block, "".join(token.text for token in group).split())
        for block, group in by_block
    )
    return {block: " ".join(words) for block, words in block_words if words}


def _is_block(name: str) -> bool:
    return name in _ROLE_BY_ELEMENT and name != "a"


def _is_navigation_link(attributes: str, block: Element) -> bool:
    """Return whether an anchor has an href, excluding in-page fragment links in headings."""
    is_permalink = block.role in _HEADING_ROLES and _FRAGMENT_LINK_PATTERN.search(
        attributes
    )
    return "href" in attributes.lower() and not is_permalink


def _parse_classes_and_hint(
    name: str, attributes: str, is_code: bool
) -> tuple[str, str | None]:
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A heading id such as "side-effects" is just a slug of the heading text.
    if (
        _ROLE_BY_ELEMENT.get(name) in _HEADING_ROLES
        and len(_NAME_PART_PATTERN.findall(values.get("id", ""))) > 1
    ):
        del values["id"]
    # In a code block, a class such as "comment" is only for syntax highlighting.
    if is_code:
        values.pop("class", None)
    keywords = set()
    for label in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(label)}
        if not parts & _QUALIFIERS:
            keywords |= parts
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    if name in ("html", "body"):
        hint = None
    elif is_hidden or name in _BOILERPLATE_ELEMENTS:
        hint = "clutter"
    elif keywords & _BOILERPLATE_WORDS:
        hint = "mixed" if keywords & _CONTENT_WORDS else "clutter"
    elif name == "header" or (
        "header" in keywords and _ROLE_BY_ELEMENT.get(name) == "container"
    ):
        hint = "header"
    elif name == "article":
        hint = "article"
    else:
        hint = "content" if name == "main" or keywords & _CONTENT_WORDS else None
    return values.get("class", ""), hint
