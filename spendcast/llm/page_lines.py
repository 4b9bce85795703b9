"""Parse HTML into lines of text, each with a reference to its enclosing block element.

Tag names and class, id and role attributes provide hints that a block is boilerplate (menus, ads, comments, etc.).
Inline markup is stripped but never classified, regardless of its class.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tags grouped by their role in a page.
SKIPPED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
CONTROL_TAGS = frozenset("button select".split())
IMPLIED_OR_VOID_TAGS = frozenset(
    "html head body area base col embed hr img input link meta param source track wbr".split()
)
MAIN_CONTENT_TAGS = frozenset("article main".split())
CONTAINER_TAGS = MAIN_CONTENT_TAGS | frozenset(
    "aside body center dialog div fieldset footer form header menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | ITEM_TAGS
    | frozenset(
        "address blockquote caption details dl figcaption figure hr ol p pre summary table ul".split()
    )
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords in a class, id or role that indicate user comments, any boilerplate, the site header, or generic layout.
COMMENT_WORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
SITE_WORDS = frozenset("global header main site top".split())
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry form icons inline inner item
    left links list main outer panel post posts right section slot stories story text thread top unit widget wrap
    wrapper""".split()
)

# Boilerplate hints for a block. DOUBTFUL: the name has a boilerplate keyword but may be a false positive
# ("related-work"). WRAPPER: an element such as a form or "sidebar-left" that some sites wrap their content in.
# HEADER: either the page header or the article header. FURNITURE: boilerplate.
NO_HINT, DOUBTFUL, WRAPPER, HEADER, FURNITURE = range(5)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*" | =\s*'[^']*' | [^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Tokens marking a class that describes an element's contents or topic rather than its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in SKIPPED_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*(?<=\d{9})")


class Element:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``box``, ``marked``, ``article``, ``furniture`` and ``doubtful`` are the nearest ancestor-or-self that is,
    respectively, a container, an article or main element, an article, boilerplate, or possible boilerplate.
    A main element does not inherit hints. ``paragraphs`` counts a container's direct paragraphs; for an
    article, it also includes those in nested containers.
    """

    def __init__(
        self,
        name: str,
        parent: "Element | None" = None,
        hint: int = NO_HINT,
        first: int = 0,
    ):
        self.name = name
        self.parent = parent
        self.hint = hint
        self.first = first
        self.end = first
        inherit_from = None if name == "main" else parent
        self.box = self if name in CONTAINER_TAGS else parent.box
        self.marked = self if name in MAIN_CONTENT_TAGS else parent and parent.marked
        self.article = (
            self if name == "article" else inherit_from and inherit_from.article
        )
        self.furniture = (
            self if hint >= WRAPPER else inherit_from and inherit_from.furniture
        )
        self.doubtful = (
            self if hint == DOUBTFUL else inherit_from and inherit_from.doubtful
        )
        self.paragraphs, self.may_hold_story = 0, False

    def encloses(self, line_no: int) -> bool:
        return self.first <= line_no < self.end


class Line(NamedTuple):
    """The text of a block. ``length`` excludes whitespace, and also link text unless the line is a ``heading``."""

    text: str
    length: int
    element: Element
    heading: str
    blanks_before: int


def parse_page_lines(page: str, gap: int) -> list[Line]:
    """Parse an HTML page into one line per block, ignoring line breaks in the source.

    Article and main elements are padded with ``gap`` blank lines on each side. Outside those elements,
    multi-line containers get the same padding and all other containers get one blank line.
    """
    return _PageLineParser(gap).strip(page)


def _classify_element(name: str, attributes: dict[str, str], parent: Element) -> int:
    hints = [
        (
            FURNITURE
            if name in BOILERPLATE_TAGS
            else WRAPPER if name == "form" else NO_HINT
        )
    ]
    if name == "header" and not parent.marked:
        hints.append(HEADER)
    # An article nested in another that already has paragraphs is usually a user comment.
    if name == "article" and parent.article and parent.article.paragraphs:
        hints.append(DOUBTFUL)
    # Heading ids just repeat the heading text, and section ids often do, so they are unreliable hints.
    for key in ("class", "role") if name in HEADING_TAGS else ("class", "role", "id"):
        for label in attributes.get(key, "").split():
            tokens = [token.lower() for token in _NAME_TOKEN.findall(label)]
            if (
                key != "id"
                or name != "section"
                or not set(tokens) - BOILERPLATE_WORDS - LAYOUT_WORDS
            ):
                hints.append(
                    _classify_name_tokens(
                        tokens,
                        may_head_page=name in CONTAINER_TAGS and not parent.marked,
                    )
                )
    return max(hints)


def _classify_name_tokens(tokens: list[str], may_head_page: bool) -> int:
    """Classify a name by its last non-layout token: "user-comments" is boilerplate, "share-price" is ambiguous."""
    keywords = [token for token in tokens if token not in LAYOUT_WORDS]
    if BOILERPLATE_WORDS.isdisjoint(keywords) or not _MODIFIER_WORDS.isdisjoint(
        tokens[:-1]
    ):
        return NO_HINT
    if keywords[-1] not in BOILERPLATE_WORDS:
        return DOUBTFUL
    if not COMMENT_WORDS.isdisjoint(keywords):
        return FURNITURE
    if keywords[-1] == "header":
        return (
            (FURNITURE if tokens[0] in SITE_WORDS else HEADER)
            if may_head_page
            else NO_HINT
        )
    return WRAPPER


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element, its nearest block (possibly itself), and whether its text is visible."""

    name: str
    block: Element
    is_shown: bool = True
    openings_before: int = 0


class _PageLineParser:
    def __init__(self, gap: int):
        self._gap = gap
        self._lines: list[tuple] = []
        self._blanks_before = Counter()
        self._text: list[str] = []
        self._length = 0
        self._blocks = [Element("body")]
        self._stack = [_OpenElement("", self._blocks[0])]
        self._open = Counter()
        self._openings = 0

    def strip(self, page: str) -> list[Line]:
        position, after_break = 0, False
        while tag := _MARKUP.search(page, position):
            text = page[position : tag.start()]
            name = (tag["name"] or "").lower()
            position = tag.end()
            self._add_text(text)
            if name == "br" and after_break and not text.strip():
                self._end_line()
            elif name == "br":
                self._add_text(" ")
            elif tag["closes"]:
                self._close(name)
            elif name in SKIPPED_TAGS:
                position = (
                    position
                    if tag["attributes"].endswith("/")
                    else _CLOSING_TAG_PATTERNS[name].search(page, position).end()
                )
            elif name:
                self._start(name, tag["attributes"])
            after_break = name == "br"
        self._add_text(page[position:])
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        self._blocks[0].end = len(self._lines)
        for block in self._blocks:
            inherit_from = block.parent if block.name != "main" else None
            allows_content = block.hint < WRAPPER or block.may_hold_story
            block.may_hold_story = allows_content and (
                inherit_from is None or inherit_from.may_hold_story
            )
        return [
            Line(*line, min(self._blanks_before[line_no], self._gap))
            for line_no, line in enumerate(self._lines)
        ]

    def _heading(self) -> str:
        name = self._stack[-1].block.name
        return name if name in HEADING_TAGS else ""

    def _add_text(self, raw_text: str) -> None:
        if raw_text and self._stack[-1].is_shown:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._text.append(text)
            if not self._open["a"] or self._heading():
                self._length += sum(map(len, text.split()))

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            block = self._stack[-1].block
            self._lines.append((text, self._length, block, self._heading()))
            if self._length and not self._heading():
                block.box.paragraphs += 1
                if (
                    block.article not in (None, block.box)
                    and block.furniture is block.article.furniture
                ):
                    block.article.paragraphs += 1
        self._text, self._length = [], 0

    def _start(self, name: str, raw_attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close("p")
        if name == "a" or name in ITEM_TAGS and self._stack[-1].name == name:
            self._close(name)
        if name in IMPLIED_OR_VOID_TAGS:
            return
        attributes = {
            key.lower(): value for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, block, is_shown, _ = self._stack[-1]
        if name in BLOCK_TAGS:
            # Ignore attributes inside code blocks, where classes are used for syntax highlighting.
            in_code_block = self._open["pre"] or self._open["code"]
            block = Element(
                name,
                block,
                _classify_element(name, {} if in_code_block else attributes, block),
                len(self._lines),
            )
            self._blocks.append(block)
        is_shown = is_shown and name not in CONTROL_TAGS and not _is_hidden(attributes)
        self._stack.append(_OpenElement(name, block, is_shown, self._openings))
        self._openings += name in ("article", "h1")
        self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, along with any unclosed descendants."""
        if name in BLOCK_TAGS:
            self._end_line()
        while self._open[name] and self._pop(closed=name) != name:
            pass

    def _pop(self, closed: str = "") -> str:
        name, block, _, openings_before = self._stack[-1]
        if name in BLOCK_TAGS:
            self._end_line()
            block.end = len(self._lines)
            # Any boilerplate element can end up wrapping the main content if its closing tag is missing.
            may_wrap = block.hint == WRAPPER or name != closed
            block.may_hold_story = (
                name == "main" or may_wrap and self._openings > openings_before
            )
            if name in MAIN_CONTENT_TAGS or name in CONTAINER_TAGS and not block.marked:
                padding = (
                    self._gap
                    if name in MAIN_CONTENT_TAGS or block.end - block.first > 1
                    else 1
                )
                self._blanks_before[block.first] += padding
                self._blanks_before[block.end] += padding
        self._stack.pop()
        self._open[name] -= 1
        return name
