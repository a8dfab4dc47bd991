"""Parse HTML into a tree of layout elements and text blocks. Runs in linear time, even on malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Tag names, grouped by their role in the HTML standard.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary "
    "tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td".split()
)
TABLE_PART_TAGS = frozenset("td th thead tr".split())
WIDGET_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are on top of the open element stack.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id tokens that commonly mark a subtree as boilerplate.
BOILERPLATE_TAGS = WIDGET_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe topbar".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
# Common comment section headings in English, German, French and Spanish.
COMMENT_SECTION_TITLES = frozenset(
    "comment comments replies responses kommentare commentaires comentarios".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A layout element. ``node`` is a hash of its DOM path, so it identifies the same position across a site's pages.

    Paragraphs, lists and headings without a class are not elements: their text belongs to the enclosing element.
    """

    node: int
    label: str
    parent: Element | None = None
    depth: int = 0
    children: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def kind(self) -> str:
        """The tag and classes, without the sibling index."""
        return self.label.partition("[")[0]

    def has_twin(self) -> bool:
        return self.parent.children.count(self.kind) > 1


@dataclass(eq=False)
class Block:
    """A text block. ``furniture`` and ``article`` are the nearest enclosing boilerplate and article elements."""

    text: str
    link_chars: int
    node: int
    is_headline: bool
    furniture: Element | None
    region: str
    article: Element | None


@dataclass
class _OpenElement:
    tag: str
    # None means that the text inside is treated as hidden and skipped.
    element: Element | None
    furniture: Element | None = None
    # The innermost declared region: "article", "main" or empty.
    region: str = ""
    in_article_header: bool = False
    article: Element | None = None
    blocks_before: int = 0


class Page:
    """A parsed page: its ``elements``, parents first, and its visible text ``blocks`` in document order.

    ``declares_region`` is true if the page has an article or main region, even an empty one, outside any boilerplate.
    """

    def __init__(self, source: str, root: int = 0):
        self.elements = [Element(root, "")]
        self.blocks = []
        self.declares_region = False
        self._open = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        position = 0
        while markup := _MARKUP.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag == "a":
                self._in_link = not closing_slash and "href" in attributes.lower()
            elif closing_slash:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not (
                self._open_tags["svg"] and attributes.endswith("/")
            ):
                position = _RAW_TEXT_END[tag].search(source, position).end()
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag and tag not in VOID_TAGS:
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1].element is None:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        self._link_chars += self._in_link * len(text)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).replace("\ufeff", "").split()):
            parent = next(entry for entry in reversed(self._open) if entry.element)
            is_byline = parent.in_article_header and parent.tag not in HEADING_TAGS
            boilerplate = parent.element if is_byline else parent.furniture
            link_chars = min(self._link_chars, len(text))
            if self._heads_thread(text):
                boilerplate = self._open[-2].furniture = self._open[-2].element
            is_headline = parent.tag == "h1"
            block = Block(
                text,
                link_chars,
                parent.element.node,
                is_headline,
                boilerplate,
                parent.region,
                parent.article,
            )
            self.blocks.append(block)
            parent.element.blocks.append(block)
        self._pieces, self._link_chars = [], 0

    def _heads_thread(self, text: str) -> bool:
        """Return whether the text is a subheading like "3 Comments" that starts a container outside the article."""
        if (
            self._open[-1].tag not in HEADING_TAGS - {"h1"}
            or text.strip("0123456789 ():").lower() not in COMMENT_SECTION_TITLES
        ):
            return False
        parent = self._open[-2]
        return (
            parent.tag in CONTAINER_TAGS
            and not parent.article
            and parent.blocks_before == len(self.blocks)
        )

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if tag in ("html", "head", "body") or not (
            is_block or raw_attrs or tag in WIDGET_TAGS or self._open_tags[tag]
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        names = self._names(tag, attributes)
        role = attributes.get("role")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        boilerplate_markers = (
            names & BOILERPLATE_NAMES
            | {tag} & BOILERPLATE_TAGS
            | {role} & BOILERPLATE_ROLES
        )

        if is_block and self._open[-1].element:
            self._end_block()
        while is_block and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open[-1].tag)
        parent = self._open[-1]
        if is_block and parent.element and not is_hidden:
            is_article_body = attributes.get("itemprop") == "articleBody"
            is_article = "article" in (tag, role) or (
                is_article_body and not parent.article
            )
            region = (
                "article"
                if is_article
                else parent.region or ("main" if "main" in (tag, role) else "")
            )
            is_article_header = boilerplate_markers == {"header"} and bool(
                parent.region or names & ARTICLE_NAMES
            )
            element = (
                self._child(parent.element, tag, names)
                if names or boilerplate_markers or tag in CONTAINER_TAGS
                else parent.element
            )
            boilerplate = (
                element
                if boilerplate_markers and not is_article_header
                else parent.furniture
            )
            self.declares_region |= bool(region) and not boilerplate
            in_header = parent.in_article_header or is_article_header
            article = element if is_article else parent.article
            self._push(
                _OpenElement(
                    tag,
                    element,
                    boilerplate,
                    region,
                    in_header,
                    article,
                    len(self.blocks),
                )
            )
        elif (
            is_hidden or boilerplate_markers or not parent.element
        ) and not raw_attrs.endswith("/"):
            self._push(_OpenElement(tag, None))

    def _names(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Return the class and id tokens that indicate an element's layout role.

        Ignores syntax highlighting classes, heading ids (which repeat the heading text) and "header" in content tables.
        """
        if not attributes or (self._open_tags["pre"] and tag == "span"):
            return set()
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        classes = _MODIFIER_CLASS.sub("", f"{attributes.get('class', '')} {element_id}")
        names = {part.lower() for part in _NAME_PART.findall(classes)}
        return (
            names - {"header"}
            if tag in TABLE_PART_TAGS and self._open[-1].region
            else names
        )

    def _child(self, parent: Element, tag: str, names: set[str]) -> Element:
        label = ".".join([tag, *sorted(names)])
        parent.children.append(label)
        self._siblings[parent.node, label] += 1
        label = f"{label}[{self._siblings[parent.node, label]}]"
        path_hash = xxhash.xxh3_64_intdigest(label.encode(), parent.node) >> 1
        self.elements.append(Element(path_hash, label, parent, parent.depth + 1))
        return self.elements[-1]

    def _push(self, entry: _OpenElement) -> None:
        self._open.append(entry)
        self._open_tags[entry.tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br") and self._open[-1].element:
                self._end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].element:
                self._end_block()
                self._in_link = False
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
