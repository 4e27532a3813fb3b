"""Parse a web page into a tree of containers, each with its text, content score and tag-class path."""

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

# HTML tags grouped by how they affect text layout and visibility.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main menu nav ol section table td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr li p pre "
    "summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
# Prefixes of classes that describe a state or topic (e.g. "has-sidebar") rather than the element's role.
_QUALIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_PARENT_SCORE_WEIGHT = 0.7
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    block: "_Element | None" = None
    step: str = ""
    path: int = 0
    furniture: bool = False
    prose: int = 0
    headline: int = 0
    linked: int = 0
    links: int = 0
    score: float = 0.0

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element.parent:
            yield element
            element = element.parent


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each text fragment with the following tag and its attributes (None for an end tag)."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        text = page[pos : markup.start()]
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS and not closing:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(page, pos).end()
            )
            tag = ""
        yield text, tag, None if closing else attributes
    yield page[pos:], "", None


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the tag-class path segment (numbers masked, qualifiers dropped) and whether the element is boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(_QUALIFIER_PREFIXES)
    ]
    # Heading and section ids usually repeat the title, so they are unreliable boilerplate signals.
    element_id = (
        attrs.get("id", "")
        if tag == "div" or attrs.get("id", "").isalpha() and tag in _CONTAINER_TAGS
        else ""
    )
    names = " ".join([*classes, element_id, attrs.get("role", "")])
    words = map(str.lower, _NAME_WORD.findall(f"{names} {names.lower()}"))
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    normalized_classes = sorted(
        {re.sub(r"[^-_]*[0-9][^-_]*|/", "#", name.lower()) for name in classes}
    )
    return ".".join(
        [tag, *normalized_classes]
    ), is_hidden or tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)


class PageTree:
    """Element tree for extracting a page's text, excluding boilerplate such as menus, ads and comments.

    Malformed HTML is tolerated: unmatched end tags are ignored and unclosed elements are closed implicitly.
    """

    def __init__(self, page: str):
        self._root = _Element("body", None)
        self._root.block = self._root
        self._elements: list[_Element] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._texts: list[tuple[int, _Element, str]] = []
        self._open = self._root
        self._open_tags = Counter()
        self._read(page)
        self._weigh()

    def _read(self, page: str) -> None:
        block_id = 0
        for text, tag, attributes in _tokenize_html(page):
            if text:
                self._add_text(block_id, text)
            block_id += tag in _BLOCK_TAGS
            if attributes is None:
                self._close(
                    self._open.block.tag
                    if {tag, self._open.block.tag} <= _HEADING_TAGS
                    else tag
                )
            elif tag and tag not in _NO_CONTENT_TAGS:
                self._start(tag, attributes)

    def _add_text(self, block_id: int, text: str) -> None:
        element, n_chars = self._open, len(text.strip())
        self._texts.append((block_id, element, text))
        if element.block.tag in _HEADING_TAGS:
            element.headline += n_chars
        elif self._open_tags["a"]:
            element.linked += n_chars
        else:
            element.prose += n_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block.tag)
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        parent, n_links = self._open, int(tag == "a")
        segment, is_boilerplate = _classify_element(tag, attributes)
        element = _Element(
            tag,
            parent,
            parent.block,
            path=parent.path,
            furniture=is_boilerplate,
            links=n_links,
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if tag in _CONTAINER_TAGS:
            element.step = segment
            element.path = self._paths.setdefault(
                (parent.path, segment), len(self._paths) + 1
            )
        self._elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _spare_layout(self) -> None:
        """Clear the boilerplate flag on the main element or titled article and its ancestors, except ``aside``.

        An article's ``h1`` is reparented to the article so that the title is kept as content.
        """
        enclosing_articles = {self._root: None}
        content_roots = {}
        for element in self._elements:
            article = enclosing_articles[element] = (
                element
                if element.tag == "article"
                else enclosing_articles[element.parent]
            )
            if element.tag == "main":
                content_roots.setdefault("main", element)
            elif element.tag == "h1" and article and not article.furniture:
                element.parent = article
                content_roots.setdefault("article", article)
        if content_root := content_roots.get("main") or content_roots.get("article"):
            for ancestor in content_root.lineage():
                ancestor.furniture &= ancestor.tag == "aside"

    def _weigh(self) -> None:
        """Score elements bottom-up by text length. Scores decay at each container to favour the innermost one."""
        self._spare_layout()
        for element in [self._root, *self._elements]:
            element.score = element.prose + element.headline
        for element in reversed(self._elements):
            if element.step and element.links >= _MENU_LINKS and not element.headline:
                element.furniture |= element.linked >= _MENU_LINK_SHARE * (
                    element.linked + element.prose
                )
            if not element.furniture:
                parent = element.parent
                parent.prose += element.prose
                parent.headline += element.headline
                parent.linked += element.linked
                parent.links += element.links
                parent.score += element.score * (
                    _PARENT_SCORE_WEIGHT if element.step else 1
                )
        for element in self._elements:
            element.furniture |= element.parent.furniture

    def best_path(self) -> str | None:
        """Return the top-scoring container's path, expanded to its article or title, or None if there is no text."""
        containers = [
            element
            for element in self._elements
            if element.step and not element.furniture
        ]
        best = max([*containers, self._root], key=lambda element: element.score)
        if not best.score:
            return None
        for ancestor in best.lineage():
            adds_only_title = (
                ancestor.step
                and ancestor.prose == best.prose
                and ancestor.headline > best.headline
            )
            if best.tag != "article" and (ancestor.tag == "article" or adds_only_title):
                best = ancestor
        return "/".join(
            [
                "body",
                *reversed([element.step for element in best.lineage() if element.step]),
            ]
        )

    def filled_paths(self) -> list[bytes]:
        """Return the SHA-256 digest of every path at which ``text_at`` finds text.

        Digests are used because full path strings would grow quadratically with the size of a deeply nested page.
        """
        elements_with_text = set()
        for _, element, text in self._texts:
            if (
                element not in elements_with_text
                and not element.furniture
                and _normalize_text([text])
            ):
                while element and element not in elements_with_text:
                    elements_with_text.add(element)
                    element = element.parent
        digests = [hashlib.sha256(b"body")]
        for parent_path_id, segment in self._paths:
            digests.append(digests[parent_path_id].copy())
            digests[-1].update(f"/{segment}".encode())
        return [
            digests[path_id].digest()
            for path_id in sorted({element.path for element in elements_with_text})
        ]

    def text_at(self, path: str) -> str | None:
        """Return the text of all containers matching ``path``, one block per line, or None if the path is absent."""
        path_id = 0
        for segment in path.split("/")[1:]:
            if (path_id := self._paths.get((path_id, segment))) is None:
                return None
        selected = {self._root} if path_id == 0 else set()
        for element in self._elements:
            if not element.furniture and (
                element.path == path_id or element.parent in selected
            ):
                selected.add(element)
        blocks = groupby(
            (node for node in self._texts if node[1] in selected),
            key=lambda node: node[0],
        )
        return "\n".join(
            filter(
                None,
                (
                    _normalize_text([text for _, _, text in nodes])
                    for _, nodes in blocks
                ),
            )
        )


def _normalize_text(fragments: Sequence[str]) -> str:
    decoded = (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        for text in fragments
    )
    return " ".join("".join(decoded).split())
