"""Extract one line of text per block from an HTML page, and classify each line by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from the markup: site boilerplate, undetermined, or prose inside a marked-up article.
FURNITURE, UNMARKED, PROSE = 0, 1, 2

# HTML elements, grouped by purpose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure header hgroup hr html main ol section summary table "
    "tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS
# The open elements that each start tag implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# A class with one of these prefixes, such as "has-sidebar", is a modifier and does not say what the element is.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects very long integer strings, and eight digits already exceed the largest code point.
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _ElementContext(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    furniture_of_article: bool = False
    in_article: bool = False
    in_header: bool = False
    in_link: bool = False


def _name_words(attributes: dict[str, str | None]) -> set[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in split_names
        if words and words[0] not in _QUALIFIERS
        for word in words
    }


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    # Skip unreliable names: heading ids come from the heading text, and top-level classes describe the whole layout.
    use_names = (
        attributes and tag not in _HEADING_TAGS and tag not in ("html", "body", "main")
    )
    words = _name_words(attributes) if use_names else set()
    role = attributes.get("role")
    is_article = not {tag, role, attributes.get("itemprop")}.isdisjoint(
        ("article", "main", "articleBody")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
    return _ElementContext(
        tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        unseen=parent.unseen
        or is_hidden
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        furniture=is_boilerplate or (parent.furniture and "main" not in (tag, role)),
        furniture_of_article=not is_article
        and (is_boilerplate or parent.furniture_of_article),
        in_article=parent.in_article or is_article,
        in_header=(parent.in_header and not is_article)
        or tag == "header"
        or (tag == "div" and "header" in words),
        in_link=(parent.in_link and tag not in _BLOCK_TAGS)
        or (tag == "a" and "href" in attributes),
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, _ElementContext]] = []
        self._open = [_ElementContext()]
        self._n_open = Counter()
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        context = _child_context(self._open[-1], tag, dict(attrs))
        # Formatting tags are often misnested across blocks, and closing one must not close the current block.
        if tag not in _VOID_TAGS and (tag not in _FORMATTING_TAGS or context.unseen):
            self._open.append(context)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed elements nested inside it."""
        while self._n_open[tag]:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1].in_link))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if words := "".join(data for data, _ in self._pieces).split():
            only_links = any(in_link for _, in_link in self._pieces) and all(
                in_link or not any(map(str.isalnum, data))
                for data, in_link in self._pieces
            )
            self.lines.append(
                (" ".join(words), self._open[-1]._replace(in_link=only_links))
            )
        self._pieces.clear()


def _classify_line(context: _ElementContext, has_article: bool) -> int:
    if context.furniture or (
        context.in_header
        and not (context.in_article and context.block in _HEADING_TAGS)
    ):
        return FURNITURE
    if context.in_article:
        return PROSE if context.block in _PROSE_TAGS else UNMARKED
    return (
        FURNITURE
        if (has_article or context.in_link) and context.block != "h1"
        else UNMARKED
    )


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return (text, label) for each visible block in page order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_DECIMAL_CHAR_REF.sub(r"&#\1", html))
    # Any input still buffered is either trailing text or a truncated tag or comment.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_line()
    has_article = any(
        context.in_article and not context.furniture for _, context in parser.lines
    )
    labelled_lines = [
        (line, _classify_line(context, has_article)) for line, context in parser.lines
    ]
    if any(label != FURNITURE for _, label in labelled_lines):
        return labelled_lines
    # If every line is boilerplate, a name such as "sidebar-left" on or around the article was a false positive.
    contexts = [
        context._replace(furniture=context.furniture_of_article)
        for _, context in parser.lines
    ]
    return [
        (line, _classify_line(context, has_article=True))
        for (line, _), context in zip(labelled_lines, contexts)
    ]
