"""Parse HTML into visible text lines, with source offsets and a markup-based classification."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash

_NON_RENDERED_TAGS = frozenset(
    "head title script style noscript template svg iframe object canvas audio video select "
    "textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p li dd dt pre blockquote td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog search".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "html body main article section div form ul ol dl table thead tbody tfoot tr figure "
        "address details summary fieldset legend center hgroup br hr".split()
    )
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
    "tfoot": {"thead", "tbody", "tr", "td", "th"},
}
_OPTIONAL_END_TAGS = frozenset({"p"}.union(*_IMPLICITLY_CLOSED_BY.values()))
# A start tag inside one of these elements never implicitly closes an element outside it.
_SCOPE_BOUNDARY_TAGS = (_NON_RENDERED_TAGS - {"svg"}) | frozenset(
    "ul ol menu dl table".split()
)
_HEAD_TAGS = frozenset("title base link meta style script noscript template".split())

# ARIA roles and class/id keywords that sites use to mark boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)
_NON_CONTENT_WORDS = frozenset(
    "byline share sharing newsletter subscribe signup login cookie cookies consent gdpr notice "
    "banner popup modal copyright ad ads adv advert adverts advertisement advertising promo "
    "sponsor sponsored comment comments commentlist reply replies disqus".split()
)
_BOILERPLATE_WORDS = _NON_CONTENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer "
    "sidebar aside widget".split()
)
# Maps schema.org item types to equivalent class names.
_ITEM_TYPES = {
    "Comment": "comment",
    "UserComments": "comments",
    "WPAdBlock": "ad",
    "WPHeader": "header",
    "WPFooter": "footer",
    "WPSideBar": "sidebar",
    "SiteNavigationElement": "navigation",
    "BreadcrumbList": "breadcrumbs",
}
# An aria-label often repeats a heading, so only these values are used to classify an element.
_NON_CONTENT_LABELS = frozenset(
    {"comments", "reader comments", "user comments", "advertisement"}
)
# Words that indicate boilerplate only without a topic word: "related-posts", not "related-work".
_AMBIGUOUS_WORDS = frozenset("related recommended social".split())
# Words that describe an element's position or structure rather than its purpose.
_FILLER_WORDS = frozenset(
    "top bottom left right main primary secondary site page post posts article articles entry "
    "story stories user reader box bar block area section panel list item items links buttons "
    "icons slot unit form thread container wrap wrapper inner outer body js".split()
)
# Ignored next to non-content words ("comment-text"), but not next to others ("content-sidebar").
_CONTENT_WORDS = frozenset("content text".split())
# Matches the class of a post, or of its header, on pages that do not use <article>.
_POST_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:post|h?entry|article|story)(?:[-_]+header)?(?!\S)"
)
# A name such as "has-sidebar" describes the layout around the content, not the element.
_LAYOUT_WORDS = frozenset(
    "has with no without open closed enabled tag category".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits: that already exceeds Unicode, and thousands would break ``unescape``.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class LineKind(IntEnum):
    FURNITURE = (
        0  # boilerplate such as a menu or footer, identified by tag or ARIA role
    )
    LINKS = 1  # link text only, outside the prose of <main> or <article>
    PLAIN = 2
    PROSE = 3  # a paragraph, heading, list item or cell inside <main> or <article>
    HEADLINE = 4


class Role(IntEnum):
    PAGE = 0
    MAIN = 1
    ARTICLE = 2
    HINTED = 3  # a form, or a class/id mixing boilerplate and other words: "content-sidebar-wrap"
    NAMED = 4  # a class/id that only names a layout component: "left-sidebar"
    FOREIGN = (
        5  # a class/id that only names text not written by the author: "user-comments"
    )


class Outline(NamedTuple):
    """Page structure without the text: five per-line lists followed by two per-box lists.

    A box is an element with a ``Role``. Boxes are indexed in document order, and box 0 is the page.
    A line's ``spans`` are the alternating start and end offsets of its text fragments in the HTML.
    """

    hashes: list[int]
    sizes: list[int]
    kinds: list[int]
    spans: list[list[int]]
    boxes: list[int]
    roles: list[int]
    parents: list[int]


OUTLINE_TYPE = pa.struct(
    dict.fromkeys(Outline._fields, pa.list_(pa.int32()))
    | {"hashes": pa.list_(pa.int64()), "spans": pa.list_(pa.list_(pa.int32()))}
)


class _Scope(NamedTuple):
    """Parser state inside an open element."""

    tag: str = ""
    unshown: bool = False
    furniture: bool = False
    box: int = 0
    article: int = 0
    region: int = Role.PAGE
    prose: bool = False
    headline: bool = False
    link: bool = False
    article_header: bool = False
    in_post: bool = False
    open_ended: frozenset[str] = frozenset()


def outline_of(html: str | None) -> Outline:
    """Parse HTML into one line per text block. Accepts malformed HTML; null yields no lines."""
    parser = _LineParser(html or "")
    # Mask newlines and character references so parser columns and lengths match the source.
    parser.feed((html or "").replace("\n", " ").replace("&", "_"))
    parser.close()
    parser.end_line()
    return parser.outline


def line_text(html: str, spans: list[int]) -> str:
    """Extract a line's text from the HTML, decoding entities and collapsing whitespace."""
    fragments = (
        _decode_entities(html[start:end])
        for start, end in zip(spans[::2], spans[1::2], strict=True)
    )
    return " ".join("".join(fragments).split())


def _decode_entities(raw: str) -> str:
    return unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw


class _LineParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.outline = Outline([], [], [], [], [], [Role.PAGE], [0])
        self._html = html
        self._open = [_Scope()]
        self._open_tags = Counter()
        self._spans = []
        self._first = None
        self._only_links = True
        self._with_paragraph = set()
        self._untitled = set()

    def handle_starttag(self, tag, attrs):
        if self._open[-1].tag == "head" and tag not in _HEAD_TAGS:
            self.handle_endtag("head")
        if tag in _BLOCK_TAGS and tag != "br" and "p" in self._open[-1].open_ended:
            self.handle_endtag("p")
        while not self._open[-1].open_ended.isdisjoint(
            _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.handle_endtag(self._open[-1].tag)
        if tag in _BLOCK_TAGS and not self._open[-1].unshown:
            self.end_line()
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag in _BLOCK_TAGS and not self._open[-1].unshown:
            self.end_line()

    def handle_data(self, data):
        scope = self._open[-1]
        line_scope = self._first
        start = self.getpos()[1]
        if scope.unshown:
            return
        if start == 0 and data.startswith("\N{BYTE ORDER MARK}"):
            start, data = 1, data[1:]
        if _decode_entities(self._html[start : start + len(data)]).strip():
            if line_scope and (line_scope.furniture, line_scope.box) != (
                scope.furniture,
                scope.box,
            ):
                self.end_line()
            self._first = self._first or scope
            self._only_links &= scope.link
        self._spans += start, start + len(data)

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if scope := self._first:
            text = line_text(self._html, self._spans)
            outline = self.outline
            outline.hashes.append(xxhash.xxh3_64_intdigest(text.encode()) >> 1)
            outline.sizes.append(len(text))
            outline.kinds.append(_classify_line(scope, self._only_links))
            outline.spans.append(self._spans)
            outline.boxes.append(scope.box)
        self._spans, self._first, self._only_links = [], None, True

    def _enter(self, parent: _Scope, tag: str, attrs: dict[str, str | None]) -> _Scope:
        aria_role, *_ = (attrs.get("role") or "").lower().split() or [None]
        tag_and_role, box = (tag, aria_role), parent.box
        region = (
            Role.ARTICLE
            if "article" in tag_and_role
            else Role.MAIN if "main" in tag_and_role else 0
        )
        has_post_class = tag not in ("html", "body") and _POST_CLASS_PATTERN.search(
            attrs.get("class") or ""
        )
        in_post = parent.in_post or bool(has_post_class)
        # In a code block, a class such as "comment" is only syntax highlighting.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        boilerplate_role, words = _classify_boilerplate(
            tag, {} if in_code else attrs, parent.region
        )
        # An article header contains the headline and lead, alongside metadata such as the date.
        is_header = bool(parent.region or in_post) and (
            tag == "header" or words == {"header"}
        )
        for box_role in filter(None, (0 if is_header else boilerplate_role, region)):
            self.outline.roles.append(box_role)
            self.outline.parents.append(box)
            box = len(self.outline.roles) - 1
        is_content = is_header or (tag == "footer" and parent.tag == "blockquote")
        if article := box if region == Role.ARTICLE else parent.article:
            self._watch_for_comment(parent, tag, article)
        is_boilerplate = not is_content and (
            tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES
        )
        closable_tags = (
            frozenset() if tag in _SCOPE_BOUNDARY_TAGS else parent.open_ended
        )
        return _Scope(
            tag=tag,
            unshown=parent.unshown or tag in _NON_RENDERED_TAGS or _is_hidden(attrs),
            furniture=parent.furniture or is_boilerplate,
            box=box,
            article=article,
            region=max(parent.region, region),
            prose=parent.prose or tag in _PROSE_TAGS,
            headline=parent.headline or tag == "h1",
            link=parent.link or (tag == "a" and not _is_anchor(attrs)),
            article_header=parent.article_header or is_header,
            in_post=in_post,
            open_ended=(
                closable_tags | {tag} if tag in _OPTIONAL_END_TAGS else closable_tags
            ),
        )

    def _watch_for_comment(self, parent: _Scope, tag: str, article: int) -> None:
        """Flag a nested article as a comment if it follows a paragraph and has a byline but no heading."""
        if article != parent.article and parent.article in self._with_paragraph:
            self._untitled.add(article)
        elif tag in _HEADING_TAGS:
            self._untitled.discard(article)
        elif tag == "p" and not (parent.article_header or parent.furniture):
            self._with_paragraph.add(article)
        elif tag in ("footer", "address") and article in self._untitled:
            if parent.tag != "blockquote":
                self.outline.roles[article] = Role.FOREIGN


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    """Return whether the element is hidden. Collapsed (``until-found``) content counts as visible."""
    style = (attrs.get("style") or "").replace(" ", "").lower()
    hidden_by_attr = attrs.get("hidden", "until-found") != "until-found"
    return hidden_by_attr or "display:none" in style or "visibility:hidden" in style


def _is_anchor(attrs: dict[str, str | None]) -> bool:
    """Return whether an ``<a>`` is a named anchor rather than a link."""
    return "href" not in attrs and ("name" in attrs or "id" in attrs)


def _classify_line(scope: _Scope, only_links: bool) -> LineKind:
    is_prose = scope.region and scope.prose
    if scope.furniture or (scope.article_header and not scope.prose):
        return LineKind.FURNITURE
    if only_links and not is_prose:
        return LineKind.LINKS
    return (
        LineKind.HEADLINE
        if scope.headline
        else LineKind.PROSE if is_prose else LineKind.PLAIN
    )


def _get_semantic_name(tag: str, attrs: dict[str, str | None]) -> str | None:
    """Return the class name equivalent to the element's microdata or ARIA attributes, if any."""
    if "comment" in (attrs.get("itemprop"), attrs.get("role")):
        return "comment"
    if (
        tag in ("div", "section")
        and (attrs.get("aria-label") or "").lower() in _NON_CONTENT_LABELS
    ):
        return attrs["aria-label"]
    return _ITEM_TYPES.get((attrs.get("itemtype") or "").rpartition("/")[2])


def _classify_boilerplate(
    tag: str, attrs: dict[str, str | None], region: int
) -> tuple[int, set[str]]:
    """Return the element's ``Role`` if it may be boilerplate (otherwise 0) and the matched words.

    Ids are often generated from headings, as in "cookie-recipes". A partial id match therefore
    counts only on a ``div`` outside ``<main>`` and ``<article>``, and heading ids are ignored.
    A form may wrap an entire page, but a form inside an article is not part of its content.
    """
    form_role = Role.FOREIGN if region == Role.ARTICLE else Role.HINTED
    role = form_role if tag == "form" else 0
    matched_words = set()
    if not attrs or tag in ("html", "body", "main"):
        return role, matched_words
    names = [(name, True) for name in (attrs.get("class") or "").split()]
    if tag not in _HEADING_TAGS:
        names.append((attrs.get("id") or "", tag == "div" and not region))
    if semantic_name := _get_semantic_name(tag, attrs):
        names.append((semantic_name, False))
    for name, allow_partial_match in names:
        words = {
            word.lower() for word in _NAME_WORD_PATTERN.findall(name)
        } - _FILLER_WORDS
        if words - _CONTENT_WORDS <= _NON_CONTENT_WORDS:
            words -= _CONTENT_WORDS
        if words and not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS:
            name_role = Role.FOREIGN if words & _NON_CONTENT_WORDS else Role.NAMED
            role = max(role, name_role)
            matched_words = matched_words | words
        elif (
            allow_partial_match
            and words & _BOILERPLATE_WORDS
            and not words & _LAYOUT_WORDS
        ):
            role = max(role, Role.HINTED)
            matched_words = matched_words | (words & _BOILERPLATE_WORDS)
    return role, matched_words
