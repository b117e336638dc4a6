"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its nearest container ancestors. Each
container's score is then penalised by its link density. The highest-scoring container is selected as the article,
along with any siblings that appear to continue it.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.chunks import Columns, with_computed_columns
from meteolake.llm.corpus import sanitise_text
from meteolake.operators.balance import repartition_if_small

# HTML tags grouped by parsing and layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
# Block tags that are never the article container, even if they hold most of its text.
_NON_CONTAINER_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote details dl figure hgroup ol ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adslot banner consent copyright discussion gdpr masthead menu modal nav navbar navigation notice "
    "pager pagination popup promo recommended related replies reply respond share sharing signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# These stems also match as substrings, e.g. in "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|breadcrumb|comment(?!ary)|cookie|disqus|footer|newsletter|sidebar"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:(?:has|with|no|without|tag|category)[-_]\S+|comments[-_](?:open|closed))"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Markup that makes HTMLParser fail or take quadratic time, with replacements that match browser behaviour.
_MARKUP_REPAIRS = [
    (re.compile(r"<!\["), "<! ["),
    (re.compile(r"&#0+(?=[0-9])"), "&#"),
    (re.compile(r"&#[0-9]{8,}"), "&#65533"),
]
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_ARTICLE_BONUS = 25
_FORM_DISCOUNT = 0.1
_SIBLING_SCORE_RATIO = 0.2
_PROSE_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line, with whitespace collapsed.

    Malformed markup is repaired much as a browser would, with no length or depth limit. Null and boilerplate-only pages
    produce an empty string. Ties go to the earlier container. Pages are processed independently, so duplicate rows get
    identical text and empty input gives empty output. An existing `text` column is replaced.
    """

    def extract_batch(sources: pa.Array) -> Columns:
        return [[extract_page_text(source) for source in sources.to_pylist()]]

    return with_computed_columns(
        repartition_if_small(pages),
        [sanitise_text(html_col)],
        extract_batch,
        "text string",
    )


@dataclass(eq=False)
class _Element:
    """A DOM node spanning the text blocks from `first` (inclusive) to `end` (exclusive).

    `box` is the nearest block-level element and `container` the nearest candidate article container; either may be the
    node itself. `chars` excludes boilerplate, while `all_chars` includes it. `marks` holds the node's own boilerplate
    markers, excluding inherited ones.
    """

    tag: str
    parent: "_Element | None"
    first: int
    end: int = 0
    box: "_Element | None" = None
    container: "_Element | None" = None
    form: "_Element | None" = None
    table: "_Element | None" = None
    marks: frozenset[str] = frozenset()
    clutter: bool = False
    in_link: bool = False
    in_article: bool = False
    bonus: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    all_chars: int = 0
    has_title: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def content_score(self) -> float:
        # Some sites wrap the whole page in a form, so form text is penalised rather than excluded.
        return (
            self.points * (1 - self.link_density) * (_FORM_DISCOUNT if self.form else 1)
        )

    @property
    def score(self) -> float:
        return self.content_score * (1 + self.bonus / self.points)


class _Page(HTMLParser):
    """A parsed page: elements in document order, and visible text blocks paired with their enclosing block element.

    Elements indexed by `thread_indices` are always boilerplate; those in `wrapper_indices` get no boilerplate markers.
    """

    def __init__(
        self,
        source: str,
        wrapper_indices: Container[int] = (),
        thread_indices: Container[int] = (),
    ):
        super().__init__()
        self._wrappers = wrapper_indices
        self._threads = thread_indices
        root = _Element("", None, 0)
        root.box = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces, self._link_chars = [], 0
        self.feed(source)
        self.close()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            while (
                block_element := self._open[-1].box
            ).tag == "p" or block_element.tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self.handle_endtag(block_element.tag)
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attributes})

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        self._open[-1].all_chars += 0 if self.cdata_elem else len(data.strip())
        if not self._open[-1].clutter:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        # Ignore heading ids (derived from the heading text) and classes in code blocks (syntax highlighting).
        identifiers = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}"
        identifiers = (
            ""
            if self._open_tags["pre"]
            else _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
        keywords = {
            word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
        }
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        element = _Element(
            tag, parent, len(self.blocks), has_title=tag in ("h1", "main")
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        element.form = element if tag == "form" else parent.form
        element.table = element if tag == "table" else parent.table
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_article = parent.in_article or tag == "article"
        if len(self.elements) not in self._wrappers:
            element.marks = _get_boilerplate_markers(
                element, attributes, keywords, in_main=self._open_tags["main"] > 0
            )
        element.clutter = (
            parent.clutter or bool(element.marks) or len(self.elements) in self._threads
        )
        element.bonus = (
            _ARTICLE_BONUS if is_article or keywords & _ARTICLE_KEYWORDS else 0
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> _Element:
        if self._open[-1].box is self._open[-1]:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.blocks)
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.all_chars += element.all_chars
            element.parent.has_title |= element.has_title
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block_element = self._open[-1].box
            block_element.chars += len(text)
            block_element.link_chars += min(self._link_chars, len(text))
            self.blocks.append((text, block_element))
        self._pieces, self._link_chars = [], 0


def _get_boilerplate_markers(
    element: _Element, attributes: dict[str, str], keywords: set[str], in_main: bool
) -> frozenset[str]:
    if element.tag in ("html", "body", "main"):
        return frozenset()
    markers = [
        *_BOILERPLATE_TAGS & {element.tag},
        *_BOILERPLATE_ROLES & {attributes.get("role")},
        *_BOILERPLATE_KEYWORDS & keywords,
    ]
    markers += _BOILERPLATE_STEM_PATTERN.findall(" ".join(keywords))
    # Keep an article's own header, since it contains the title.
    if "header" in {element.tag, *keywords} and not (
        element.in_article or in_main or keywords & _ARTICLE_KEYWORDS
    ):
        markers.append("header")
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        markers.append("hidden")
    return frozenset(markers)


def extract_page_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _parse(source)
    _assign_containers(page)
    for text, block_element in page.blocks:
        _propagate_score(text, block_element)
    top_candidate = max(
        (element for element in page.elements if element.points),
        key=lambda element: element.score,
        default=None,
    )
    if top_candidate is None:
        return ""
    article_parts = _expand_to_siblings(top_candidate, page.elements)
    content_elements = set(article_parts)
    for element in page.elements:
        is_menu = (
            element.tag in ("div", "ol", "section", "table", "ul")
            and element.link_density > _MENU_LINK_DENSITY
        )
        if element.parent in content_elements and not (
            is_menu or (element.tag == "form" and element is not top_candidate.form)
        ):
            content_elements.add(element)
    blocks = (
        block for part in article_parts for block in page.blocks[part.first : part.end]
    )
    return "\n".join(
        text for text, block_element in blocks if block_element in content_elements
    )


def _parse(source: str) -> _Page:
    for pattern, replacement in _MARKUP_REPAIRS:
        source = pattern.sub(replacement, source)
    if truncated_tag := _TAG_START_PATTERN.search(source, source.rfind(">") + 1):
        source = source[: truncated_tag.start()]
    page = _Page(source)
    if wrapper_indices := set(_wrappers(page)):
        page = _Page(source, wrapper_indices)
    thread_indices = set(_find_comment_threads(page))
    return _Page(source, wrapper_indices, thread_indices) if thread_indices else page


def _wrappers(page: _Page) -> Iterator[int]:
    """Yield the indices of layout wrappers that look like boilerplate but contain the article and most of the text."""
    half_page_chars = page.elements[0].all_chars / 2
    article_found = any(element.bonus and element.chars for element in page.elements)
    article_parents = {
        element.parent
        for element in page.elements
        if element.bonus and not element.marks
    }
    sidebar_parents = {
        element.parent
        for element in page.elements
        if element.marks & {"aside", "sidebar"}
    }
    layout_elements = set() if article_found else article_parents & sidebar_parents
    for i, element in enumerate(page.elements):
        has_article = element.has_title or (
            element in layout_elements and element.marks == {"sidebar"}
        )
        if (
            element.clutter
            and element.tag in ("article", "div")
            and has_article
            and element.all_chars > half_page_chars
        ):
            yield i


def _find_comment_threads(page: _Page) -> Iterator[int]:
    """Yield the indices of unmarked comment threads: blocks with a comments heading, or nested articles after prose."""
    has_prose = [
        block_element.tag not in _HEADING_TAGS and block_element.in_article
        for _, block_element in page.blocks
    ]
    first_prose_idx = has_prose.index(True) if any(has_prose) else len(page.blocks)
    for i, element in enumerate(page.elements):
        if element.has_title or not element.chars or not element.parent:
            continue
        has_comments_heading = element.tag in (
            "div",
            "section",
        ) and _COMMENTS_HEADING_PATTERN.fullmatch(
            _get_leading_subheading(element, page)
        )
        if has_comments_heading or (
            element.tag == "article"
            and element.parent.in_article
            and first_prose_idx < element.first
        ):
            yield i


def _get_leading_subheading(element: _Element, page: _Page) -> str:
    """Return the text of the element's first block if it is an h2-h6 heading, otherwise an empty string."""
    if element.first == element.end:
        return ""
    text, block_element = page.blocks[element.first]
    return (
        text if block_element.tag in _HEADING_TAGS and block_element.tag != "h1" else ""
    )


def _assign_containers(page: _Page) -> None:
    """Set each element's `container`, skipping lists, blockquotes, data tables and article subsections."""
    # Treat a table with multiple blocks in one cell as a layout table.
    layout_tables = {
        cell.table
        for cell in page.elements
        if cell.tag == "td" and cell.end - cell.first > 1
    }
    for element in page.elements:
        is_data_table = (
            element.tag in _TABLE_TAGS and element.table not in layout_tables
        )
        is_subsection = (
            element.tag == "section"
            and element.parent.tag not in ("", "body")
            and _get_leading_subheading(element, page)
        )
        is_non_container = element.tag in _NON_CONTAINER_TAGS or (
            (is_data_table or is_subsection) and not element.bonus
        )
        element.container = (
            element.parent.container
            if is_non_container or element.box is not element
            else element
        )


def _propagate_score(text: str, block_element: _Element) -> None:
    num_commas = sum(map(text.count, ",，、،"))
    score = (1 + num_commas + min(len(text) / 100, 3)) * min(
        len(text) / _FULL_PARAGRAPH_CHARS, 1
    )
    # Text directly inside a container counts as a paragraph of that container.
    ancestor = block_element.container
    if block_element is not ancestor:
        score *= 1 - block_element.link_density
    for weight in _ANCESTOR_WEIGHTS:
        ancestor.points += score * weight
        if not ancestor.parent or ancestor is block_element.form:
            break
        ancestor = ancestor.parent.container


def _expand_to_siblings(
    top_candidate: _Element, elements: list[_Element]
) -> list[_Element]:
    """Return the top-scoring container and the siblings that continue the article, in document order."""
    # Move up to the enclosing article element, and through wrappers with no other content, before checking siblings.
    article_root = top_candidate
    while article_root.parent and (
        article_root.parent.chars == article_root.chars
        or (article_root.in_article and article_root.tag != "article")
    ):
        article_root = article_root.parent

    def is_continuation(sibling: _Element) -> bool:
        is_title = sibling.tag in _HEADING_TAGS and sibling.first < article_root.first
        is_paragraph = is_title or (
            sibling.container is not sibling and sibling.chars > _PROSE_CHARS
        )
        is_prose = (
            is_paragraph
            and sibling.link_density < _PROSE_LINK_DENSITY
            and not top_candidate.in_article
        )
        # An article element explicitly delimits the content, so its siblings need a higher score to be included.
        threshold = _SIBLING_SCORE_RATIO * (
            top_candidate.score
            if top_candidate.in_article or not sibling.bonus
            else top_candidate.content_score
        )
        return is_prose or (sibling.points > 0 and sibling.content_score > threshold)

    def is_plain_text(sibling: _Element) -> bool:
        return sibling.tag != "form" and sibling.link_density < _PROSE_LINK_DENSITY

    siblings = [
        element for element in elements if element.parent is article_root.parent
    ]
    content_indices = {
        i
        for i, sibling in enumerate(siblings)
        if sibling is article_root or is_continuation(sibling)
    }
    # Include plain text between two article parts, regardless of its length.
    return [
        siblings[i]
        for i in range(min(content_indices), max(content_indices) + 1)
        if i in content_indices or is_plain_text(siblings[i])
    ]
