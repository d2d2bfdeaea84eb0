"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, weighted up when it has little link text. The container with the
highest sum of child densities is the top candidate for the article. The minimum density on its path to the body
is the page's threshold, which is used to include other parts of the article and to exclude link lists within it.

Density cannot distinguish a long comment or cookie notice from prose, so elements that the markup identifies as
boilerplate are removed first. If the markup declares the main content, the top candidate is selected from it,
preferring an article with a title and paragraphs over anything else marked as main.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from strongroom.functions.columns import quoted_col
from strongroom.llm.tasks import Batches, Columns, iter_chunks, map_batches

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_CONTAINER_TAGS = set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts announcement aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer footer form gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored submenu subnav subscribe toolbar topbar widget".split()
)
# Boilerplate keywords that also appear on full-page wrappers, as in `layout-sidebar` or `fixed-header`.
_WRAPPER_WORDS = set("footer form header menu nav navbar navigation sidebar".split())
_MIN_WRAPPED_PROSE = 200
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments|comentarios|commentaires|kommentare)(?: \(\d+\))?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_BODY_NAME = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b", re.IGNORECASE
)
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Replace `html_col` with each page's main text in `text_col`, overwriting any existing column of that name.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. Null pages
    and pages without an article produce an empty string. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, so duplicates are preserved.
    """
    passthrough_cols = [
        name for name in pages_df.columns if name not in (html_col, text_col)
    ]
    input_df = pages_df.select(quoted_col(html_col), *map(quoted_col, passthrough_cols))
    input_df = input_df.toDF(
        "html", *(f"other_{position}" for position in range(len(passthrough_cols)))
    )
    schema = input_df.withColumnRenamed("html", "text").schema.toDDL()
    return (
        map_batches(input_df, _extract_pages, schema)
        .select(*input_df.columns[1:], "text")
        .toDF(*passthrough_cols, text_col)
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = _Page(html)
    elements = _remove_boilerplate(page.elements)
    _compute_element_stats(elements)
    containers = (element for element in elements if element.tag in _CONTAINER_TAGS)
    top_candidate = max(
        containers,
        key=lambda element: (
            element.standing if element.chars else 0,
            element.density_sum,
        ),
    )
    path = list(top_candidate.path_to_body())
    threshold = min(element.density for element in path)

    roots = _find_article_roots(path, threshold)
    for element in elements:
        is_link_list = (
            element.tag in _CONTAINER_TAGS
            and element.mostly_links
            and element.density < threshold
        )
        inherited = (
            element.parent is not None
            and element.parent.in_article
            and not is_link_list
        )
        element.in_article = element in roots or inherited
    return " ".join(
        "".join(
            run for owner, run in page.runs if owner is None or owner.in_article
        ).split()
    )


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM node. Counts other than `own_chars` cover the subtree; `prose` counts non-link paragraph characters.

    `foreign` marks boilerplate, and `suspect` marks possible boilerplate based only on a hint. `standing` is the
    candidate priority: 2 inside a declared article with prose, and 1 inside other content declared as main.
    """

    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    block: "_Element | None" = None
    children: list["_Element"] = field(default_factory=list)
    foreign: bool = False
    suspect: bool = False
    may_wrap_page: bool = False
    is_main: bool = False
    named_as_body: bool = False
    declared: bool = False
    has_title: bool = False
    has_subtitle: bool = False
    standing: int = 0
    in_link: bool = False
    in_article: bool = False
    own_chars: int = 0
    chars: int = 0
    prose: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    def path_to_body(self) -> Iterator["_Element"]:
        element = self
        while element is not None:
            yield element
            element = element.parent


class _Page(HTMLParser):
    """Parse a page into `elements` (body first) and text `runs` with their owning elements, both in document order."""

    def __init__(self, html: str):
        super().__init__()
        self._current = _Element("body")
        self._current.block = self._current
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._begun_articles: set[_Element] = set()
        self.elements = [self._current]
        self.runs: list[tuple[_Element | None, str]] = []
        self.feed(html)
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()

    def handle_data(self, data: str) -> None:
        text = data.strip()
        self._current.own_chars += len(text)
        self.runs.append((self._current, data))
        if text and not self._current.in_link:
            self._read_text_hints(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.runs.append((None, " "))
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._end(self._current.block)
            self.runs.append((None, " "))
        elif tag == "a":
            self.handle_endtag(tag)
        element = _Element(
            tag,
            self._current,
            foreign=tag in _BOILERPLATE_TAGS,
            is_main=tag in ("article", "main"),
        )
        element.block = element if tag in _BLOCK_TAGS else self._current.block
        element.in_link = tag == "a" or self._current.in_link
        if attrs or tag in _BOILERPLATE_WORDS:
            self._read_hints(element, {name: value or "" for name, value in attrs})
        # Per the HTML standard, a nested article is a comment on the outer article or related content.
        element.suspect |= tag == "article" and self._article in self._begun_articles
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element
        if tag == "main" or ("role", "main") in attrs:
            self._declare(element)
        elif tag == "h1" and self._article:
            self._declare(self._article)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            can_close_blocks = (
                tag in _BLOCK_TAGS or tag == "a" or element.foreign or element.suspect
            )
            if can_close_blocks or element.block is self._current.block:
                self._end(element)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    @property
    def _article(self) -> _Element | None:
        return self._open["article"][-1] if self._open["article"] else None

    def _declare(self, article: _Element) -> None:
        """Mark an element as main content and clear `suspect` on all open elements, treating them as wrappers."""
        if not article.declared:
            article.declared = True
            for wrapper in self._current.path_to_body():
                wrapper.suspect = False

    def _end(self, element: _Element) -> None:
        if element.parent.block is not self._current.block:
            self.runs.append((None, " "))
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _read_hints(self, element: _Element, attrs: dict[str, str]) -> None:
        element.classes = attrs.get("class", "")
        # Ignore heading ids (generated from the heading text) and syntax highlighting classes inside code.
        anchor = "" if element.tag in _HEADING_TAGS else attrs.get("id", "")
        in_code = element.tag == "span" and (self._open["pre"] or self._open["code"])
        names = (
            ""
            if in_code
            else _LAYOUT_CLASS.sub("", f"{element.tag} {element.classes} {anchor}")
        )
        keywords = _BOILERPLATE_WORDS.intersection(
            map(str.lower, _CLASS_WORD.findall(names))
        )
        element.suspect = bool(
            keywords - {"header"} if self._article or self._open["main"] else keywords
        )
        element.may_wrap_page = element.tag != "header" and keywords <= _WRAPPER_WORDS
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        element.foreign |= bool(hidden) or attrs.get("role") in _BOILERPLATE_ROLES
        element.is_main |= attrs.get("role") in ("main", "article")
        element.named_as_body = bool(
            _BODY_NAME.search(f"{names} {attrs.get('itemprop', '')}")
        )

    def _read_text_hints(self, text: str) -> None:
        block = self._current.block
        article = self._article
        if block.tag == "p":
            block.prose += len(text)
            if article and article.declared:
                self._begun_articles.add(article)
        elif block.tag == "h1":
            block.has_title = True
        elif block.tag in _HEADING_TAGS and _COMMENTS_HEADING.fullmatch(text):
            section = block.parent
            opens_section = self.elements[-2] is section and not section.own_chars
            section.suspect |= (
                opens_section and section.tag != "body" and not section.is_main
            )
        elif block.tag == "h2" and article:
            article.has_subtitle = True


def _remove_boilerplate(all_elements: list[_Element]) -> list[_Element]:
    """Drop boilerplate subtrees and return the remaining elements, body first, with `standing` set."""
    body, *descendants = all_elements
    for element in reversed(descendants):
        wraps_page = (
            element.may_wrap_page
            and element.has_title
            and element.prose >= _MIN_WRAPPED_PROSE
        )
        element.foreign |= element.suspect and not wraps_page
        if not element.foreign:
            element.parent.prose += element.prose
            element.parent.has_title |= element.has_title
    for element in descendants:
        # A suspect element only counts as a page wrapper if it contains at least 90% of the prose.
        element.foreign |= element.parent.foreign or (
            element.suspect and 10 * element.prose < 9 * body.prose
        )
        is_declared_main = element.declared or (
            element.has_subtitle and not body.has_title
        )
        priority = (
            (2 if element.tag == "article" and element.prose else 1)
            if is_declared_main
            else 0
        )
        element.standing = max(element.parent.standing, priority)
    return [element for element in all_elements if not element.foreign]


def _compute_element_stats(elements: list[_Element]) -> None:
    """Populate each element's children, counts, density and sum of child densities in place."""
    body = elements[0]
    for element in reversed(elements):
        element.chars += element.own_chars
        element.link_chars += element.own_chars * element.in_link
        if parent := element.parent:
            parent.children.append(element)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element.tag == "a")

    link_ratio = body.link_chars / max(body.chars, 1)
    for element in elements:
        element.density = _text_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.link_tags,
            link_ratio,
        )
        # Text directly inside an element counts as an additional child.
        element.density_sum += _text_density(
            element.own_chars, 0, element.own_chars * element.in_link, 0, link_ratio
        )
        if element.parent:
            element.parent.density_sum += element.density


def _text_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


def _find_article_roots(path: list[_Element], threshold: float) -> set[_Element]:
    """Return the roots of the article's subtrees, given the path from the top candidate to the body.

    The top candidate may be just a quotation or section, so it is expanded to the nearest element marked as the
    article or, failing that, for as long as it has heading or paragraph siblings. Other siblings along the path
    are added if they reach the threshold and half the top candidate's density sum, or share the path node's style.
    If an element is marked as the article, `_is_article_continuation` selects the siblings instead.
    """
    root_index = next(
        (index for index, element in enumerate(path) if element.is_main), None
    )
    if root_index is not None:
        siblings = (
            sibling
            for node in path[root_index:-1]
            for sibling in node.parent.children
            if sibling is not node
        )
        styles = {
            element.classes for element in path[: root_index + 1] if element.classes
        }
        return {
            path[root_index],
            *(
                sibling
                for sibling in siblings
                if _is_article_continuation(sibling, path[0], styles, threshold)
            ),
        }
    root_index = 0
    while root_index + 1 < len(path) and any(
        _is_prose(child) for child in path[root_index + 1].children
    ):
        root_index += 1
    roots = {path[root_index]}
    for node in path[root_index:-1]:
        has_style = bool(node.classes) or node.tag == "section"
        for sibling in node.parent.children:
            has_same_style = has_style and (sibling.tag, sibling.classes) == (
                node.tag,
                node.classes,
            )
            is_dense = (
                sibling.density >= threshold
                and 2 * sibling.density_sum >= path[0].density_sum
            )
            if (
                sibling is not node
                and not sibling.mostly_links
                and (has_same_style or is_dense)
            ):
                roots.add(sibling)
    return roots


def _is_article_continuation(
    sibling: _Element, top_candidate: _Element, styles: set[str], threshold: float
) -> bool:
    """Return whether an element outside the article's root is part of the article.

    It must reach the threshold and not be standalone content. Unless it is named as an article body, it also needs
    half the top candidate's density sum. Unmarked prose next to declared main content is assumed to be comments,
    so in that case it must also match one of the article's `styles`.
    """
    if (
        sibling.is_main
        or sibling.has_title
        or sibling.mostly_links
        or sibling.density < threshold
    ):
        return False
    is_dense = 2 * sibling.density_sum >= top_candidate.density_sum
    return sibling.named_as_body or (
        is_dense and (sibling.classes in styles or not top_candidate.standing)
    )


def _is_prose(element: _Element) -> bool:
    return (
        element.tag in _PARAGRAPH_TAGS
        and element.chars > 0
        and not element.mostly_links
    )


def _extract_pages(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "html", 4 << 20):
        texts = [extract_page_text(html or "") for html in chunk["html"].to_pylist()]
        yield {name: chunk[name] for name in chunk.column_names} | {"text": texts}
