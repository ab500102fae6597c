"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from varve.llm.batches import map_texts
from varve.llm.columns import null_to_empty

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote ul ol dl table figure header hgroup".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = frozenset(
    "main article section div center details fieldset tbody tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select "
    "textarea".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "main": {"li", "ul", "nav", "header", "aside"},
    "article": {"nav", "header"},
}

# Keywords in an element's class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsense adv advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookiebar cookies copyright dialog disclaimer discussion foot footer gdpr head header legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond responses share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Modifier classes like `has-sidebar` or `tag-cookies` do not describe the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references this long are invalid and can exceed Python's integer parsing limit.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# Fraction of a paragraph's score propagated to its parent, its grandparent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
ARTICLE_BONUS = 3
# A sibling container needs this fraction of the best score, and this many points from its direct
# paragraphs. This excludes one-sentence notices and lists of individually wrapped comments.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 5
MENU_LINK_DENSITY = 0.5


class Element:
    """A DOM node with text statistics for its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None"
    ) -> None:
        self.tag, self.parent = tag, parent
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.classes = attributes.get("class", "")
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        self.words = {
            word.lower()
            for word in NAME_WORD_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        }
        self.unseen = bool(
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (
                tag not in BLOCK_TAGS
                and self.block.tag != "pre"
                and self.words & BOILERPLATE_WORDS
            )
            or (parent and parent.unseen)
        )
        self.in_link = bool(
            (tag == "a" and "href" in attributes) or (parent and parent.in_link)
        )
        self.article = self if tag == "article" else parent and parent.article
        self.has_landmark = tag in ("main", "h1")
        self.dropped = False
        self.chars = self.link_chars = self.points = self.own_points = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def looks_like_article(self) -> bool:
        return self.tag in ("article", "main") or bool(self.words & ARTICLE_WORDS)

    @property
    def score(self) -> float:
        bonus = ARTICLE_BONUS if self.looks_like_article else 1
        return self.points * (1 - self.link_density) * bonus

    def is_furniture(self, page_chars: int) -> bool:
        """Return whether the tag or keywords indicate boilerplate, exempting article titles and wrappers."""
        markers = (self.words & BOILERPLATE_WORDS) | ({self.tag} & BOILERPLATE_TAGS)
        if not markers or self.tag in HEADING_TAGS:
            return False
        within_article = self.article or self.parent.looks_like_article
        if self.has_landmark and within_article and markers <= {"head", "header"}:
            return False
        wraps_page = self.has_landmark and self.chars > page_chars / 2
        return not wraps_page or self.tag in BOILERPLATE_TAGS - {"form"}


class PageParser(HTMLParser):
    """Parse a page into its elements (parents first) and its text blocks in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self.blocks: list[tuple[Element, str]] = []
        self._open, self._open_tags, self._holder = (
            self.elements[:],
            Counter(),
            self.elements[0],
        )
        self._pieces = []
        self._linked = []
        self._after_break = False
        # Browsers treat `<![` as the start of a comment, but HTMLParser may fail on it.
        self.feed(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<!"))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "br":
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                if self._open[-1].unseen and not block.unseen:
                    break
                self.handle_endtag(block.tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            element = Element(
                tag, {name: value or "" for name, value in attrs}, self._open[-1]
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        if not data.isspace():
            self._after_break, self._holder = False, element.block
        self._pieces.append(data)
        if element.in_link:
            self._linked.append(data)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            paragraph = self._holder
            if paragraph.tag not in PARAGRAPH_TAGS:
                paragraph = Element("p", {}, paragraph)
                self.elements.append(paragraph)
            paragraph.chars += len(text)
            paragraph.link_chars += len(" ".join("".join(self._linked).split()))
            self.blocks.append((paragraph, text))
        self._pieces, self._linked, self._after_break = [], [], False


def main_text(html: str) -> str:
    """Return a page's article text, one block per line in document order."""
    page = PageParser(html)
    _mark_boilerplate(page.elements)
    blocks = [
        (paragraph, text) for paragraph, text in page.blocks if not paragraph.dropped
    ]
    for paragraph, text in blocks:
        _score_paragraph(paragraph, text)
    top_candidate = max(
        page.elements, key=lambda element: element.points and element.score
    )
    if not top_candidate.score:
        return ""
    selected = _expand_to_siblings(top_candidate, page.elements)
    for element in page.elements:
        is_menu = (
            element.tag in ("ul", "ol", "div")
            and element.link_density > MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n".join(text for paragraph, text in blocks if paragraph in selected)


def extract_main_text(
    pages: DataFrame, passthrough_columns: Sequence[str], html_column: str = "html"
) -> DataFrame:
    """Return the `passthrough_columns` and the extracted article `text` for each page.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    pages, and pages without an article, yield an empty string. Ties between containers are broken by
    document order. Produces one row per input row, with no shuffle. Other columns are ignored.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in html_batch.to_pylist()]]

    return map_texts(
        pages.withColumn(html_column, null_to_empty(html_column)),
        passthrough_columns,
        html_column,
        extract_batch,
        "text string",
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark boilerplate elements as dropped and recompute subtree statistics without them."""
    own_stats = [(element.chars, element.link_chars) for element in elements]
    _aggregate_subtree_stats(elements)
    page_chars = elements[0].chars
    for element, stats in zip(elements, own_stats):
        parent_dropped = element.parent is not None and element.parent.dropped
        element.dropped = parent_dropped or element.is_furniture(page_chars)
        element.chars, element.link_chars = (0, 0) if element.dropped else stats
    _aggregate_subtree_stats(elements)


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_landmark |= element.has_landmark


def _score_paragraph(paragraph: Element, text: str) -> None:
    n_commas = sum(map(text.count, ",，、،"))
    points = (
        min(len(text) / FULL_PARAGRAPH_CHARS, 1) + min(len(text) / 100, 3) + n_commas
    )
    ancestor = paragraph
    for weight in ANCESTOR_WEIGHTS:
        if ancestor.parent is None:
            break
        ancestor = ancestor.parent.block
        ancestor.points += points * weight
    paragraph.parent.block.own_points += points


def _expand_to_siblings(
    top_candidate: Element, elements: list[Element]
) -> set[Element]:
    """Return the top candidate, or its enclosing article or wrapper, plus qualifying siblings."""
    container = top_candidate.article or top_candidate
    while not container.article and container.parent and _belongs_to_parent(container):
        container = container.parent
    selected = {container}
    min_score = SIBLING_SHARE * container.score
    for sibling in elements:
        if (
            sibling.parent is not container.parent
            or sibling.link_density > MENU_LINK_DENSITY
        ):
            continue
        same_markup = (sibling.tag, sibling.classes) == (
            container.tag,
            container.classes,
        )
        meets_threshold = (
            sibling.own_points >= SIBLING_POINTS and sibling.score >= min_score
        )
        if container.tag in ("article", "main"):
            should_include = sibling.tag == "h1" or (same_markup and meets_threshold)
        else:
            is_continuation = same_markup and (
                container.classes or container.tag == "section"
            )
            is_title = sibling.has_landmark and sibling.looks_like_article
            should_include = (
                sibling.tag in PROSE_TAGS
                or meets_threshold
                or is_continuation
                or is_title
            )
        if should_include:
            selected.add(sibling)
    return selected


def _belongs_to_parent(element: Element) -> bool:
    """Return whether the element is prose (e.g. a list or table) or holds all its parent's text."""
    return element.tag in PROSE_TAGS or element.chars == element.parent.chars
