"""Main content extraction using tag path ratios, based on Wu et al. (2013).

An article's paragraphs share a tag path from the page root, and that path has high text and punctuation counts, both
in total and per node. Menus, notices and comments have other paths. To support pages built entirely from unnamed
``div`` elements or table cells, each container with multiple blocks gets its own path.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column

from clicklens.llm.html_blocks import HEADING_TAGS, Element, Page
from clicklens.llm.texts import apply_text_udf

# A path is selected if its smoothed score exceeds this fraction of the best score.
SCORE_THRESHOLD = 0.65

# Smoothing weights: the fraction of a score that propagates across one edge of the path tree.
WITHIN_PROSE_WEIGHT = 0.98
ENTER_UNNAMED_CONTAINER_WEIGHT = 0.75
ENTER_CONTAINER_WEIGHT = 0.4
EXIT_CONTAINER_WEIGHT = 0.2
# Score multipliers for paths inside main content elements and inside containers with an h1 heading.
MAIN_TAG_WEIGHTS = {"article": 12, "main": 4}
TITLED_WEIGHT = 4

# Tags for prose structure, generic sections and boilerplate.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th thead tr ul".split()
)
SECTION_TAGS = frozenset({"div", "section"})
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Class, id and role tokens that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright discussion disqus foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same path of tags and names, with aggregate counts for their direct text."""

    tag: str
    parent: "TagPath | None"
    names: frozenset[str] = frozenset()
    weight: float = 1
    in_fringe: bool = False
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    punctuation: int = 0
    holders: set[Element] = field(default_factory=set)

    @property
    def in_main(self) -> bool:
        return self.weight > 1


def extract_main_text(html: Column | str) -> Column:
    """Extract a page's article blocks in document order, joined by blank lines, or an empty string if there are none.

    Null is treated as an empty page. Unclosed, unmatched and truncated tags are parsed leniently, as in a browser.
    """
    return apply_text_udf(html, "text string", lambda: _extract_batch)["text"]


def _extract_batch(pages: pa.Array) -> list[list[str]]:
    return [
        [extract_article(html.decode(errors="replace")) for html in pages.to_pylist()]
    ]


def extract_article(html: str) -> str:
    page = Page(html)
    path_by_element = _build_tag_paths(page)
    paths = list(dict.fromkeys(path_by_element.values()))
    ratios = {path: _score_tag_path(path) * path.weight for path in paths}
    best_path = max(paths, key=ratios.get)
    if not ratios[best_path]:
        return ""
    # Paths closer to the best path need a lower score of their own to be selected.
    proximity = _smooth_scores({path: float(path is best_path) for path in paths})
    scores = _smooth_scores(
        {
            path: min(1, ratios[path] / ratios[best_path] + proximity[path])
            for path in paths
        }
    )
    selected_paths = {
        path
        for path in paths
        if scores[path] > SCORE_THRESHOLD and 2 * path.linked <= path.characters
    }
    selected_paths |= _find_title_path(page, path_by_element, selected_paths)
    return "\n\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in selected_paths
    )


def _build_tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map each element to its tag path, parents first, and aggregate text statistics per path."""
    root, *elements = page.elements
    titles = [block.element for block in page.blocks if block.element.tag == "h1"]
    title_parents = {title.parent for title in titles}
    wrappers = _find_article_wrappers(page, titles)
    subtree_block_counts = _accumulate_subtree_counts(
        page, Counter(block.element for block in page.blocks)
    )
    path_by_element = {root: TagPath(root.tag, None)}
    path_by_key = {}
    for element in elements:
        parent = path_by_element[element.parent]
        is_container = element.tag == "td" or (
            element.tag not in PROSE_TAGS and subtree_block_counts[element] > 1
        )
        if (
            key := element if is_container else (parent, element.tag, element.names)
        ) not in path_by_key:
            weight = MAIN_TAG_WEIGHTS.get(
                element.tag,
                TITLED_WEIGHT if is_container and element in title_parents else 1,
            )
            in_boilerplate = parent.in_fringe or (
                _is_boilerplate(element, parent.in_main) and element not in wrappers
            )
            path_by_key[key] = TagPath(
                element.tag,
                parent,
                element.names,
                max(weight, parent.weight),
                in_boilerplate,
            )
        path_by_element[element] = path_by_key[key]
    for block in page.blocks:
        path = path_by_element[block.element]
        path.blocks += 1
        path.characters += len(block.text)
        path.linked += block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
        path.holders.add(block.element.parent)
    return path_by_element


def _is_boilerplate(element: Element, in_main: bool) -> bool:
    """Return whether an element's tag or names mark it as boilerplate. An article's own header counts as content."""
    markers = (element.names & BOILERPLATE_NAMES) | ({element.tag} & BOILERPLATE_TAGS)
    return bool(
        markers - {"header"} if in_main or element.names & ARTICLE_NAMES else markers
    )


def _accumulate_subtree_counts(
    page: Page, counts: Counter[Element]
) -> Counter[Element]:
    for element in reversed(page.elements):
        counts[element.parent] += counts[element]
    return counts


def _find_article_wrappers(page: Page, titles: list[Element]) -> set[Element]:
    """Find elements containing a title and most of the page's text. These wrap the article regardless of their names."""
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += (len(block.text) - block.linked) * (
            block.element.tag != "h1"
        )
    char_counts, title_counts = _accumulate_subtree_counts(
        page, char_counts
    ), +_accumulate_subtree_counts(page, Counter(titles))
    return {
        element
        for element in title_counts
        if 2 * char_counts[element] > char_counts[page.elements[0]]
    }


def _score_tag_path(path: TagPath) -> float:
    """Score a path by a weighted geometric mean of its text and punctuation counts, per block and per parent element.

    Link text is excluded. The per-parent ratio has the larger weight because it distinguishes articles from comments,
    which each have their own parent element.
    """
    if path.in_fringe or not path.blocks:
        return 0.0
    non_link_ratio = 1 - path.linked / path.characters
    content_score = non_link_ratio * math.sqrt(path.characters * (path.punctuation + 1))
    return (content_score / path.blocks) ** 0.25 * (
        content_score / len(path.holders)
    ) ** 0.75


def _smooth_scores(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Propagate high scores to nearby paths so that an article's headings, lists and tables are retained.

    The kernel is the product of the edge weights between two paths. Scores decay slowly through prose elements.
    Inside an article, they also decay slowly when leaving a container, and are shared between sibling containers with
    the same tag and names.
    """
    scores, paths, sibling_scores = dict(scores), list(scores)[1:], Counter()
    for path in reversed(paths):
        # Outside an article, a cell is more likely a layout container than part of a data table.
        is_low_decay = (
            path.tag != "article"
            if path.parent.in_main
            else path.tag in PROSE_TAGS and path.tag != "td"
        )
        scores[path.parent] = max(
            scores[path.parent],
            scores[path]
            * (WITHIN_PROSE_WEIGHT if is_low_decay else EXIT_CONTAINER_WEIGHT),
        )
        if path.parent.in_main and path.tag in SECTION_TAGS:
            sibling_scores[path.parent, path.tag, path.names] = max(
                sibling_scores[path.parent, path.tag, path.names], scores[path]
            )
    for path in paths:
        if not path.in_fringe:
            is_unnamed_section = (
                path.parent.in_main and path.tag in SECTION_TAGS and not path.names
            )
            weight = (
                WITHIN_PROSE_WEIGHT
                if path.tag in PROSE_TAGS
                else (
                    ENTER_UNNAMED_CONTAINER_WEIGHT
                    if is_unnamed_section
                    else ENTER_CONTAINER_WEIGHT
                )
            )
            sibling_score = sibling_scores[path.parent, path.tag, path.names]
            scores[path] = max(
                scores[path], scores[path.parent] * weight, sibling_score
            )
    return scores


def _find_title_path(
    page: Page, path_by_element: dict[Element, TagPath], selected_paths: set[TagPath]
) -> set[TagPath]:
    """Find the path of the last ``h1`` before the selected text, since the title is often in a separate container."""
    title_paths = set()
    for block in page.blocks:
        path = path_by_element[block.element]
        if path.tag == "h1" and not path.in_fringe:
            title_paths = {path}
        if path in selected_paths:
            return title_paths
    return set()
