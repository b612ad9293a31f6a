"""Extract the main text of web pages using text-to-tag ratios.

See Weninger et al., "CETR: Content Extraction via Tag Ratios", WWW 2010. Per-line ratios are smoothed
and split into two clusters, and the high-ratio cluster locates the content. Two extensions refine the
boundaries: boilerplate and link text are excluded from the ratios, and the region is expanded to its
containing element to recover headings and short paragraphs.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
    parse_html_lines,
)
from restockery.llm.runtime import map_texts
from restockery.llm.tables import read_corpus_table, sanitize_text

# Score multiplier, applied once for an <article> or <main> container and once for an associated headline.
_LANDMARK_WEIGHT = 8
_MENU_LINK_DENSITY = 0.6
# These tags count as article wrappers, despite boilerplate names, if they have a headline and this share of the text.
_WRAPPER_TAGS = ("article", "div", "form", "section", "table", "td")
_WRAPPER_SHARE = 0.2
_ROOT_TAGS = ("html", "body")
_ARTICLE_KEYWORDS = ("article", "entry", "post", "story")


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel whose standard deviation is ``sigma`` positions."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    center = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[center]
        / np.convolve(np.ones(len(values)), kernel)[center]
    )


def above_otsu_threshold(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the Otsu threshold, which minimises within-cluster variance."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    n_below = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return values >= sorted_values[between_variance.argmax() + 1]


def _is_article_element(element: Element) -> bool:
    return element.tag in ("article", "main", "section") or any(
        word in element.classes for word in _ARTICLE_KEYWORDS
    )


def _find_boilerplate(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Find boilerplate elements and their descendants, exempting article headers and wrappers (e.g. ``sidebar-layout``)."""
    cum_chars = [
        0,
        *accumulate(
            (len(line.text) - line.linked) * (line.element.tag != "h1")
            for line in lines
        ),
    ]
    cum_headlines = [0, *accumulate(line.element.tag == "h1" for line in lines)]
    boilerplate = set()
    for element in elements:
        has_headline = cum_headlines[element.end] > cum_headlines[element.first]
        n_chars = cum_chars[element.end] - cum_chars[element.first]
        is_wrapper = (
            has_headline
            and element.tag in _WRAPPER_TAGS
            and n_chars > _WRAPPER_SHARE * cum_chars[-1]
        )
        is_header = element.tag == "header" or "header" in element.classes
        is_article_header = (
            is_header
            and has_headline
            and (_is_article_element(element) or _is_article_element(element.parent))
        )
        is_exempt = is_article_header or (is_wrapper and not is_header)
        if element.parent in boilerplate or (element.furniture and not is_exempt):
            boilerplate.add(element)
    return boilerplate


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its enclosing article, falling back to the nearest multi-line layout element."""
    containers = {}
    for element in elements:
        outer = containers.get(element.parent, element)
        is_layout = (
            element.tag not in PROSE_TAGS
            and element.tag not in TABLE_TAGS
            and element.end - element.first > 1
        )
        containers[element] = (
            element
            if outer.tag != "article" and (is_layout or element.tag == "article")
            else outer
        )
    return containers


def _select_main_container(
    lines: list[Line],
    containers: dict[Element, Element],
    content_indices: list[int],
    headlines: list[int],
) -> Element:
    """Return the container with the most content text, boosting articles and containers with a headline."""
    line_containers = [containers[line.element] for line in lines]
    weights = Counter()
    for i in content_indices:
        weights[line_containers[i]] += len(lines[i].text) - lines[i].linked
    # Smoothing can suppress a one- or two-line article, so use the markup to keep it as a candidate.
    for article in (
        line_containers[i] for i in headlines if line_containers[i].tag == "article"
    ):
        weights.setdefault(article, max(weights.values()))
    after_headlines = [i for i in content_indices if headlines and i > headlines[-1]]
    headline_containers = {line_containers[i] for i in headlines + after_headlines[:1]}
    landmarks = {
        container: (container.tag in ("article", "main"))
        + (container in headline_containers)
        for container in weights
    }
    return max(
        weights,
        key=lambda container: weights[container]
        * _LANDMARK_WEIGHT ** landmarks[container],
    )


def _expand_range(start: int, end: int, mask: list[bool]) -> tuple[int, int]:
    """Expand a line range in both directions while ``mask`` is true."""
    while start > 0 and mask[start - 1]:
        start -= 1
    while end < len(mask) and mask[end]:
        end += 1
    return start, end


def _trim_bare_text(lines: list[Line], region: list[int]) -> list[int]:
    """Trim leading and trailing bare text if most of the region's text is in prose elements or table cells."""
    prose = [i for i in region if lines[i].element.tag in (*PROSE_TAGS, "td", "th")]
    prose_chars, total_chars = (
        sum(len(lines[i].text) for i in indices) for indices in (prose, region)
    )
    return (
        [i for i in region if prose[0] <= i <= prose[-1]]
        if 2 * prose_chars > total_chars
        else region
    )


def _select_content_lines(
    lines: list[Line],
    elements: list[Element],
    content_indices: list[int],
    is_candidate: list[bool],
) -> list[int]:
    """Return the indices of candidate lines in the main container and matching siblings, including the headline."""
    containers = _find_containers(elements)
    headlines = [
        i
        for i, line in enumerate(lines)
        if line.element.tag == "h1" and is_candidate[i]
    ]
    best = _select_main_container(lines, containers, content_indices, headlines)

    def get_prose_mask(container: Element) -> list[bool]:
        return [
            line.element.tag in PROSE_TAGS and containers[line.element] is container
            for line in lines
        ]

    if best.tag in _ROOT_TAGS:
        is_prose, root_indices = get_prose_mask(best), [
            i for i in content_indices if containers[lines[i].element] is best
        ]
        root_indices = [i for i in root_indices if is_prose[i]] or root_indices
        start, end = _expand_range(root_indices[0], root_indices[-1] + 1, is_prose)
    elif best.tag == "article":
        start, end = best.first, best.end
    else:
        sibling_key = (best.parent, best.tag, best.classes)
        include_siblings = best.tag == "section" or best.classes
        siblings = (
            [
                other
                for other in elements
                if (other.parent, other.tag, other.classes) == sibling_key
            ]
            if include_siblings
            else [best]
        )
        start, end = siblings[0].first, siblings[-1].end
        # A preceding headline in the parent means the region is only part of the article, so include adjacent paragraphs.
        if best.parent.tag not in _ROOT_TAGS and any(
            best.parent.first <= i < start for i in headlines[-1:]
        ):
            start, end = _expand_range(start, end, get_prose_mask(best.parent))
    has_headline = any(start <= i < end for i in headlines)
    preceding_headlines = [
        i
        for i in headlines
        if (best.parent or best).first <= i < start and not has_headline
    ]
    region = [i for i in range(start, end) if is_candidate[i]]
    return preceding_headlines[-1:] + (
        region if best.tag == "article" else _trim_bare_text(lines, region)
    )


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from an HTML page, one block per line."""
    lines, elements = parse_html_lines(html)
    boilerplate = _find_boilerplate(lines, elements)
    is_candidate = [
        line.element not in boilerplate
        and (
            line.linked < _MENU_LINK_DENSITY * len(line.text)
            or line.element.tag == "p"
            or line.element.tag in HEADING_TAGS
        )
        for line in lines
    ]
    if not any(is_candidate):
        return ""
    ratios = (
        np.array([(len(line.text) - line.linked) / max(line.tags, 1) for line in lines])
        * is_candidate
    )
    # Use a log scale so the clusters separate prose from markup, rather than long paragraphs from short ones.
    is_dense = (
        above_otsu_threshold(gaussian_smooth(np.log1p(ratios), sigma)) & is_candidate
    )
    content_indices = np.flatnonzero(
        is_dense if is_dense.any() else is_candidate
    ).tolist()
    return "\n".join(
        lines[i].text
        for i in _select_content_lines(lines, elements, content_indices, is_candidate)
    )


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the main text from each row's ``html``, without a shuffle.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text excludes menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with newlines; ``<br>`` also ends a block.
    ``sigma`` is the smoothing width in lines. Null, empty and boilerplate-only pages yield an empty string.
    Pages are never truncated, null and duplicate ids are preserved, and other columns are ignored.
    """

    def extract_batch(batch):
        return (
            batch["page_id"],
            batch["url"],
            [extract_article_text(html, sigma) for html in batch["text"].to_pylist()],
        )

    html_df = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    text_df = map_texts(html_df, extract_batch, "page_id long, url string, text string")
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in ``data_dir``."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
