"""Extract the main text of web pages using text-to-tag ratios.

Two ratios are computed for each line. Each is smoothed with a Gaussian kernel and split into two
clusters, and the resulting thresholds select the content lines:

- *Purity* is the fraction of a line that is text rather than markup. Low-purity runs indicate menus
  or ads and are removed anywhere on the page. Smoothing preserves one or two isolated link lines.
- *Density* is the amount of text per tag. High-density runs indicate article content and are
  expanded to the surrounding lines. Smoothing suppresses isolated notices.

Semantic hints from tags and class names only act as weights on these ratios.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from graphlift.llm import arrays
from graphlift.llm.html_layout import CONTENT_TAGS, Layout, compute_layout
from graphlift.llm.html_lines import HEADINGS, Element, Line, parse_page

SMOOTHING_LINES = 1.0

# Smoothing width for purity, as a multiple of the width used for density.
_PURITY_WIDTH = 2.5
# Penalty in characters per element around a word. The line's own element and one more are exempt.
_CHARS_PER_ELEMENT, _FREE_ELEMENTS = 20, 2
# Cap density at about one full paragraph, since higher values add no signal.
_MAX_DENSITY = 400
# Links inside these elements count as content rather than navigation.
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre", "figcaption", "td", "th"}


def extract_main_text(html: Column | str, sigma: float = SMOOTHING_LINES) -> Column:
    """Extract the main text of each full page, decoding entities and collapsing whitespace.

    ``sigma`` is the smoothing width in lines. Null inputs and pages without main content return an
    empty string. Truncated or malformed pages are parsed on a best-effort basis. All dense regions
    are kept, so no tie-breaking is needed. Task memory is about 10x the size of the longest page.
    """

    def extract_block(pages: pa.Array) -> pa.Array:
        texts = (" ".join(content_lines(page, sigma)) for page in pages.to_pylist())
        return pa.array(texts, pa.string())

    return arrays.map_texts(extract_block, "string", html)


def content_lines(html: str, sigma: float = SMOOTHING_LINES) -> list[str]:
    """Return the main content blocks of a single page in document order."""
    lines, elements = parse_page(html)
    if not lines:
        return []
    layout = compute_layout(lines, elements)
    extra_tags = np.maximum(layout.tags - _FREE_ELEMENTS, 0)
    content_chars = np.array([_count_content_chars(line) for line in lines])
    purity = (
        layout.weights
        * content_chars
        / np.maximum(1, content_chars + _CHARS_PER_ELEMENT * extra_tags)
    )
    is_text = ~_find_markup_runs(purity, layout.boxes, _PURITY_WIDTH * sigma)
    if not is_text.any():
        return []

    char_counts = is_text * np.array(
        [1 if line.is_link else len(line.text) for line in lines]
    )
    density = layout.weights * np.sqrt(
        np.minimum(char_counts / (1 + extra_tags / 4), _MAX_DENSITY)
    )
    smoothed = smooth(density, layout.boxes, sigma)
    threshold = cluster_threshold(smoothed, char_counts)
    selected = _select_content_regions(
        lines, layout, is_text & (smoothed >= threshold), is_text
    )
    selected = is_text & _add_continuation_paragraphs(
        lines, selected, density >= threshold
    )
    return [lines[i].text for i in np.flatnonzero(selected)]


def smooth(values: np.ndarray, boxes: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, treating neighbors in other boxes as zero."""
    offsets, kernel = _gaussian_kernel(sigma)
    neighbors = np.arange(len(values))[:, None] + offsets
    clipped = neighbors.clip(0, len(values) - 1)
    return (
        values[clipped] * ((neighbors == clipped) & (boxes[clipped] == boxes[:, None]))
    ) @ kernel


def cluster_threshold(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted 2-means boundary, with the low (markup) centroid fixed at zero."""
    threshold, previous = 0.0, -1.0
    while threshold > previous:
        high_weights = weights * (values >= threshold)
        threshold, previous = values @ high_weights / high_weights.sum() / 2, threshold
    return threshold


def _gaussian_kernel(sigma: float) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.arange(-ceil(3 * sigma), ceil(3 * sigma) + 1)
    kernel = np.exp(-0.5 * np.square(offsets / sigma))
    return offsets, kernel / kernel.sum()


def _count_content_chars(line: Line) -> int:
    element = line.element
    is_prose = element.tag in _PROSE_TAGS and element.stop - element.start == 1
    return len(line.text) if is_prose else max(0, len(line.text) - line.link_chars)


def _find_markup_runs(
    purity: np.ndarray, boxes: np.ndarray, sigma: float
) -> np.ndarray:
    """Flag each entire low-purity run that has a line still below the threshold after smoothing."""
    smoothed = smooth(purity, boxes, sigma) / smooth(np.ones(len(purity)), boxes, sigma)
    # Anchor the high cluster with a pure-text sample so that markup-only pages yield no text.
    weights = np.append(np.ones(len(purity)), len(purity))
    threshold = cluster_threshold(np.append(smoothed, 1), weights)
    is_low_purity = purity < threshold
    run_ids = np.cumsum(~is_low_purity | (np.diff(boxes, prepend=-1) != 0))
    return (
        is_low_purity
        & (np.bincount(run_ids, is_low_purity & (smoothed < threshold)) > 0)[run_ids]
    )


def _select_content_regions(
    lines: list[Line], layout: Layout, is_dense: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Select dense lines, the rest of their boxes, and the prose connecting them to the title."""
    if not is_dense.any():
        return is_dense
    run_ids = np.cumsum(~is_text | (np.diff(layout.boxes, prepend=-1) != 0))
    selected = (np.bincount(run_ids, is_dense) > 0)[run_ids] & is_text
    is_prose = np.array([line.element.tag in CONTENT_TAGS for line in lines])
    for box in map(layout.elements.__getitem__, np.unique(layout.boxes[is_dense])):
        # If the box wraps the whole page, the region ends at the nearest markup instead.
        selected[box.start : box.stop] |= not layout.spans_page(box)

    first, last = np.flatnonzero(selected)[[0, -1]]
    title_indices = [
        i for i in np.flatnonzero(is_text[: last + 1]) if lines[i].element.tag == "h1"
    ]
    if title_indices and not selected[title_indices].any():
        first = min(first, title_indices[-1])
    container = _find_enclosing_element(lines[first].element, last)
    span = (
        slice(first, last)
        if layout.spans_page(container)
        else slice(container.start, container.stop)
    )
    selected[span] |= is_prose[span]
    for i in reversed(range(last)):
        selected[i] |= (
            selected[i + 1] and is_text[i] and lines[i].element.tag in HEADINGS
        )
    return selected


def _add_continuation_paragraphs(
    lines: list[Line], selected: np.ndarray, is_long: np.ndarray
) -> np.ndarray:
    """Restore long paragraphs that smoothing suppressed only because each has its own wrapper."""
    for i in np.flatnonzero(is_long[1:] & ~selected[1:]) + 1:
        wrapper = lines[i].element.parent
        is_wrapped = lines[i].element.tag == "p" and wrapper.stop - wrapper.start == 1
        selected[i] = selected[i - 1] and is_wrapped
    return selected


def _find_enclosing_element(element: Element, line_index: int) -> Element:
    """Return the element or its nearest ancestor containing the later line at ``line_index``."""
    while element.stop <= line_index:
        element = element.parent
    return element
