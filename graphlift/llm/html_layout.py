"""Derive each line's containing box, tag count and weight from the page structure."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from graphlift.llm import arrays
from graphlift.llm.html_lines import DOUBTFUL, HEADINGS, Element, Line

# Body text elements, which do not form their own layout box.
CONTENT_TAGS = HEADINGS | set(
    """blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead tr
    ul""".split()
)

# Weight for text outside an explicitly declared article, and for unlabeled comments and teasers.
_PERIPHERAL_WEIGHT = 0.25


class Layout(NamedTuple):
    """Per-line box (an index into ``elements``), tag count and weight.

    ``page`` spans from the first to the last line that is not marked as peripheral.
    """

    elements: list[Element]
    boxes: np.ndarray
    tags: np.ndarray
    weights: np.ndarray
    page: range

    def spans_page(self, element: Element) -> bool:
        """Return whether the element is a page-level wrapper rather than an article boundary."""
        covers_page = (
            element.start <= self.page.start and self.page.stop <= element.stop
        )
        return covers_page and element.tag not in ("article", "main")


class _Setting(NamedTuple):
    """Layout properties that lines inherit from their element and its ancestors."""

    box: int = 0
    weight: float = 1.0
    wrapping: int = 0
    declared: bool = False
    in_article: bool = False
    # Inside an article header, the setting that headings inherit instead of the header's.
    of_title: "_Setting | None" = None


def compute_layout(lines: list[Line], elements: list[Element]) -> Layout:
    """Compute the layout of a page. ``lines`` must not be empty."""
    char_offsets = arrays.sizes_to_offsets(
        [max(0, len(line.text) - line.link_chars) for line in lines]
    ).tolist()
    settings = _resolve_element_settings(
        elements, _find_wrappers(elements, char_offsets)
    )
    line_settings = [settings[line.element] for line in lines]
    weights = np.array([setting.weight for setting in line_settings])
    is_title = np.array([line.element.tag == "h1" for line in lines]) & (
        weights >= DOUBTFUL
    )
    char_counts = np.diff(char_offsets) * (weights >= DOUBTFUL)

    outside_articles = [
        element for element in elements[1:] if not settings[element.parent].in_article
    ]
    is_peripheral = _find_comment_and_teaser_lines(
        lines, outside_articles, char_counts, is_title
    )
    is_declared = (
        np.array([setting.declared for setting in line_settings]) & ~is_peripheral
    )
    if (is_declared & is_title).any() or 2 * char_counts[
        is_declared
    ].sum() > char_counts[~is_peripheral].sum():
        is_leading_title = np.append(is_title[:-1] & is_declared[1:], False)
        is_peripheral |= ~is_declared & ~is_leading_title
    elif is_title.any():
        title_box = elements[line_settings[is_title.argmax()].box]
        is_peripheral |= _find_trailing_boilerplate(
            lines, {elements[setting.box] for setting in line_settings}, title_box
        )
    weights[is_peripheral] *= _PERIPHERAL_WEIGHT

    tag_counts = np.array(
        [line.tags + setting.wrapping for line, setting in zip(lines, line_settings)]
    )
    content_indices = np.flatnonzero(weights > _PERIPHERAL_WEIGHT)
    page = (
        range(content_indices[0], content_indices[-1] + 1)
        if len(content_indices)
        else range(len(lines))
    )
    return Layout(
        elements,
        np.array([setting.box for setting in line_settings]),
        tag_counts,
        weights,
        page,
    )


def _resolve_element_settings(
    elements: list[Element], wrappers: set[Element]
) -> dict[Element, _Setting]:
    settings = {elements[0]: _Setting()}
    n_lines = elements[0].stop
    for index, element in enumerate(elements[1:], 1):
        inherited = settings[element.parent]
        tag = element.tag
        if tag in HEADINGS and inherited.of_title:
            inherited = inherited.of_title
        weight = 1.0 if element in wrappers else element.weight
        wraps_single_line = element.stop - element.start == 1 < n_lines
        shares_parent_box = (
            inherited.in_article or tag in CONTENT_TAGS or wraps_single_line
        )
        is_article_header = tag == "header" and (
            inherited.declared or element.of_article
        )
        settings[element] = _Setting(
            box=inherited.box if shares_parent_box and weight >= DOUBTFUL else index,
            weight=min(inherited.weight, weight),
            wrapping=inherited.wrapping
            + (wraps_single_line and element.parent.tag not in CONTENT_TAGS),
            declared=inherited.declared or tag in ("article", "main"),
            in_article=inherited.in_article or tag == "article",
            of_title=(
                inherited
                if is_article_header
                else inherited.of_title if weight >= DOUBTFUL else None
            ),
        )
    return settings


def _find_wrappers(elements: list[Element], char_offsets: list[int]) -> set[Element]:
    """Find elements wrapping the article, regardless of tag or class (e.g. a page-wide form)."""
    main_containers, title_containers = set(), set()
    if not any(element.tag == "h1" for element in elements):
        title_containers.add(
            next((element for element in elements if element.tag == "article"), None)
        )
    for element in reversed(elements):
        if element.tag == "main" or element in main_containers:
            main_containers.add(element.parent)
        if element.tag == "h1" or element in title_containers:
            title_containers.add(element.parent)
    return main_containers | {
        element
        for element in title_containers - {None}
        if element.tag != "header"
        and 2 * (char_offsets[element.stop] - char_offsets[element.start])
        > char_offsets[-1]
    }


def _find_comment_and_teaser_lines(
    lines: list[Line],
    elements: list[Element],
    char_counts: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Flag comment and teaser lines: repeated siblings that are articles or start with a link.

    If the remaining text is shorter than the longest entry, the entries count as main content.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.start == element.stop:
            continue
        first_line = lines[element.start]
        is_multiline = element.stop - element.start > 1
        is_linked_entry = (
            is_multiline
            and element.tag not in CONTENT_TAGS - {"li"}
            and first_line.is_link
        )
        if element.tag == "article" or is_linked_entry:
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    in_entry = np.zeros(len(lines), bool)
    max_entry_chars = 0
    for entry in (
        entry for group in sibling_groups.values() if len(group) > 1 for entry in group
    ):
        if not is_title[entry.start : entry.stop].any():
            in_entry[entry.start : entry.stop] = True
            max_entry_chars = max(
                max_entry_chars, char_counts[entry.start : entry.stop].sum()
            )
    return in_entry & (char_counts[~in_entry].sum() >= max_entry_chars)


def _find_trailing_boilerplate(
    lines: list[Line], boxes: set[Element], title_box: Element
) -> np.ndarray:
    """Flag boxes after the title box that skip a heading level and have much shorter lines."""

    def max_line_length(box: Element) -> int:
        return max(len(line.text) for line in lines[box.start : box.stop])

    title_box_tags = [
        line.element.tag for line in lines[title_box.start : title_box.stop]
    ]
    next_level = f"h{int(max(HEADINGS.intersection(title_box_tags))[1]) + 1}"
    is_boilerplate = np.zeros(len(lines), bool)
    baseline_length = max_line_length(title_box)
    for box in boxes:
        first_tag = lines[box.start].element.tag
        if (
            box.start >= title_box.stop
            and first_tag in HEADINGS
            and first_tag > next_level
        ):
            is_boilerplate[box.start : box.stop] |= (
                2 * max_line_length(box) < baseline_length
            )
    return is_boilerplate
