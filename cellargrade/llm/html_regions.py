"""Select a page's main content from the lines that remain after diffing it against other pages.

Tags, classes and ids are treated as hints and checked against the amount of page-specific text.
"""

from collections import Counter
from collections.abc import Collection

from cellargrade.llm.html_lines import LineKind, Outline, Role


def select_main_lines(page: Outline, shared_lines: Collection[int] = ()) -> list[int]:
    """Return the main content's line indices, given the ``shared_lines`` also found on another page.

    Shared lines are dropped, except for prose inside the selected ``<article>``, since two articles
    may quote the same paragraph. Text outside ``<main>`` is dropped if ``<main>`` contains most of
    the text or every headline, and the same rule is then applied to a single ``<article>``. Other
    articles with a headline are kept, as are headlines that belong to ``<main>`` itself.
    """
    article_boxes = _outermost_boxes(page, Role.ARTICLE)
    main_boxes = _outermost_boxes(page, Role.MAIN)
    lines = [
        i
        for i, kind in enumerate(page.kinds)
        if kind >= LineKind.PLAIN
        and (i not in shared_lines or (kind >= LineKind.PROSE and article_boxes[i]))
    ]
    weights = [0 if i in shared_lines else size for i, size in enumerate(page.sizes)]
    if not any(weights[i] for i in lines):
        weights = page.sizes
    in_content_region = [
        bool(article or main)
        for article, main in zip(article_boxes, main_boxes, strict=True)
    ]
    lines = _remove_boilerplate(page, lines, weights, in_content_region)
    if _dominant_regions(page, lines, weights, list(map(bool, main_boxes))):
        lines = [i for i in lines if main_boxes[i]]
    if selected_articles := _dominant_regions(page, lines, weights, article_boxes):
        main_headlines = {
            i
            for i in lines
            if main_boxes[i]
            and not article_boxes[i]
            and page.kinds[i] == LineKind.HEADLINE
        }
        return [
            i
            for i in lines
            if article_boxes[i] in selected_articles or i in main_headlines
        ]
    return [i for i in lines if i not in shared_lines]


def select_distinctive_lines(page: Outline) -> list[int]:
    """Return the indices of the lines that distinguish a page, selected from its markup alone.

    If the page's boxes contain both a headline and prose, only headline and prose lines count, so
    that a changed counter or date does not make the page distinct.
    """
    lines = select_main_lines(page)
    if {page.kinds[i] for i in lines if page.boxes[i]} >= {
        LineKind.HEADLINE,
        LineKind.PROSE,
    }:
        return [i for i in lines if page.kinds[i] >= LineKind.PROSE]
    return lines


def _outermost_boxes(page: Outline, *roles: Role) -> list[int]:
    """Return each line's outermost enclosing box with one of ``roles``, or 0 if there is none."""
    outermost = [0] * len(page.roles)
    for box, parent in enumerate(page.parents):
        outermost[box] = outermost[parent] or (box if page.roles[box] in roles else 0)
    return [outermost[box] for box in page.boxes]


def _dominant_regions(
    page: Outline, lines: list[int], weights: list[int], regions: list[int]
) -> set[int]:
    """Return the dominant region plus any others with a headline, or an empty set if none dominates.

    A region dominates if it contains most of the text, or some text and all of the headlines.
    """
    region_weights = Counter()
    for i in lines:
        region_weights[regions[i]] += weights[i]
    with_headline = {
        regions[i]
        for i in lines
        if page.kinds[i] == LineKind.HEADLINE and region_weights[regions[i]]
    }
    total = region_weights.total()
    dominant = {
        r
        for r in region_weights
        if r and (2 * region_weights[r] > total or with_headline == {r})
    }
    return dominant and dominant | (with_headline - {0})


def _remove_boilerplate(
    page: Outline, lines: list[int], weights: list[int], in_content_region: list[bool]
) -> list[int]:
    """Filter out the lines inside boxes whose class or id indicates boilerplate.

    A box that wraps ``<main>`` is kept, as is a ``HINTED`` box with most of the text. A ``NAMED``
    box must also rank at least as high as the lines outside ``NAMED`` and ``FOREIGN`` boxes, where
    a headline outranks other text in ``<main>`` or ``<article>``. A ``FOREIGN`` box must rank
    strictly higher, since comments can outweigh a short article.
    """
    named_boxes = _outermost_boxes(page, Role.NAMED, Role.FOREIGN)
    box_weights = [0] * len(page.roles)
    box_ranks = [0] * len(page.roles)
    baseline_rank = 0
    for i in lines:
        box = page.boxes[i]
        rank = 2 if page.kinds[i] == LineKind.HEADLINE else int(in_content_region[i])
        box_weights[box] += weights[i]
        box_ranks[box] = max(box_ranks[box], rank)
        baseline_rank = baseline_rank if named_boxes[i] else max(baseline_rank, rank)
    has_main = [role == Role.MAIN for role in page.roles]
    for box in range(len(page.roles) - 1, 0, -1):
        parent = page.parents[box]
        box_weights[parent] += box_weights[box]
        box_ranks[parent] = max(box_ranks[parent], box_ranks[box])
        has_main[parent] |= has_main[box]
    is_dropped = [False] * len(page.roles)
    min_ranks = {Role.NAMED: baseline_rank, Role.FOREIGN: baseline_rank + 1}
    for box, role in enumerate(page.roles):
        is_dominant = 2 * box_weights[box] > box_weights[0] and box_ranks[
            box
        ] >= min_ranks.get(role, 0)
        is_content = role < Role.HINTED or has_main[box] or is_dominant
        is_dropped[box] = is_dropped[page.parents[box]] or not is_content
    return [i for i in lines if not is_dropped[page.boxes[i]]]
