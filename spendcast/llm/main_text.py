"""Main content extraction from web pages using the line-block distribution algorithm.

Stripping a page's markup leaves lines of text, with blank lines in place of layout. Text density, the sum of line
lengths over a sliding window, rises sharply where prose begins and drops to zero where it ends. The highest-scoring
dense region is taken as the main content. It is expanded to its enclosing container and back to its title, which
recovers short lines and link lines that do not reach the density threshold on their own.

Markup only sets line weights: links and boilerplate get zero weight, and content in semantic elements is boosted.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import rebatch_by_text_size
from spendcast.llm.documents import text_or_empty
from spendcast.llm.page_lines import HEADER, Element, Line, parse_page_lines


@dataclass(frozen=True)
class LineBlocks:
    """Extraction settings: ``window`` size in lines, and the density threshold ``surge`` in characters per window.

    ``emphasis`` multiplies the weight of text in an article or main element, and applies again to a titled region.
    Inside an element whose name suggests boilerplate, the score is divided by ``emphasis**2``.
    """

    window: int = 3
    surge: int = 86
    emphasis: int = 5


def extract_main_text(
    pages: DataFrame, settings: LineBlocks = LineBlocks()
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``pages``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Null, empty and boilerplate-only pages produce empty text; malformed markup is parsed
    on a best-effort basis. Null ids, null URLs and duplicate rows pass through. Other columns are ignored,
    and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            texts = [
                extract_page_text(html.decode(errors="replace"), settings)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    raw_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("html"),
    )
    texts = raw_pages.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, settings: LineBlocks = LineBlocks()) -> str:
    """Extract a page's main content. Assumes one main article and treats any others as teasers or comments."""
    lines = parse_page_lines(html, settings.window)
    if not (best_region := _find_best_region(lines, settings)):
        return ""
    anchor = best_region.start
    semantic_root = lines[best_region.start].element.marked

    def excludes_anchor(element: Element | None) -> bool:
        return element is not None and not element.encloses(anchor)

    include_mask = [
        not any(
            map(
                excludes_anchor,
                (line.element.furniture, line.element.doubtful, line.element.article),
            )
        )
        and (not semantic_root or semantic_root.encloses(line_no))
        for line_no, line in enumerate(lines)
    ]
    dense_lines = sorted(
        set(chain(best_region, *_find_dense_regions(lines, include_mask, settings)))
    )
    container = semantic_root or _find_common_container(
        lines, dense_lines[0], dense_lines[-1]
    )
    title_line = _find_title_line(lines, dense_lines, container)
    content_range = range(
        dense_lines[0] if title_line is None else title_line, dense_lines[-1]
    )
    continuation = _find_continuation_article(
        lines,
        container,
        has_story=_meets_density_threshold(lines, dense_lines, settings),
    )

    def is_unrelated(element: Element | None) -> bool:
        """Check whether an element is outside the main content. Headers from the title onward count as content."""
        is_content_header = (
            element is not None
            and element.hint == HEADER
            and element.end > content_range.start
        )
        return (
            excludes_anchor(element.parent.furniture if is_content_header else element)
            and element is not continuation
        )

    def extends_content(line_no: int, line: Line) -> bool:
        block = line.element
        if is_unrelated(block.article) or is_unrelated(block.furniture):
            return False
        if container.parent and container.encloses(line_no):
            # Outside semantic content elements, a link-only container is treated as a navigation menu.
            return bool(semantic_root or line.length or block.box.paragraphs)
        is_lead_in = block.box.name == "main" and (
            line_no < anchor or excludes_anchor(block.box)
        )
        return (
            line.length > 0
            and not excludes_anchor(block.doubtful)
            and (is_lead_in or line_no in content_range)
        )

    content_lines = {
        *dense_lines,
        *(
            line_no
            for line_no, line in enumerate(lines)
            if extends_content(line_no, line)
        ),
    }
    return "\n\n".join(lines[line_no].text for line_no in sorted(content_lines))


def surges_and_dives(
    lengths: list[int], settings: LineBlocks
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each dense region, from the start of its text run to the next empty window.

    On short pages that never reach the density threshold, the peak density is used as the threshold.
    """
    prefix_sums = list(accumulate([*lengths, *[0] * settings.window], initial=0))
    densities = [
        after - before
        for before, after in zip(prefix_sums, prefix_sums[settings.window :])
    ]
    threshold = min(settings.surge, max(densities))
    start = None
    for line_no, density in enumerate(densities):
        if start is None and 0 < density >= threshold:
            start = line_no
            while not lengths[start]:
                start += 1
            while start and lengths[start - 1]:
                start -= 1
        elif start is not None and density == 0:
            yield start, line_no
            start = None


def _line_weight(line: Line, settings: LineBlocks) -> int:
    return line.length * (settings.emphasis if line.element.marked else 1)


def _find_dense_regions(
    lines: list[Line], include_mask: list[bool], settings: LineBlocks
) -> list[range]:
    """Return the line ranges of dense regions. Lines excluded by ``include_mask`` get zero weight and split regions."""
    lengths = []
    positions = []
    previous_included = True
    for line, is_included in zip(lines, include_mask):
        lengths += [0] * (
            line.blanks_before if is_included == previous_included else settings.window
        )
        positions.append(len(lengths))
        lengths.append(_line_weight(line, settings) if is_included else 0)
        previous_included = is_included
    bounds = surges_and_dives(lengths, settings)
    return [
        range(bisect_left(positions, start), bisect_left(positions, end))
        for start, end in bounds
    ]


def _find_best_region(lines: list[Line], settings: LineBlocks) -> range | None:
    titled_elements = {
        _get_enclosing_element(line.element)
        for line in lines
        if line.heading == "h1" and line.element.may_hold_story
    }

    def score_region(region: range) -> float:
        region_lines = lines[region.start : region.stop]
        has_title = any(
            not titled_elements.isdisjoint(_get_title_containers(line.element))
            for line in region_lines
        )
        return sum(_line_weight(line, settings) for line in region_lines) * (
            settings.emphasis if has_title else 1
        )

    def is_content_candidate(region: range) -> bool:
        block = lines[region.start].element
        return (
            not block.furniture
            or bool(block.marked)
            or _meets_density_threshold(lines, region, settings)
        )

    trusted = [not (line.element.furniture or line.element.doubtful) for line in lines]
    scores = {
        region: score_region(region)
        for region in _find_dense_regions(lines, trusted, settings)
    }
    if any(
        ambiguous := [
            line.element.may_hold_story and not is_trusted
            for line, is_trusted in zip(lines, trusted)
        ]
    ):
        ambiguous_regions = filter(
            is_content_candidate, _find_dense_regions(lines, ambiguous, settings)
        )
        scores |= {
            region: score_region(region) / settings.emphasis**2
            for region in ambiguous_regions
        }
    return max(scores, key=scores.get, default=None)


def _get_enclosing_element(block: Element) -> Element:
    return block.marked or block.box


def _get_title_containers(block: Element) -> list[Element]:
    """Return the elements that may hold the block's title: its container and, for an article, the one around it."""
    container = _get_enclosing_element(block)
    return (
        [container, _get_enclosing_element(container.parent)]
        if container.name == "article" and not container.hint
        else [container]
    )


def _meets_density_threshold(
    lines: list[Line], line_nos: Iterable[int], settings: LineBlocks
) -> bool:
    return sum(lines[line_no].length for line_no in line_nos) >= settings.surge


def _find_continuation_article(
    lines: list[Line], container: Element, has_story: bool
) -> Element | None:
    """Return the only nested article, unless it is a comment or a one-paragraph teaser next to the main content."""
    articles = {
        line.element.article for line in lines[container.first : container.end]
    } - {None, container.article}
    if len(articles) != 1:
        return None
    (article,) = articles
    return None if article.hint or has_story and article.paragraphs < 2 else article


def _find_common_container(lines: list[Line], first: int, last: int) -> Element:
    """Return the smallest container enclosing both lines, skipping sections, headers and single-line containers."""
    node = lines[first].element.box
    while node.parent and (
        node.end <= max(last, node.first + 1)
        or node.name == "section"
        or node.hint == HEADER
    ):
        node = node.parent.box
    return node


def _find_title_line(
    lines: list[Line], dense_lines: list[int], container: Element
) -> int | None:
    """Return the line number of the title preceding the dense lines, unless they already contain a title."""
    if any(lines[line_no].heading == "h1" for line_no in dense_lines):
        return None
    first = dense_lines[0]
    headings = [line_no for line_no in range(first) if lines[line_no].heading]
    if not headings:
        return None
    title_line = max(
        headings, key=lambda line_no: (lines[line_no].heading == "h1", line_no)
    )
    block = lines[title_line].element
    title_container = block.marked or _find_common_container(
        lines, title_line, title_line
    )
    if (
        not title_container.encloses(first)
        or not title_container.parent
        and block.box is not title_container
    ):
        return None
    if not (header := block.furniture) or header.encloses(first):
        return title_line
    # Treat the header as page-level if the content is self-contained or other boilerplate separates the two.
    is_standalone = container is not title_container and (
        container.marked or lines[first].heading
    )
    boilerplate_between = (
        lines[line_no].element.furniture
        for line_no in range(header.first, container.first)
    )
    is_separated = any(
        other and other is not header and not other.encloses(first)
        for other in boilerplate_between
    )
    return (
        title_line
        if header.hint == HEADER and not is_standalone and not is_separated
        else None
    )
