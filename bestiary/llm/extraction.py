"""Main-content extraction for web pages based on line-block text density.

Markup is stripped, with menus and the tags between containers replaced by blank lines. Text lengths are then
summed over a sliding window of lines. An article is a span in which that sum reaches the density threshold
(`surge`), bounded on both sides by a sum of zero. Pages are processed independently, with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.llm.frames import apply_text_kernel
from bestiary.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    strip_markup,
)

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# At least MIN_MENU_LINES consecutive lines with link density above MAX_LINK_SHARE are treated as a menu.
MIN_MENU_LINES = 3
MAX_LINK_SHARE = 0.6
# Weight of text under a headline or in an article element, relative to other text such as comments.
HEADLINE_WEIGHT = 4

_ROOT_TAGS = ("html", "body")


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add `text`: each page's main content, one block per line, with entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages give an empty string. Malformed markup is parsed on a best-effort basis,
    invalid character references become U+FFFD, and long pages are not truncated. Ties between candidates go to the
    first. Duplicate rows are preserved and empty input gives empty output. Other columns pass through, but an
    existing `text` column is overwritten.
    """

    def kernel(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, window, surge) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_kernel(kernel, "string", html_col))


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Extract the main content of a single HTML page."""
    layout = _Layout(*strip_markup(page))
    lengths, line_numbers = layout.distribution(window, surge)
    spans = [
        span
        for start, stop in surges(lengths, window, surge)
        if (
            span := [
                number
                for number, length in zip(line_numbers[start:stop], lengths[start:stop])
                if length
            ]
        )
    ]
    return (
        "\n".join(layout.lines[number].text for number in layout.article(spans))
        if spans
        else ""
    )


def surges(
    lengths: Sequence[int], window: int, surge: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each run of lines with nonzero window sums in which the sum reaches `surge`.

    If no window on the page reaches `surge`, the maximum window sum is used as the threshold instead.
    """
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[line + window] - prefix_sums[line]
        for line in range(len(lengths) + 1)
    ]
    threshold = min(surge, max(window_sums))
    start, reached_threshold = 0, False
    for line, window_sum in enumerate(window_sums):
        if window_sum:
            reached_threshold |= window_sum >= threshold
        else:
            if reached_threshold:
                yield start, line
            start, reached_threshold = line + 1, False


class _Layout:
    """Per-line page structure: each line's enclosing container and whether it is a menu or boilerplate."""

    def __init__(self, lines: list[Line], elements: list[Element]) -> None:
        self.lines, self._elements = lines, elements
        self._plain = [0, *accumulate(len(line.text) - line.linked for line in lines)]
        self._titles = [0, *accumulate(line.block.name == "h1" for line in lines)]
        self._headings = [
            0,
            *accumulate(line.block.name in HEADING_TAGS for line in lines),
        ]
        containers = {None: elements[0]}
        is_boilerplate = {None: False}
        for element in elements:
            enclosing = containers[element.parent]
            containers[element] = (
                element
                if not enclosing.article and self._is_place(element)
                else enclosing
            )
            is_boilerplate[element] = is_boilerplate[
                element.parent
            ] or self._is_furniture(element, enclosing.article)
        self._places = [containers[line.block] for line in lines]
        self._furniture = [is_boilerplate[line.block] for line in lines]
        self._menu = list(self._menus())

    def distribution(self, window: int, surge: int) -> tuple[list[int], list[int]]:
        """Return the stripped page's line lengths, including inserted blanks, and each entry's source line number."""
        profile = []
        line_numbers = []
        previous = None
        gap = 0
        for number, (line, container) in enumerate(zip(self.lines, self._places)):
            gap += line.gap
            if self._menu[number] or self._furniture[number]:
                # Ads do not end an article, and neither does anything inside the article element.
                lengths = [0] * (self._menu[number] and not container.article)
            else:
                starts_article = (
                    line.block.name == "h1"
                    and not self._titles[number]
                    and not container.article
                )
                num_blanks = (
                    window
                    if starts_article
                    else self._blanks(previous or container, container, gap, window)
                )
                # Boost headlines so they reach the threshold even if the text below them is short.
                lengths = [
                    *[0] * num_blanks,
                    len(line.text) + surge * self._is_headline(number),
                ]
                previous, gap = container, 0
            profile += lengths
            line_numbers += [number] * len(lengths)
        return profile, line_numbers

    def article(self, spans: list[list[int]]) -> list[int]:
        """Return the line numbers of the highest-scoring span and its continuations."""
        best = max(spans, key=self._weight)
        container = self._home(best)
        best_size = self._size(best)
        has_headline = self._is_headline(best[0])

        def is_continuation(span: list[int]) -> bool:
            if container.name in _ROOT_TAGS:
                is_long_enough = HEADLINE_WEIGHT * self._size(span) >= best_size
                return (
                    self._home(span) is container
                    and is_long_enough
                    and (span[0] > best[0] or not has_headline)
                )
            return (
                _are_similar_siblings(self._home(span), container)
                or container.first <= span[0] < best[0]
            )

        selected = {
            number
            for span in spans
            if span is best or is_continuation(span)
            for number in span
        }
        first, last = min(selected), max(selected)
        # Include content that interrupts the article within its own container, even lists of links.
        for sibling in (
            element
            for element in self._elements
            if _are_similar_siblings(element, container)
        ):
            overlap = range(max(sibling.first, first), min(sibling.last, last))
            selected.update(
                n
                for n in overlap
                if not self._furniture[n] and (not self._menu[n] or self._is_item(n))
            )
        if (
            first
            and self._titles[last + 1] == self._titles[first]
            and self._is_title_of(first - 1, container)
        ):
            selected.add(first - 1)
        return sorted(selected)

    @staticmethod
    def _is_place(element: Element) -> bool:
        """Check for a content container. Single-line wrappers count as paragraphs, nested sections as their parent."""
        is_nested_section = (
            element.name == "section" and element.parent.name not in _ROOT_TAGS
        )
        return (
            element.article
            or element.name in CONTAINER_TAGS
            and element.last - element.first > 1
            and not is_nested_section
        )

    def _is_furniture(self, element: Element, in_article: bool) -> bool:
        """Check for boilerplate, exempting an article's own header and wrappers around most of the page's text."""
        is_comment = element.comment or element.article and in_article
        if not element.furniture and not is_comment:
            return False
        text_ratio = _sum_over_element(self._plain, element) / max(self._plain[-1], 1)
        if _sum_over_element(self._titles, element):
            return text_ratio <= 1 / 2 and (is_comment or not in_article)
        has_heading = _sum_over_element(self._headings, element) > 0
        if element.name == "header":
            return not (in_article and has_heading)
        may_wrap_content = not is_comment and element.name not in (
            "nav",
            "aside",
            "footer",
            "dialog",
            "menu",
        )
        return not (
            may_wrap_content
            and (
                text_ratio > 1 / 2
                and has_heading
                or text_ratio == 1
                and element.name == "form"
            )
        )

    def _menus(self) -> Iterator[bool]:
        """Flag link-heavy lines as menus if they are directly in a container or in a long run, except article prose."""
        lines_with_containers = zip(self.lines, self._places)
        for is_link_heavy, run in groupby(
            lines_with_containers,
            lambda entry: entry[0].linked > MAX_LINK_SHARE * len(entry[0].text),
        ):
            run = list(run)
            for line, container in run:
                is_prose = container.article and (
                    line.block.name == "p" or line.block.name in HEADING_TAGS
                )
                is_unwrapped = (
                    line.block.name in CONTAINER_TAGS and line.block.name != "td"
                )
                yield is_link_heavy and not is_prose and (
                    is_unwrapped or len(run) >= MIN_MENU_LINES
                )

    def _blanks(self, previous: Element, place: Element, gap: int, window: int) -> int:
        """Return the number of blank lines to insert between two containers.

        A full window of blanks ends a span. That takes two container tags, or just one at the boundary of the
        page, an article or a title's container.
        """
        if _are_similar_siblings(previous, place):
            return 0
        is_nested = previous.first <= place.first and place.last <= previous.last
        exits_title_container = (
            _sum_over_element(self._titles, previous) and not is_nested
        )
        is_boundary = exits_title_container or any(
            side.article or side.name in _ROOT_TAGS for side in (previous, place)
        )
        return window if is_boundary or gap > 1 else 1

    def _is_headline(self, number: int) -> bool:
        return (
            self.lines[number].block.name in ("h1", "h2")
            and not self.lines[number].linked
        )

    def _is_item(self, number: int) -> bool:
        return self.lines[number].block.name in ("li", "dd", "td", "p")

    def _is_title_of(self, number: int, container: Element) -> bool:
        """Check whether a line is an h1 inside the article's container, or next to it with no wrapper of its own."""
        block = self.lines[number].block
        if block.name != "h1":
            return False
        is_inside = container.first <= number and container.name not in _ROOT_TAGS
        return (
            is_inside
            or block.parent.last >= container.last
            and not self._furniture[number]
        )

    def _size(self, span: list[int]) -> int:
        return sum(len(self.lines[number].text) for number in span)

    def _weight(self, span: list[int]) -> int:
        is_likely_article = self._places[span[0]].article or any(
            map(self._is_headline, span)
        )
        follows_title = span[0] > 0 and self.lines[span[0] - 1].block.name == "h1"
        return self._size(span) * (
            HEADLINE_WEIGHT if is_likely_article or follows_title else 1
        )

    def _home(self, span: list[int]) -> Element:
        """Return the container that holds the largest share of a span's text."""
        char_counts: Counter[Element] = Counter()
        for number in span:
            char_counts[self._places[number]] += len(self.lines[number].text)
        return max(char_counts, key=char_counts.__getitem__)


def _sum_over_element(running: list[int], element: Element) -> int:
    return running[element.last] - running[element.first]


def _are_similar_siblings(one: Element, other: Element) -> bool:
    """Match the same element or non-article siblings with equal classes, as ads often split an article across these."""
    same_parent_and_classes = (
        one.parent is other.parent and one.classes == other.classes != ""
    )
    return one is other or same_parent_and_classes and not one.article
