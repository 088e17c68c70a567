"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Split the page into lines and compute each line's text-to-tag ratio. Tags and class names that
   suggest menus, ads or comments down-weight the ratio; they are not used as selectors.
2. Smooth the ratios with a Gaussian kernel. This raises a short line between paragraphs and
   lowers an isolated teaser between links.
3. Use 2-means clustering to find the threshold above which lines are dense. Runs of dense lines are
   content candidates, and link ranges far below the threshold split the page into sections.
4. Select the run that follows the headline and the runs that continue it. Then add the sparse lines
   between and around them, such as headings, list items and a short closing sentence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.llm.documents import text_or_empty
from starcast.llm.markup import (
    ARTICLE_TAGS,
    HEADING_TAGS,
    ROOT_TAGS,
    Element,
    ContentHint,
    Line,
    parse_page,
)

# Ratio multipliers for each `ContentHint`, and for lines outside the element marked as the article.
HINT_WEIGHTS = np.array([1, 1 / 2, 1, 1 / 32])
OUTSIDE_WEIGHT = 1 / 4
# Cap on the tags counted before a line. Any more are empty wrappers that carry no signal.
MAX_TAGS = 32
# Clamp the threshold, since clustering splits even pages that are all boilerplate or all prose.
LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0.02, 3.5
# Links form a section boundary where the smoothed ratio falls below this fraction of the threshold.
VALLEY_RATIO = 1 / 4
# Minimum run lengths: as a fraction of the longest run to open the article, and as a fraction of
# the article so far to count as substantial.
OPENING_SHARE, SUBSTANTIAL_SHARE = 1 / 8, 1 / 4
SENTENCE_TERMINATORS = tuple('.!?…。！？"”')


def extract_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add or replace `text` by applying `extract_main_text` to each row's full `html`.

    Null or empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    Time and memory are linear in page length. Rows are processed independently, so there is no
    shuffle, other columns pass through, duplicate rows and null ids need no special handling, and
    empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), sigma) for page in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's article, one line per block, with entities decoded and whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are excluded.
    `sigma` is the standard deviation of the smoothing kernel, in lines.
    """
    lines, elements = parse_page(html)
    if not lines:
        return ""
    article = _resolve_regions(elements, lines)
    content_mask = _DensityProfile(lines, article, sigma).content()
    return "\n".join(
        line.text for line, keep in zip(lines, content_mask.tolist()) if keep
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian-weighted moving average, renormalising the weights at the edges."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return weighted[radius:-radius] / weights[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value in the upper cluster of the minimum-variance two-way split."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * (len(sorted_values) - lower_sizes)
    )
    return sorted_values[separation.argmax() + 1]


@dataclass(frozen=True, slots=True)
class _DenseRun:
    """A run of dense lines within one region.

    `length` is in characters, and `shapes` holds the layout signatures of the long lines.
    """

    start: int
    stop: int
    region: Element
    length: int
    shapes: list[tuple]


class _DensityProfile:
    """Per-line text-to-tag ratios of a page, and the runs and sections found by smoothing them."""

    def __init__(self, lines: list[Line], article: Element | None, sigma: float):
        self._lines = lines
        self._hints = np.array(
            [ContentHint.FURNITURE if x.labelled else x.block.hint for x in lines], int
        )
        self._lengths = np.array([line.unlinked for line in lines])
        weights = HINT_WEIGHTS[self._hints]
        if article:
            weights[: article.first] *= OUTSIDE_WEIGHT
            weights[article.end :] *= OUTSIDE_WEIGHT
        tag_counts = np.clip([line.tags for line in lines], 1, MAX_TAGS)
        self._ratios = weights * np.log1p(self._lengths / tag_counts)
        self._smoothed = gaussian_smooth(self._ratios, sigma)
        # Reapply the weights so that smoothing does not let neighbours boost a down-weighted line.
        density = weights * self._smoothed
        self._threshold = np.clip(
            two_means_threshold(density), LOWEST_THRESHOLD, HIGHEST_THRESHOLD
        )
        self._runs = list(self._find_runs(density >= self._threshold))
        self._barriers = self._find_barriers()
        self._sections = np.cumsum(self._barriers)

    def content(self) -> np.ndarray:
        """Return a boolean mask of the lines that belong to the article."""
        if not self._runs:
            return np.zeros(len(self._lines), bool)
        headlines = [i for i, line in enumerate(self._lines) if _is_headline(line)]
        opening_index = self._opening_run(headlines)
        opening_run = self._runs[opening_index]
        headline = max((i for i in headlines if i < opening_run.stop), default=None)
        runs = self._continued([opening_run], self._runs[opening_index + 1 :])
        earlier_runs = (
            run
            for run in reversed(self._runs[:opening_index])
            if run.stop > (headline or 0)
        )
        return self._with_sparse_lines(self._continued(runs, earlier_runs), headline)

    def _find_runs(self, dense_mask: np.ndarray) -> Iterator[_DenseRun]:
        """Yield dense runs, trimmed to start and end on lines with a high ratio before smoothing."""

        def group_key(place: int) -> tuple:
            block = self._lines[place].block
            return block.region, block.region.tag in ROOT_TAGS and (
                block.box.tag,
                block.box.classes,
            )

        for start, stop in _find_marked_ranges(dense_mask):
            raw_ratios = self._ratios[start:stop]
            long_indices = start + np.flatnonzero(
                raw_ratios >= min(self._threshold, raw_ratios.max())
            )
            for (region, _), group in groupby(long_indices.tolist(), group_key):
                indices = list(group)
                signatures = [
                    _layout_signature(self._lines[i])
                    for i in indices
                    if not self._is_heading(i)
                ]
                length = int(self._lengths[indices[0] : indices[-1] + 1].sum())
                yield _DenseRun(indices[0], indices[-1] + 1, region, length, signatures)

    def _find_barriers(self) -> np.ndarray:
        """Mark link and boilerplate ranges that dip in density, plus any heading just before them."""
        non_content = (self._hints == ContentHint.FURNITURE) | [
            line.is_links for line in self._lines
        ]
        barriers = np.zeros(len(non_content), bool)
        for start, stop in _find_marked_ranges(non_content):
            if self._smoothed[start:stop].min() < VALLEY_RATIO * self._threshold:
                has_heading = start > 0 and self._lines[
                    start - 1
                ].block.tag in HEADING_TAGS - {"h1"}
                barriers[start - has_heading : stop] = True
        return barriers

    def _opening_run(self, headlines: list[int]) -> int:
        """Return the index of the first sufficiently long run after the longest run's headline.

        Falls back to the longest run.
        """
        runs = self._runs
        longest_index = max(range(len(runs)), key=lambda place: runs[place].length)
        if not headlines:
            return longest_index
        headline = max(
            (i for i in headlines if i < runs[longest_index].stop), default=headlines[0]
        )
        min_length = OPENING_SHARE * runs[longest_index].length
        candidates = (
            i
            for i, run in enumerate(runs)
            if run.stop > headline and run.length >= min_length
        )
        return next(candidates, longest_index)

    def _continued(
        self, runs: list[_DenseRun], candidates: Iterable[_DenseRun]
    ) -> list[_DenseRun]:
        """Return `runs` plus the `candidates` with at least two signals of being the same article."""
        runs, last, main_region = list(runs), runs[0], runs[0].region
        signatures = {signature for run in runs for signature in run.shapes}
        length = sum(r.length for r in runs)
        num_paragraphs = sum(len(r.shapes) for r in runs)
        for run in candidates:
            in_main_region = (
                main_region.tag not in ROOT_TAGS
                and main_region.first <= run.start < main_region.end
            )
            is_substantial = (
                len(run.shapes) > 1 and run.length >= SUBSTANTIAL_SHARE * length
            )
            signals = [
                in_main_region,
                is_substantial,
                is_substantial and num_paragraphs < 2,
                not signatures.isdisjoint(run.shapes),
                main_region.classes and main_region.classes == run.region.classes,
                self._sections[run.start] == self._sections[last.start],
            ]
            if sum(map(bool, signals)) >= 2 and (
                in_main_region or not self._is_signed(run, last)
            ):
                runs.append(last := run)
                signatures.update(run.shapes)
                length = length + run.length
                num_paragraphs = num_paragraphs + len(run.shapes)
        return runs

    def _is_signed(self, run: _DenseRun, last: _DenseRun) -> bool:
        """Check whether a run's own region starts with a short line, such as a comment's author."""
        first = run.region.first
        if (
            first == run.start
            or first <= last.start < run.region.end
            or self._is_heading(first)
        ):
            return False
        return not self._lines[first].text.endswith(SENTENCE_TERMINATORS)

    def _with_sparse_lines(
        self, runs: list[_DenseRun], headline: int | None
    ) -> np.ndarray:
        """Return a mask of `runs` and their related sparse lines. `runs[0]` is the opening run."""
        lines, main_region = self._lines, runs[0].region
        dense_mask, in_region, in_article_tag = np.zeros((3, len(lines)), bool)
        for run in runs:
            dense_mask[run.start : run.stop] = True
        for region in {run.region for run in runs}:
            wraps_page = (
                region is not main_region
                and region.first <= main_region.first < region.end
            )
            if region.tag not in ROOT_TAGS and not wraps_page:
                in_region[region.first : region.end] = True
                in_article_tag[region.first : region.end] |= region.tag == "article"
        if headline is not None:
            dense_mask[headline] = True
        dense_indices = np.flatnonzero(dense_mask)
        has_text = (
            np.bincount(self._sections[dense_indices], minlength=self._sections[-1] + 1)
            > 0
        )
        connected = has_text[self._sections] & ~self._barriers

        span = np.zeros(len(lines), bool)
        span[dense_indices[0] : dense_indices[-1] + 1] = True
        for edge, step in ((dense_indices[0], -1), (dense_indices[-1], 1)):
            can_extend = edge != headline or step > 0
            index = edge + step
            while 0 <= index < len(lines) and connected[index]:
                if not (
                    in_region[index]
                    or (can_extend and _is_related_line(lines[edge], lines[index]))
                ):
                    break
                span[index], index = True, index + step

        sparse_mask = (
            span & (in_region | (connected & (self._hints != ContentHint.DOUBTFUL)))
            | in_article_tag
        )
        content_mask = dense_mask | (
            sparse_mask & (self._hints != ContentHint.FURNITURE)
        )
        for index in np.flatnonzero(
            content_mask & (self._hints == ContentHint.HEADER)
        ).tolist():
            content_mask[index] = not self._is_byline(index)
        return content_mask

    def _is_heading(self, place: int) -> bool:
        return self._lines[place].block.tag in HEADING_TAGS

    def _is_byline(self, place: int) -> bool:
        """Check whether an article header line is sparse and neither a heading nor a sentence."""
        is_text = self._is_heading(place) or self._lines[place].text.endswith(
            SENTENCE_TERMINATORS
        )
        return not is_text and self._ratios[place] < self._threshold


def _find_marked_ranges(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive stop of every contiguous range of true values in `mask`."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def _layout_signature(line: Line) -> tuple:
    block = line.block
    return block.tag, block.depth, block.box.tag, block.box.classes


def _is_related_line(line: Line, sparse_line: Line) -> bool:
    """Check whether `sparse_line` belongs with the dense `line`.

    It must share the container, or have the same layout and be a sentence or in the same region.
    """
    is_eligible = (
        line.block.region is sparse_line.block.region
        or sparse_line.text.endswith(SENTENCE_TERMINATORS)
    )
    return line.block.box is sparse_line.block.box or (
        is_eligible and _layout_signature(line) == _layout_signature(sparse_line)
    )


def _is_headline(line: Line) -> bool:
    return (
        line.block.tag == "h1"
        and line.block.hint != ContentHint.FURNITURE
        and not line.is_links
    )


def _resolve_regions(elements: list[Element], lines: list[Line]) -> Element | None:
    """Adjust each block's hint for its position in the page and assign its `region`, in place.

    Returns the element that the markup identifies as the article, if any.
    """

    def make_range_sum(values: Iterable[int]):
        prefix_sums = np.cumsum([0, *values]).tolist()
        return lambda element: prefix_sums[element.end] - prefix_sums[element.first]

    page, blocks = elements[0], elements[1:]
    count_headlines = make_range_sum(line.block.tag == "h1" for line in lines)
    prose_length = make_range_sum(
        line.unlinked * (line.block.tag == "p") for line in lines
    )
    for element in blocks:
        # An element with the headline and most paragraph text is a page wrapper, whatever its hint.
        if (
            element.hint != ContentHint.HEADER
            and count_headlines(element)
            and 2 * prose_length(element) > prose_length(page)
        ):
            element.hint = ContentHint.NONE
        element.hint = max(element.hint, element.parent.block.hint)

    text_length = make_range_sum(
        line.unlinked * (line.block.hint != ContentHint.FURNITURE) for line in lines
    )
    candidates = [e for e in blocks if e.tag in ARTICLE_TAGS and text_length(e)]
    with_headline = [
        e for e in candidates if count_headlines(e) and e.end - e.first > 1
    ]
    with_most_text = [e for e in candidates if 2 * text_length(e) > text_length(page)]
    article = max(
        with_headline or with_most_text,
        key=lambda e: (e.tag == "article", text_length(e)),
        default=None,
    )

    page.region, count_link_lines = page, make_range_sum(
        line.is_links for line in lines
    )
    last_headline = max(
        (i for i, line in enumerate(lines) if line.block.tag == "h1"), default=-1
    )
    for element in blocks:
        parent_block = element.parent.block
        in_article = (
            article and article.first <= element.first and element.end <= article.end
        )
        if (
            element.hint == ContentHint.HEADER
            and parent_block.hint != ContentHint.HEADER
            and not in_article
        ):
            has_title = (
                element.first <= last_headline < element.end
                and parent_block.tag not in ROOT_TAGS
            )
            element.hint = (
                ContentHint.HEADER
                if has_title and count_link_lines(element) < 2
                else ContentHint.FURNITURE
            )
        if parent_block.hint == ContentHint.FURNITURE:
            element.hint = ContentHint.FURNITURE
        elif element.hint == ContentHint.DOUBTFUL and in_article:
            element.hint = ContentHint.NONE
        is_fragment = element.box is not element or element.end - element.first < 2
        is_region = element.tag in ARTICLE_TAGS or not (
            is_fragment or element.hint == ContentHint.HEADER
        )
        element.region = (
            element
            if is_region and parent_block.region.tag != "article"
            else parent_block.region
        )
    return article
