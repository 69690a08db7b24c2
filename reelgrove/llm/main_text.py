"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a dense region of long lines. Line lengths are summed over a
sliding window. The sum rises sharply where the article begins and drops to zero where it ends.
Each page is processed within its own row, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelgrove.llm.columns import null_to_empty
from reelgrove.llm.markup import Line, page_lines

_LANDMARK_RANKS = {"": 0, "main": 1, "article": 2}


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for detecting content regions by text density.

    Lengths are summed over ``window`` lines. The region with the most text always counts as
    content, so short articles are found too. Other regions need ``surge_share`` of its length, and
    at least ``surge_chars``. Lines with a link density above ``max_link_share`` count as blank.
    If a page has an article or main element, text outside it is weighted by ``outside_weight``.
    """

    window: int = 2
    surge_share: float = 0.3
    surge_chars: int = 200
    max_link_share: float = 0.7
    outside_weight: float = 0.05


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add or replace the ``text`` column with the :func:`main_text` of each row's ``html``.

    Null, empty and boilerplate-only pages produce empty text. Large or malformed pages are parsed
    in full, and tied regions are all kept. Duplicate rows and nulls in other columns pass through,
    and empty input returns no rows.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), settings) for html in htmls), pa.string()
        )

    return pages.withColumn("text", arrow_udf(extract, "string")(null_to_empty("html")))


def main_text(html: str, settings: LineBlockSettings = LineBlockSettings()) -> str:
    """Return the blocks from the first content region through the last, joined by blank lines.

    If they contain no headline, an immediately preceding one is included. Character references are
    decoded, and whitespace within each block is collapsed to a single space.
    """
    lines = page_lines(html, gap=settings.window)
    lengths = _weighted_line_lengths(lines, settings)
    regions = _find_dense_regions(lengths, settings.window)
    scores = [sum(lengths[region]) for region in regions]
    max_score = max(scores, default=0)
    threshold = min(
        max_score, max(settings.surge_share * max_score, settings.surge_chars)
    )
    content_indices = [i for i, score in enumerate(scores) if score >= threshold]
    if not content_indices:
        return ""
    selected = regions[content_indices[0] : content_indices[-1] + 1]
    article = [line for region in selected for line in lines[region] if line.text]
    prev_line = next(
        (line for line in reversed(lines[: selected[0].start]) if line.text), Line()
    )
    if prev_line.is_headline and not any(line.is_headline for line in article):
        article.insert(0, prev_line)
    return "\n\n".join(line.text for line in article)


def _weighted_line_lengths(
    lines: Sequence[Line], settings: LineBlockSettings
) -> list[float]:
    lengths = [
        (
            len(line.text)
            if line.link_chars <= settings.max_link_share * len(line.text)
            else 0
        )
        for line in lines
    ]
    ranks = [_LANDMARK_RANKS[line.landmark] for line in lines]
    max_rank = max((rank for rank, length in zip(ranks, lengths) if length), default=0)
    return [
        n if rank >= max_rank else n * settings.outside_weight
        for n, rank in zip(lengths, ranks)
    ]


def _find_dense_regions(lengths: Sequence[float], window: int) -> list[slice]:
    """Return a slice of line indices for each run of nonzero sliding-window sums."""
    window_sums = (
        sum(lengths[max(0, end - window) : end])
        for end in range(1, len(lengths) + window)
    )
    regions, offset = [], 0
    for has_text, run in groupby(window_sums, key=bool):
        start, offset = offset, offset + len(list(run))
        if has_text:
            regions.append(slice(start, offset - (window - 1)))
    return regions
