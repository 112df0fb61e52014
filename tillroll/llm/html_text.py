"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web news extraction via path ratios" (CIKM 2013). Unlike menus and notices,
article paragraphs share a root-to-leaf tag path that is rich in text and punctuation. Text length
and punctuation counts are aggregated per path and combined into a score. Scores are smoothed over
neighbouring blocks, so headings and lists stay with their paragraphs, and then thresholded.
"""

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.columns import sanitize_text
from tillroll.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    extract_text_blocks,
)
from tillroll.llm.tasks import Columns, map_text_batches

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،।]")
_MAX_LINK_DENSITY = 0.7
# Score multipliers for paths inside <main> or <article>, under a content-like class or id, and in
# the same container as an <h1>. They let a short article outscore a long notice.
_MARKED, _NAMED, _HEADLINED = 20, 6, 2


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Add ``text`` (the main content of ``html``) and ``n_chars`` (its length in code points).

    Blocks are kept if their smoothed score is at least ``threshold`` times the page's top score.
    They are joined with newlines, with character references decoded and whitespace collapsed;
    ``<br>`` ends a block. Null, empty and boilerplate-only pages produce an empty string, and
    malformed HTML is parsed on a best-effort basis. Each page is processed in full and
    independently, without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [extract_page_text(html, threshold) for html in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return map_text_batches(
        pages, sanitize_text("html"), extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(html: str, threshold: float = 0.6) -> str:
    """Return the main content of a single page, one block per line."""
    blocks = _remove_boilerplate(extract_text_blocks(html))
    scores = _smooth_scores(blocks, _score_tag_paths(blocks))
    min_score = threshold * max(scores, default=0)
    return "\n".join(
        block.text
        for block, score in zip(blocks, scores)
        if score >= min_score and score
    )


def _remove_boilerplate(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop blocks flagged as definite or suspected boilerplate.

    Suspected blocks are kept only if they include an ``<h1>`` and nothing else would remain,
    because some pages are wrapped entirely in a form or a ``sidebar-layout`` element.
    """
    blocks = [block for block in blocks if not block.element.furniture]
    content_blocks = [block for block in blocks if not block.element.suspect]
    return (
        content_blocks
        if content_blocks or all(block.element.tag != "h1" for block in blocks)
        else blocks
    )


def _score_tag_paths(blocks: list[TextBlock]) -> dict[int, float]:
    """Score each path by the geometric mean of its text and punctuation ratios, boosted by markup.

    Link-heavy paths score 0. The text-per-container ratio distinguishes an article from comments
    or teasers, which each have their own container.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.place.path].append(block)
    h1_containers = {
        block.element.place.container for block in blocks if block.element.tag == "h1"
    }
    scores = {}
    for path, path_blocks in blocks_by_path.items():
        total_chars = sum(len(b.text) for b in path_blocks)
        link_chars = sum(b.link_chars for b in path_blocks)
        n_punctuation = sum(
            len(_PUNCTUATION.findall(block.text)) for block in path_blocks
        )
        n_containers = len({block.element.place.container for block in path_blocks})
        text_chars = total_chars - link_chars
        ratios = (
            text_chars,
            text_chars / n_containers,
            text_chars / len(path_blocks),
            1 + n_punctuation / n_containers,
        )
        element = path_blocks[0].element
        score = math.prod(ratios) ** (1 / len(ratios))
        score *= _MARKED ** (element.in_main + (element.article is not None))
        score *= _NAMED**element.named_content
        score *= _HEADLINED ** (element.place.container in h1_containers)
        scores[path] = 0.0 if link_chars > _MAX_LINK_DENSITY * total_chars else score
    return scores


def _smooth_scores(
    blocks: list[TextBlock], path_scores: dict[int, float]
) -> list[float]:
    """Boost each block's score to the maximum in its container and, for prose, in its article.

    A heading can also inherit the next block's score, and an ``<h1>`` looks up to three blocks
    ahead to skip bylines. Link lists are not boosted.
    """
    max_by_container = defaultdict(float)
    max_by_article = defaultdict(float)
    for block in blocks:
        (path, container), article = block.element.place, block.element.article
        max_by_container[container] = max(
            max_by_container[container], path_scores[path]
        )
        if article is not None:
            max_by_article[article] = max(max_by_article[article], path_scores[path])

    scores = [0.0] * len(blocks)
    for index, block in reversed(list(enumerate(blocks))):
        tag, (path, container) = block.element.tag, block.element.place
        nearby_scores = [max_by_container[container]]
        if tag == "h1" or tag in PROSE_TAGS - HEADING_TAGS:
            nearby_scores.append(max_by_article[block.element.article])
        if tag in HEADING_TAGS and path_scores[path]:
            nearby_scores += scores[index + 1 : index + (4 if tag == "h1" else 2)]
        if tag in HEADING_TAGS or path_scores[path]:
            scores[index] = max(nearby_scores)
    return scores
