"""Extract the main text of web pages using a minimum graph cut.

A logistic classifier assigns each block of a page the log odds of being content, which become the
block's capacity from the source or to the sink. Edges connect adjacent blocks, weighted by their
proximity in the DOM tree, as well as non-adjacent siblings. As a result, the cut keeps a short
line inside an article and drops a prose-like one inside a menu.

Pages are processed independently, so extraction runs in a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import compress, pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tablewash.llm.documents import lot, sanitize_text
from tablewash.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    PLAIN,
    Block,
    parse_blocks,
)
from tablewash.llm.logistic import fit_logistic
from tablewash.llm.min_cut import find_min_cut_source_side
from tablewash.llm.pieces import map_texts

SAMPLE_PAGES = 2000
# Prior log-odds weight of each block feature, before any training.
PRIOR_FEATURE_WEIGHTS = {
    "bias": -2.5,
    "log_length": 0.7,
    "link_share": -4.0,
    "ends_sentence": 0.8,
    "is_paragraph": 1.0,
    "is_heading": 0.8,
    "is_list_item": -0.3,
    "has_copyright": -3.0,
}
# Log odds for a block inside the page's main region, outside it, and in a boilerplate region.
INSIDE_ODDS = 7.0
BESIDE_ODDS = -7.0
FURNITURE_ODDS = -16.0
# Fallback when the markup has no main region: score blocks by the container with the most text.
MAIN_CONTAINER_LOG_ODDS = 3.0
# Cap on the magnitude of a block's feature score, so that explicit markup outweighs it.
MAX_FEATURE_LOG_ODDS = 6.0
ADJACENT_BOND, SIBLING_BOND = 1.5, 0.5

_CAPACITY_SCALE = 16
# Maximum effective sample size in blocks, relative to the prior; a site's blocks are correlated.
_SAMPLE_WEIGHT = 100


def _extract_block_features(block: Block) -> tuple[float, ...]:
    """Return the features in `PRIOR_FEATURE_WEIGHTS`, quantized so blocks can be grouped."""
    text, tag = block.text, block.node.box_tag
    return (
        1.0,
        round(2 * log(len(text))) / 2,
        round(8 * block.link_share) / 8,
        float(text[-1] in '.!?…。"”'),
        float(tag in ("p", "blockquote", "pre")),
        float(tag in ("h1", "h2", "h3", "h4", "h5", "h6")),
        float(tag == "li"),
        float("©" in text),
    )


def _estimate_prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share) * (block.node.region < FURNITURE)


def _extract_page_blocks(html: str) -> list[Block]:
    """Parse a page into blocks, marking those in more wrappers than most prose as boilerplate.

    This allows a form to wrap the whole article, while excluding the `content` of a notice or a
    teaser in a sidebar. Titles are exempt because they may be nested in a header.
    """
    blocks = parse_blocks(html)
    length_by_depth = Counter({0: 0})
    for block in blocks:
        length_by_depth[block.node.wrappers] += _estimate_prose_length(block)
    main_depth = max(length_by_depth, key=length_by_depth.get)
    for i, (text, link_share, node) in enumerate(blocks):
        if (
            node.region < FURNITURE
            and node.wrappers > main_depth
            and node.box_tag != "h1"
        ):
            blocks[i] = Block(text, link_share, node._replace(region=FURNITURE))
    return blocks


def _score_markup(blocks: list[Block]) -> list[float]:
    """Score blocks by region. The main region is the most specific with 5% or more of the prose."""
    lengths = dict.fromkeys((ARTICLE, CONTENT, PLAIN), 0.0)
    for block in blocks:
        if block.node.region < FURNITURE:
            lengths[block.node.region] += _estimate_prose_length(block)
    main_region = next(
        region
        for region, length in lengths.items()
        if 20 * length >= sum(lengths.values())
    )
    main_score = 0.0 if main_region == PLAIN else INSIDE_ODDS
    return [
        (
            FURNITURE_ODDS
            if region >= FURNITURE
            else main_score if region >= main_region else BESIDE_ODDS
        )
        for region in (block.node.region for block in blocks)
    ]


def _score_main_container(blocks: list[Block]) -> np.ndarray:
    """Boost the container whose children have the most prose; penalize other non-title blocks."""
    length_by_parent = Counter()
    for block in blocks:
        length_by_parent[block.node.parent_box] += _estimate_prose_length(block)
    main_container = max(length_by_parent, key=length_by_parent.get)
    child_indices = [
        i for i, block in enumerate(blocks) if block.node.parent_box == main_container
    ]
    log_odds = np.array(
        [
            0 if block.node.box_tag == "h1" else -MAIN_CONTAINER_LOG_ODDS
            for block in blocks
        ],
        float,
    )
    log_odds[child_indices[0] : child_indices[-1] + 1] = MAIN_CONTAINER_LOG_ODDS / 2
    return log_odds


def _iter_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    nodes = [block.node for block in blocks]
    last_child = {}
    for i, (left, right) in enumerate(pairwise(nodes)):
        is_near = {left.box, left.parent_box} & {right.box, right.parent_box}
        distance = abs(left.box_depth - right.box_depth) + (0 if is_near else 2)
        yield i, i + 1, ADJACENT_BOND / (1 + distance)
    for i, node in enumerate(nodes):
        if last_child.get(node.parent_box, i) < i - 1:
            yield last_child[node.parent_box], i, SIBLING_BOND
        last_child[node.parent_box] = i


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return the text of the blocks on the content side of the cut, joined by spaces."""
    if not (blocks := _extract_page_blocks(html)):
        return ""
    feature_scores = (
        np.array([_extract_block_features(block) for block in blocks]) @ weights
    )
    markup_scores = _score_markup(blocks)
    log_odds = (
        feature_scores.clip(-MAX_FEATURE_LOG_ODDS, MAX_FEATURE_LOG_ODDS) + markup_scores
    )
    if INSIDE_ODDS not in markup_scores:
        log_odds += _score_main_container(blocks)
    node_weights = np.rint(_CAPACITY_SCALE * log_odds).astype(int).tolist()
    edges = (
        (u, v, round(_CAPACITY_SCALE * weight))
        for u, v, weight in _iter_block_edges(blocks)
    )
    return " ".join(
        block.text
        for block in compress(blocks, find_min_cut_source_side(node_weights, edges))
    )


def _extract_labeled_features(pages: pa.Array) -> pa.Array:
    """Return, per page, a (label, *features) row for each block that the markup labels."""

    def label_blocks(blocks: list[Block]) -> list[tuple[float, ...]]:
        scored_blocks = zip(blocks, _score_markup(blocks))
        examples = [
            (float(score > 0), *_extract_block_features(block))
            for block, score in scored_blocks
            if score
        ]
        return examples if any(label for label, *_ in examples) else []

    page_examples = [
        label_blocks(_extract_page_blocks(html)) for html in pages.to_pylist()
    ]
    return pa.array(page_examples, pa.list_(pa.list_(pa.float64())))


def fit_block_weights(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES
) -> dict[str, float]:
    """Fit feature weights on about `sample_size` pages, for use on pages without content markup.

    Labels come from pages that mark up their article. If none do, the prior weights are returned.
    """
    sample_df = (
        pages.select("html")
        .filter(lot("html") * pages.count() < sample_size)
        .distinct()
    )
    examples = map_texts(
        sanitize_text("html"), _extract_labeled_features, "array<array<double>>"
    )
    example_counts = sorted(
        sample_df.select(explode(examples).alias("look"))
        .groupBy("look")
        .count()
        .collect()
    )
    rows = np.array([example for example, _ in example_counts]).reshape(
        -1, 1 + len(PRIOR_FEATURE_WEIGHTS)
    )
    counts = np.array([count for _, count in example_counts], float)
    counts *= min(1, _SAMPLE_WEIGHT / (counts.sum() or 1))
    weights = fit_logistic(
        rows[:, 1:], rows[:, 0], counts, list(PRIOR_FEATURE_WEIGHTS.values())
    )
    return dict(zip(PRIOR_FEATURE_WEIGHTS, weights.tolist()))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_FEATURE_WEIGHTS
) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from the full `html`.

    The text is empty if the page is null, empty or all boilerplate. Ties are resolved by excluding
    the block. Rows are neither dropped nor merged, so empty input produces empty output.
    """
    weight_vector = np.array([weights[name] for name in PRIOR_FEATURE_WEIGHTS])

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weight_vector) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(sanitize_text("html"), extract_batch, "string")
    )
