"""Extract the main text of web pages by scoring DOM nodes with gradient-boosted trees and decoding the scores.

A node's score indicates how likely it is to contain main text. The decoder selects the highest-scoring set of nodes
that includes the parent of every selected node. A single low-scoring paragraph therefore does not exclude its article,
and a high-scoring one is not kept inside a dropped sidebar. Extraction runs in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import dom
from quayside.llm.tables import sanitize_text
from quayside.llm.tasks import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from quayside.llm.trees import TreeEnsemble
from quayside.sources.scratch import materialize, scratch_scope

MAX_TRAINING_PAGES = 5000

_SLICE_BYTES = 2**20


def fit_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES, num_trees: int = 12
) -> TreeEnsemble:
    """Train the extractor on ``labelled(html, main_text)``, where ``main_text`` has one line per content block.

    Uses a hash-based sample of at most ``max_pages`` pages. Rows with a null in either column are ignored.
    """
    pages = labelled.dropna(subset=["html", "main_text"]).select(
        sanitize_text("html"), sanitize_text("main_text")
    )
    sample = pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages)
    with scratch_scope():
        nodes = materialize(
            map_batches(sample, _label_nodes, "row array<double>, label double")
        )
        if nodes.isEmpty():
            raise ValueError("there are no labelled pages with text")
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=6, stepSize=0.3, minInstancesPerNode=5, seed=0
        )
        return TreeEnsemble.of(
            classifier.setCheckpointInterval(-1).fit(
                nodes.withColumn("features", array_to_vector("row"))
            )
        )


def extract_main_text(pages: DataFrame, extractor: TreeEnsemble) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages(page_id, url, html)``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null or empty HTML and pages without main text yield an empty string. Pages are never truncated by length or
    depth. Duplicate rows, null IDs and null URLs are preserved; other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return map_batches(
        rows,
        partial(_extract_text_batches, extractor),
        "page_id long, url string, text string",
    )


def decode_hierarchy(parent: Sequence[int], scores: Sequence[float]) -> list[bool]:
    """Return a node mask for the highest-scoring connected subtree that contains the root (node 0)."""
    subtree_scores = list(scores)
    for node in range(len(parent) - 1, 0, -1):
        subtree_scores[parent[node]] += max(subtree_scores[node], 0.0)
    is_selected = [True] * len(parent)
    for node in range(1, len(parent)):
        is_selected[node] = is_selected[parent[node]] and subtree_scores[node] > 0
    return is_selected


def _extract_text_batches(extractor: TreeEnsemble, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        pages = [dom.parse_page(html) for html in batch["html"].to_pylist()]
        scores = np.split(
            extractor.total(_extract_features(pages)),
            np.cumsum([len(page.parent) for page in pages[:-1]]),
        )
        texts = [
            page.text(decode_hierarchy(page.parent, page_scores))
            for page, page_scores in zip(pages, scores, strict=True)
        ]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _label_nodes(batches: Batches) -> Batches:
    """Yield training rows, labelling a node 1 if any text in its subtree matches a line of the main text."""
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        pages = [dom.parse_page(html) for html in batch["html"].to_pylist()]
        labels = []
        for page, main_text in zip(pages, batch["main_text"].to_pylist(), strict=True):
            main_lines, is_main = set(main_text.split("\n")), np.zeros(
                len(page.parent), bool
            )
            is_main[list(page.leaves)] = [
                " ".join("".join(text).split()) in main_lines
                for _, text in page.leaves.values()
            ]
            main_prefix_sums = lengths_to_offsets(is_main)
            labels.append(main_prefix_sums[page.stop] > main_prefix_sums[:-1])
        features = _extract_features(pages)
        rows = RaggedArray(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        ).as_lists()
        yield pa.record_batch(
            {"row": rows, "label": np.concatenate(labels).astype(float)}
        ).filter(features[:, 0] > 0)


def _extract_features(pages: Sequence[dom.Page]) -> np.ndarray:
    """Build a feature matrix with one row per node across all pages. The first column is the node's text length."""
    node_counts = [len(page.parent) for page in pages]
    root = np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts)
    nodes = np.arange(len(root))

    def concat_field(name: str) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(getattr(page, name) for page in pages),
            np.int64,
            len(nodes),
        )

    parent = concat_field("parent") + root
    subtree_end = concat_field("stop") + root
    traits = concat_field("traits")

    def sum_over_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[:-1]

    def sum_over_ancestors(values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(subtree_end, values, len(nodes) + 1)[:-1])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    leaf_texts = pa.array(
        ["".join(text) for page in pages for _, text in page.leaves.values()],
        pa.string(),
    )
    leaf_chars, leaf_periods = np.zeros((2, len(nodes)), np.int64)
    leaf_chars[traits == dom.TEXT] = pc.utf8_length(leaf_texts)
    leaf_periods[traits == dom.TEXT] = pc.count_substring(leaf_texts, ".")
    chars = sum_over_subtree(leaf_chars)
    link_density = safe_divide(sum_over_subtree(concat_field("link_chars")), chars)
    page_fraction = safe_divide(chars, chars[root])
    text_density = chars / (1 + sum_over_subtree(concat_field("tags")))
    density_features = [
        chars,
        link_density,
        text_density,
        page_fraction,
        safe_divide(sum_over_subtree(leaf_periods), chars),
    ]

    # A form or sidebar layout that spans the whole page is only a wrapper, so it does not count as boilerplate.
    is_boilerplate = (traits & (dom.FURNITURE | dom.FURNITURE_TOKEN) > 0) & (
        page_fraction < 1
    )
    in_boilerplate = sum_over_ancestors(is_boilerplate) > 0
    is_content = (traits & (dom.ARTICLE | dom.CONTENT_TOKEN) > 0) & ~in_boilerplate
    non_boilerplate_chars = sum_over_subtree(leaf_chars * ~in_boilerplate)
    markup_features = [
        *(traits >> bit & 1 for bit in range(dom.TRAIT_BITS)),
        in_boilerplate,
        sum_over_ancestors(is_content),
        sum_over_ancestors(traits & dom.HEADER > 0),
        sum_over_subtree(is_content),
        sum_over_subtree(is_content)[root],
        safe_divide(non_boilerplate_chars, chars),
        safe_divide(non_boilerplate_chars, non_boilerplate_chars[root]),
    ]

    sibling_counts = np.bincount(parent, (chars > 0) & (nodes != root), len(nodes))[
        parent
    ]
    paragraph_counts = np.bincount(
        parent, traits & (dom.PARAGRAPH | dom.HEADING) > 0, len(nodes)
    )
    position = safe_divide(
        lengths_to_offsets(leaf_chars)[:-1] - lengths_to_offsets(leaf_chars)[root],
        chars[root],
    )
    depth = sum_over_ancestors(np.ones(len(nodes)))
    mean_sibling_chars = safe_divide(chars[parent], sibling_counts)
    structural_features = [
        depth,
        position,
        sibling_counts,
        safe_divide(chars, chars[parent]),
        mean_sibling_chars,
    ]
    for ancestor in (nodes, parent, parent[parent], parent[parent[parent]]):
        structural_features += [
            paragraph_counts[ancestor],
            link_density[parent[ancestor]],
            page_fraction[parent[ancestor]],
        ]
    return np.column_stack(
        density_features + markup_features + structural_features
    ).astype(float)
