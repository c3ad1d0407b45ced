"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, KDD 2003).

Each host's pages are merged into one tree, where boxes with the same path from the root share a
node. Template boilerplate has the same style and content on every page, while articles vary, so
a node's importance is the entropy of its presentation and content. The tree is stored only as a
node table, keyed by a hash of host and path, so no task has to hold an entire host in memory.
HTML is never shuffled: the tree is built from hashes, and only the indices of rejected blocks
are joined back to the parsed pages.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    size,
    when,
)

from batchmine.llm.batches import Columns, map_slices
from batchmine.llm.corpus import (
    ROW_KEY,
    left_join_lookup,
    alias_columns,
    row_key,
    text_or_empty,
    remove_at_indices,
)
from batchmine.llm.page_tree import Box, Page, parse_page
from batchmine.plans.lineage import snapshot
from batchmine.plans.lookups import lookup

MIN_IMPORTANCE = 0.3

# Presentation is weighted against content by 1 - _ATTENUATION ** (number of styles).
_ATTENUATION = 0.9
_DIGITS = b"0123456789"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_OUTLINE_SCHEMA = (
    "row_id bigint, row_version bigint, node bigint, style bigint, blocks array<struct<block: bigint, chars: int>>, "
    "prior double, places array<int>"
)
_CANDIDATES_SCHEMA = "row_id bigint, row_version bigint, page_id bigint, url string, candidates array<string>"


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each row of ``pages (page_id, url, html)``.

    The text is the page's blocks in order, separated by blank lines, excluding subtrees that score
    entirely below ``min_importance``. Rotating ads, link lists and user comments vary as much as
    articles do, so a box's importance is scaled by its fraction of non-link text, and is zero if
    the markup identifies it as boilerplate.

    Null or empty pages produce empty text. A page is filtered by markup alone if it has no host, is
    the only page on its host, or would lose all its text because the host contains only duplicates
    of it. Duplicate rows count once in the tree, but every input row is returned regardless of its id.
    """
    key = row_key("page_id", "url", "html")
    keyed_pages = pages.select(
        *alias_columns(key),
        "page_id",
        "url",
        _extract_host().alias("host"),
        text_or_empty("html"),
    )
    pages_with_host = keyed_pages.where("host != ''").select(*ROW_KEY, "host", "html")
    outlines = map_slices(
        pages_with_host,
        lambda batch: _build_outline(batch, min_importance),
        _OUTLINE_SCHEMA,
        bulk="html",
    )
    template_blocks = snapshot(
        _find_template_blocks(snapshot(outlines.distinct()).rows, min_importance)
    )

    def extract_candidates(batch: pa.RecordBatch) -> Columns:
        parsed = map(parse_page, batch["html"].to_pylist())
        return {
            "candidates": [
                [text for _, text in _candidates(page, min_importance)]
                for page in parsed
            ]
        }

    blocks = map_slices(
        keyed_pages.drop("host"), extract_candidates, _CANDIDATES_SCHEMA, bulk="html"
    )
    joined = left_join_lookup(
        blocks, template_blocks, {name: col(name) for name in ROW_KEY}
    )
    candidates = col("candidates")
    drop_indices = joined["places"]
    main_blocks = when(
        array_size(drop_indices) < size(candidates),
        remove_at_indices(candidates, drop_indices),
    ).otherwise(candidates)
    extracted = joined.rows.select(
        "page_id", "url", array_join(main_blocks, "\n\n").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def build_style_tree(boxes: DataFrame) -> DataFrame:
    """Return ``(node, presentation, content)`` for nodes on at least two pages. Both scores are in [0, 1].

    ``presentation`` is the entropy of the node's styles, with its page count as the log base,
    attenuated when there are few styles. ``content`` is one minus the length-weighted mean entropy
    of its blocks across pages. It is smoothed towards 1 as if one extra page had only unseen blocks,
    because two or three identical pages may be duplicates of one article.
    """
    count = col("count")
    styles_by_node = boxes.groupBy("node", "style").count().groupBy("node")
    weighted_log_sum = F.sum(count * log(count)).alias("alike")
    style_stats = styles_by_node.agg(
        F.sum(count).alias("pages"), F.count("*").alias("styles"), weighted_log_sum
    )
    blocks = boxes.select("node", inline("blocks")).groupBy("node", "block")
    content_stats = (
        blocks.agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg((F.sum(col("chars") * log(count)) / F.sum("chars")).alias("spread"))
    )
    page_count = col("pages")
    style_entropy = 1 - col("alike") / (page_count * log(page_count))
    block_entropy = coalesce("spread", lit(0.0)) / log(page_count)
    return (
        style_stats.where(page_count > 1)
        .join(content_stats, "node", "left")
        .select(
            "node",
            ((1 - F.pow(_ATTENUATION, "styles")) * style_entropy).alias("presentation"),
            (1 - block_entropy * page_count / (page_count + 1)).alias("content"),
        )
    )


def _find_template_blocks(boxes: DataFrame, min_importance: float) -> DataFrame:
    """Return the row key and block indices (``places``) for each page with candidates rejected by the style tree."""
    candidate_boxes = boxes.where(size("places") > 0).select(
        *ROW_KEY, "node", "prior", "places"
    )
    importance = col("prior") * (1 - (1 - col("presentation")) * (1 - col("content")))
    rejected = lookup(
        candidate_boxes, snapshot(build_style_tree(boxes)), ["node"]
    ).where(importance < min_importance)
    return rejected.groupBy(*ROW_KEY).agg(
        flatten(collect_list("places")).alias("places")
    )


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _hash(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) >> 1


def _node_ids(page: Page, host: str) -> list[int]:
    """Return each box's node id: a hash of its parent's id, its label and its position among same-label siblings."""
    ids = [_hash(host.encode())]
    sibling_counts = Counter()
    for box in page.boxes[1:]:
        sibling_counts[box.parent, box.label] += 1
        ids.append(
            _hash(
                f"{box.label} {sibling_counts[box.parent, box.label]}".encode(),
                ids[box.parent],
            )
        )
    return ids


def _importance_prior(box: Box) -> float:
    """Return an upper bound on a box's importance, based only on its markup."""
    return 0.0 if box.is_furniture else 1 - box.link_chars / max(box.chars, 1)


def _candidates(page: Page, min_importance: float) -> list[tuple[int, str]]:
    """Return the blocks whose box prior reaches ``min_importance``. The style tree may still reject them."""
    return [
        (box_index, text)
        for box_index, text in page.blocks
        if _importance_prior(page.boxes[box_index]) >= min_importance
    ]


def _build_outline(batch: pa.RecordBatch, min_importance: float) -> Columns:
    """Build one row per box, with its hashed text blocks and their indices in the page's candidate list.

    Digits are stripped before hashing, so dates and counters do not make a block look unique.
    """
    row_indices, nodes, styles, blocks, priors, positions = [], [], [], [], [], []
    for row_index, (host, markup) in enumerate(
        zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    ):
        page = parse_page(markup)
        char_counts_by_box, positions_by_box = [Counter() for _ in page.boxes], [
            [] for _ in page.boxes
        ]
        for box_index, text in page.blocks:
            char_counts_by_box[box_index][
                _hash(text.encode().translate(None, _DIGITS))
            ] += len(text)
        for position, (box_index, _) in enumerate(_candidates(page, min_importance)):
            positions_by_box[box_index].append(position)
        row_indices += [row_index] * len(page.boxes)
        nodes += _node_ids(page, host)
        styles += [_hash("/".join(box.style).encode()) for box in page.boxes]
        blocks += [list(char_counts.items()) for char_counts in char_counts_by_box]
        priors += map(_importance_prior, page.boxes)
        positions += positions_by_box
    key_columns = {
        name: batch[name].take(pa.array(row_indices, pa.int32())) for name in ROW_KEY
    }
    return {
        **key_columns,
        "node": nodes,
        "style": styles,
        "blocks": blocks,
        "prior": priors,
        "places": positions,
    }
