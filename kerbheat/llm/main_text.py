"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The element trees of a host's pages are merged by path. Anything a site repeats is treated as its template: a node's
importance is the entropy of its presentation and content across pages. The merged tree is stored as a table of
counts, so a host of any size is distributed across all tasks. Each page is parsed once, into a table of nodes and
text blocks in the shared scratch directory; the raw HTML is never copied or shuffled.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbheat.llm.batches import slice_texts
from kerbheat.llm.columns import (
    stashed_column_name,
    fingerprint,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from kerbheat.llm.page_tree import compute_markup_weights, parse_page
from kerbheat.llm.urls import url_host
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import new_scratch_path, written

# The fraction of a node's importance that comes from its content and children is _ATTENUATION ** (number of styles).
_ATTENUATION = 0.9
# Smoothing prior: assume every node was seen on this many extra pages, all different, so that a small sample can't
# classify it as boilerplate.
_PRIOR_PAGES = 2
# Weight of text outside the page's article element. If there is none, the element containing the title is used
# instead, along with any element that has at least _CONTINUATION_SHARE as much text, since it may continue the article.
_OUTSIDE_ARTICLE_WEIGHT = 0.4
_CONTINUATION_SHARE = 0.25

_PARSED_PAGE_SCHEMA = """struct<
    nodes: array<struct<
        node: long, above: long, chars: long, in_article: boolean, has_title: boolean, weight: double,
        style: long, contents: array<long>>>,
    blocks: array<struct<owner: long, text: string>>>"""
_NODE_TYPE = pa.struct(
    dict.fromkeys(("node", "above", "chars"), pa.int64())
    | dict.fromkeys(("in_article", "has_title"), pa.bool_())
    | {"weight": pa.float64(), "style": pa.int64(), "contents": pa.list_(pa.int64())}
)
_BLOCK_TYPE = pa.struct({"owner": pa.int64(), "text": pa.string()})
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build the site style tree of every host in ``pages`` (url, html), with one row per ``node``.

    Each row has the node's ``parent``, the number of distinct ``pages`` containing it, the mean length of its direct
    text (``mean_chars``) and its number of ``styles`` (distinct sequences of child elements). ``presentation`` is the
    entropy of the styles, and ``content`` is one minus the mean entropy of each text block's distribution over pages.
    Both use log base ``pages`` and range from 0 (template) to 1. ``content`` is null if the node never has direct text.
    """
    return _merge_page_trees(_materialize_parsed_pages(pages.select("url", "html")))


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, use_markup: bool = True
) -> DataFrame:
    """Replace the HTML in ``pages`` (url, html) with ``text``: the main blocks in page order, separated by blank lines.

    A subtree is dropped if nothing in it reaches ``threshold`` times the importance of the page's main node.
    Entropy alone can't detect a small site's template, or tell reader comments and rotating ads from the article.
    With ``use_markup``, importance is therefore weighted by markup hints: it is zeroed in elements marked as menus,
    comments and similar, reduced outside the article element, and scaled by the fraction of non-link text.

    Scripts, styles and hidden elements are always excluded. Character references are decoded and whitespace is
    collapsed. Null or empty HTML yields empty text. Pages whose URL is null or has no host are treated as one site.
    Duplicate pages count once in the tree, but all are returned. Any existing ``text`` column is overwritten.
    """
    parsed = _materialize_parsed_pages(pages).withColumn(
        "layout", fingerprint(F.col("nodes.node").cast("string"))
    )
    shared_nodes = (
        _merge_page_trees(parsed).filter(F.col("pages") > 1).drop("parent", "pages")
    )
    layout_nodes = parsed.select(
        "layout", F.explode("nodes.node").alias("node")
    ).distinct()
    by_layout = lookup_join(layout_nodes, shared_nodes, ["node"]).groupBy("layout")
    rows = lookup_join(
        parsed,
        by_layout.agg(F.collect_list(F.struct(*shared_nodes.columns)).alias("site")),
        ["layout"],
        "left",
    )

    def compute_masks(trees: pa.Array, sites: pa.Array) -> pa.Array:
        masks = (
            _main_content_mask(tree.as_py(), site.as_py() or [], threshold, use_markup)
            for tree, site in zip(trees, sites)
        )
        return pa.array(masks, pa.list_(pa.bool_()))

    pruned_nodes = F.transform(
        "nodes", lambda node: node.dropFields("style", "contents")
    )
    rows = rows.withColumn(
        "kept", F.arrow_udf(compute_masks, "array<boolean>")(pruned_nodes, "site")
    )
    main_blocks = F.filter(
        "blocks", lambda block: F.get("kept", block["owner"].cast("int"))
    )
    return restore_input_columns(
        rows.withColumn("text", F.concat_ws("\n\n", main_blocks["text"])), pages, "text"
    )


def _materialize_parsed_pages(pages: DataFrame) -> DataFrame:
    host = url_host(text_column("url"))
    html = text_column("html")
    tree = F.arrow_udf(_parse_html_batch, _PARSED_PAGE_SCHEMA)(
        F.make_valid_utf8(host), F.make_valid_utf8(html)
    )
    rows = stash_input_columns(
        pages, page_key=fingerprint(F.concat_ws("/", host, html)), tree=tree
    )
    rows = rows.select("*", "tree.*").drop("tree", stashed_column_name(pages, "html"))
    return written(
        rows, new_scratch_path(pages.sparkSession, "pages"), _PARQUET_OPTIONS
    )


def _parse_html_batch(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
    page_type = pa.struct(
        {"nodes": pa.list_(_NODE_TYPE), "blocks": pa.list_(_BLOCK_TYPE)}
    )
    parsed_chunks = (
        map(_parse_html, hosts[chunk].to_pylist(), htmls[chunk].to_pylist())
        for chunk in slice_texts(htmls)
    )
    return pa.concat_arrays([pa.array(chunk, page_type) for chunk in parsed_chunks])


def _parse_html(host: str, html: str | None) -> tuple[list[tuple], list[tuple]]:
    """Parse a page into (nodes, blocks). Each node includes hashes of its style and of its distinct text blocks."""
    tree = parse_page(host, html or "")
    block_hashes = [set() for _ in tree.nodes]
    for node_index, text in tree.blocks:
        block_hashes[node_index].add(_hash_text(text))
    style_hashes = [_hash_text(">".join(node.style)) for node in tree.nodes]
    nodes = [
        (
            node.key >> 1,
            node.parent,
            node.chars,
            node.in_article,
            node.has_title,
            weight,
            style,
            sorted(hashes),
        )
        for node, weight, style, hashes in zip(
            tree.nodes, compute_markup_weights(tree.nodes), style_hashes, block_hashes
        )
    ]
    return nodes, tree.blocks


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _merge_page_trees(parsed: DataFrame) -> DataFrame:
    nodes_with_parent = F.transform(
        "nodes",
        lambda node: node.withField(
            "parent", F.get("nodes", node["above"].cast("int"))["node"]
        ),
    )
    nodes = (
        parsed.select("page_key", "nodes")
        .distinct()
        .select(F.inline(nodes_with_parent))
    )
    count, page_count = F.col("count"), F.col("pages")
    style_stats = nodes.groupBy("node", "parent", "style").agg(
        F.count("*").alias("count"), F.sum("chars").alias("chars")
    )
    style_stats = style_stats.groupBy("node", "parent").agg(
        F.sum(count).alias("pages"),
        (F.sum("chars") / F.sum(count)).alias("mean_chars"),
        F.count("*").alias("styles"),
        (F.sum(count * F.log(count)) / F.sum(count)).alias("style_repetition"),
    )
    block_stats = (
        nodes.select("node", F.explode("contents").alias("block"))
        .groupBy("node", "block")
        .count()
    )
    block_stats = block_stats.groupBy("node").agg(
        F.avg(F.log(count)).alias("block_repetition")
    )

    def smoothed_importance(repetition_col: str) -> Column:
        diversity = 1 - F.col(repetition_col) / F.log(F.greatest(page_count, F.lit(2)))
        return F.round(
            (page_count * diversity + _PRIOR_PAGES) / (page_count + _PRIOR_PAGES), 9
        )

    scores = {
        "presentation": smoothed_importance("style_repetition"),
        "content": smoothed_importance("block_repetition"),
    }
    return (
        style_stats.join(block_stats, "node", "left")
        .withColumns(scores)
        .drop("style_repetition", "block_repetition")
    )


def _main_content_mask(
    nodes: list[dict], site_stats: list[dict], threshold: float, use_markup: bool
) -> list[bool]:
    """Return whether to keep each node's direct text, based on its own importance or that of its subtree.

    Nodes unique to this page get the maximum importance. The threshold is relative to the page's main node (the one
    combining long text with high importance), so a site made up entirely of duplicates still keeps its one article.
    """
    stats_by_node = {stats["node"]: stats for stats in site_stats}
    scores = np.ones(len(nodes))
    char_counts = [node["chars"] for node in nodes]
    child_scores = [[] for _ in nodes]
    for i in reversed(range(len(nodes))):
        subtree_score = 1.0
        if stats := stats_by_node.get(nodes[i]["node"]):
            subtree_score = _composite_importance(stats, child_scores[i])
            scores[i], char_counts[i] = (
                max(subtree_score, stats["content"] or 0.0),
                stats["mean_chars"],
            )
        if i and (char_counts[i] or child_scores[i]):
            child_scores[nodes[i]["above"]].append(subtree_score)

    if use_markup:
        scores *= [node["weight"] for node in nodes]
        scores[
            _outside_article_mask(nodes, scores * char_counts)
        ] *= _OUTSIDE_ARTICLE_WEIGHT
    return (
        (scores > 0)
        & (scores >= threshold * scores[np.argmax(scores**2 * char_counts)])
    ).tolist()


def _outside_article_mask(nodes: list[dict], weighted_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes outside the marked-up article, provided it has enough text to be trusted."""
    in_article = np.array([node["in_article"] for node in nodes])
    in_title_subtree = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        in_title_subtree[i] = (
            node["has_title"] or in_title_subtree[max(node["above"], 0)]
        )
    for article, is_minor in (
        (in_article, True),
        (
            in_title_subtree,
            weighted_chars
            < _CONTINUATION_SHARE * weighted_chars[in_title_subtree].sum(),
        ),
    ):
        if (
            weighted_chars[article].sum()
            > _OUTSIDE_ARTICLE_WEIGHT * weighted_chars[~article].sum()
        ):
            return ~article & is_minor
    return np.zeros(len(nodes), bool)


def _composite_importance(stats: dict, child_scores: list[float]) -> float:
    """Return a leaf's content score, or a blend of an internal node's presentation, content and child scores."""
    if not child_scores:
        return stats["content"] or 0.0
    inner_scores = (
        child_scores if stats["content"] is None else [stats["content"], *child_scores]
    )
    inner_weight = _ATTENUATION ** stats["styles"]
    return (1 - inner_weight) * stats["presentation"] + inner_weight * sum(
        inner_scores
    ) / len(inner_scores)
