"""Apply URL allow and block rules, propagating blocks to a page's aliases. Uses only built-in DataFrame operations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbheat.llm.columns import (
    ascii_lower,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from kerbheat.llm.urls import (
    extract_declared_aliases,
    parent_domains,
    normalise_url,
    url_host,
    url_path,
)
from kerbheat.plans.joins import lookup_join, salted_join
from kerbheat.plans.lineage import materialise

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a small list of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_clears_aliases: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and ``blocked_by`` to ``pages`` (url, html).

    A rule (verdict, host, path) matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule applies, and allow wins ties. Rules with a null field or a verdict other than allow or block
    are ignored.

    A URL with no matching rule is blocked if any of its aliases is, and ``blocked_by`` then holds the first such
    alias in sort order. Aliases are the connected components of the undirected graph of canonical links, refresh
    redirects and the crawler's ``redirects`` (url, target), including URLs that were never fetched. An explicit allow
    overrides an inherited block for its own URL or, with ``allow_clears_aliases``, for every alias with no matching
    rule.

    All input rows are returned, including duplicates. A URL that is null or lacks ``://`` has an empty host and path
    and no aliases, and is allowed. Null or empty HTML declares no aliases. Output columns overwrite input columns of
    the same name.
    """
    url = F.coalesce(text_column("url"), F.lit(""))
    links = pages.select(url, extract_declared_aliases(url, text_column("html"))).toDF(
        "url", "targets"
    )
    links = links.select("url", F.explode_outer("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select(url, text_column("target")))
    links = materialise(links)
    urls = materialise(
        links.select(F.explode(F.array("url", "target")).alias("url"))
        .dropna()
        .distinct()
    )
    alias_classes = find_alias_classes(
        links.select(normalise_url(F.col("url")), normalise_url(F.col("target")))
    )

    members = salted_join(
        urls.withColumn("node", normalise_url(F.col("url"))).dropna(),
        alias_classes,
        ["node"],
        "left",
    )
    members = members.join(_match_longest_rules(urls, rules), "url", "left")
    members = materialise(
        members.select(
            "url", "rule", "ruling", F.coalesce("label", "node").alias("alias_class")
        )
    )
    blocked_classes = (
        members.filter(F.col("ruling").isNotNull())
        .groupBy("alias_class")
        .agg(
            F.min(F.when(F.col("ruling") == BLOCK, F.col("url"))).alias("blocked_by"),
            F.bool_or(F.col("ruling") == ALLOW).alias("has_allow"),
        )
    )
    blocked_classes = blocked_classes.filter(
        F.col("blocked_by").isNotNull()
        & ~(F.col("has_allow") & F.lit(allow_clears_aliases))
    )
    members = salted_join(
        members, blocked_classes.drop("has_allow"), ["alias_class"], "left"
    )

    inherited_verdict = F.when(F.col("blocked_by").isNull(), ALLOW).otherwise(BLOCK)
    classified_df = salted_join(
        stash_input_columns(pages, url=url), members, ["url"], "left"
    ).withColumns(
        {
            "host": url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "verdict": F.coalesce("ruling", inherited_verdict),
            "blocked_by": F.when(F.col("ruling").isNull(), F.col("blocked_by")),
        }
    )
    return restore_input_columns(
        classified_df,
        pages,
        "host",
        "path",
        "rule",
        "verdict",
        "alias_class",
        "blocked_by",
    )


def find_alias_classes(edges: DataFrame) -> DataFrame:
    """Find the connected components of the two-column edge list ``edges``.

    Returns each ``node`` that is connected to another node, with a ``label`` that is one of its component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the minimum node in its
    neighbourhood, under an ordering that changes every iteration. Each iteration removes a constant fraction of the
    nodes of any graph, even a chain, and never adds edges. The neighbours of high-degree nodes are partially
    aggregated before the shuffle.
    """
    left, right = F.col("left"), F.col("right")
    edges = edges.toDF("left", "right")
    label_maps = []
    while True:
        canonical_edges = edges.filter(left != right).select(
            F.least(left, right), F.greatest(left, right)
        )
        edges = materialise(canonical_edges.toDF("left", "right").distinct())
        if edges.isEmpty():
            break
        label_maps.append(
            materialise(_label_by_min_neighbour(edges, seed=len(label_maps)))
        )
        left_relabelled = materialise(
            salted_join(edges, label_maps[-1].toDF("left", "one"), ["left"]).drop(
                "left"
            )
        )
        edges = (
            salted_join(
                left_relabelled, label_maps[-1].toDF("right", "other"), ["right"]
            )
            .drop("right")
            .toDF("left", "right")
        )
    labels = edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        resolved_df = salted_join(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = materialise(
            resolved_df.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("draw"),
            F.col(node_col).alias("name"),
        )

    min_endpoint = F.least(sort_key("left"), sort_key("right")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("first")["name"].alias("label"))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its verdict (``ruling``) for each URL that matches a rule.

    Each URL's path is truncated to every prefix length found in its domains' rules and then matched with an
    equi-join. This avoids a Cartesian product for hosts with many rules and many URLs.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(text_column("host")).alias("domain"),
        text_column("path").alias("prefix"),
        F.col("verdict").alias("ruling"),
    )
    prefix_lengths = (
        rules.dropna().select("domain", F.length("prefix").alias("length")).distinct()
    )
    host = url_host(F.col("url"))
    domains = urls.filter(host != "").select(
        "url", F.explode(parent_domains(host)).alias("domain")
    )
    candidates = lookup_join(domains, prefix_lengths, ["domain"])
    candidates = candidates.withColumn(
        "prefix", F.left(url_path(F.col("url")), F.col("length"))
    )
    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.col("ruling") == ALLOW, "ruling", rule.alias("rule"))
    ).alias("best")
    matches = lookup_join(candidates, rules, ["domain", "prefix"])
    return (
        matches.groupBy("url").agg(best_match).select("url", "best.rule", "best.ruling")
    )
