"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbheat.llm.columns import (
    fingerprint,
    restore_input_columns,
    stash_input_columns,
    text_column,
    uniform,
)
from kerbheat.llm.words import word_count
from kerbheat.plans.joins import lookup_join
from kerbheat.plans.lineage import materialise
from kerbheat.plans.ranking import with_row_number

_STRATUM_KEYS = ["source_key", "stratum"]
_STRATA_PER_DOUBLING = 4
_DESIGN_SCHEMA = """source_key binary, stratum long, sample_size long, source_size long, target double,
    whole_copies long, scale double, certain_above long"""


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources in ``docs``, in code point order with null last."""
    sources = docs.select(text_column("source").alias("source")).distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source",
        weights[((F.col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    length_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs`` (doc_id, text, source). Sizes are in words.

    A budget of ``volume`` times the total word count is split across sources by ``weights`` (source, weight). Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.

    Every document first gets one copy for each time its whole source fits into the target. The remainder is sampled
    with inclusion probability proportional to ``size ** length_power``; documents whose probability reaches 1 always
    get the extra copy. The others are ranked by the ratio of random odds to inclusion odds, and a predetermined
    number of them is selected. Sampling is stratified by length, so a fixed document count also gives a nearly fixed
    word count. Only the per-stratum cutoffs are joined back to the documents; texts are not shuffled.

    The result is deterministic for the same rows and ``seed``. Null is treated as a source of its own, and sources
    without a positive weight get no copies. Null or empty texts have size 0 and get whole copies only. Null ids are
    allowed. Duplicate rows are each counted and returned; they tie in rank and are selected until the stratum's
    sample size is reached. Output columns overwrite input columns of the same name.
    """
    rows = _with_copies(docs, weights, volume, max_copies, length_power, seed)
    return restore_input_columns(rows, docs, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    length_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by :func:`allocate_copies`."""
    rows = _with_copies(docs, weights, volume, max_copies, length_power, seed)
    return restore_input_columns(
        rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))),
        docs,
    )


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    length_power: float,
    seed: int,
) -> DataFrame:
    if volume < 0 or max_copies < 1 or length_power < 0:
        raise ValueError(
            "volume and length_power can't be negative, and max_copies must be 1 or more"
        )
    rows = stash_input_columns(
        docs,
        source_key=fingerprint(text_column("source")),
        size=word_count(text_column()),
        draw=uniform(F.lit(seed), "doc_id", text_column()),
    ).withColumn("stratum", F.floor(F.log2(F.col("size") + 0.5) * _STRATA_PER_DOUBLING))
    sampling_units = materialise(rows.select(*_STRATUM_KEYS, "size", "draw"))
    histogram = materialise(sampling_units.groupBy(*_STRATUM_KEYS, "size").count())
    targets = _compute_source_targets(histogram, weights, volume, max_copies)
    by_source = lookup_join(histogram, targets, ["source_key"]).groupBy("source_key")
    design = materialise(
        by_source.applyInArrow(
            lambda table: _build_sampling_design(table, length_power), _DESIGN_SCHEMA
        )
    )

    with_ratio = partial(_with_pareto_ratio, length_power=length_power)
    cutoffs = materialise(
        _compute_stratum_cutoffs(
            with_ratio(lookup_join(sampling_units, design, _STRATUM_KEYS)).filter(
                F.col("ratio").isNotNull()
            )
        )
    )
    rows = with_ratio(
        lookup_join(
            rows, design.join(cutoffs, _STRATUM_KEYS, "left"), _STRATUM_KEYS, "left"
        )
    )
    is_sampled = F.coalesce(
        F.col("ratio") <= F.col("cut"), F.col("size") > F.col("certain_above")
    )
    has_excess_ties = F.col("room") < F.col("tied")
    if cutoffs.filter(has_excess_ties).isEmpty():
        return _add_copy_if_sampled(rows, is_sampled)
    needs_tiebreak = F.coalesce(
        (F.col("ratio") == F.col("cut")) & has_excess_ties, F.lit(False)
    )
    numbered_ties = _with_row_number(rows.filter(needs_tiebreak))
    resolved_ties = _add_copy_if_sampled(
        numbered_ties, F.col("place") % F.col("tied") < F.col("room")
    ).drop("place")
    return _add_copy_if_sampled(rows.filter(~needs_tiebreak), is_sampled).unionByName(
        resolved_ties
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target by water-filling, operating on one row per source.

    Sources reach their cap in ascending order of cap / weight. Assuming the first k are capped gives a candidate
    level (words per unit of weight) for the rest; the true level is the maximum over all k.
    """
    source_key = fingerprint(text_column("source")).alias("source_key")
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(source_key)
        .agg(F.max("weight").alias("weight"))
    )
    sources = histogram.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * max_copies
    fill_window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_words = F.sum(cap).over(fill_window) - cap
    remaining_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc_nulls_first(), F.desc("source_key"))
    )
    level = (
        F.sum("source_size").over(global_window) * float(volume) - allocated_words
    ) / remaining_weight
    levels = sources.join(weights, "source_key", "left").withColumn("level", level)
    target = F.least(
        cap.cast("double"),
        F.coalesce(weight * F.max("level").over(global_window), F.lit(0.0)),
    )
    return levels.select("source_key", "source_size", target.alias("target"))


def _build_sampling_design(histogram: pa.Table, length_power: float) -> pa.Table:
    """Build one source's sampling design from its document size histogram, which has under sqrt(2 * words) rows."""
    histogram = histogram.sort_by([("size", "descending")])
    source = (
        histogram.select(["source_key", "source_size", "target"])
        .slice(0, 1)
        .to_pylist()[0]
    )
    sizes, counts, strata = (
        histogram[name].to_numpy() for name in ("size", "count", "stratum")
    )
    whole_copies, remainder = divmod(source["target"], source["source_size"] or 1)
    words = sizes * counts
    size_weights = sizes.astype(float) ** length_power
    tail_mass = np.cumsum((words * size_weights)[::-1])[::-1]
    scale = np.max(
        (remainder - np.cumsum(words) + words)[words > 0] / tail_mass[words > 0],
        initial=0.0,
    )
    certain_above = int(np.max(sizes[scale * size_weights < 1], initial=0))

    design, residual_words = [], 0.0
    source |= {
        "whole_copies": int(whole_copies),
        "scale": float(scale),
        "certain_above": certain_above,
    }
    for stratum in np.unique(strata)[::-1]:
        is_eligible = (strata == stratum) & (sizes > 0) & (sizes <= certain_above)
        sample_size = 0
        if population := int(counts[is_eligible].sum()):
            # Carry each stratum's rounding error over to the next one, whose documents are shorter.
            mean_size = words[is_eligible].sum() / population
            residual_words += scale * (words * size_weights)[is_eligible].sum()
            sample_size = min(max(round(residual_words / mean_size), 0), population)
            residual_words -= sample_size * mean_size
        design.append({"stratum": int(stratum), "sample_size": sample_size, **source})
    return pa.Table.from_pylist(design)


def _with_pareto_ratio(rows: DataFrame, length_power: float) -> DataFrame:
    """Add the Pareto ranking variable ``ratio``, which is null for documents not subject to random sampling."""
    inclusion_prob = F.col("scale") * F.pow("size", F.lit(float(length_power)))
    draw = F.col("draw")
    ratio = F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)
    return rows.withColumn(
        "ratio", F.when(F.col("size").between(1, F.col("certain_above")), ratio)
    )


def _compute_stratum_cutoffs(sampling_units: DataFrame) -> DataFrame:
    """Compute each stratum's largest selected ratio (``cut``).

    ``tied`` is the number of rows with that ratio, and ``room`` is how many of them fit in the sample.
    """
    ranked = _with_row_number(
        sampling_units.select(*_STRATUM_KEYS, "ratio", "sample_size")
    )
    ranked = lookup_join(
        ranked,
        ranked.groupBy(_STRATUM_KEYS).agg(F.min("place").alias("first")),
        _STRATUM_KEYS,
    )
    is_sampled = F.col("place") - F.col("first") < F.col("sample_size")
    ties = ranked.groupBy(*_STRATUM_KEYS, F.col("ratio").alias("cut"))
    ties = ties.agg(
        F.count("*").alias("tied"), F.count_if(is_sampled).alias("room")
    ).filter(F.col("room") > 0)
    return (
        ties.groupBy(_STRATUM_KEYS)
        .agg(F.max(F.struct("cut", "tied", "room")).alias("last"))
        .select(*_STRATUM_KEYS, "last.*")
    )


def _with_row_number(rows: DataFrame) -> DataFrame:
    """Add the row number ``place``, ordered by stratum and ratio.

    Range partitioning spreads a large stratum, or a large group of ties, across many tasks.
    """
    with_partition_id = rows.withColumn("origin", F.spark_partition_id())
    return with_row_number(
        with_partition_id, [*_STRATUM_KEYS, "ratio", "origin"], "place"
    ).drop("origin")


def _add_copy_if_sampled(rows: DataFrame, is_sampled: Column) -> DataFrame:
    return rows.withColumn(
        "copies", (F.col("whole_copies") + is_sampled.cast("long")).cast("int")
    )
