"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

Each document has ``target / source_size`` expected copies. These are summed cumulatively within a source and shifted
by one random offset, and a document is sampled once for each integer that its interval crosses. Documents are sorted
by size, so the sampled word count differs from the target by no more than the source's longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.scratch import materialize_to_disk
from frostline.operators.skew import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal addition is exact, so the sums do not depend on partition boundaries.
_COPIES_TYPE = "decimal(18,12)"


def _with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sums: Column
) -> DataFrame:
    """Add an exclusive prefix sum per group for each expression in ``sums``, scaling to groups of any size.

    Rows are range-partitioned and summed within each partition. Only a partition's first group can have rows in
    earlier partitions, so there is at most one offset row per partition, and these are broadcast.
    """
    ranged_df = materialize_to_disk(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy("range", *keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns({name: F.sum(name).over(preceding_ranges) for name in sums})
        .dropna(subset=list(sums))
    )
    prefix_sums = {
        name: F.coalesce(name, F.lit(0))
        + F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
        for name, value in sums.items()
    }
    return (
        ranged_df.join(F.broadcast(offsets_df), ["range", *keys], "left")
        .withColumns(prefix_sums)
        .drop("range")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    flagged_df = sources.withColumn("unnamed", F.isnull("origin.source"))
    ranked_df = _with_exclusive_prefix_sums(
        flagged_df, [], ["unnamed", "origin"], rank=F.lit(1)
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of size-to-weight ratio. For each source, compute the remaining budget per unit
    of weight assuming only the preceding sources are capped; the maximum of these is the final allocation rate.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_df = sources.filter("weight > 0").withColumn(
        "room", F.col("source_size") / F.col("weight")
    )
    total_weight = active_df.agg(F.sum("weight")).first()[0] or 0.0
    sums_df = _with_exclusive_prefix_sums(
        active_df,
        [],
        ["room", "origin"],
        sizes=F.col("source_size"),
        weights=F.col("weight"),
    )
    remaining_per_weight = F.try_divide(
        budget - max_copies * F.col("sizes"), total_weight - F.col("weights")
    )
    words_per_weight = sums_df.agg(F.max(remaining_per_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target",
        F.least(max_copies * F.col("source_size"), words_per_weight * F.col("weight")),
    )


def _null_safe_keys() -> list[Column]:
    """Wrap ``doc_id`` and ``source`` in structs for use as null-safe grouping and join keys."""
    return [F.struct("doc_id").alias("document"), F.struct("source").alias("origin")]


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document, so each ``source`` contributes words in proportion to its weight.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The mix targets ``share`` times the corpus word count,
    with each source capped at ``max_copies`` times its own. Results are deterministic for a given seed, regardless of
    partitioning.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.
    A null source or id is treated as a regular key. Null or empty text has size 0 and is never sampled; long text is
    not truncated. Rows with the same id and source count as one document, with their sizes summed. Ties in size are
    broken by a hash of the id. Other columns are ignored, and empty input produces empty output.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, share, max_copies) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its share or limit may be negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    sizes_df = materialize_to_disk(
        documents.groupBy(*_null_safe_keys()).agg(F.sum(word_count).alias("size"))
    )
    sources_df = materialize_to_disk(
        _with_weights(
            sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
        )
    )
    targets_df = _with_targets(sources_df, float(share), float(max_copies))

    sampling_rate = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_COPIES_TYPE)
    )
    rates_df = lookup(sizes_df, targets_df, ["origin"], "inner").withColumns(
        {"expected": sampling_rate, "draw": F.xxhash64(F.lit(seed), "document")}
    )
    sums_df = _with_exclusive_prefix_sums(
        rates_df, ["origin"], ["size", "draw", "document"], before=F.col("expected")
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(2**32)) / 2**32).cast(
        _COPIES_TYPE
    )
    interval_start = F.col("before") + offset
    copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("int")
    return sums_df.select(
        "document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    **options,
) -> DataFrame:
    """Resample ``documents`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan_df = (
        plan_mix(documents, weights, **options)
        .filter("copies > 0")
        .select(*_null_safe_keys(), "copies")
    )
    joined_df = documents.select(*_null_safe_keys(), F.struct("*").alias("row")).join(
        plan_df, ["document", "origin"]
    )
    return joined_df.select(F.inline(F.array_repeat("row", F.col("copies"))))
