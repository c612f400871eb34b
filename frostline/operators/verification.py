"""Source-to-archive reconciliation checks. Both inputs must already be filtered to the same scope."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.rows import TOTAL_TYPE, first_matching_label, sum_or_zero
from frostline.functions.time import utc_date, utc_month
from frostline.operators.children import union_source_and_archive, child_count_column
from frostline.plans.entity import Child, Entity

# Leave ten digits of headroom below the maximum decimal precision to avoid overflow when summing.
CHECKSUM_TYPE = "decimal(28,6)"

# 2^14 HyperLogLog registers give a standard error below one percent.
SKETCH_PRECISION = 14


def _side_predicates() -> dict[str, Column]:
    return {"source": F.col("in_source"), "archive": ~F.col("in_source")}


def _key_as_string(column: str, entity: Entity) -> Column:
    """Cast the key to a string so that it compares consistently across database and Parquet types."""
    return F.col(column).cast("string").alias(entity.key)


def _checksum(entity: Entity) -> Column:
    return (F.col(entity.checksum_column) if entity.checksum_column else F.lit(0)).cast(
        CHECKSUM_TYPE
    )


def _count_and_sum_aggregates() -> list[Column]:
    return [
        aggregate
        for side, predicate in _side_predicates().items()
        for aggregate in (
            F.count_if(predicate).alias(f"{side}_rows"),
            F.sum(F.when(predicate, F.col("checksum"))).alias(f"{side}_amount"),
        )
    ]


def _side_totals() -> list[Column]:
    return [
        aggregate
        for side in ("source", "archive")
        for aggregate in (
            sum_or_zero(f"{side}_rows").alias(f"{side}_rows"),
            F.count_if(F.col(f"{side}_rows") > 0).alias(f"{side}_keys"),
            sum_or_zero(f"{side}_amount").alias(f"{side}_amount"),
        )
    ]


def compare_counts(
    source_df: DataFrame, archive_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return a single row comparing source and archive row counts, distinct key counts and checksums.

    ``ok`` is true if the archive's key count and checksum are at least those of the source. This is only a cheap
    sanity check, since extra archive keys can mask missing ones. A purge still matches every key.
    """
    combined_df = union_source_and_archive(
        source_df,
        archive_df,
        [_key_as_string(entity.key, entity), _checksum(entity).alias("checksum")],
    )
    totals_df = (
        combined_df.groupBy(entity.key)
        .agg(*_count_and_sum_aggregates())
        .agg(*_side_totals())
    )
    missing_key_count = F.col("source_keys") - F.col("archive_keys")
    return totals_df.withColumns(
        {
            "duplicate_archive_rows": F.col("archive_rows") - F.col("archive_keys"),
            "missing_keys": missing_key_count,
            "ok": (missing_key_count <= 0)
            & (F.col("source_amount") <= F.col("archive_amount")),
        }
    )


def with_archived_flag(
    source_df: DataFrame, archive_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add an ``archived`` flag marking source rows that match the archive on ``join_keys``. Nulls never match."""
    archive_keys_df = archive_df.select(
        *(
            F.col(name).try_cast(source_df.schema[name].dataType).alias(name)
            for name in join_keys
        )
    )
    flagged_df = source_df.join(
        archive_keys_df.distinct().withColumn("archived", F.lit(True)),
        list(join_keys),
        "left",
    )
    return flagged_df.fillna(False, ["archived"])


def find_missing_from_archive(
    source_df: DataFrame, archive_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that have no match in the archive."""
    return (
        with_archived_flag(source_df, archive_df, join_keys)
        .filter(~F.col("archived"))
        .drop("archived")
    )


def sample_missing_keys(
    source_df: DataFrame, archive_df: DataFrame, entity: Entity, sample_size: int = 10
) -> DataFrame:
    """Return the first ``sample_size`` missing keys per ``window_to``, for use in error messages.

    Each task applies the limit locally before the shuffle.
    """
    missing_df = find_missing_from_archive(
        source_df, archive_df, ["window_to", entity.key]
    )
    ranked_df = missing_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("window_to").orderBy(entity.key))
    )
    return (
        ranked_df.filter(F.col("rank") <= sample_size)
        .groupBy("window_to")
        .agg(F.sort_array(F.collect_list(entity.key)))
    )


def compare_windows(
    source_df: DataFrame,
    archive_df: DataFrame,
    archived_children: Mapping[Child, DataFrame],
    entity: Entity,
) -> DataFrame:
    """Reconcile keys, checksums and child row counts for each ``window_to`` that has rows.

    ``source_df`` must include the columns added by ``with_child_counts``. ``verdict`` is the first matching label
    of empty, missing_keys, checksum, children and passed.
    """
    count_columns = [child_count_column(child) for child in entity.children]
    columns = [
        "window_to",
        _key_as_string(entity.key, entity),
        _checksum(entity).alias("checksum"),
        *count_columns,
    ]
    combined_df = union_source_and_archive(
        source_df,
        archive_df.withColumns({name: F.lit(0) for name in count_columns}),
        columns,
    )
    per_key_df = combined_df.groupBy("window_to", entity.key).agg(
        *_count_and_sum_aggregates(),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    is_archived = F.col("archive_rows") > 0
    child_totals = []
    source_child_counts = []
    archive_child_counts = []
    for child, name in zip(entity.children, count_columns):
        children_by_parent = archived_children[child].groupBy(
            _key_as_string(child.foreign_key, entity)
        )
        per_key_df = per_key_df.join(
            children_by_parent.agg(F.count("*").alias(f"archived_{name}")),
            entity.key,
            "left",
        )
        child_totals.append(F.sum(name).alias(name))
        child_totals.append(
            sum_or_zero(F.when(is_archived, F.col(f"archived_{name}"))).alias(
                f"archived_{name}"
            )
        )
        source_child_counts.append(F.col(name))
        archive_child_counts.append(F.col(f"archived_{name}"))
    verdict_rules = {
        "empty": F.col("source_rows") == 0,
        "missing_keys": F.col("missing_keys") > 0,
        "checksum": F.col("source_amount") > F.col("archive_amount"),
        "children": reduce(
            or_,
            (
                actual < expected
                for actual, expected in zip(archive_child_counts, source_child_counts)
            ),
            F.lit(False),
        ),
    }
    zero = F.lit(0).cast("bigint")
    return (
        per_key_df.groupBy("window_to")
        .agg(
            *_side_totals(),
            F.count_if(~is_archived).alias("missing_keys"),
            *child_totals,
        )
        .select(
            "window_to",
            "source_rows",
            "source_amount",
            "archive_rows",
            "archive_keys",
            "archive_amount",
            "missing_keys",
            sum(source_child_counts, zero).alias("source_lines"),
            sum(archive_child_counts, zero).alias("archive_lines"),
            first_matching_label(verdict_rules, "passed").alias("verdict"),
        )
    )


def compare_control_totals(
    source_df: DataFrame,
    archive_df: DataFrame,
    entity: Entity,
    dimensions: Sequence[str],
) -> DataFrame:
    """Compare row counts and the checksum column's sum, minimum and maximum: overall, by dimension and by day.

    The input is aggregated once at the finest grain, then each dimension is rolled up from that small result.
    """
    amount = F.col(entity.checksum_column)
    group_columns = [*dimensions, "day"]
    combined_df = union_source_and_archive(
        source_df,
        archive_df,
        [*dimensions, utc_date(entity.date_column).alias("day"), amount],
    )
    subtotals_df = combined_df.groupBy("in_source", *group_columns).agg(
        F.count("*").alias("rows"),
        F.sum(amount).alias("sum"),
        F.min(amount).alias("min"),
        F.max(amount).alias("max"),
    )
    members = {
        "all": F.lit(""),
        **{name: F.col(name).cast("string") for name in group_columns},
    }
    member_map = F.create_map(
        *(expr for name, member in members.items() for expr in (F.lit(name), member))
    )
    grand_total_placeholder_df = source_df.sparkSession.range(1).select(
        F.lit("all").alias("dimension"), F.lit("").alias("member")
    )
    measures = {
        "rows": sum_or_zero,
        "sum": lambda value: sum_or_zero(value).cast(TOTAL_TYPE),
        "min": F.min,
        "max": F.max,
    }
    totals_df = (
        subtotals_df.select(
            "in_source", *measures, F.explode(member_map).alias("dimension", "member")
        )
        .unionByName(grand_total_placeholder_df, allowMissingColumns=True)
        .groupBy("dimension", "member")
        .agg(
            *(
                agg_func(F.when(predicate, F.col(measure))).alias(f"{side}_{measure}")
                for measure, agg_func in measures.items()
                for side, predicate in _side_predicates().items()
            )
        )
    )
    source_totals, archive_totals = (
        F.struct(*(F.col(f"{side}_{m}").alias(m) for m in measures))
        for side in _side_predicates()
    )
    return totals_df.withColumns(
        {
            "row_diff": F.col("archive_rows") - F.col("source_rows"),
            "sum_diff": (F.col("archive_sum") - F.col("source_sum")).cast(TOTAL_TYPE),
            "agrees": source_totals == archive_totals,
        }
    )


DAY_CHECKS = ("keys_unique", "counts_equal", "bounds_equal", "totals_equal")


def validate_days(
    staged_df: DataFrame,
    source_df: DataFrame,
    entity: Entity,
    dimensions: Sequence[str],
) -> DataFrame:
    """Validate each day of staged rows against the source, requiring exact matches; see ``DAY_CHECKS``.

    The result also serves as the daily manifest, with the staged counts, bounds and total, ``state`` and ``reason``.
    """
    business_day = utc_date(entity.date_column).alias("business_day")
    checksum = _checksum(entity).alias("checksum")
    combined_df = union_source_and_archive(
        source_df,
        staged_df,
        [business_day, *dimensions, entity.key, entity.date_column, checksum],
    )
    bounds = {
        "first_at": (F.min, entity.date_column),
        "last_at": (F.max, entity.date_column),
        "first_key": (F.min, entity.key),
        "last_key": (F.max, entity.key),
    }
    subtotals_df = combined_df.groupBy("business_day", *dimensions).agg(
        *_count_and_sum_aggregates(),
        *(
            agg_func(F.when(predicate, F.col(column))).alias(f"{side}_{name}")
            for side, predicate in _side_predicates().items()
            for name, (agg_func, column) in bounds.items()
        ),
    )
    subtotals_match = F.expr(
        "source_rows = archive_rows AND source_amount <=> archive_amount"
    )
    source_bounds, staged_bounds = (
        F.struct(
            *(
                agg_func(f"{side}_{name}").alias(name)
                for name, (agg_func, _) in bounds.items()
            )
        )
        for side in _side_predicates()
    )
    daily_df = subtotals_df.groupBy("business_day").agg(
        F.sum("archive_rows").alias("staged_rows"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("archive_amount").alias("staged_total"),
        staged_bounds.alias("staged_bounds"),
        (staged_bounds == source_bounds).alias("bounds_equal"),
        F.bool_and(subtotals_match).alias("totals_equal"),
    )
    key_counts_df = staged_df.groupBy(business_day).agg(
        F.count_distinct(entity.key).alias("staged_keys")
    )
    failure_reason = first_matching_label(
        {check: ~F.col(check) for check in DAY_CHECKS}
    )
    return (
        daily_df.join(key_counts_df, "business_day", "left")
        .fillna(0, ["staged_keys"])
        .withColumns(
            {
                "keys_unique": F.col("staged_keys") == F.col("staged_rows"),
                "counts_equal": F.col("staged_rows") == F.col("source_rows"),
            }
        )
        .withColumns(
            {
                "reason": failure_reason,
                "state": F.when(failure_reason.isNull(), "PUBLISHED").otherwise(
                    "VALIDATION_FAILED"
                ),
            }
        )
    )


def estimate_distinct_keys(
    source_df: DataFrame, archive_df: DataFrame, entity: Entity, owner_key: str
) -> DataFrame:
    """Return monthly row counts and HyperLogLog estimates of distinct keys and owners.

    Only sketches are shuffled. The estimates are approximate and must not be used to authorise a purge.
    """
    combined_df = union_source_and_archive(
        source_df,
        archive_df,
        [utc_month(entity.date_column).alias("month_start"), entity.key, owner_key],
    )
    in_source, in_archive = _side_predicates().values()

    def estimate_cardinality(column: str, predicate: Column) -> Column:
        hashed_value = F.when(predicate & F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_value, SKETCH_PRECISION))

    return combined_df.groupBy("month_start").agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(in_archive).alias("archive_rows"),
        estimate_cardinality(entity.key, in_archive).alias("archive_keys"),
        estimate_cardinality(entity.key, F.lit(True)).alias("combined_keys"),
        estimate_cardinality(owner_key, in_archive).alias("archive_owners"),
    )
