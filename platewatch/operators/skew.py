"""Joins and running aggregates that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Skew threshold: keys with more rows are split across tasks. The Spark conf overrides the default.
ROWS_PER_KEY_CONF = "spark.platewatch.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 10_000

# Salt buckets are a tenth of the threshold, so several can share a task without overloading it.
_SALT_BUCKET_FACTOR = 10

# Broadcast size limits. A key cut off by MAX_SKEWED_KEYS has under 1 / 100,000 of the rows.
MAX_SKEWED_KEYS = 100_000
MAX_PIECES = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def rows_per_key(rows: DataFrame) -> int:
    """Return the skew threshold: the maximum number of rows per key for a single task."""
    return int(rows.sparkSession.conf.get(ROWS_PER_KEY_CONF, str(DEFAULT_ROWS_PER_KEY)))


def find_skewed_keys(
    rows: DataFrame, key: str, limit: int | None = None
) -> DataFrame | None:
    """Return skewed keys with their salt bucket counts (`pieces`), or `None` if there are none.

    Triggers a count by key. The result is bounded in size and has a broadcast hint.
    Jobs with a high per-row cost can pass `limit` to override the `rows_per_key` threshold.
    """
    return find_skewed_keys_from_counts(rows.groupBy(key).count(), key, limit)


def find_skewed_keys_from_counts(
    counts: DataFrame, key: str, limit: int | None = None
) -> DataFrame | None:
    """Find skewed keys from a precomputed per-key `count` column. See `find_skewed_keys`."""
    count = F.col("count")
    limit = limit or rows_per_key(counts)
    num_buckets = F.least(
        F.ceil(count * _SALT_BUCKET_FACTOR / limit), F.lit(MAX_PIECES)
    )
    skewed_keys = (
        counts.where(count > limit)
        .orderBy(count.desc(), key)
        .limit(MAX_SKEWED_KEYS)
        .select(key, num_buckets.alias("pieces"))
        .toArrow()
    )
    return (
        F.broadcast(counts.sparkSession.createDataFrame(skewed_keys))
        if skewed_keys.num_rows
        else None
    )


def split_by_skew(
    rows: DataFrame,
    key: str,
    transform_unskewed: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply equivalent transforms to unskewed and skewed keys separately and union the results.

    `transform_unskewed` is the cheaper path and may process each key in a single task.
    """
    skewed_keys = find_skewed_keys(rows, key)
    if skewed_keys is None:
        return transform_unskewed(rows)
    unskewed_result = transform_unskewed(rows.join(skewed_keys, key, "left_anti"))
    skewed_result = transform_skewed(rows.join(skewed_keys, key, "left_semi"))
    return unskewed_result.unionByName(skewed_result.select(unskewed_result.columns))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a lookup table with one row per key.

    Rows with a skewed key are salted by a hash of their values, and the matching lookup row is
    replicated to every salt bucket. Adaptive query execution can't handle the skew when one side
    comes directly from an aggregation or the next step reuses the join's partitioning.
    """
    if skewed_keys is None:
        return rows.join(lookup, key, how)
    num_buckets = F.coalesce("pieces", F.lit(1))
    salted_rows = rows.join(skewed_keys, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_buckets).alias("_piece")
    )
    replicated_lookup = lookup.join(skewed_keys, key, "left").select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_piece"),
    )
    return salted_rows.join(replicated_lookup, [key, "_piece"], how).drop("_piece")


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. Triggers a count."""
    return keys.count() <= MAX_BROADCAST_KEYS


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a narrow lookup table with unique keys, or use a salted join if too large."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, find_skewed_keys(rows, key), how)


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    block: str,
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows, or null if there are none.

    `block` subpartitions each key's rows and must be non-decreasing when sorted by `order`. Each
    block is processed independently and combined with one row that aggregates all preceding blocks.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    agg_exprs = {
        name: agg_funcs[name](expr) for name, expr in {**sums, **maxima}.items()
    }
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(key, block).orderBy(*order).rowsBetween(*preceding_frame)
    )
    block_window = Window.partitionBy(key).orderBy(block).rowsBetween(*preceding_frame)

    local_aggs = rows.withColumns(
        {name: expr.over(row_window) for name, expr in agg_exprs.items()}
    )
    block_aggs = rows.groupBy(key, block).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    carry_expr = F.struct(
        *(
            agg_func(name).over(block_window).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    joined = local_aggs.join(
        block_aggs.select(key, block, carry_expr.alias("_carry")), [key, block]
    )

    carry_col = F.col("_carry")
    running_aggs = {
        name: F.coalesce(F.col(name) + carry_col[name], name, carry_col[name])
        for name in sums
    }
    running_aggs |= {name: F.greatest(name, carry_col[name]) for name in maxima}
    return joined.withColumns(running_aggs).drop("_carry")
