"""Exact ratios, grand totals and top-value aggregation with deterministic tie-breaking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_wide_decimal(count: Column | str) -> Column:
    """Cast to decimal(38, 0) so that products of row counts can't overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two counts, rounding half up to `places` decimals; null unless `denominator` > 0.

    Uses integer division to avoid floating-point error: as a double, 201 / 200 is just below 1.005.
    """
    scale_factor = 10**places
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    scaled_ratio = F.call_function(
        "div", dividend * (2 * scale_factor) + divisor, divisor * 2
    )
    return F.when(divisor > 0, scaled_ratio.cast("double") / scale_factor)


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return `count` as a percentage of `total`, rounded to two decimals."""
    return ratio(to_wide_decimal(count) * 100, total)


def grand_total(agg_df: DataFrame, count_col: str) -> Column:
    """Return the sum of a column over all rows as a scalar subquery.

    The subquery reuses the shuffle that produced `agg_df` and, unlike an unpartitioned window,
    doesn't move all rows to a single partition. The shuffle is only reused if `count_col` is the
    only measure in use; otherwise Spark rescans the input.
    """
    return agg_df.agg(F.sum(count_col)).scalar()


def sum_over_regions(count_col: str) -> Column:
    """Sum a column over an unpartitioned window. Expects one row per region (at most 18,278)."""
    return F.sum(count_col).over(Window.partitionBy())


def top_by_count(name_col: str, count_col: str) -> Column:
    """Aggregate to the name with the highest count, breaking ties by ascending code point order."""
    return F.min(
        F.when(F.col(count_col).isNotNull(), F.struct(-F.col(count_col), name_col))
    )[name_col]
