"""Equal-width bin counts for histograms and scatter plots of arbitrarily large datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, when

from tablewash.functions.conversions import is_finite
from tablewash.operators.columns import column
from tablewash.operators.joins import join_balanced
from tablewash.storage import checkpoint


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index of a value. The last bin includes `high`."""
    raw_index = floor(bins * (value - low) / (high - low))
    return when(high > low, least(raw_index, lit(bins - 1))).otherwise(0).cast("int")


def histogram(df: DataFrame, col_name: str, bins: int = 10) -> DataFrame:
    """Return the edges and row count of every bin between a column's finite min and max.

    The result is empty if there are no finite values. A single distinct value is centred in a
    range of width 1.
    """
    value = col("value")
    finite_df = df.select(column(col_name).cast("double").alias("value")).filter(
        is_finite(value)
    )
    low, high = finite_df.agg(F.min(value), F.max(value)).first()
    all_bins = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    counts = finite_df.groupBy(
        _bin_index(value, lit(low), lit(high), bins).alias("bin_no")
    ).count()
    bin_no = col("bin_no")
    return (
        all_bins.select(col("id").cast("int").alias("bin_no"))
        .join(counts, "bin_no", "left")
        .select(
            bin_no,
            (low + bin_no * (high - low) / bins).alias("lower_edge"),
            (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
            coalesce("count", lit(0)).alias("row_count"),
        )
    )


def pair_density(
    points: DataFrame, group_col: str, x: str, y: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram per group, on a grid that spans that group's min and max."""
    points = checkpoint(points.select(group_col, x, y).dropna(subset=[x, y]))
    group_bounds = points.groupBy(group_col).agg(
        F.min(x).alias("x_low"),
        F.max(x).alias("x_high"),
        F.min(y).alias("y_low"),
        F.max(y).alias("y_high"),
    )
    return (
        join_balanced(points, group_bounds, [group_col], match_nulls=True)
        .groupBy(
            group_col,
            _bin_index(column(x), col("x_low"), col("x_high"), bins).alias("x_bin"),
            _bin_index(column(y), col("y_low"), col("y_high"), bins).alias("y_bin"),
        )
        .agg(count("*").alias("pair_count"))
    )
