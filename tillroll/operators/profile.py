"""Data profiling: column moments, completeness and pairwise correlation.

Every statistic is one distributed aggregate over a long (column, value) form or
over the columns side by side; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.history import long_form


def column_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column with a value: count, mean, sample std, min, max, median and
    bias-corrected skewness and excess kurtosis over its non-null values.

    Spark's skewness and kurtosis are the population forms g1 and g2; the sample
    forms are G1 = g1*sqrt(n(n-1))/(n-2) and G2 = ((n+1)g2 + 6)(n-1)/((n-2)(n-3)).
    """
    stats = (
        long_form(df, columns)
        .where(F.col("x").isNotNull())
        .groupBy("column_name")
        .agg(
            F.count("x").alias("count"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
            F.median("x").alias("median"),
            F.var_pop("x").alias("_m2"),
            F.skewness("x").alias("_g1"),
            F.kurtosis("x").alias("_g2"),
        )
    )
    n = F.col("count").cast("double")
    spread = F.col("_m2") > 0
    skew = F.when(spread & (n >= 3), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        spread & (n >= 4),
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    return stats.select(
        "column_name", "count", "mean",
        F.when(n >= 2, F.col("std")).alias("std"),
        "min", "max", "median",
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
    )


def completeness(df: DataFrame, all_columns: list[str], numeric_columns: list[str]) -> DataFrame:
    """Rows, numeric column count, rows without any null and their share."""
    no_null = F.lit(True)
    for c in all_columns:
        no_null = no_null & F.col(c).isNotNull()
    rows = F.count(F.lit(1))
    complete = F.count_if(no_null)
    return df.agg(
        rows.alias("rows"),
        F.lit(len(numeric_columns)).cast("int").alias("numeric_columns"),
        complete.alias("complete_rows"),
        F.when(rows > 0, F.round(complete * 100.0 / rows, 1)).alias("complete_pct"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present.

    r is null with fewer than two such rows or when either column is constant
    over them; the diagonal is exactly 1 where defined.  Each row is unfolded
    into one (x, y) row per unordered column pair, the pairs are aggregated as
    groups, and each result is mirrored.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    unfolded = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = unfolded.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cv"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        defined,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("cv"), F.col("sx") * F.col("sy")))),
    )
    cells = stats.select("col_a", "col_b", r.alias("r"))
    mirrored = cells.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    all_pairs = df.sparkSession.createDataFrame(
        [(a, b) for a in columns for b in columns], "col_a string, col_b string")
    # Pairs with no common row still get a (null) cell: one row per ordered pair.
    return all_pairs.join(cells.unionByName(mirrored), ["col_a", "col_b"], "left")
