"""Archive-wide statistics: fixed-size sketches and growth trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)

from bagwarden.functions import names
from bagwarden.functions.times import utc_month
from bagwarden.operators.holdings import monthly_holdings
from bagwarden.operators.listing import deduplicate_objects

# 2**14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is at most 0.05%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000

_EXTENSION_PATTERN = r"\.([A-Za-z0-9]{1,8})\z"


def approx_distinct_content(records: DataFrame) -> DataFrame:
    """Estimate distinct file name and MD5 counts per bucket and month, with subtotals and a grand total.

    The history is scanned once. Totals merge the per-group sketches, so no value is counted twice.
    """

    def build_hll_sketch(column: str) -> Column:
        # Sketches ignore empty strings, so hash the values first.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)

    estimates = (
        records.where("bucket IS NOT NULL AND fixity_date IS NOT NULL")
        .groupBy("bucket", utc_month("fixity_date").alias("month_start"))
        .agg(
            count("*").alias("records"),
            build_hll_sketch("file_name").alias("names"),
            build_hll_sketch("file_md5sum").alias("md5s"),
        )
        .cube("bucket", "month_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("names")).alias("names"),
            hll_sketch_estimate(hll_union_agg("md5s")).alias("contents"),
        )
    )
    # A cube over empty input has no grand total row, so add a default of zeros.
    measures = ["records", "names", "contents"]
    zero_totals = records.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0L AS {name}" for name in measures)
    )
    with_total = estimates.unionByName(zero_totals, allowMissingColumns=True).groupBy(
        "bucket", "month_start"
    )
    return with_total.agg(*(F.max(name).alias(name) for name in measures))


def approx_size_quantiles(listing: DataFrame) -> DataFrame:
    """Compute the count, total bytes and approximate size quantiles of payload files by extension."""
    name = col("name")
    return (
        deduplicate_objects(
            listing.where(name.contains(names.PAYLOAD_MARKER) & ~name.endswith("/")),
            "size",
        )
        .groupBy(lower(regexp_extract(name, _EXTENSION_PATTERN, 1)).alias("extension"))
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
        .selectExpr(
            "extension",
            "files",
            "bytes",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def forecast_bucket_growth(
    records: DataFrame, year: int, months_ahead: int = 6
) -> DataFrame:
    """Forecast each bucket's audited bytes after ``year`` by linear regression on that year's monthly holdings.

    Buckets audited in fewer than three months are excluded. Sums use exact decimals because floating-point
    rounding at petabyte scale would hide a small trend.
    """
    points = (
        monthly_holdings(records, year)
        .where("bags > 0")
        .selectExpr(
            "bucket", "month(month_start) AS x", "CAST(bytes AS decimal(19, 0)) AS y"
        )
    )
    slope_numerator = expr("double(count(*) * sum(x * y) - sum(x) * sum(y))")
    slope_denominator = expr("count(*) * sum(x * x) - sum(x) * sum(x)")
    trend_lines = (
        points.groupBy("bucket")
        .agg(
            count("*").alias("months_used"),
            avg("x").alias("mean_x"),
            expr("double(sum(y)) / count(*)").alias("mean_y"),
            try_divide(slope_numerator, slope_denominator).alias("bytes_per_month"),
        )
        .where("months_used >= 3")
    )
    return trend_lines.withColumn(
        "x", explode(lit(list(range(13, 13 + months_ahead))))
    ).selectExpr(
        "bucket",
        f"add_months(make_date({year:d}, 1, 1), x - 1) AS month_start",
        "months_used",
        "bytes_per_month",
        "greatest(mean_y + bytes_per_month * (x - mean_x), 0D) AS forecast_bytes",
    )
