"""Read and analyze branch invoice lines: profiles, quartiles, rankings and statistical tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    lit,
    stack,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from demandloom.functions.dates import is_valid_month, is_valid_year, month_from_parts
from demandloom.functions.numbers import finite, is_finite, total
from demandloom.operators.anova import level_moments, one_way_anova, tukey_pairs
from demandloom.operators.distributions import (
    approximate_quartiles,
    box_stats,
    describe,
)
from demandloom.operators.frames import to_local_relation
from demandloom.operators.ordering import rank_rows, get_top_n
from demandloom.operators.profiles import (
    profile_columns,
    compute_size_distribution,
    standardize,
)
from demandloom.plans import query
from demandloom.sources.delimited import read_csv
from demandloom.sources.storage import materialize
from demandloom.sources.tables import SCHEMAS, read_table

TOP_N = 5

# Theta sketches with 2**14 entries are exact up to that cardinality, and within about 1% above it.
_SKETCH_BITS = 14


def read_sales_export(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> DataFrame:
    """Read the semicolon-delimited sales export, and flag rows that downstream jobs can't fully use.

    ``problem`` is 'bad_month', 'no_product', 'no_quantity' or null. No rows are dropped. If no
    field contains a line break, ``multi_line=False`` lets Spark split a file across tasks.
    """
    problem = (
        when(col("periodo").isNull(), "bad_month")
        .when(col("cod").isNull(), "no_product")
        .when(col("qcom").isNull(), "no_quantity")
    )
    sales = read_csv(
        spark, folder, SCHEMAS["branch_sales"], separator=";", multi_line=multi_line
    )
    return with_month(sales).withColumn("problem", problem)


@query
def branch_sales_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row, missing and distinct counts for each sales column, plus the overall month range."""
    sales = read_table(spark, input_dir, "branch_sales")
    return profile_with_span(
        sales.withColumn("periodo", month_from_parts("ano", "mes"))
    )


@query
def product_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize product quantities with exact quartiles, flagging the most and least often sold."""
    return describe_products(read_table(spark, input_dir, "branch_sales"))


@query
def approx_product_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles per product with single-pass sketches, for when exact ones cost too much."""
    sales = read_table(spark, input_dir, "branch_sales")
    return approximate_quartiles(filter_valid_sales(sales, "cod"), ["cod"], "qcom")


@query
def approx_monthly_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of products, branches and town spellings by month, year and overall.

    Sketches are built once per month, then merged for the yearly and overall estimates.
    """
    count_columns = {
        "n_products": "cod",
        "n_branches": "codfil",
        "n_town_names": "xmun",
    }
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = [
        theta_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS)
        for column in count_columns.values()
    ]
    monthly_sketches = (
        read_dated_sales(spark, input_dir)
        .groupBy("periodo")
        .agg(
            count("*").alias("n_rows"),
            *[s.alias(name) for s, name in zip(sketches, count_columns)],
        )
    )
    labels = [
        date_format("periodo", "yyyy-MM"),
        date_format("periodo", "yyyy"),
        lit("all"),
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS))
        for name in count_columns
    ]
    return (
        monthly_sketches.withColumn("period_label", explode(array(*labels)))
        .groupBy("period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[e.alias(n) for e, n in zip(estimates, count_columns)],
        )
    )


@query
def yearly_product_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total quantity per product and year, ranked ascending across all product-years."""
    return rank_product_years(read_table(spark, input_dir, "branch_sales"))


@query
def top_branch_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all sales rows for the top five branches by total quantity."""
    sales = read_table(spark, input_dir, "branch_sales").withColumn(
        "qcom", finite("qcom")
    )
    top_branches = get_top_branches(sales)
    # Filtering on a literal list enables predicate pushdown, so the scan can skip row groups.
    filtered_sales = sales.filter(
        col("codfil").isin([row.codfil for row in top_branches.collect()])
    )
    ranked = filtered_sales.join(broadcast(top_branches), "codfil")
    return ranked.select(*sales.columns, "rank_no", "branch_qty")


@query
def history_size_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distribution of row counts per product, branch and (product, calendar month)."""
    sales = read_table(spark, input_dir, "branch_sales")
    return compute_history_sizes(sales.withColumn("n_sales", lit(1)))


@query
def quantity_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of quantity for each sale type and year."""
    sales = filter_valid_sales(read_table(spark, input_dir, "branch_sales"), "tipo")
    return box_stats(sales.filter(is_valid_year("ano")), ["tipo", "ano"], "qcom")


@query
def quantity_zscores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quantity z-scores within each sale type, so that types can be compared."""
    sales = filter_valid_sales(read_table(spark, input_dir, "branch_sales"), "tipo")
    quantities = sales.select("ano", "mes", "cod", "codfil", "tipo", "qcom")
    return standardize(quantities, ["tipo"], {"z": "qcom"})


@query
def product_month_anova(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a one-way ANOVA per product to test whether quantities differ between calendar months."""
    sales = filter_valid_sales(read_table(spark, input_dir, "branch_sales"), "cod")
    moments = level_moments(sales.filter(is_valid_month("mes")), ["cod"], "mes", "qcom")
    anova = one_way_anova(moments, ["cod"]).withColumnRenamed("n_levels", "n_months")
    return anova.withColumn("significant", coalesce(col("p_value") < 0.05, lit(False)))


@query
def type_tukey(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of sale types that differ in mean quantity, correcting for multiple comparisons."""
    return compare_sale_types(read_table(spark, input_dir, "branch_sales"))


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``periodo`` (null for invalid months), and replace non-finite quantities with null."""
    return sales.withColumns(
        {"qcom": finite("qcom"), "periodo": month_from_parts("ano", "mes")}
    )


def read_dated_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read sales with a valid month, filtering on source columns to allow predicate pushdown."""
    sales = read_table(spark, input_dir, "branch_sales")
    return with_month(sales.filter(is_valid_year("ano") & is_valid_month("mes")))


def filter_valid_sales(sales: DataFrame, key: str) -> DataFrame:
    """Return sales with a non-null ``key`` and a finite quantity."""
    return sales.filter(col(key).isNotNull() & is_finite("qcom"))


def profile_with_span(sales: DataFrame) -> DataFrame:
    """Profile the columns, and add the earliest and latest ``periodo`` to every row."""
    profile = to_local_relation(profile_columns(sales), len(sales.columns))
    month_stats = profile.filter(col("column_name") == "periodo").first()
    month_range = {
        "first_month": month_stats.earliest,
        "last_month": month_stats.latest,
    }
    with_range = profile.withColumns(
        {name: lit(month).cast("date") for name, month in month_range.items()}
    )
    return with_range.drop("earliest", "latest")


def describe_products(sales: DataFrame) -> DataFrame:
    """Compute quantity statistics per product, and flag the five most and five least often sold."""
    stats = materialize(describe(sales.filter(col("cod").isNotNull()), ["cod"], "qcom"))
    sort_orders = {
        "most_sold": [desc("n"), desc_nulls_last("mean_qty"), asc("cod")],
        "least_sold": [asc("n"), asc_nulls_first("mean_qty"), desc("cod")],
    }
    flags = {}
    for name, order in sort_orders.items():
        codes = stats.orderBy(*order).limit(TOP_N).select(collect_list("cod")).scalar()
        flags[name] = array_contains(codes, col("cod"))
    return stats.withColumns(flags)


def rank_product_years(sales: DataFrame) -> DataFrame:
    """Compute the net ``qty`` per product and year, ranked in ascending order."""
    valid_sales = sales.filter(col("cod").isNotNull() & is_valid_year("ano"))
    # A retried task may sum in a different order. Materialize so totals stay in their range partition.
    totals = materialize(
        valid_sales.groupBy("ano", "cod").agg(total("qcom").alias("qty"))
    )
    return rank_rows(totals, ["qty", "ano", "cod"])


def get_top_branches(sales: DataFrame) -> DataFrame:
    """Return the top five branches, ranked by net ``branch_qty``."""
    valid_sales = sales.filter(col("codfil").isNotNull())
    totals = valid_sales.groupBy("codfil").agg(total("qcom").alias("branch_qty"))
    return to_local_relation(
        get_top_n(totals, [-col("branch_qty"), "codfil"], TOP_N), TOP_N
    )


def compute_history_sizes(sales: DataFrame) -> DataFrame:
    """Compute group size distributions for three groupings, weighting each row by ``n_sales``."""
    groupings = {
        "cod": (col("cod"), lit(0)),
        "codfil": (col("codfil"), lit(0)),
        "cod_mes": (col("cod"), when(is_valid_month("mes"), col("mes"))),
    }
    stack_args = [
        expr for entity, key in groupings.items() for expr in (lit(entity), *key)
    ]
    group_keys = ["entity", "_key", "_month"]
    stacked = sales.select(
        "n_sales", stack(lit(len(groupings)), *stack_args).alias(*group_keys)
    )
    sizes = (
        stacked.dropna().groupBy(group_keys).agg(F.sum("n_sales").alias("group_size"))
    )
    return compute_size_distribution(sizes, ["entity"], "group_size").select(
        "entity",
        "group_size",
        "n_groups",
        "cumulative_pct",
        (col("cumulative_pct") < 80).alias("below_80"),
        "mean_size",
        "median_size",
    )


def compare_sale_types(sales: DataFrame) -> DataFrame:
    """Run Tukey's pairwise test on the mean quantities of all sale types."""
    return tukey_pairs(
        materialize(level_moments(sales, [], "tipo", "qcom")), [], "tipo"
    )
