"""Product sales: loading Ctrl-A revenue lines into the catalog and top sellers.

Revenue lines are ``product^Acategory^Arevenue``.  Valid lines are loaded
into a freshly created ``sales`` table; the rest are set aside with their
raw text so a load can be audited (valid plus set-aside equals the input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ranking import top_k, top_k_values_per_group, top_n_per_group
from logweave.plans.sql_text import ctrl_a_fields, whole_number
from logweave.session import scratch_path
from logweave.sources import catalog
from logweave.sources.logs import parse_revenue_lines
from logweave.sources.tables import read_table

SALES_COLUMNS = "product STRING, category STRING, revenue BIGINT"


def valid_sales(revenue_lines: DataFrame) -> DataFrame:
    """Typed (product, category, revenue) rows of the valid lines."""
    return parse_revenue_lines(revenue_lines).where("valid").select("product", "category", "revenue")


def rejected_lines(revenue_lines: DataFrame) -> DataFrame:
    """Lines that fail to parse, with their raw text."""
    return parse_revenue_lines(revenue_lines).where(~F.col("valid")).select("line")


def top_sales_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue rows per category, ties by product."""
    top = top_n_per_group(
        sales, ["category"], [F.col("revenue").desc(), F.col("product").asc()], n
    )
    return top.select("product", "category", "revenue")


def top_revenues(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest revenue values, duplicates kept, with ``rank``."""
    return top_k(sales.select("revenue"), [F.col("revenue").desc()], n).select("rank", "revenue")


def top_revenues_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """Per category, its ``n`` largest revenues as an ascending list."""
    return top_k_values_per_group(sales, ["category"], "revenue", n, "top_revenues")


def revenue_lookup(
    spark: SparkSession,
    revenue: int = 90100,
    table: str = "top3_sales",
    database: str = catalog.DEFAULT_DATABASE,
) -> DataFrame:
    """Rows of the saved top-sales table whose revenue equals the bound ``revenue``.

    The value is passed as a named parameter, never pasted into the text.
    """
    name = catalog.qualified(database, table)
    return spark.sql(
        f"SELECT product, category, revenue FROM {name} WHERE revenue = :revenue",
        args={"revenue": int(revenue)},
    )


# ---------------------------------------------------------------- jobs


def revenue_lines_load_job(
    spark: SparkSession,
    tables_dir: str,
    database: str = catalog.DEFAULT_DATABASE,
    rejects_dir: str | None = None,
) -> DataFrame:
    """Recreate the ``sales`` table, load the valid lines, set the others aside."""
    lines = read_table(spark, tables_dir, "revenue_lines")
    name = catalog.recreate_table(spark, "sales", SALES_COLUMNS, database)
    catalog.load_into_table(valid_sales(lines), name)
    rejected_lines(lines).write.mode("errorifexists").parquet(
        rejects_dir or scratch_path(spark, "sales-rejects")
    )
    return spark.table(name)


def top_sales_per_category_job(
    spark: SparkSession,
    tables_dir: str,
    database: str = catalog.DEFAULT_DATABASE,
) -> DataFrame:
    """Load the sales table, keep the top three per category, save as ``top3_sales``."""
    sales = revenue_lines_load_job(spark, tables_dir, database)
    name = catalog.save_as_table(top_sales_per_category(sales), "top3_sales", database)
    return spark.table(name)


def revenue_lookup_job(spark: SparkSession, tables_dir: str, revenue: int = 90100) -> DataFrame:
    """Build the top-sales table from the revenue lines, then look up ``revenue``."""
    top_sales_per_category_job(spark, tables_dir)
    return revenue_lookup(spark, revenue)


def top_revenues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenues(valid_sales(read_table(spark, tables_dir, "revenue_lines")))


def top_revenues_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenues_per_category(valid_sales(read_table(spark, tables_dir, "revenue_lines")))


# ---------------------------------------------------------------- SQL statements
# The same results stated in plain SQL over a view named revenue_lines.

REVENUE_LINES_LOAD_SQL = f"""
SELECT product, category, revenue
FROM (
  SELECT parts[1] AS product, parts[2] AS category, {whole_number('parts[3]')} AS revenue,
         len(parts) AS n
  FROM (SELECT {ctrl_a_fields('line')} AS parts FROM revenue_lines) AS s
) AS p
WHERE n >= 3 AND revenue IS NOT NULL
"""

TOP_SALES_PER_CATEGORY_SQL = f"""
SELECT product, category, revenue
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY category ORDER BY revenue DESC, product ASC) AS rn
  FROM ({REVENUE_LINES_LOAD_SQL}) AS sales
) AS ranked
WHERE rn <= 3
"""

REVENUE_LOOKUP_SQL = f"""
SELECT * FROM ({TOP_SALES_PER_CATEGORY_SQL}) AS top3 WHERE revenue = 90100
"""

TOP_REVENUES_SQL = f"""
SELECT rank, revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC) AS rank, revenue
  FROM ({REVENUE_LINES_LOAD_SQL}) AS sales
) AS ranked
WHERE rank <= 3
"""

TOP_REVENUES_PER_CATEGORY_SQL = f"""
SELECT category, list(revenue ORDER BY revenue) AS top_revenues
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC) AS rn
  FROM ({REVENUE_LINES_LOAD_SQL}) AS sales
) AS ranked
WHERE rn <= 3
GROUP BY category
"""
