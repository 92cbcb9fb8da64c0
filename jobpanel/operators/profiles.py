"""Data-quality reports: row counts, column completeness, distinct counts and value frequencies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobpanel.functions.text import sql_literal
from jobpanel.operators.ranking import with_global_row_number
from jobpanel.schemas import CLASSIFIED_SNAPSHOTS, REGION_COUNTS, SECTOR_COUNTS, Table

SEGMENT_MEASURES = {
    "sector": ["sector"],
    "fsubreg": ["fsubreg"],
    "segment": ["region", "freg", "subregion", "fsubreg", "sector", "urlregsector"],
}


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Union reports that share a schema, matching columns by name."""
    return reduce(DataFrame.unionByName, reports)


def table_census(rows: DataFrame, table: Table) -> DataFrame:
    """Return a single row with the table's row count, distinct date count, and earliest and latest dates."""
    date_col = table.date_column
    return (
        rows.groupBy(date_col)
        .count()
        .selectExpr(
            f"{sql_literal(table.name)} AS table_name",
            "coalesce(sum(count), 0) AS n_rows",
            f"count({date_col}) AS n_dates",
            f"min({date_col}) AS first_date",
            f"max({date_col}) AS latest_date",
        )
    )


def column_statistics(
    rows: DataFrame, group_col: str, columns: Sequence[str], **numeric_aggs: str
) -> DataFrame:
    """Compute ``n_rows``, ``non_null`` and ``numeric_aggs`` per ``group_col`` value and ``column_name``.

    ``numeric_aggs`` maps output names to SQL aggregate functions; their results are null for non-numeric columns.
    All columns are profiled in a single aggregation, and only its small result is unpivoted.
    """

    def build_stats_sql(name: str) -> str:
        is_numeric = isinstance(rows.schema[name].dataType, NumericType)
        agg_exprs = [
            f"{f'{function}(`{name}`)' if is_numeric else 'double(NULL)'} AS {alias}"
            for alias, function in numeric_aggs.items()
        ]
        return f"struct({sql_literal(name)} AS column_name, count(`{name}`) AS non_null, {', '.join(agg_exprs)})"

    stats_array = F.expr(f"array({', '.join(map(build_stats_sql, columns))})")
    wide_stats = rows.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), stats_array.alias("measures")
    )
    return wide_stats.select(group_col, "n_rows", F.inline_outer("measures"))


def column_profile(rows: DataFrame, table: Table) -> DataFrame:
    """Return the non-null count per date and column of a table, plus the mean for numeric columns."""
    return column_statistics(rows, table.date_column, table.columns, mean="avg").select(
        F.lit(table.name).alias("table_name"),
        F.col(table.date_column).alias("profile_date"),
        *("column_name", "n_rows", "non_null", "mean"),
    )


def distinct_counts(
    rows: DataFrame, table: Table, measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact distinct count over the columns of each ``measure``. Null counts as a value."""
    count_exprs = (
        f"struct({sql_literal(measure)} AS measure, count(DISTINCT struct({', '.join(columns)})) AS n_distinct)"
        for measure, columns in measures.items()
    )
    counts = rows.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
    return counts.select(
        F.lit(table.name).alias("table_name"), F.inline_outer("counts")
    )


def classifieds_census(
    region_counts: DataFrame, sector_counts: DataFrame, adverts: DataFrame
) -> DataFrame:
    """Summarise a classifieds run with distinct counts of dates, sectors, subregions, segments and adverts.

    ``adverts`` must have one row per observed advert id.
    """
    return union_reports(
        [
            distinct_counts(
                region_counts, REGION_COUNTS, {"downloaddate": ["downloaddate"]}
            ),
            distinct_counts(
                sector_counts,
                SECTOR_COUNTS,
                {"downloaddate": ["downloaddate"], **SEGMENT_MEASURES},
            ),
            adverts.selectExpr(
                f"'{CLASSIFIED_SNAPSHOTS.name}' AS table_name",
                "'uniqueadid' AS measure",
                "count(*) AS n_distinct",
            ),
        ]
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column and rank by descending frequency, breaking ties by value.

    Ranking uses a distributed sort because free-text columns have unbounded cardinality.
    """
    as_strings = rows.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value").dropna()
    counts = unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    numbered = with_global_row_number(counts, ["column_name", F.desc("n"), "value"])
    column_offsets = numbered.groupBy("column_name").agg(
        F.min("position").alias("first")
    )
    return numbered.join(F.broadcast(column_offsets), "column_name").selectExpr(
        "column_name", "value", "n", "int(position - first + 1) AS rank"
    )
