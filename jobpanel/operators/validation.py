"""Validate DataFrames against their table definitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.errors import InvalidTable, RowCountMismatch
from jobpanel.schemas import Table


def require_schema(df: DataFrame, table: Table) -> None:
    """Raise ``InvalidTable`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    require_types(dict(df.dtypes), table)


def require_types(actual_types: Mapping[str, str], table: Table) -> None:
    """Like ``require_schema``, but for a mapping of column names to type names."""
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidTable(f"{table.name}: {'; '.join(errors)}")


def null_key_reason(table: Table) -> Column:
    """Return a reason code for the first null key column, e.g. ``null_postdate``, or null if there is none."""
    return F.coalesce(*(F.when(F.isnull(name), f"null_{name}") for name in table.key))


def require_keys(df: DataFrame, table: Table) -> None:
    """Raise ``InvalidTable`` if any key contains a null or is duplicated. Only the key columns are read."""
    if not table.key:
        return
    reason = F.coalesce(
        null_key_reason(table), F.when(F.col("count") > 1, "repeated_key")
    )
    key_counts = df.groupBy(*table.key).count()
    violation = (
        key_counts.select(reason.alias("fault"), F.struct(*table.key).alias("key"))
        .dropna()
        .first()
    )
    if violation:
        raise InvalidTable(
            f"{table.name}: {violation.fault} at {violation.key.asDict()}"
        )


def require_same_count(source: DataFrame, written: DataFrame, name: str) -> int:
    """Return the written row count, raising ``RowCountMismatch`` if it differs from the source count."""
    expected, actual = source.count(), written.count()
    if actual != expected:
        raise RowCountMismatch(
            f"{name}: {expected} rows went in but {actual} were read back"
        )
    return actual
