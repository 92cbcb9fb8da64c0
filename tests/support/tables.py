"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobpanel import schemas

INPUT_TABLES = (*schemas.STORED_TABLES, *schemas.INPUT_SIDE_TABLES, schemas.CAPTURES)


def to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_parquet_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def write_tables(folder, **rows_by_table):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_parquet_file(
            f"{folder}/{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def corrupt_files(paths):
    """Overwrite data files with invalid bytes so that any job that reads one fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"spoilt for the test")


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def entries(*triples):
    """Build ``word_lists`` rows from (kind, term, label) tuples."""
    return [
        dict(zip(schemas.WORD_LISTS.columns, (index, *triple)))
        for index, triple in enumerate(triples)
    ]


def run_duckdb(folder, statement):
    with duckdb.connect() as connection:
        for table_path in filter(Path.is_file, Path(folder).glob("*.parquet")):
            connection.execute(
                f"""CREATE VIEW "{table_path.stem}" AS FROM '{table_path}'"""
            )
        return connection.sql(statement).to_arrow_table()
