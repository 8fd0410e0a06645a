"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee import cli, sql_definitions
from marquee.sources.datasets import table_path
from marquee.sources.schemas import TABLE_SCHEMAS


def get_sample_folder(name: str) -> str:
    """Return the path of a sample data folder under TEST_DATA_DIR, or exit pytest if it is missing."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    folder = Path(os.environ["TEST_DATA_DIR"]) / name
    if not folder.is_dir():
        pytest.exit(
            f"TEST_DATA_DIR must hold the sample data, but there is no folder {folder}.",
            returncode=4,
        )
    return str(folder)


@cache
def _read_arrow_schema(table: str) -> pa.Schema:
    sample_path = table_path(get_sample_folder("sf0.001"), table)
    return pq.ParquetDataset(sample_path).schema.remove_metadata()


def write_table(path: Path | str, table: str, records: Iterable[dict]) -> str:
    """Write records to a single Parquet file using an input table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), _read_arrow_schema(table)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to a data folder and return its path. Tables not provided are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(table_path(folder, table), table, tables.get(table, []))
    return str(folder)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    dicts = [
        record if isinstance(record, dict) else dict(zip(struct.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(struct)), struct
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql_definitions.build_statement(name)).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table | list,
    expected: pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two results contain the same rows, ignoring order and comparing floats within the tolerance."""
    if isinstance(expected, pa.Table):
        actual = rows(actual, *expected.column_names)
        expected = rows(expected)
    actual = sorted(actual, key=_sort_key) if isinstance(actual, list) else rows(actual)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def run_command(spark: SparkSession, *argv) -> None:
    """Parse CLI arguments and run the job in the given Spark session."""
    arguments = vars(cli.build_parser().parse_args(map(str, argv)))
    del arguments["master"]
    cli.run(spark, **arguments)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_plan_metrics(df: DataFrame, metric_name: str) -> list[tuple[str, int]]:
    """Run a query and return a (label, value) pair for each operator that reports the metric.

    File scans are labelled with their root path and other operators with their node name.
    """

    def walk(plan) -> Iterator[tuple[str, int]]:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        if plan.metrics().contains(metric_name):
            label = (
                plan.relation().location().rootPaths().head()
                if node_type == "FileSourceScanExec"
                else plan.nodeName()
            )
            yield str(label), plan.metrics().apply(metric_name).value()
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_files_read(df: DataFrame) -> dict[str, int]:
    """Run a query and return the number of files scanned per folder, omitting folders with none."""
    return {
        folder: count for folder, count in collect_plan_metrics(df, "numFiles") if count
    }


def _sort_key(row: tuple) -> tuple:
    def value_key(value):
        return (0, value, "") if isinstance(value, int) else (1, 0, repr(value))

    exact_keys = [value_key(0 if isinstance(value, float) else value) for value in row]
    return exact_keys, [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
