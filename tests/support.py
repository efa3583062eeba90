"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str):
    """Return a DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(input_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``input_dir``."""
    return connect_duckdb(input_dir).sql(sql).fetchall()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a small DataFrame via Arrow so it can be read without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the text of a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sum_shuffle_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a DataFrame and sum a metric, such as ``recordsRead`` or ``dataSize``, across its shuffle exchanges."""

    def sum_subtree(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value() if node_name == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
        # Listener events arrive in order, so once the tracker reports a sentinel job, it has seen all earlier jobs.
        sc.setLocalProperty("spark.jobGroup.id", f"{job_group} end")
        while not sc.statusTracker().getJobIdsForGroup(f"{job_group} end"):
            spark.range(1).collect()
        job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def max_tasks_per_stage(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the maximum number of completed tasks in any stage of the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(stage.numCompletedTasks for stage in stages if stage is not None)


def max_stages_per_job(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the maximum number of stages in any of the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    return max(len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two multisets of rows are equal, ignoring order and using a relative tolerance for floats."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in run_duckdb_query(input_dir, f"DESCRIBE {sql}")
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df, run_duckdb_query(input_dir, sql))


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b
