"""Helpers to build test data, collect results, and compare jobs with their reference SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.plain_sql import load_statement, inline_views
from starmill.sources.schemas import INPUT_TABLES

SPARK_TYPES = {"varchar": "string", "integer": "int"}

_written_plans = ContextVar("written_plans")


def at(text):
    """Parse an ISO timestamp. Tests use naive datetimes for UTC in both inputs and results."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema, rows, zoned=True):
    """Build an Arrow table from tuples, or from dicts that may omit null columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=zoned))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(path, name, rows):
    """Write rows of the input table ``name`` to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(INPUT_TABLES[name], rows, zoned=False), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_sorted_tuples(table):
    values = (map(_strip_timezone, column.to_pylist()) for column in table.columns)
    return sort_rows(zip(*values))


def collect_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(df, metric="shuffleRecordsWritten"):
    """Execute a DataFrame and sum a metric over all its shuffles (records written by default)."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def _capture_write_plans():
    """Return a patch that records the plan of each DataFrame a job writes, for ``JobResult``."""
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        _written_plans.get([]).append(get_physical_plan(df))
        original_init(writer, df)

    return mock.patch.object(DataFrameWriter, "__init__", record_plan)


@cache
def _get_database(data_dir):
    database = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        database.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return database


def run_sql(data_dir, statement):
    return sort_rows(_get_database(data_dir).sql(inline_views(statement)).fetchall())


class JobResult:
    """A job's fully collected output and physical plans, including those of intermediate writes."""

    def __init__(self, spark, data_dir, job):
        _written_plans.set(write_plans := [])
        result = job(spark, data_dir)
        self.job, self.data_dir = job, data_dir
        self.plan = "\n".join([*write_plans, get_physical_plan(result)])
        self.types = result.dtypes
        self.table = result.toArrow()


def prefetch_job_results(request, spark, folders):
    """Submit the ``job`` and ``tables`` of each selected test in the module to a thread pool.

    Query planning dominates on tiny tables, so running jobs concurrently saves most of the time.
    """
    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    )
    patcher = _capture_write_plans()
    pool = ThreadPoolExecutor(max_workers=4)
    patcher.start()
    request.addfinalizer(patcher.stop)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {
        (job, name): pool.submit(JobResult, spark, folders[name], job)
        for job, name in cases
    }


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_matches_sql(result):
    """Assert that a job matches its reference SQL in schema and rows, with unique surrogate keys."""
    expected = _get_database(result.data_dir).sql(load_statement(result.job))
    sql_types = (str(dtype).lower().replace(" ", "") for dtype in expected.types)
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, sql_types)
    ]
    assert [
        column for column in result.types if column[0] in expected.columns
    ] == expected_dtypes

    rows = _to_sorted_tuples(result.table.select(expected.columns))
    expected_rows = sort_rows(expected.fetchall())
    assert [
        pair for pair in zip(rows, expected_rows) if not all(map(_values_match, *pair))
    ][:3] == []
    assert len(rows) == len(expected_rows)

    first_column = result.table.column_names[0]
    if first_column.endswith("_sk") and first_column not in expected.columns:
        assert len(set(result.table[first_column].to_pylist()) - {None}) == len(rows)
