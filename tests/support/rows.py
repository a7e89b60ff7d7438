"""Helpers for building test DataFrames and comparing results as multisets."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadweave.sources.quads import assign_graph
from quadweave.sources.tables import SCHEMAS
from quadweave.store import QuadStore


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(rows, schema), spark_schema)


def make_triples_df(spark, triples):
    return make_df(spark, triples, "s string, p string, o string")


def make_links_df(spark, links):
    return make_df(spark, sorted(links), "src string, dst string")


def make_vertices_df(spark, vertices):
    return make_df(spark, [(vertex,) for vertex in sorted(vertices)], "vertex string")


def make_store(spark, location, triples, graph=None):
    """Create a QuadStore containing a single graph."""
    return QuadStore.create(
        str(location), assign_graph(make_triples_df(spark, set(triples)), graph)
    )


def evaluate(spark, inputs, data_type, *expressions):
    """Evaluate expressions with each input as column `x`, returning results in input order."""
    df = make_df(spark, list(enumerate(inputs)), f"position int, x {data_type}")
    results = sorted(
        df.select("position", *expressions).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(expressions) == 1 else tuple(row[1:]) for row in results]


def read_records(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows):
    """Convert a DataFrame or rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_in_background(tasks):
    """Submit callables to a thread pool and yield a dict of futures keyed by task name.

    Tasks run concurrently because a single one leaves most cores idle.
    """
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(task) for name, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_params(request, param_name):
    """Return a parameter's values across the selected tests in the requesting module."""
    return [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module
        and param_name in getattr(item, "fixturenames", ())
    ]
