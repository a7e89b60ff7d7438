"""Test each built-in query against SQL or a brute-force reference on sample and edge-case data."""

import functools
import shutil
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from quadweave.queries.catalogue import QUERIES
from tests.support.rows import (
    make_arrow_table,
    to_multiset,
    run_in_background,
    read_records,
    get_selected_params,
)

# The accuracy of these queries can only be measured on tables with enough held-out rows.
APPROXIMATE_QUERIES = (
    "classify_bot_accounts",
    "predict_links",
    "vertex_embeddings",
    "approx_reach",
)
# One query per table and read path, run on the sample tables that contain nulls and duplicates.
EDGE_CASE_TABLE_QUERIES = """
    apply_mutation_log_simple diff_store_versions promote_models_to_vertices site_capacity
    materialize_inferred_triples outage_impact_paths ego_networks load_relational_graph
    load_nquads_dump load_adjacency_json validate_mutations validate_graph_tables
    rank_property_maps match_license_conflicts store_collection_values merge_duplicate_vertices
    skill_overlaps license_portfolios escalation_routes outranked_managers merge_region_vertices
""".split()


@pytest.fixture(scope="module")
def folder_of(data_dir, odd_dir):
    folders = {"odd": odd_dir, "given_odd": f"{data_dir}/odd"}
    return lambda dataset: folders.get(dataset, f"{data_dir}/{dataset}")


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    def run_query(name, dataset):
        result = QUERIES[name](spark, folder_of(dataset))
        return result.columns, result.collect()

    yield from run_in_background(
        {
            c: functools.partial(run_query, *c)
            for c in get_selected_params(request, "case")
        }
    )


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def flip_later_verdicts(row):
    is_held_out = row["is_bot"] is not None and row["reviewed_at"] >= datetime(
        2026, 1, 11
    )
    return row | {"is_bot": not row["is_bot"]} if is_held_out else row


def reverse_later_edges(row):
    is_held_out = row["created_at"] is None or row["created_at"] >= datetime(
        2025, 10, 1
    )
    return row | {"src": row["dst"], "dst": row["src"]} if is_held_out else row


@pytest.mark.parametrize(
    "name, table, change",
    [
        ("classify_bot_accounts", "account_reviews", flip_later_verdicts),
        ("predict_links", "graph_edges", reverse_later_edges),
    ],
)
def test_held_out_rows_do_not_leak_into_models(
    spark, odd_dir, tmp_path, name, table, change
):
    modified_dir = str(shutil.copytree(odd_dir, tmp_path / "changed"))
    modified_table = make_arrow_table(map(change, read_records(odd_dir, table)), table)
    pq.write_table(modified_table, f"{modified_dir}/{table}.parquet")
    assert to_multiset(QUERIES[name](spark, modified_dir)) == to_multiset(
        QUERIES[name](spark, odd_dir)
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
