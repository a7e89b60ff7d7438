"""Every command of the command line, from its arguments to what it publishes."""

import dataclasses
import functools
import json
import shutil

import pytest

from quadweave import QuadStore, Snapshot, cli
from quadweave.jobs.reification import Reification
from quadweave.queries.deployment import CATALOG, LIB, MAIN, STAGING
from tests.support.rows import run_in_background, get_selected_params

# The arguments of each command, and a table that it must publish with some rows.
COMMANDS = {
    "load-tables": ("--input {tables} --store {out}", "quads"),
    "load-adjacency": (
        "--input {tables}/adjacency_lines.parquet --lines-table --store {out}",
        "quads",
    ),
    "load-relational": ("--input {tables} --mapping {mapping} --store {out}", "quads"),
    "load-nquads": ("--input {folder}/lines.nq --full-iris --store {out}", "quads"),
    "merge-nquads": ("--input {folder}/lines.nq {seeded}", "quads"),
    "project": ("{reading} {main}", "edges"),
    "project-all": ("{reading} --layouts [{catalog}]", "variables"),
    "expose-slice": (
        "--input {tables}/slice_roles.parquet {both} --graph {catalog}",
        "edges",
    ),
    "export-nquads": ("{reading} --full-iris", "lines"),
    "export-adjacency": ("{reading} --union", "lines"),
    "export-wide": (
        "{reading} {main} --labels site account --columns {columns}",
        "site",
    ),
    "convert": ("{reading} {main} --name simple", "quads"),
    "migrate": ("{reading} {main} --other-graph {folder}/graph.json", "quads"),
    "apply-log": (
        "--input {tables}/mutations.parquet {seeded} {main}",
        "applied_calls",
    ),
    "merge-graph": ("{seeded} {main} --other-graph {staging}", "changes"),
    "upsert-tables": ("--input {tables} {seeded} {main}", "changes"),
    "purge": ("{seeded} {main}", "changes"),
    "expire-edges": ("{seeded} {main} --key since --before 100", "changes"),
    "page-rank": (
        "{seeded} --graph {catalog} --vertex-label {lib}Work --edge-label {lib}cites --key r",
        "changes",
    ),
    "link-co-occurring": (
        "{seeded} {main} --edge-label owns --new-label with --key n",
        "changes",
    ),
    "promote": (
        "{seeded} {main} --vertex-label device --key model --edge-label hosted_at --new-label has",
        "changes",
    ),
    "reify": ("{seeded} {main} --plan {plan}", "changes"),
    "merge-duplicates": (
        "--input {tables} --vertex-label package --key name --output {out}",
        "survivors",
    ),
    "refresh-tables": (
        "--store {folder}/two-dumps --versions 2 1 --output {out}",
        "element_changes",
    ),
    "infer": ("{seeded} --graph {catalog}", "changes"),
    "adopt": ("--input {tables}/quads_later.parquet --store {out}", "quads"),
    "diff": ("--store {folder}/two-dumps --versions 2 1 --output {out}", "changes"),
    "traverse": ("{both} {main} --chain {chain} --per-label", "result"),
    "compact": ("{seeded}", "quads"),
    "stream-log": ("--input {folder}/mutations {seeded} {main}", "changes"),
    "stream-nquads": ("--input {folder}/dump_lines --store {out}", "quads"),
    "stream-edges": ("--input {folder}/quads {main} --output {out}", "edges"),
    "stream-graph": ("--input {folder}/quads {main} --output {out}", "counts"),
    "stream-activity": ("--input {folder}/mutations --output {out}", "activity"),
    "run-query": ("--query vertex_degrees --input {tables} --output {out}", "result"),
}


def compact_json(value):
    return json.dumps(value, separators=(",", ":"))


@pytest.fixture(scope="module")
def published(request, spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("commands")
    (folder / "lines.nq").write_text("<a> <p> <b> .\r\n")
    (folder / "graph.json").write_text('{"namespaces": {"vertex_id": "http://x/"}}')
    for table in ("mutations", "dump_lines", "quads"):
        (folder / table).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", folder / table)
    quads = f"{odd_dir}/quads.parquet"
    two_dumps = QuadStore.open_or_empty(spark, f"{folder}/two-dumps")
    two_dumps.adopt(quads).adopt(f"{odd_dir}/quads_later.parquet")

    def run(command):
        out = f"{folder}/{command}"
        arguments = COMMANDS[command][0].format(
            tables=odd_dir,
            folder=folder,
            out=out,
            lib=LIB,
            reading=f"--store {quads} --output {out}",
            seeded=f"--store {out} --seed {quads}",
            both=f"--store {out}-store --seed {quads} --output {out}",
            main=f"--graph {compact_json({'graph': MAIN.graph})}",
            staging=compact_json({"graph": STAGING.graph}),
            catalog=compact_json(
                {
                    "graph": CATALOG.graph,
                    "multi_edge": False,
                    "namespaces": "whole_iris",
                }
            ),
            mapping=compact_json({"vertices": {"embeddings": "vec_id"}}),
            columns=compact_json([{"name": "cores", "reading": "int"}]),
            chain=compact_json([["V"], ["out"], ["label"], ["group_count"]]),
            plan=compact_json(dataclasses.asdict(Reification("owns", *"abcde"))),
        )
        if command == "refresh-tables":
            cli.main(
                ["project-all", "--store", f"{folder}/two-dumps", "--output", out],
                spark,
            )
        cli.main([command, *arguments.split()], spark)
        return Snapshot.latest(spark, out)

    yield from run_in_background(
        {c: functools.partial(run, c) for c in get_selected_params(request, "command")}
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command(published, command):
    assert published[command].result().table(COMMANDS[command][1]).count()


def test_compact_turns_the_object_index_on_and_off(spark, odd_dir, tmp_path):
    command = [
        "compact",
        "--store",
        str(tmp_path),
        "--seed",
        f"{odd_dir}/quads.parquet",
    ]
    for flags, is_indexed in (
        (["--object-index"], True),
        ([], True),
        (["--no-object-index"], False),
    ):
        cli.main(command + flags, spark)
        assert QuadStore.open(spark, str(tmp_path)).has_object_index == is_indexed


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
