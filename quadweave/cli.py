"""Command-line interface. Each command runs one job and prints the published snapshot as JSON."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadweave.config import GraphConfig, StoreConfig
from quadweave.functions import syntax
from quadweave.graphs.stored import StoredGraph
from quadweave.graphs.tabular import TableGraph
from quadweave.jobs import edit, export, load, refresh, write_log
from quadweave.jobs.reification import Reification, reify_edges
from quadweave.operators.promotion import Promotion
from quadweave.operators.scans import element_counts
from quadweave.operators.wide import WideColumn
from quadweave.plans.scratch import scratch_scope
from quadweave.queries.catalogue import QUERIES
from quadweave.session import build_session
from quadweave.sources.relational import RelationalMapping
from quadweave.sources.snapshots import Snapshot, publish_output
from quadweave.sources.tables import read_with_table_schema, read_lines, read_table
from quadweave.store import QuadStore, read_store
from quadweave.streaming import activity, edges, elements, mutations, statements
from quadweave.streaming.feeds import (
    FILES_PER_BATCH,
    await_any_and_stop_all,
    read_file_stream,
)


def _json(argument: str) -> Any:
    """Parse an argument that is either inline JSON or the path of a local JSON file."""
    is_inline = argument.lstrip().startswith(("{", "["))
    try:
        return json.loads(
            argument if is_inline else Path(argument).read_text(encoding="utf-8")
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _graph_config(argument: str) -> GraphConfig:
    try:
        return GraphConfig.from_dict(_json(argument))
    except TypeError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _required_option(help_text: str, **kwargs: Any) -> dict[str, Any]:
    return {"help": help_text, "required": True, **kwargs}


_OPTIONS = {
    "store": _required_option(
        "location of the store; a job that only reads also takes a quads table"
    ),
    "seed": {"help": "quads table to start from if the store does not exist yet"},
    "graph": {
        "help": "JSON with the graph's IRI `graph`, `multi_edge` and `namespaces`",
        "type": _graph_config,
        "default": GraphConfig(),
    },
    "input": _required_option("file or folder to read"),
    "output": _required_option("location to publish to"),
    "lines_table": {
        "help": "the input is a Parquet table of lines",
        "action": "store_true",
    },
    "full_iris": {
        "help": "the text spells out rdf:, rdfs: and xsd: names",
        "action": "store_true",
    },
    "union": {
        "help": "read the triples of all graphs as one graph",
        "action": "store_true",
    },
    "layouts": {
        "help": "JSON list of the graphs that have layouts of their own",
        "type": _json,
    },
    "mapping": _required_option(
        "JSON with the `vertices` and `edges` of the tables", type=_json
    ),
    "labels": _required_option("vertex labels", nargs="+"),
    "columns": _required_option(
        "JSON list of `name`, `reading`, `key` and `separator`", type=_json
    ),
    "name": {"help": "IRI of the new graph; the default graph if left out"},
    "other_graph": _required_option(
        "JSON like --graph, for the other graph", type=_graph_config
    ),
    "key": _required_option("property key"),
    "before": _required_option("edges with a smaller value expire", type=int),
    "vertex_label": _required_option("label of the vertices"),
    "edge_label": _required_option("label of the edges to follow"),
    "new_label": _required_option("label of the edges to add"),
    "plan": _required_option(
        "JSON with the labels and keys of a `Reification`", type=_json
    ),
    "versions": _required_option("the old and the new version", type=int, nargs=2),
    "chain": _required_option("JSON list of traversal steps", type=_json),
    "per_label": {
        "help": "meet a vertex once under each of its labels",
        "action": "store_true",
    },
    "object_index": {
        "help": "whether the store keeps a copy sorted by object from now on",
        "action": argparse.BooleanOptionalAction,
    },
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "files_per_batch": {
        "help": "most files in a batch",
        "type": int,
        "default": FILES_PER_BATCH,
    },
    "query": _required_option(
        "name of a ready-made query", choices=sorted(QUERIES), metavar="NAME"
    ),
}


@dataclass(frozen=True)
class _Run:
    """The Spark session and parsed options of a run, with helpers for reading its inputs."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def store(self) -> QuadStore:
        if "seed" not in self.options:
            return read_store(self.spark, self.options.store)
        return QuadStore.open(self.spark, self.options.store, self.options.seed)

    @property
    def graph(self) -> StoredGraph:
        read_graph = self.store.union_graph if self.options.union else self.store.graph
        return read_graph(self.options.graph)

    @property
    def layouts(self) -> StoreConfig:
        return StoreConfig(
            tuple(map(GraphConfig.from_dict, self.options.layouts or ()))
        )

    def table(self, name: str) -> DataFrame:
        return read_with_table_schema(self.spark, self.options.input, name)

    def lines(self) -> DataFrame:
        if self.options.lines_table:
            return self.table("adjacency_lines")
        return read_lines(self.spark, self.options.input)

    def statement_lines(self) -> DataFrame:
        lines = self.lines()
        if self.options.full_iris:
            lines = lines.withColumn("line", syntax.compact_iris("line"))
        return lines

    def feed(self, name: str) -> DataFrame:
        return read_file_stream(
            self.spark, self.options.input, name, self.options.files_per_batch
        )

    def finish(self, query: StreamingQuery, location: str) -> Snapshot:
        query.awaitTermination()
        return Snapshot.latest(self.spark, location)


_Command = Callable[[_Run, argparse.Namespace], Snapshot]
_COMMANDS: dict[_Command, list[str]] = {}


def _register_command(options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[handler] = options.split()
        return handler

    return register


@_register_command("input store graph")
def load_tables(run, given):
    """Load a directory with graph_vertices, graph_edges and graph_properties tables."""
    graph = TableGraph.read(run.spark, given.input)
    return load.load_tables(graph, given.store, given.graph).snapshot


@_register_command("input lines_table store graph")
def load_adjacency(run, given):
    """Load adjacency JSON lines."""
    return load.load_adjacency(run.lines(), given.store, given.graph).snapshot


@_register_command("input mapping store graph")
def load_relational(run, given):
    """Load a directory of relational tables as a graph."""
    mapping = RelationalMapping.from_dict(given.mapping)
    tables = {name: read_table(run.spark, given.input, name) for name in mapping.tables}
    return load.load_relational(tables, mapping, given.store, given.graph).snapshot


@_register_command("input lines_table full_iris store")
def load_nquads(run, given):
    """Load N-Quads-star lines."""
    return load.load_statements(run.statement_lines(), given.store).snapshot


@_register_command("input lines_table full_iris store seed")
def merge_nquads(run, given):
    """Insert the N-Quads-star statements that are not already in the store."""
    return load.merge_statements(run.store, run.statement_lines()).store.snapshot


@_register_command("store graph union output")
def project(run, given):
    """Publish one graph as six property-graph tables."""
    return export.export_element_tables(run.graph, given.output)


@_register_command("store layouts output")
def project_all(run, given):
    """Publish all graphs as six property-graph tables with a graph column."""
    return refresh.publish_tables(run.store, run.layouts, given.output)


@_register_command("store versions layouts output")
def refresh_tables(run, given):
    """Refresh the tables published by project-all from one store version to another."""
    return refresh.refresh_tables(
        given.output, *map(run.store.at, given.versions), run.layouts
    )


@_register_command("input store seed graph output")
def expose_slice(run, given):
    """Declare roles from a table of (iri, graph_role) rows and publish the subgraph as tables."""
    return edit.publish_rdf_as_tables(
        run.store, given.graph, run.table("slice_roles"), given.output
    )[1]


@_register_command("store full_iris output")
def export_nquads(run, given):
    """Write the whole store as N-Quads-star files."""
    return export.export_statements(run.store.quads(), given.output, given.full_iris)


@_register_command("store graph union output")
def export_adjacency(run, given):
    """Write one graph as adjacency JSON lines."""
    return export.export_adjacency(run.graph, given.output)


@_register_command("store graph union labels columns output")
def export_wide(run, given):
    """Write one typed table per vertex label."""
    columns = [WideColumn(**column) for column in given.columns]
    return export.export_wide_tables(run.graph, given.labels, columns, given.output)


@_register_command("store graph union name output")
def convert(run, given):
    """Convert a graph between simple and multi-edge mode, writing a new store."""
    job = (
        export.convert_to_simple if given.graph.multi_edge else export.convert_to_multi
    )
    return job(run.graph, given.name, given.output).store.snapshot


@_register_command("store graph union other_graph output")
def migrate(run, given):
    """Copy a graph to a new store, using the name and namespaces of --other-graph."""
    return export.migrate_graph(run.graph, given.other_graph, given.output).snapshot


@_register_command("input store seed graph")
def apply_log(run, given):
    """Apply the committed mutations of a write log to one graph."""
    return write_log.apply_log(run.store, run.table("mutations"), given.graph).snapshot


@_register_command("store seed graph other_graph")
def merge_graph(run, given):
    """Upsert --other-graph into --graph."""
    return edit.merge_graph(run.store, given.graph, given.other_graph).store.snapshot


@_register_command("input store seed graph")
def upsert_tables(run, given):
    """Upsert vertices from a directory of graph tables, overwriting their property values."""
    source = TableGraph.read(run.spark, given.input)
    return edit.upsert_vertices(run.store, given.graph, source).store.snapshot


@_register_command("store seed graph")
def purge(run, given):
    """Delete orphaned quads left by removals and incomplete writes."""
    return edit.purge_orphans(run.store, given.graph).store.snapshot


@_register_command("store seed graph key before")
def expire_edges(run, given):
    """Delete edges whose long-typed --key property is less than --before."""
    return edit.expire_edges(
        run.store, given.graph, given.key, given.before
    ).store.snapshot


@_register_command("store seed graph vertex_label edge_label key")
def page_rank(run, given):
    """Compute PageRank for the vertices with a label and store it as a property."""
    job_args = (given.vertex_label, given.edge_label, given.key)
    return edit.store_page_rank(run.store, given.graph, *job_args).store.snapshot


@_register_command("store seed graph edge_label new_label key")
def link_co_occurring(run, given):
    """Add edges with co-occurrence counts between vertices that share a source."""
    job_args = (given.edge_label, given.new_label, given.key)
    return edit.link_co_occurring(run.store, given.graph, *job_args).store.snapshot


@_register_command("store seed graph vertex_label key edge_label new_label")
def promote(run, given):
    """Promote property values to vertices, with count-weighted edges from owners' neighbours."""
    plan = Promotion(given.vertex_label, given.key, given.edge_label, given.new_label)
    return edit.promote_values(run.store, given.graph, plan).store.snapshot


@_register_command("store seed graph plan")
def reify(run, given):
    """Reify the edges with a label as vertices that inherit their properties."""
    return reify_edges(run.store, given.graph, Reification(**given.plan)).store.snapshot


@_register_command("input vertex_label key output")
def merge_duplicates(run, given):
    """Deduplicate the vertices in a directory of graph tables by their --key value."""
    graph = TableGraph.read(run.spark, given.input)
    return export.merge_duplicates(graph, given.vertex_label, given.key, given.output)[
        0
    ]


@_register_command("store seed graph")
def infer(run, given):
    """Insert the triples inferred from the class and property hierarchies."""
    return edit.infer_triples(run.store, given.graph).store.snapshot


@_register_command("input store")
def adopt(run, given):
    """Publish a full dump (a quads table) as the next version of the store."""
    return QuadStore.open_or_empty(run.spark, given.store).adopt(given.input).snapshot


@_register_command("store versions output")
def diff(run, given):
    """Publish the net changes to every graph between two versions of the store."""
    changes = export.diff_versions(run.store, *given.versions)
    return publish_output(given.output, {"changes": changes})


@_register_command("store seed graph chain per_label output")
def traverse(run, given):
    """Run a chain of traversal steps and publish its result."""
    return edit.run_chain(
        run.store, given.graph, given.chain, given.output, given.per_label
    )


@_register_command("store seed object_index")
def compact(run, given):
    """Compact all published changes into one quads table."""
    return run.store.compact(given.object_index).snapshot


@_register_command("input store seed graph interval files_per_batch")
def stream_log(run, given):
    """Stream write log files from a landing directory into a graph."""
    query = mutations.apply_log_stream(
        run.feed("mutations"), run.store, given.graph, given.interval
    )
    return run.finish(query, given.store)


@_register_command("input store interval files_per_batch")
def stream_nquads(run, given):
    """Stream tables of N-Quads-star lines from a landing directory into the store."""
    query = statements.ingest_statements(
        run.feed("dump_lines"), given.store, given.interval
    )
    return run.finish(query, given.store)


@_register_command("input graph output interval files_per_batch")
def stream_edges(run, given):
    """Stream quads from a landing directory into an edge table."""
    query = edges.project_edges(
        run.feed("quads"), given.output, given.graph, given.interval
    )
    return run.finish(query, given.output)


@_register_command("input graph output interval files_per_batch")
def stream_graph(run, given):
    """Stream quads from a landing directory into graph element tables and publish their counts."""
    stream = run.feed("quads")
    await_any_and_stop_all(
        elements.project_graph(stream, given.output, given.graph, given.interval)
    )
    graph = elements.StreamedGraph(run.spark, given.output, given.graph)
    return publish_output(given.output, {"counts": element_counts(graph)})


@_register_command("input output interval files_per_batch")
def stream_activity(run, given):
    """Maintain hourly mutation counts from the write log files in a landing directory."""
    query = activity.monitor_writes(run.feed("mutations"), given.output, given.interval)
    return run.finish(query, given.output)


@_register_command("query input output")
def run_query(run, given):
    """Run a predefined query on a directory of tables and publish its result."""
    return publish_output(
        given.output, {"result": QUERIES[given.query](run.spark, given.input)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        snapshot = options.command(_Run(spark, options), options)
    tables = {name: files.paths for name, files in snapshot.tables.items()}
    summary = {
        "location": snapshot.location,
        "version": snapshot.version,
        "tables": tables,
    }
    print(json.dumps(summary, indent=2))
