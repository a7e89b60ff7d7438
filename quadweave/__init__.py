"""Property graphs and RDF-star triples as two representations of the same data, on Spark."""

from quadweave.config import GraphConfig, Namespaces, StoreConfig
from quadweave.graphs.stored import GraphFamily, StoredGraph
from quadweave.graphs.tabular import TableGraph
from quadweave.session import build_session
from quadweave.sources.snapshots import Snapshot
from quadweave.store import QuadStore
from quadweave.traversal import TraversalSource

__all__ = [
    "GraphConfig",
    "GraphFamily",
    "Namespaces",
    "QuadStore",
    "Snapshot",
    "StoreConfig",
    "StoredGraph",
    "TableGraph",
    "TraversalSource",
    "build_session",
]
