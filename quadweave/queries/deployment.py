"""Graph configurations and loaders for the deployment that the built-in queries run against."""

from pyspark.sql import DataFrame, SparkSession

from quadweave.config import GraphConfig, Namespaces, StoreConfig
from quadweave.functions import terms
from quadweave.graphs.extracts import extract_by_names
from quadweave.graphs.stored import GraphFamily, StoredGraph
from quadweave.plans.scratch import new_scratch_path
from quadweave.sources.quads import read_quads
from quadweave.sources.tables import table_path
from quadweave.store import QuadStore
from quadweave.traversal import TraversalSource
from quadweave.vocabulary import Role

GRAPHS = "http://graphs.example/"
LIB = "http://vocab.example/lib#"

# MAIN holds devices, sites and accounts; STAGING holds device revisions pending a merge into it.
MAIN = GraphConfig(GRAPHS + "main")
STAGING = GraphConfig(GRAPHS + "staging")
# Native RDF describing works, authors and concepts.
CATALOG = GraphConfig(
    GRAPHS + "catalog", multi_edge=False, namespaces=Namespaces.whole_iris()
)
# Target graph for imports from other systems.
IMPORT = GraphConfig(GRAPHS + "import")
LAYOUTS = StoreConfig(exceptions=(CATALOG,))


def all_quads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's quads table with columns (g, s, p, o)."""
    return read_quads(spark, table_path(folder, "quads"))


def stored_graph(
    spark: SparkSession, folder: str, config: GraphConfig = MAIN
) -> StoredGraph:
    """Load a single graph from the folder's quads table."""
    return create_working_store(spark, folder).graph(config)


def load_filtered_source(
    spark: SparkSession,
    folder: str,
    labels: list[str],
    keys: list[str],
    config: GraphConfig = MAIN,
) -> TraversalSource:
    """Load only the given edge labels and property keys, so traversal branches share one scan."""
    names_by_role = {
        Role.EDGE: labels,
        Role.VERTEX_PROPERTY: keys,
        Role.EDGE_PROPERTY: keys,
    }
    return TraversalSource(
        extract_by_names(stored_graph(spark, folder, config), names_by_role)
    )


def load_all_graphs(spark: SparkSession, folder: str) -> GraphFamily:
    """Load all graphs from the folder's quads table."""
    return GraphFamily(all_quads(spark, folder), LAYOUTS)


def create_working_store(spark: SparkSession, folder: str) -> QuadStore:
    """Create a scratch store seeded from the folder's quads table."""
    return QuadStore.open(
        spark, new_scratch_path(spark, "store"), seed=table_path(folder, "quads")
    )


def with_predicate_term_text(triples: DataFrame) -> DataFrame:
    """Format the predicate column `p` as term text, matching the subject and object columns."""
    return triples.withColumn("p", terms.iri("p"))
