"""Input table schemas and the readers that apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPERTY_LIST_TYPE = (
    "array<struct<prop_key: string, value_type: string, value_text: string>>"
)

SCHEMAS = {
    "quads": (
        "g string, s string, s_kind string, p string, o string, o_kind string, o_dt string, "
        "o_lang string"
    ),
    "slice_roles": "iri string, graph_role string",
    "dump_lines": "line_id bigint, file_name string, landed_at timestamp_ntz, line string",
    "adjacency_lines": "line_id bigint, file_name string, line string",
    "mutations": (
        "seq bigint, tx_id bigint, issued_at timestamp_ntz, g string, op string, "
        "vertex_id string, element_label string, target_id string, element_id string, "
        f"prop_key string, value_type string, value_text string, card string, attached {PROPERTY_LIST_TYPE}"
    ),
    "lookups": (
        "request_id bigint, g string, element_kind string, element_id string, direction string, "
        "edge_labels array<string>, prop_keys array<string>, value_type string, value_text string"
    ),
    "graph_vertices": "vertex_id string, vertex_label string",
    "graph_edges": (
        "edge_id bigint, src string, edge_label string, dst string, weight double, "
        "created_at timestamp_ntz, channel string"
    ),
    "graph_properties": (
        "prop_id bigint, vertex_id string, prop_key string, value_type string, value_text string, "
        f"is_list boolean, meta {PROPERTY_LIST_TYPE}"
    ),
    "account_reviews": "vertex_id string, is_bot boolean, reviewed_at timestamp_ntz",
}
SCHEMAS |= {"quads_later": SCHEMAS["quads"], "catalog_mutations": SCHEMAS["mutations"]}


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table `name` under `folder`."""
    return f"{folder}/{name}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of table `name`, inferring it if none is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`."""
    return read_with_table_schema(spark, table_path(folder, name), name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a lines table with columns `line_id`, `file_name` and `line`.

    Files are read in parallel splits, so line numbers are not available. Instead, `line_id` is a
    struct of file path, block offset and position within the task, which sorts in source order.
    """
    file_name = F.col("_metadata.file_path")
    line_id = F.struct(
        file_name.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    return spark.read.text(path, lineSep="\n").select(
        line_id.alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )
