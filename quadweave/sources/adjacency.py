"""Adjacency JSON Lines format: each line holds a vertex with its properties and outgoing edges.

    {"id", "label",
     "properties": [{"key", "type", "value", "list", "meta": [{"key", "type", "value"}]}],
     "edges": [{"label", "to", "properties": [{"key", "type", "value"}]}]}

`id` and `to` are strings or integers, `list` is a boolean and all other scalars are strings. Null
is treated as missing. Lines with the same id are merged, so a high-degree vertex can span many
lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadweave.functions import names, values
from quadweave.functions.columns import is_true, reusable
from quadweave.graphs.stored import StoredGraph
from quadweave.graphs.tabular import TableGraph
from quadweave.plans.frames import union_all
from quadweave.plans.joins import anti_join, join
from quadweave.plans.scratch import materialize
from quadweave.sources.tables import PROPERTY_LIST_TYPE
from quadweave.vocabulary import Role

ELEMENTS_PER_LINE = 1000


def _build_vertex_schema(text_type: str, bool_type: str) -> str:
    prop_fields = f"key: {text_type}, type: {text_type}, value: {text_type}"
    return (
        f"struct<id: {text_type}, label: {text_type}, "
        f"properties: array<struct<{prop_fields}, list: {bool_type}, meta: array<struct<{prop_fields}>>>>, "
        f"edges: array<struct<label: {text_type}, to: {text_type}, properties: array<struct<{prop_fields}>>>>>"
    )


VERTEX_SCHEMA = _build_vertex_schema("string", "boolean")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_TEXT_JSON_TYPES = "STRING"
_ID_JSON_TYPES = r"STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\)"


def _parse_line(line: str) -> Column:
    """Parse a line, keeping scalars as variants so that their JSON types can be validated.

    Spark ignores trailing content after a JSON value, so the line is wrapped to make that an error.
    """
    wrapped = F.concat(F.lit('{"items":['), line, F.lit(",null]}"))
    schema = (
        f"items array<{_build_vertex_schema('variant', 'variant')}>, corrupt string"
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _has_invalid_type(scalar: Column, json_types: str) -> Column:
    return is_true(~F.schema_of_variant(scalar).rlike(f"^(VOID|{json_types})$"))


def _any_property_matches(vertex: Column, condition) -> Column:
    """Check whether any vertex property, meta-property or edge property satisfies `condition`."""
    return is_true(
        F.exists(
            vertex["properties"],
            lambda prop: condition(prop) | F.exists(prop["meta"], condition),
        )
        | F.exists(
            vertex["edges"], lambda edge: F.exists(edge["properties"], condition)
        )
    )


@reusable
def _rejection_reason(parsed_name: str, vertex_name: str) -> Column:
    """Return a line's first rejection reason, or null if the line is valid."""
    parsed = F.col(parsed_name)
    vertex = F.col(vertex_name)
    raw = F.get(parsed["items"], 0)

    def has_invalid_field_type(prop: Column) -> Column:
        fields = F.array(prop["key"], prop["type"], prop["value"])
        return F.exists(
            fields, lambda field: _has_invalid_type(field, _TEXT_JSON_TYPES)
        )

    has_type_mismatch = (
        _has_invalid_type(raw["id"], _ID_JSON_TYPES)
        | _has_invalid_type(raw["label"], _TEXT_JSON_TYPES)
        | _any_property_matches(raw, has_invalid_field_type)
        | F.exists(
            raw["properties"], lambda prop: _has_invalid_type(prop["list"], "BOOLEAN")
        )
        | F.exists(
            raw["edges"],
            lambda e: _has_invalid_type(e["label"], _TEXT_JSON_TYPES)
            | _has_invalid_type(e["to"], _ID_JSON_TYPES),
        )
    )
    has_invalid_label = (
        vertex["label"].isNotNull() & ~names.is_legal(vertex["label"])
    ) | F.exists(vertex["edges"], lambda edge: ~names.is_legal(edge["label"]))
    is_single_object = (
        parsed["corrupt"].isNull() & (F.size(parsed["items"]) == 2) & raw.isNotNull()
    )
    return (
        F.when(~is_true(is_single_object), "malformed")
        .when(has_type_mismatch, "wrong_type")
        .when(vertex["id"].isNull(), "missing_id")
        .when(has_invalid_label, "bad_label")
        .when(
            _any_property_matches(vertex, lambda prop: ~names.is_legal(prop["key"])),
            "bad_key",
        )
        .when(
            _any_property_matches(vertex, lambda prop: prop["value"].isNull()),
            "missing_value",
        )
        .when(
            F.exists(vertex["edges"], lambda edge: edge["to"].isNull()),
            "missing_target",
        )
    )


def parse_adjacency(lines: DataFrame) -> tuple[TableGraph, DataFrame]:
    """Parse a lines table into a graph and a quarantine table (line_id, file_name, reason, text).

    The quarantine table holds rejected lines and dangling edges, whose target has no accepted line.
    """
    validated = materialize(
        lines.withColumn("parsed", _parse_line("line"))
        .withColumn("vertex", F.get("parsed.items", 0).try_cast(VERTEX_SCHEMA))
        .withColumn("reason", _rejection_reason("parsed", "vertex"))
        .selectExpr(
            "line_id",
            "file_name",
            "vertex",
            "reason",
            "if(reason IS NULL, null, line) AS text",
        )
    )
    accepted = validated.where(F.isnull("reason"))

    def explode_field(field: str) -> DataFrame:
        exploded = F.posexplode(f"vertex.{field}").alias("position", "item")
        return accepted.select("line_id", "file_name", "vertex.id", exploded)

    vertices = accepted.selectExpr(
        "vertex.id AS vertex_id", "vertex.label AS vertex_label"
    )
    edges = explode_field("edges").selectExpr(
        "struct(line_id, position) AS edge_id",
        "id AS src",
        "item.label AS edge_label",
        "item.to AS dst",
        f"cast(item.properties AS {PROPERTY_LIST_TYPE}) AS properties",
    )
    properties = explode_field("properties").selectExpr(
        "struct(line_id, position) AS prop_id",
        "id AS vertex_id",
        "item.key AS prop_key",
        "item.type AS value_type",
        "item.value AS value_text",
        "item.list AS is_list",
        f"cast(item.meta AS {PROPERTY_LIST_TYPE}) AS meta",
    )
    targets = explode_field("edges").withColumn("vertex_id", F.col("item.to"))
    dangling_edges = anti_join(targets, vertices, "vertex_id").selectExpr(
        "line_id", "file_name", "'unknown_target' AS reason", "to_json(item) AS text"
    )
    rejected = validated.dropna(subset="reason").drop("vertex")
    return TableGraph(vertices, edges, properties), rejected.unionByName(dangling_edges)


def format_adjacency(
    graph: StoredGraph, elements_per_line: int = ELEMENTS_PER_LINE
) -> DataFrame:
    """Serialize a graph as adjacency JSON in a `line` column.

    Each label of a vertex gets at least one line, and each element appears in exactly one line.
    A vertex with many elements is hash-partitioned into lines of about `elements_per_line`.
    """
    naming = graph.naming

    def property_columns(role: Role) -> list[Column]:
        return [
            naming.decode(role, "key").alias("key"),
            values.value_type("value").alias("type"),
            values.value_text("value").alias("value"),
        ]

    def with_properties(owners: DataFrame, join_key: str, role: Role) -> DataFrame:
        property_list = F.collect_list(F.struct(*property_columns(role))).alias("pairs")
        return join(
            owners,
            graph.keyed_values(role, join_key).groupBy(join_key).agg(property_list),
            join_key,
            "left",
        )

    edge = F.struct(
        naming.decode(Role.EDGE, "label").alias("label"),
        naming.decode_vertex("dst").alias("to"),
        F.col("pairs").alias("properties"),
    )
    vertex_property = F.struct(
        *property_columns(Role.VERTEX_PROPERTY),
        F.col("is_list").alias("list"),
        F.col("pairs").alias("meta"),
    )
    edges = with_properties(graph.edges, "edge", Role.EDGE_PROPERTY)
    properties = with_properties(
        graph.vertex_properties, "property", Role.META_PROPERTY
    )
    elements = union_all(
        edges.select("src", F.xxhash64("edge", "dst"), edge).toDF(
            "vertex", "salt", "edge"
        ),
        properties.select(
            "vertex", F.xxhash64("property", "value"), vertex_property
        ).toDF("vertex", "salt", "property"),
    )
    with_line_counts = join(
        elements, _plan_output_lines(graph, elements_per_line), "vertex"
    )
    partitioned = union_all(
        with_line_counts.select(
            "vertex", "label", F.pmod("salt", "parts").alias("part"), "edge", "property"
        ),
        graph.labels.withColumn("part", F.lit(0)),
    )
    record = F.struct(
        naming.decode_vertex("vertex").alias("id"),
        naming.decode(Role.VERTEX, "label").alias("label"),
        F.collect_list("property").alias("properties"),
        F.collect_list("edge").alias("edges"),
    )
    lines = partitioned.groupBy("vertex", "label", "part").agg(
        F.to_json(record).alias("line")
    )
    return lines.select("line")


def _plan_output_lines(graph: StoredGraph, elements_per_line: int) -> DataFrame:
    """Return (vertex, label, parts): the label and line count to use for a vertex's elements."""
    element_triples = graph.with_role(Role.EDGE).unionByName(
        graph.with_role(Role.VERTEX_PROPERTY)
    )
    rows = union_all(element_triples.selectExpr("s AS vertex"), graph.labels)
    line_count = F.ceil(F.count("*") / elements_per_line).alias("parts")
    return rows.groupBy("vertex").agg(F.min("label").alias("label"), line_count)


def count_adjacency(lines: DataFrame) -> DataFrame:
    """Count the labels and each kind of element per `vertex_id` in serialized adjacency lines."""

    def sum_nested_sizes(column: str) -> Column:
        return F.sum(F.size(F.flatten(F.array_compact(column))))

    vertices = lines.select(F.inline(F.array(F.from_json("line", VERTEX_SCHEMA))))
    return vertices.groupBy(F.col("id").alias("vertex_id")).agg(
        F.count_distinct("label").alias("labels"),
        F.sum(F.size("edges")).alias("edges"),
        F.sum(F.size("properties")).alias("properties"),
        sum_nested_sizes("edges.properties").alias("edge_properties"),
        sum_nested_sizes("properties.meta").alias("meta_properties"),
    )
