"""Random graphs and mutation logs that use few distinct names, so calls often conflict.

A scenario packs many small, independent namespaces into one graph, so one Spark job tests them all.
"""

import datetime
import random
import uuid

from tests.support.model import (
    REQUIRED_FIELDS,
    ModelGraph,
    encode,
    format_quoted_triple,
    format_property_value,
)

VALUES = [("int", "1"), ("long", "1"), (None, 'a "b"\\n'), ("uuid", "7")]
FIELDS = "vertex_id element_label target_id element_id prop_key value_type value_text card attached"


def make_call(seq, op, g=None, tx_id=1, **fields):
    """Build a mutation log row."""
    issued_at = datetime.datetime(2026, 3, 8) + datetime.timedelta(minutes=seq % 300)
    row = {"seq": seq, "tx_id": tx_id, "issued_at": issued_at, "g": g, "op": op}
    return row | dict.fromkeys(FIELDS.split()) | fields


def pair(key, text, value_type=None):
    return {"prop_key": key, "value_type": value_type, "value_text": text}


class ScenarioNamespace:
    """Three vertex ids with their own labels and keys, any of which may be undeclared.

    With `share_nodes`, elements share nodes, calls write nodes as property values, and one node
    is also a vertex.
    """

    def __init__(self, number, config, rng, share_nodes=False):
        self.random = rng
        self.config = config
        self.names = config.namespaces
        self.number = number
        self.ids = [f"v{number}/{index} x" for index in range(3)]
        self.shared = [self._uuid() for _ in range(2 * share_nodes)]
        if share_nodes:
            self.ids[2] = ("" if self.names.vertex_id else "urn:uuid:") + self.shared[0]
        self.classes = [f"c{number}{letter}" for letter in "ab"]
        self.edge_labels = [f"e{number}", f"both{number}"]
        self.keys = [f"k{number}", f"both{number}"]
        self.notes = [f"n{number}{letter}" for letter in "ab"]
        self.vertices = [
            ModelGraph(config=config).vertex(vertex_id) for vertex_id in self.ids
        ]
        self.edge_ids = ["not an id"]
        self.property_ids = ["<<<a> <b> <c>>>"]
        self.triples = {
            *self._declarations(),
            *self._types(),
            *self._edges(),
            *self._properties(),
        }

    def _uuid(self):
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def _node(self):
        return f"<urn:uuid:{self.random.choice([self._uuid(), *self.shared])}>"

    def _pair(self, keys):
        value_type, text = self.random.choice(
            [*VALUES, *(("uuid", n) for n in self.shared)]
        )
        return pair(self.random.choice(keys), text, value_type)

    def _some(self, triples, fraction):
        return [triple for triple in triples if self.random.random() < fraction]

    def _declarations(self):
        namespaces = self.names
        predicates = [
            (self.edge_labels, namespaces.edge_label, "edge"),
            (self.keys, namespaces.vertex_property, "vertexProperty"),
            (self.notes, namespaces.edge_property, "edgeProperty"),
            (self.notes, namespaces.meta_property, "metaProperty"),
        ]
        triples = [
            (f"<{encode(name, namespace)}>", "rdfs:subPropertyOf", f"<graph:{role}>")
            for names, namespace, role in predicates
            for name in names
        ]
        triples += [
            (label, "rdfs:subClassOf", "<graph:Vertex>")
            for label in self._class_terms()
        ]
        return self._some(triples, 0.7)

    def _class_terms(self):
        return [f"<{encode(name, self.names.vertex_label)}>" for name in self.classes]

    def _types(self):
        types = [(s, "rdf:type", c) for s in self.vertices for c in self._class_terms()]
        return self._some(
            [*types, *((s, "foreign", '"x"') for s in self.vertices)], 0.6
        )

    def _element(self, base_triple, node_triples, namespace, ids):
        """Record an element's id and return a random subset of its triples and annotations."""
        ids.append(format_quoted_triple(*base_triple))
        props = [self._pair([*self.notes, "foreign"]) for _ in range(2)]
        annotations = [
            (ids[-1], encode(prop["prop_key"], namespace), format_property_value(prop))
            for prop in props
        ]
        return self._some([base_triple, *node_triples, *annotations], 0.8)

    def _edges(self):
        for _ in range(4):
            p = encode(self.random.choice(self.edge_labels), self.names.edge_label)
            s, *targets = self.random.choices(
                self.vertices, k=self.random.choice([2, 2, 3])
            )
            node = self._node() if self.config.multi_edge else targets[0]
            node_triples = [
                (node, "rdfs:seeAlso", target)
                for target in targets
                if self.config.multi_edge
            ]
            yield from self._element(
                (s, p, node), node_triples, self.names.edge_property, self.edge_ids
            )

    def _properties(self):
        for _ in range(6):
            p = encode(self.random.choice(self.keys), self.names.vertex_property)
            num_entries = self.random.choice([0, 0, 0, 1, 1, 2])
            node = (
                self._node()
                if num_entries
                else format_property_value(self._pair(self.keys))
            )
            node_triples = [
                (node, "rdf:value", format_property_value(self._pair(self.keys)))
                for _ in range(num_entries)
            ]
            base_triple = (self.random.choice(self.vertices), p, node)
            yield from self._element(
                base_triple, node_triples, self.names.meta_property, self.property_ids
            )

    def fields(self, op):
        """Generate random fields for an `op` call. Element ids are filled in later."""
        choice = self.random.choice

        def make_properties(keys):
            return [self._pair(keys) for _ in range(choice([0, 1, 3]))] or None

        if op == "add_vertex":
            vertex = {
                "vertex_id": choice([*self.ids * 3, None]),
                "attached": make_properties(self.keys),
            }
            return vertex | {"element_label": choice(self.classes)}
        if op == "add_edge":
            endpoints = {"vertex_id": choice(self.ids), "target_id": choice(self.ids)}
            return endpoints | {
                "element_label": choice(self.edge_labels),
                "attached": make_properties(self.notes),
            }
        if op == "set_vertex_property":
            base_fields = {
                "vertex_id": choice(self.ids),
                "card": choice([None, "single", "set", "list"]),
            }
            return (
                base_fields
                | self._pair(self.keys)
                | {"attached": make_properties(self.notes)}
            )
        if "variable" in op:
            return self._pair(["x", "y"])
        return {
            "vertex_id": choice(self.ids),
            "attached": make_properties(["~x"]),
        } | self._pair(self.notes)

    def learn(self, row, node):
        """Record the id of the element that a call would create."""
        to_vertex_term = ModelGraph(config=self.config).vertex
        if row["op"] == "add_edge":
            p = encode(row["element_label"], self.names.edge_label)
            o = node if self.config.multi_edge else to_vertex_term(row["target_id"])
            self.edge_ids.append(
                format_quoted_triple(to_vertex_term(row["vertex_id"]), p, o)
            )
        elif row["op"] == "set_vertex_property":
            p = encode(row["prop_key"], self.names.vertex_property)
            o = node if row["card"] == "list" else format_property_value(row)
            self.property_ids.append(
                format_quoted_triple(to_vertex_term(row["vertex_id"]), p, o)
            )


def generate_scenario(
    seed,
    config,
    ops,
    resolve_nodes,
    num_namespaces=150,
    calls_per_namespace=50,
    seq_step=1,
    share_nodes=False,
):
    """Generate a random scenario and return (triples, calls, nodes).

    `resolve_nodes` maps each call's `seq` to the new node it will be assigned. A call's `tx_id` is
    its namespace number. With `share_nodes`, every odd-numbered namespace uses shared nodes, and
    two vertices in namespace 0 are also typed as `graph:Variables`.
    """
    rng = random.Random(seed)
    namespaces = [
        ScenarioNamespace(n, config, rng, share_nodes and n % 2 == 1)
        for n in range(num_namespaces)
    ]
    for vertex in namespaces[0].vertices[: 2 * share_nodes]:
        namespaces[0].triples.add((vertex, "rdf:type", "<graph:Variables>"))
    call_namespaces = rng.choices(namespaces, k=num_namespaces * calls_per_namespace)
    call_ops = rng.choices(ops, k=len(call_namespaces))
    calls = [
        make_call(
            index * seq_step, op, config.graph, namespace.number, **namespace.fields(op)
        )
        for index, (namespace, op) in enumerate(zip(call_namespaces, call_ops), start=1)
    ]
    nodes = resolve_nodes(calls)
    for namespace, row in zip(call_namespaces, calls):
        namespace.learn(row, nodes[row["seq"]])
    for namespace, row in zip(call_namespaces, calls):
        if "element_id" in REQUIRED_FIELDS[row["op"]]:
            is_edge = ("edge" in row["op"]) != (rng.random() < 0.05)
            row["element_id"] = rng.choice(
                namespace.edge_ids if is_edge else namespace.property_ids
            )
    return set().union(*(namespace.triples for namespace in namespaces)), calls, nodes
