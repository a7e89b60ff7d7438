"""Pure-Python reference graph that applies write calls sequentially, used to verify bulk writes."""

import re
import uuid
from collections import Counter, defaultdict
from urllib.parse import quote_plus, unquote_plus

from quadweave.config import GraphConfig

UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
ESCAPES = str.maketrans(
    {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
)
REQUIRED_FIELDS = {
    "add_vertex": "",
    "add_edge": "vertex_id element_label target_id",
    "set_vertex_property": "vertex_id prop_key value_text",
    "set_edge_property": "element_id prop_key value_text",
    "remove_edge_property": "element_id prop_key value_text",
    "set_meta_property": "element_id prop_key value_text",
    "remove_meta_property": "element_id prop_key value_text",
    "remove_edge": "element_id",
    "remove_vertex_property": "element_id",
    "remove_vertex": "vertex_id",
    "set_variable": "prop_key value_text",
    "remove_variable": "prop_key",
}


def format_literal(text, datatype=None, language=None):
    suffix = f"^^<{datatype}>" if datatype not in (None, "xsd:string") else ""
    return f'"{text.translate(ESCAPES)}"' + (
        suffix if language is None else f"@{language}"
    )


def term(text, kind, datatype=None, language=None):
    if kind == "literal":
        return format_literal(text, datatype, language)
    return {"iri": f"<{text}>", "bnode": f"_:{text}"}.get(kind, text)


def format_property_value(prop):
    if prop["value_type"] == "uuid":
        return f"<urn:uuid:{prop['value_text']}>"
    return format_literal(
        prop["value_text"], prop["value_type"] and f"xsd:{prop['value_type']}"
    )


def format_quoted_triple(s, p, o):
    return f"<<{s} <{p}> {o}>>"


def encode(name, namespace):
    return (
        namespace + quote_plus(name, safe="*").replace("~", "%7E")
        if namespace
        else name
    )


def decode(resource, namespace):
    if resource.startswith("<<") or not resource.startswith("<"):
        return resource.removeprefix("_:")
    iri = resource[1:-1]
    if not namespace:
        return iri
    local_name = iri.rsplit(next((sep for sep in "#/" if sep in iri), ":"), 1)[-1]
    if re.search("%(?![0-9a-fA-F]{2})", local_name):
        return local_name
    try:
        return unquote_plus(local_name, errors="strict")
    except UnicodeDecodeError:
        return local_name


def is_valid_name(name):
    return bool(name) and not name.startswith("~")


def get_graph_triples(quads, graph):
    """Return the distinct triples of one graph from the records of a quads table."""
    return {
        (
            term(q["s"], q["s_kind"]),
            q["p"],
            term(q["o"], q["o_kind"], q["o_dt"], q["o_lang"]),
        )
        for q in quads
        if q["g"] == graph
    }


def _is_well_formed(call):
    op = call["op"]
    if op not in REQUIRED_FIELDS or any(
        call[field] is None for field in REQUIRED_FIELDS[op].split()
    ):
        return False
    creates_element = op in ("add_vertex", "add_edge", "set_vertex_property")
    attached = (call["attached"] or []) if creates_element else []
    return all(
        [
            op not in ("add_edge", "set_vertex_property") or call["element_id"] is None,
            op[:3] != "add"
            or call["element_label"] is None
            or is_valid_name(call["element_label"]),
            "prop_key" not in REQUIRED_FIELDS[op] or is_valid_name(call["prop_key"]),
            op != "set_vertex_property"
            or call["card"] in (None, "single", "set", "list"),
            *(
                p and is_valid_name(p["prop_key"]) and p["value_text"] is not None
                for p in attached
            ),
        ]
    )


def get_committed_calls(log, graph, *ops):
    """Return a graph's committed, well-formed calls from a mutation log, ordered by `seq`."""
    committed_tx_ids = {row["tx_id"] for row in log if row["op"] == "commit"}
    calls_by_seq = {
        row["seq"]: row
        for row in log
        if row["g"] == graph and row["tx_id"] in committed_tx_ids
    }
    ordered_calls = (calls_by_seq[seq] for seq in sorted(calls_by_seq))
    return [
        call
        for call in ordered_calls
        if _is_well_formed(call) and (not ops or call["op"] in ops)
    ]


class ModelGraph:
    """In-memory triple store with property graph read and write operations."""

    def __init__(self, triples=(), config=GraphConfig()):
        self.multi_edge = config.multi_edge
        self.names = config.namespaces
        self._objects = defaultdict(lambda: defaultdict(set))
        self._by_id = {}
        self.minted = set()
        for triple in triples:
            self._insert(*triple)

    def _insert(self, s, p, o):
        self._objects[s][p].add(o)
        self._by_id[format_quoted_triple(s, p, o)] = (s, p, o)

    def _delete(self, s, p, o):
        self._objects[s][p].discard(o)
        self._by_id.pop(format_quoted_triple(s, p, o), None)

    def _delete_annotated(self, s, p, o):
        for triple in [(s, p, o), *self.about(format_quoted_triple(s, p, o))]:
            self._delete(*triple)

    def _write(self, s, p, o, role, replace=False):
        for old in self.objects(s, p) if replace else ():
            self._delete(s, p, old)
        self._insert(s, p, o)
        self._insert(f"<{p}>", "rdfs:subPropertyOf", f"<graph:{role}>")

    @property
    def triples(self):
        return set(self._by_id.values())

    def objects(self, s, p):
        return sorted(self._objects[s][p])

    def about(self, s, role=None):
        triples = [
            (s, p, o) for p, objects in self._objects[s].items() for o in objects
        ]
        return [
            triple
            for triple in triples
            if role is None or self.has_role(triple[1], role)
        ]

    def has_role(self, p, role):
        return f"<graph:{role}>" in self._objects[f"<{p}>"]["rdfs:subPropertyOf"]

    def labels(self, s):
        classes = self.objects(s, "rdf:type")
        return [
            c
            for c in classes
            if "<graph:Vertex>" in self._objects[c]["rdfs:subClassOf"]
        ]

    def targets(self, s, p, o):
        candidates = self.objects(o, "rdfs:seeAlso") if self.multi_edge else [o]
        is_edge_source = self.has_role(p, "edge") and self.labels(s)
        return [
            target for target in candidates if is_edge_source and self.labels(target)
        ]

    def values(self, s, p, o):
        is_property = self.has_role(p, "vertexProperty") and self.labels(s)
        return (self.objects(o, "rdf:value") or [o]) if is_property else []

    def holders(self):
        types = (
            (s, objects.get("rdf:type", ())) for s, objects in self._objects.items()
        )
        return [s for s, classes in types if "<graph:Variables>" in classes]

    def elements(self):
        """Return (kind, element, name, value) for each visible element, using serialized terms."""
        elements = set()
        owners = {"edge": set(), "meta": set()}
        holders = self.holders()
        for s, p, o in self.triples:
            element_id, name = format_quoted_triple(s, p, o), f"<{p}>"
            elements |= {("vertex", s, label, None) for label in self.labels(s)}
            elements |= {
                ("edge", element_id, name, target) for target in self.targets(s, p, o)
            }
            elements |= {
                ("vertex_property", element_id, name, value)
                for value in self.values(s, p, o)
            }
            owners["edge"] |= {element_id for _ in self.targets(s, p, o)}
            owners["meta"] |= {element_id for _ in self.values(s, p, o)}
        property_kinds = [
            (f"{kind}_property", f"{kind}Property", ids) for kind, ids in owners.items()
        ]
        for kind, role, ids in [*property_kinds, ("variable", "variable", holders)]:
            elements |= {
                (kind, s, f"<{p}>", o)
                for owner_id in ids
                for s, p, o in self.about(owner_id, role)
            }
        return elements

    def vertex(self, vertex_id):
        if self.names.vertex_id and UUID.fullmatch(vertex_id):
            return f"<urn:uuid:{vertex_id}>"
        return f"<{encode(vertex_id, self.names.vertex_id)}>"

    def vertex_id(self, resource):
        if self.names.vertex_id and resource.startswith("<urn:uuid:"):
            return None if resource in self.minted else resource[10:-1].lower()
        return decode(resource, self.names.vertex_id)

    def run(self, calls, nodes=None):
        """Apply calls in order and return their results.

        `nodes` maps each call's `seq` to its new node and defaults to random UUID nodes.
        """
        nodes_by_seq = nodes or defaultdict(lambda: f"<urn:uuid:{uuid.uuid4()}>")
        self.minted.update(nodes_by_seq[call["seq"]] for call in calls)
        return [
            getattr(self, call["op"])(call, nodes_by_seq[call["seq"]]) for call in calls
        ]

    def _annotate(self, triple, props, role, namespace):
        for prop in props or []:
            key = encode(prop["prop_key"], namespace)
            self._write(
                format_quoted_triple(*triple),
                key,
                format_property_value(prop),
                role,
                replace=True,
            )

    def _drop_value(self, s, p, o):
        for entry in self.objects(o, "rdf:value"):
            self._delete(o, "rdf:value", entry)
        self._delete_annotated(s, p, o)

    def _is_declared(self, prop):
        return self.has_role(
            encode(prop["prop_key"], self.names.vertex_property), "vertexProperty"
        )

    def _write_value(self, s, prop, cardinality, node, was_declared):
        """Write a vertex property value. The call that first declares a key keeps existing values."""
        p = encode(prop["prop_key"], self.names.vertex_property)
        value = format_property_value(prop)
        if cardinality != "list" and was_declared:
            for old in self.objects(s, p):
                if self.objects(old, "rdf:value") or (
                    cardinality == "single" and old != value
                ):
                    self._drop_value(s, p, old)
        if cardinality == "list":
            self._insert(node, "rdf:value", value)
        triple = (s, p, node if cardinality == "list" else value)
        self._write(*triple, "vertexProperty")
        return triple

    def add_vertex(self, call, node):
        s = node if call["vertex_id"] is None else self.vertex(call["vertex_id"])
        label = (
            f"<{encode(call['element_label'] or 'vertex', self.names.vertex_label)}>"
        )
        if label in self.objects(s, "rdf:type"):
            return s, "duplicate"
        self._insert(s, "rdf:type", label)
        self._insert(label, "rdfs:subClassOf", "<graph:Vertex>")
        for prop, was_declared in [
            (p, self._is_declared(p)) for p in call["attached"] or []
        ]:
            self._write_value(s, prop, "set", None, was_declared)
        return s, "added"

    def add_edge(self, call, node):
        s = self.vertex(call["vertex_id"])
        target = self.vertex(call["target_id"])
        if not (self.labels(s) and self.labels(target)):
            return None, "no_target" if self.labels(s) else "no_source"
        p = encode(call["element_label"], self.names.edge_label)
        triple = (s, p, node if self.multi_edge else target)
        self._write(*triple, "edge")
        if self.multi_edge:
            self._insert(node, "rdfs:seeAlso", target)
        self._annotate(
            triple, call["attached"], "edgeProperty", self.names.edge_property
        )
        return triple, "added"

    def set_vertex_property(self, call, node):
        s = self.vertex(call["vertex_id"])
        if self.labels(s):
            triple = self._write_value(
                s, call, call["card"], node, self._is_declared(call)
            )
            self._annotate(
                triple, call["attached"], "metaProperty", self.names.meta_property
            )
            return triple
        return None

    def _found(self, call, is_valid):
        triple = self._by_id.get(call["element_id"])
        return triple if triple and is_valid(*triple) else None

    def set_edge_property(self, call, _):
        if triple := self._found(call, self.targets):
            self._annotate(triple, [call], "edgeProperty", self.names.edge_property)

    def set_meta_property(self, call, _):
        if triple := self._found(call, self.values):
            self._annotate(triple, [call], "metaProperty", self.names.meta_property)

    def remove_edge_property(self, call, _):
        if self._found(call, self.targets):
            key = encode(call["prop_key"], self.names.edge_property)
            self._delete(call["element_id"], key, format_property_value(call))

    def remove_meta_property(self, call, _):
        if self._found(call, self.values):
            key = encode(call["prop_key"], self.names.meta_property)
            self._delete(call["element_id"], key, format_property_value(call))

    def remove_edge(self, call, _):
        if triple := self._found(call, self.targets):
            for target in self.targets(*triple) if self.multi_edge else ():
                self._delete(triple[2], "rdfs:seeAlso", target)
            self._delete_annotated(*triple)

    def remove_vertex_property(self, call, _):
        if triple := self._found(call, self.values):
            self._drop_value(*triple)

    def remove_vertex(self, call, _):
        s = self.vertex(call["vertex_id"])
        for triple in self.about(s) if self.labels(s) else ():
            self._delete_annotated(*triple)

    def remove_variable(self, call, node):
        holders = self.holders() or [node]
        if len(holders) > 1:
            return None
        self._insert(holders[0], "rdf:type", "<graph:Variables>")
        subject_predicate = (holders[0], encode(call["prop_key"], self.names.variable))
        for old in self.objects(*subject_predicate):
            self._delete(*subject_predicate, old)
        return subject_predicate

    def set_variable(self, call, node):
        if subject_predicate := self.remove_variable(call, node):
            self._write(*subject_predicate, format_property_value(call), "variable")

    def content(self):
        """Return the expected rows of `elements_by_content` as a multiset."""
        namespaces, rows = self.names, Counter()

        def add_element_rows(kind, owner, triple, annotation_kind, role, namespace):
            rows[kind, *owner, None, None] += 1
            for _, key, value in self.about(format_quoted_triple(*triple), role):
                rows[annotation_kind, *owner, decode(f"<{key}>", namespace), value] += 1

        for triple in self.triples:
            s, p, o = triple
            if p == "rdf:type" and o in self.labels(s):
                rows[
                    "vertex",
                    self.vertex_id(s),
                    decode(o, namespaces.vertex_label),
                    *[None] * 3,
                ] += 1
            for target in self.targets(*triple):
                edge = (
                    self.vertex_id(s),
                    decode(f"<{p}>", namespaces.edge_label),
                    self.vertex_id(target),
                )
                add_element_rows(
                    "edge",
                    edge,
                    triple,
                    "edge_property",
                    "edgeProperty",
                    namespaces.edge_property,
                )
            for value in self.values(*triple):
                vertex_property = (
                    self.vertex_id(s),
                    decode(f"<{p}>", namespaces.vertex_property),
                    value,
                )
                add_element_rows(
                    "vertex_property",
                    vertex_property,
                    triple,
                    "meta_property",
                    "metaProperty",
                    namespaces.meta_property,
                )
        for holder in self.holders():
            for _, key, value in self.about(holder, "variable"):
                rows[
                    "variable",
                    None,
                    decode(f"<{key}>", namespaces.variable),
                    value,
                    None,
                    None,
                ] += 1
        return rows
