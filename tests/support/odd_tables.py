"""Small input tables, randomly generated from short lists of edge-case names and values.

All data is synthetic, including the deliberately malformed lines.
"""

import datetime
import json
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.model import REQUIRED_FIELDS, encode, format_quoted_triple, term
from tests.support.scenarios import make_call, pair

MAIN, STAGING, CATALOG, TENANT = (
    f"http://graphs.example/{name}"
    for name in ("main", "staging", "catalog", "tenant/1")
)
LIB = "http://vocab.example/lib#"
UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"
IDS = [
    "a",
    "A",
    "b c",
    "d+e",
    "ä/雲#😀",
    "*~%",
    "7",
    "",
    " a",
    UUID,
    UUID.lower(),
    "person-0",
]
TEXTS = [
    "",
    "x",
    "libx-core",
    'q"\\n\n\t\r',
    "upstream 😀",
    "> . <<",
    "Kethmar",
    "closed",
    "\uffff",
]
TYPED_VALUES = [
    *(
        ("int", text)
        for text in ("8", "+08", "500", "2016", "2020", "4294967296", " 8", "")
    ),
    *(("long", text) for text in ("8", "-1", "1719792000", "9007199254740993", "1e3")),
    *(
        ("double", text)
        for text in ("0.5", "1.", ".5e2", "NaN", "-INF", "inf", "0,5", "1d")
    ),
    *(("boolean", text) for text in ("true", "1", "0", "TRUE")),
    *(("date", text) for text in ("2024-02-29", "2023-02-29", "2024-1-1")),
    *(("base64Binary", text) for text in ("", "AP8=", "AP8")),
    ("float", "0.1"),
    ("decimal", "1.50"),
    ("uuid", UUID),
]
STORED_KEYS = "name model region tag cores memory load active installed".split()
ROLES = {
    "edgeLabel": ("edge", ["owns", "hosted_at", "backs up", "links_to", "within"]),
    "vertexProperty": ("vertexProperty", STORED_KEYS),
    "edgeProperty": ("edgeProperty", ["since", "port", "latency"]),
    "metaProperty": ("metaProperty", ["since", "source"]),
}
EDGE_LABELS = "follows follows stars stars maintains member_of depends_on tagged reports_to".split()
KEYS = (
    "name description email country license city city karma downloads suspended deprecated"
).split()
DEFAULT_TYPES = {
    **dict.fromkeys(["cores", "karma", "from", "to"], "int"),
    **dict.fromkeys(["memory", "downloads", "since"], "long"),
    **dict.fromkeys(["active", "suspended", "deprecated"], "boolean"),
    **dict.fromkeys(["load", "latency"], "double"),
    "installed": "date",
}

# Includes a cycle, and subproperties of rdf:type and rdfs:subClassOf themselves.
HIERARCHIES = [
    "Publisher rdfs:subClassOf Agent",
    "Agent rdfs:subClassOf Publisher",
    "Agent rdfs:subClassOf Concept",
    "extends rdfs:subPropertyOf cites",
    "broader rdfs:subPropertyOf rdfs:subClassOf",
    "subject rdfs:subPropertyOf rdf:type",
    "rdf:type rdfs:subPropertyOf related",
]


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.triples = []
        for graph, size in ((MAIN, 150), (STAGING, 30), (TENANT, 10), (None, 10)):
            self._property_graph(graph, size)
        self._catalog()

    def maybe(self, value, probability=0.9):
        return value if self.random.random() < probability else None

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def moment(self, start, days):
        return start + datetime.timedelta(
            microseconds=self.random.randrange(days * 86400 * 10**6)
        )

    def pair(self, key):
        default_values = [
            typed for typed in TYPED_VALUES if typed[0] == DEFAULT_TYPES.get(key)
        ]
        string_values = [(self.pick([None, "string"]), text) for text in TEXTS]
        value_type, text = self.pick(
            self.maybe(default_values or string_values, 0.7) or TYPED_VALUES
        )
        return pair(key, text, value_type)

    def pairs(self, keys):
        properties = [
            self.pair(self.pick(keys * 9 + ["~x", None]))
            for _ in range(self.pick([0, 1, 3]))
        ]
        return self.maybe([self.maybe(prop, 0.98) for prop in properties])

    def node(self):
        return (f"urn:uuid:{uuid.UUID(int=self.random.getrandbits(128))}", "iri")

    def value(self, key):
        _, value_type, text = self.pair(key).values()
        if value_type == "uuid":
            return self.pick(
                [(f"urn:uuid:{text}", "iri"), ("b0", "bnode"), ("http://x/y", "iri")]
            )
        return (
            text,
            "literal",
            value_type and f"xsd:{value_type}",
            self.maybe("en-GB", 0.05),
        )

    def add(self, graph, s, p, o, probability=0.9):
        if self.maybe(True, probability):
            self.triples.append((graph, s, p, o))
        return (format_quoted_triple(term(*s), p, term(*o)), "triple")

    def declare(self, graph, iri, role, probability=1):
        predicate = "rdfs:subClassOf" if role == "Vertex" else "rdfs:subPropertyOf"
        self.add(graph, (iri, "iri"), predicate, (f"graph:{role}", "iri"), probability)

    def named(self, kind):
        key = self.pick(ROLES[kind][1] * 4 + ["undeclared"])
        return key, encode(key, f"graph:{kind}:")

    def annotate(self, graph, subject, kind):
        for _ in range(self.pick([0, 1, 3])):
            key, predicate = self.named(kind)
            self.add(graph, subject, predicate, self.value(key))

    def _property_graph(self, graph, size):
        iris = [
            f"urn:uuid:{i}" if len(i) == 36 else encode(i, "graph:vertexId:")
            for i in IDS
        ]
        iris += [
            "http://other.example/a",
            "graph:vertexId:%zz+",
            "graph:vertexId:%FF",
            "x#y/z",
        ]
        vertices = [*((iri, "iri") for iri in iris), ("b1", "bnode")]
        classes = [
            f"graph:vertexLabel:{name}" for name in ("account", "device", "site", "a+b")
        ]
        classes.append("http://other.example/device")
        for class_iri in classes:
            self.declare(graph, class_iri, "Vertex")
        for kind, (role, keys) in ROLES.items():
            for key in keys:
                self.declare(
                    graph,
                    encode(key, f"graph:{kind}:"),
                    role,
                    1 if graph == MAIN else 0.8,
                )
        self.declare(graph, "graph:metaProperty:source", "variable")
        for vertex in vertices * 2:
            self.add(
                graph,
                vertex,
                "rdf:type",
                (self.pick([*classes, "undeclared"]), "iri"),
                0.7,
            )
        for variables_node in [
            self.node() for _ in range({TENANT: 2, STAGING: 0}.get(graph, 1))
        ]:
            self.add(graph, variables_node, "rdf:type", ("graph:Variables", "iri"), 1)
            self.add(
                graph,
                variables_node,
                "graph:metaProperty:source",
                self.value("source"),
                1,
            )
        for _ in range(size):
            node = self.maybe(self.node(), 0.95) or self.pick(vertices)
            edge = self.add(
                graph, self.pick(vertices), self.named("edgeLabel")[1], node
            )
            if node not in vertices:
                self.add(graph, node, "rdfs:seeAlso", self.pick(vertices))
            self.annotate(graph, edge, "edgeProperty")
        for _ in range(2 * size):
            key, predicate = self.named("vertexProperty")
            num_entries = self.pick([0, 0, 0, 0, 1, 2])
            node = self.node() if num_entries else self.value(key)
            for _ in range(num_entries):
                self.add(graph, node, "rdf:value", self.value(key))
            quoted_triple = self.add(graph, self.pick(vertices), predicate, node)
            self.annotate(graph, quoted_triple, "metaProperty")

    def _catalog(self):
        resources = [
            *((f"http://library.example/{n}", "iri") for n in range(20)),
            ("b2", "bnode"),
        ]
        roles = {"Vertex": "Work Concept", "edge": "author cites broader subject"}
        for role, names in (
            roles | {"vertexProperty": "title", "edgeProperty": "section"}
        ).items():
            for name in names.split():
                self.declare(CATALOG, LIB + name, role)
        for resource in resources * 2:
            label = LIB + self.pick(["Work", "Concept", "Publisher"])
            self.add(CATALOG, resource, "rdf:type", (label, "iri"))
        for _ in range(220):
            name = self.pick(
                "author author cites cites broader subject title extends".split()
            )
            target = self.maybe(self.pick(resources)) or self.value(name)
            quoted_triple = self.add(CATALOG, self.pick(resources), LIB + name, target)
            self.add(
                CATALOG,
                quoted_triple,
                LIB + self.pick(["section", "statedIn"]),
                self.value(""),
                0.5,
            )
            self.add(CATALOG, self.pick(resources), LIB + "title", quoted_triple, 0.02)

    def quads(self):
        columns = "g s s_kind p o o_kind o_dt o_lang".split()
        rows = [
            dict(zip(columns, (g, *s, p, *o, None, None)))
            for g, s, p, o in self.triples
        ]
        axioms = [
            [n if ":" in n else LIB + n for n in axiom.split()] for axiom in HIERARCHIES
        ]
        hierarchy_rows = [
            dict(zip(columns, (CATALOG, s, "iri", p, o, "iri"))) for s, p, o in axioms
        ]
        return self.with_copies(rows) + hierarchy_rows

    def quads_later(self):
        changes = [
            {"g": None},
            {"g": "http://new"},
            {"o_dt": None},
            {"o": "X"},
            *[{}] * 20,
        ]
        return [row | self.pick(changes) for row in self.quads() if self.maybe(True)]

    def catalog_mutations(self):
        resources = [f"http://library.example/{i}" for i in range(5)]
        labels = [
            LIB + name for name in ("Work", "Publisher", "cites", "extends", "title")
        ]
        rows = []
        for seq in range(400):
            op = self.pick(list(REQUIRED_FIELDS))
            endpoints = self.random.choices(resources, k=2)
            fields = self.pair(self.pick(labels[3:])) | {
                "vertex_id": self.maybe(endpoints[0]),
                "target_id": endpoints[1],
                "element_label": self.pick(
                    labels[:2] if op == "add_vertex" else labels[2:4]
                ),
                "card": self.pick(["single", "set", "list"]),
                "attached": self.pairs([LIB + "section", LIB + "title"]),
            }
            if "element_id" in REQUIRED_FIELDS[op]:
                fields["element_id"] = format_quoted_triple(
                    f"<{endpoints[0]}>", self.pick(labels[2:]), f"<{endpoints[1]}>"
                )
            rows.append(
                make_call(seq, op, CATALOG, self.random.randrange(10), **fields)
            )
        return self.with_copies(
            rows + [make_call(500 + tx, "commit", CATALOG, tx) for tx in range(9)]
        )

    def slice_roles(self):
        rows = [
            ("Publisher", "Vertex"),
            ("extends", "edge"),
            ("extends", "vertexProperty"),
        ]
        rows += [
            ("statedIn", "metaProperty"),
            ("title", "Edge"),
            ("title", "variable"),
            ("x", None),
        ]
        records = [{"iri": LIB + name, "graph_role": role} for name, role in rows]
        return self.with_copies([*records, {"iri": None, "graph_role": "edge"}])

    def respelled(self, text):
        """Return an equivalent serialization of the terms, a corrupted variant, or None."""
        replacements = [
            ("> <", ">\t <"),
            ("<<<", "<< <"),
            (">>>", "> >>"),
            ('"x"', '"\\u0078"'),
        ]
        replacements += [
            ('"x" ', '"x"^^<xsd:string> '),
            (' 😀"', ' \\U0001F600"'),
            ('\\"', "\\u0022"),
        ]
        replacements += [
            ("> <", "><"),
            ("\\t", "\\q"),
            (" .", "."),
            (" .", " . #"),
            (">>", ">"),
        ]
        for old, new in self.random.sample(replacements, 2):
            text = text.replace(old, new)
        return self.pick(
            [*[text] * 9, f" {text}\r", f"#{text}", text[:-5], "", " \t", None]
        )

    def dump_lines(self):
        lines = [
            " ".join(
                [
                    term(*s),
                    f"<{p}>",
                    term(*o),
                    *([f"<{g}>"] if self.maybe(g) else []),
                    ".",
                ]
            )
            for g, s, p, o in self.with_copies(self.random.sample(self.triples, 600))
        ]
        return [
            {
                "line_id": line_id,
                "file_name": f"part-{line_id % 3}.nq",
                "landed_at": self.moment(datetime.datetime(2026, 1, 1), 14),
                "line": self.respelled(line),
            }
            for line_id, line in enumerate(lines)
        ]

    def adjacency_lines(self):
        def make_properties(keys, **field_factories):
            pairs = [
                self.pair(self.pick(keys * 20 + ["~x"]))
                for _ in range(self.pick([0, 1, 3]))
            ]
            extra_fields = [
                {name: factory() for name, factory in field_factories.items()}
                for _ in pairs
            ]
            base_fields = [
                dict(zip(("key", "type", "value"), item.values())) for item in pairs
            ]
            return self.maybe(
                [base | extra for base, extra in zip(base_fields, extra_fields)]
            )

        def make_edge():
            return {
                "label": "a b",
                "to": self.pick([*IDS, 7, "nobody"]),
                "properties": make_properties(["k"]),
            }

        def make_line():
            properties = make_properties(
                ["k", "l m"],
                list=lambda: self.pick([True, False, None]),
                meta=lambda: make_properties(["m"]),
            )
            vertex = {
                "id": self.pick([*IDS, 7, 10**25]),
                "label": self.pick(["stop", "a b", None]),
                "properties": properties,
                "edges": [make_edge() for _ in range(self.pick([0, 2]))],
                "other": [1, {"id": None}],
            }
            faults = [
                {"id": None},
                {"id": 1.0},
                {"id": True},
                {"label": 5},
                {"label": ""},
            ]
            faults += [
                {"edges": {}},
                {"edges": [None]},
                {"edges": [{"label": "x"}]},
                {"edges": ""},
            ]
            faults += [
                {"properties": [{"key": "k", "value": v}]} for v in (None, 1, ["x"])
            ]
            faults += [{"properties": [{"key": "k", "value": "v", "list": "true"}]}]
            text = json.dumps(vertex | (self.maybe(self.pick(faults), 0.3) or {}))
            malformed = [
                text[:-1],
                f"{text} x",
                f"[{text}]",
                text.replace('"', "'"),
                "null",
                "",
                None,
            ]
            return self.maybe(text, 0.85) or self.pick(malformed)

        return [
            {"line_id": n, "file_name": "a.jsonl", "line": make_line()}
            for n in range(250)
        ]

    def element_id(self, kind):
        candidates = [
            t
            for t in self.triples
            if t[0] == MAIN and t[2].startswith(f"graph:{kind}:")
        ]
        _, s, p, o = self.pick(candidates[:40])
        return format_quoted_triple(term(*s), p, term(*o))

    def mutations(self):
        rows = []
        for seq in range(1, 700):
            op = self.pick(
                [
                    *REQUIRED_FIELDS,
                    "add_edge",
                    "add_vertex",
                    "set_vertex_property",
                    "ADD_EDGE",
                ]
            )
            if op == "remove_vertex" and self.maybe(True, 0.8):
                continue
            is_edge = "edge" in op
            kind = (
                next((name for name in ("edge", "vertex") if name in op), "meta")
                + "Property"
            )
            fields = self.pair(self.named(kind)[0]) | {
                "vertex_id": self.pick(IDS),
                "target_id": self.pick(IDS),
                "element_label": self.pick(["owns", "device", "new one"] * 3 + ["~x"]),
                "card": self.pick(["single", "set", "list"] * 3 + ["bag"]),
                "attached": self.pairs(["since", "tag"]),
            }
            graph = (
                self.pick([MAIN, STAGING, TENANT, "http://new"])
                if "variable" in op
                else MAIN
            )
            if op == "add_edge" and self.maybe(True, 0.5):
                graph = CATALOG
                endpoints = [
                    f"http://library.example/{self.random.randrange(4)}"
                    for _ in range(2)
                ]
                fields |= dict(zip(("vertex_id", "target_id"), endpoints))
                fields |= {
                    "element_label": LIB + "cites",
                    "attached": self.pairs([LIB + "section"]),
                }
            if "element_id" in REQUIRED_FIELDS.get(op, "") or self.maybe(True, 0.05):
                fields["element_id"] = self.element_id(
                    "edgeLabel" if is_edge else "vertexProperty"
                )
            fields = {name: self.maybe(value, 0.96) for name, value in fields.items()}
            rows.append(
                make_call(seq * 3, op, graph, self.random.randrange(30), **fields)
            )
        rows += [make_call(3000 + tx, "commit", MAIN, tx) for tx in range(26)]
        rows += [make_call(4000 + tx, "rollback", MAIN, tx) for tx in range(25, 28)]
        return self.with_copies(rows)

    def lookups(self):
        def sample_names(options):
            return self.maybe(
                self.random.choices([*options, None], k=self.pick([0, 2, 4])), 0.7
            )

        def make_request(request_id):
            kind = self.pick(["vertex", "vertex", "edge", "property", "value"])
            graph = self.pick([MAIN, CATALOG]) if kind == "vertex" else MAIN
            element_id = self.pick(
                [*IDS, None] if graph == MAIN else ["http://library.example/1", "b2"]
            )
            if kind in ("edge", "property"):
                quoted_triple = self.element_id(
                    "edgeLabel" if kind == "edge" else "vertexProperty"
                )
                element_id = self.respelled(quoted_triple)
            _, value_type, value_text = self.pair("name").values()
            return {
                "request_id": request_id,
                "g": graph,
                "element_kind": kind,
                "element_id": element_id,
                "direction": self.pick(["out", "in", "both", "both", "OUT", None]),
                "edge_labels": sample_names(
                    ["owns", "backs up", "undeclared", LIB + "cites"]
                ),
                "prop_keys": sample_names(
                    ["name", "tag", "since", "port", "undeclared"]
                ),
                "value_type": value_type,
                "value_text": self.maybe(value_text),
            }

        return [make_request(request_id) for request_id in range(250)]

    def member(self):
        return self.pick([*IDS, *(f"n{i}" for i in range(28))])

    def graph_vertices(self):
        labels = ["person", "package"] * 6
        labels += ["topic", "topic", "archived", "Person", None, "", "~x"]
        rows = [
            {"vertex_id": self.member(), "vertex_label": self.pick(labels)}
            for _ in range(80)
        ]
        return self.with_copies(
            [*rows, {"vertex_id": "person-0", "vertex_label": "person"}]
        )

    def graph_edges(self):
        weights = [0.0, -2.5, 0.25, 3.0, 2e23, 1e-5, float("nan"), float("inf"), None]
        # This local time falls in the daylight saving gap of some time zones.
        dst_gap_time = datetime.datetime(2025, 3, 9, 2, 30)
        rows = [
            {
                "edge_id": edge_id,
                "src": self.maybe(self.member(), 0.97),
                "edge_label": self.pick(
                    EDGE_LABELS * 3 + ["Follows", "a b", "~x", "", None]
                ),
                "dst": self.maybe(self.member(), 0.97),
                "weight": self.pick(weights),
                "created_at": self.maybe(
                    self.moment(datetime.datetime(2024, 6, 1), 700)
                )
                or self.maybe(dst_gap_time, 0.5),
                "channel": self.maybe(self.pick(TEXTS), 0.7),
            }
            for edge_id in range(600)
        ]
        return self.with_copies(rows)

    def graph_properties(self):
        rows = [
            {"prop_id": prop_id, "vertex_id": self.member()}
            | {
                name: self.maybe(value, 0.98)
                for name, value in self.pair(self.pick(KEYS)).items()
            }
            | {
                "is_list": self.pick([True, False, False, None]),
                "meta": self.pairs(["from", "to"]),
            }
            for prop_id in range(700)
        ]
        return self.with_copies(rows)

    def account_reviews(self):
        start = datetime.datetime(2026, 1, 1)
        labels = [True, False, None]
        return [
            {
                "vertex_id": vertex_id,
                "is_bot": self.pick(labels),
                "reviewed_at": self.moment(start, 14),
            }
            for vertex_id in sorted({self.member() for _ in range(60)})
        ]


def write_edge_case_tables(output_dir, seed=1):
    """Write every input table as a Parquet file in `output_dir`."""
    generator = _TableGenerator(seed)
    names = (
        "quads slice_roles dump_lines adjacency_lines mutations lookups graph_vertices"
    )
    names += (
        " graph_edges graph_properties account_reviews quads_later catalog_mutations"
    )
    for name in names.split():
        pq.write_table(
            pa.Table.from_pylist(getattr(generator, name)()),
            f"{output_dir}/{name}.parquet",
        )
    vectors = [
        [1.5, -0.0] * 20,
        [],
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf"), 1e-45],
    ]
    embeddings = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array([1, None, -3, 4, 5, 6], pa.int32()),
    }
    pq.write_table(pa.table(embeddings), f"{output_dir}/embeddings.parquet")
