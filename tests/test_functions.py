"""Column expressions: term text, names, typed values and statement syntax."""

import datetime
import decimal
import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NullType

from quadweave.functions import containers, names, syntax, terms, values
from quadweave.sources.nquads import broken_lines, parse_statements
from tests.support import model
from tests.support.expectations import double_text
from tests.support.rows import evaluate, make_df

UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"


def random_strings(alphabet, count=2000):
    generator = random.Random(0)
    return [
        "".join(generator.choices(alphabet, k=generator.randrange(8)))
        for _ in range(count)
    ]


def test_any_text_survives_as_a_literal(spark):
    texts = random_strings('\\"\n\r\tn0r@^<>é😀')
    literal = terms.literal("x", F.lit("xsd:token"))
    results = evaluate(spark, texts, "string", literal, terms.literal_text(literal))
    assert results == [
        (model.format_literal(text, "xsd:token"), text) for text in texts
    ]


def test_terms_split_into_their_parts(spark):
    cases = {
        "<a:b>": ("iri", "a:b", None, None),
        "_:b": ("bnode", "b", None, None),
        '<<<a> <b> "c">>': ("triple", '<<<a> <b> "c">>', None, None),
        '""': ("literal", "", "xsd:string", None),
        '"\\"@x"@pt-BR': ("literal", '"@x', "rdf:langString", "pt-BR"),
        '"8"^^<xsd:int>': ("literal", "8", "xsd:int", None),
    }
    parts = [
        part("x")
        for part in (terms.kind, terms.stored_text, terms.datatype, terms.language)
    ]
    assert evaluate(spark, cases, "string", *parts) == list(cases.values())


def test_any_name_survives_as_an_iri(spark):
    texts = random_strings("aZ9 +%*~/#:.-_\nä雲😀")
    iri = names.encode_name("x", "ns:")
    results = evaluate(spark, texts, "string", iri, names.decode_name(iri, "ns:"))
    assert results == [(model.encode(text, "ns:"), text) for text in texts]


def test_broken_escapes_leave_a_local_name_as_it_is(spark):
    pieces = (
        "% %4 %41 %+1 %c3 %A4 %C0 %80 %E0 %ED %a0 %9F %F0 %F4 %90 %BF + a # / :".split()
    )
    iris = [f"x:{text}" for text in random_strings(pieces, 20_000)]
    expected = [model.decode(f"<{iri}>", "ns:") for iri in iris]
    assert evaluate(spark, iris, "string", names.decode_name("x", "ns:")) == expected


def test_only_exact_uuids_become_uuid_iris(spark):
    iri = names.encode_vertex_id("x", "v:")
    ids = [UUID, f"{UUID}\n", "1-1-1-1-1", None]
    assert evaluate(
        spark, ids, "string", iri, names.decode_vertex_id(terms.iri(iri), "v:")
    ) == [
        (f"urn:uuid:{UUID}", UUID.lower()),
        (f"v:{UUID}%0A", f"{UUID}\n"),
        ("v:1-1-1-1-1", "1-1-1-1-1"),
        (None, None),
    ]


def test_ids_of_any_type_become_text(spark):
    assert evaluate(spark, [42], "int", names.encode_vertex_id("x", "v:")) == ["v:42"]


def test_an_empty_namespace_means_whole_iris(spark):
    ids = ["http://a/b%20c+d", UUID]
    iri = names.encode_vertex_id("x", "")
    results = evaluate(
        spark, ids, "string", iri, names.decode_vertex_id(terms.iri(iri), "")
    )
    assert results == list(zip(ids, ids))


def test_fresh_nodes_are_distinct_repeatable_uuids(spark):
    nodes = evaluate(
        spark,
        [1, 2, 1],
        "int",
        names.deterministic_uuid_term("a", "x"),
        names.deterministic_uuid_term("b", "x"),
    )
    assert nodes[0] == nodes[2] and len({*nodes[0], *nodes[1]}) == 4
    assert model.UUID.fullmatch(nodes[0][0].removeprefix("<urn:uuid:")[:-1])


@pytest.mark.parametrize(
    "spark_type, samples",
    [
        ("string", ['a"\\\n', ""]),
        ("boolean", [True, False]),
        ("tinyint", [-128]),
        ("smallint", [32767]),
        ("int", [-(2**31)]),
        ("bigint", [2**63 - 1]),
        ("float", [0.5, math.inf]),
        ("double", [0.1, -math.inf, 5e-324]),
        ("decimal(12,10)", [decimal.Decimal("-1.25"), decimal.Decimal("1E-10")]),
        ("date", [datetime.date(2024, 2, 29)]),
        ("timestamp_ntz", [datetime.datetime(2025, 3, 9, 2, 30, 0, 120)]),
        (
            "interval day to second",
            [datetime.timedelta(3, 5), -datetime.timedelta(microseconds=1)],
        ),
        ("binary", [bytes(range(256)), b""]),
    ],
)
def test_typed_values_survive_as_literals(spark, spark_type, samples):
    data_type = DataType.fromDDL(spark_type)
    literals = evaluate(
        spark, [*samples, None], spark_type, values.to_typed_literal("x", data_type)
    )
    reading, _ = values.serialize_value("x", data_type)
    assert evaluate(spark, literals, "string", values.read_as("x", reading)) == [
        *samples,
        None,
    ]


def test_other_spellings_of_moments_and_spans_are_read(spark):
    texts = ["2024-01-01T12:00:00", "2024-01-01T13:30:00+01:30", "2024-13-01T12:00:00"]
    moments = [model.format_literal(text, "xsd:dateTime") for text in texts]
    noon = datetime.datetime(2024, 1, 1, 12)
    assert evaluate(spark, moments, "string", values.read_as("x", "dateTime")) == [
        noon,
        noon,
        None,
    ]
    spans = [
        model.format_literal(text, "xsd:duration") for text in ("P1DT2H3M", "P1M", "PT")
    ]
    span = datetime.timedelta(days=1, hours=2, minutes=3)
    assert evaluate(spark, spans, "string", values.read_as("x", "duration")) == [
        span,
        None,
        None,
    ]


def test_instants_and_collections_get_one_spelling(spark):
    instant = datetime.datetime(2024, 11, 3, 6, 30, tzinfo=datetime.UTC)
    for spark_type, value, expected in [
        ("timestamp", instant, '"2024-11-03T06:30:00.000000Z"^^<xsd:dateTime>'),
        ("array<string>", ["a"], '"[\\"a\\"]"'),
    ]:
        literal = values.to_typed_literal("x", DataType.fromDDL(spark_type))
        assert evaluate(spark, [value], spark_type, literal) == [expected]


def test_doubles_get_the_fewest_digits(spark):
    generator = random.Random(0)
    numbers = [struct.unpack("d", generator.randbytes(8))[0] for _ in range(5000)]
    numbers += [
        generator.random() * 10 ** generator.randint(-5, 25) for _ in range(5000)
    ]
    numbers += [2e23, 2.0**-44, 0.001, 1e7, 9999999.0, 0.0, -0.0, math.nan]
    _, text = values.serialize_value("x", DoubleType())
    assert evaluate(spark, numbers, "double", text) == list(map(double_text, numbers))


def test_unknown_types_are_refused(spark):
    with pytest.raises(TypeError, match="cannot hold"):
        values.serialize_value("x", NullType())
    with pytest.raises(ValueError, match="unknown type"):
        values.read_as("x", "colour")


VALID_STATEMENTS = {
    "<a> <p> <b>.": (None, "<a>", "p", "<b>"),
    "\t_:a-1\r<p>  _:b <g> .\r": ("g", "_:a-1", "p", "_:b"),
    '<a> <p> "x"^^<xsd:string> .': (None, "<a>", "p", '"x"'),
    '<a> <p> "<b> . #"@pt-BR <g>.': ("g", "<a>", "p", '"<b> . #"@pt-BR'),
    r'<a> <p> "\u0022\u005Cn\\u0041\uFEFF\U0001F600\u000a" .': (
        None,
        "<a>",
        "p",
        model.format_literal('"\\n\\u0041\ufeff😀\n'),
    ),
    '<< _:a <p> ">>"^^<xsd:string> >> <q> <<<a> <p> "1"^^<t>>> .': (
        None,
        '<<_:a <p> ">>">>',
        "q",
        '<<<a> <p> "1"^^<t>>>',
    ),
    '<a> <p> "'
    + "long\\t" * 200_000
    + '" .': (
        None,
        "<a>",
        "p",
        model.format_literal("long\t" * 200_000),
    ),
}
# Deliberately broken lines, made up for the test.
MALFORMED_STATEMENTS = [
    "<a> <p> <b>",
    "<a><p> <b> .",
    "<a> <p> <b> . <c>",
    "<a> <p> <b> .\n",
    "<> <p> <b> .",
    '"a" <p> <b> .',
    "<a> _:p <b> .",
    "<a> <p> <b> _:g .",
    "<a> <p> <b>^^<xsd:string> .",
    r'<a> <p> "\q" .',
    r'<a> <p> "\uD83D\uDE00" .',
    r'<a> <p> "\U00110000" .',
    "<< <<<a> <p> <b>>> <p> <b> >> <p> <b> .",
    '<a> <p> "' + "x" * 500_000,
]


def test_lines_are_parsed_skipped_or_set_aside(spark):
    lines = [
        *VALID_STATEMENTS,
        *MALFORMED_STATEMENTS,
        None,
        "",
        " \t\r",
        " # <a> <p> <b> .",
    ]
    table = make_df(
        spark, [(n, "f", line) for n, line in enumerate(lines)], "adjacency_lines"
    )
    parsed = parse_statements(table, "line_id").orderBy("line_id").drop("line_id")
    assert list(map(tuple, parsed.collect())) == list(VALID_STATEMENTS.values())
    assert [
        row.line for row in broken_lines(table).orderBy("line_id").collect()
    ] == MALFORMED_STATEMENTS


def test_standard_iris_are_abbreviated_but_not_inside_literals(spark):
    rdf, xsd = (
        "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
        "http://www.w3.org/2001/XMLSchema#",
    )
    text = model.format_literal(f'<xsd:a> <{xsd}b> " <rdf:c> <{rdf}d>')
    short = f"<<<a> <rdf:value> {text}>> <rdf:type> {text}^^<xsd:token> ."
    full = f"<<<a> <{rdf}value> {text}>> <{rdf}type> {text}^^<{xsd}token> ."
    assert evaluate(spark, [full], "string", syntax.compact_iris("x")) == [short]
    assert evaluate(spark, [short], "string", syntax.expand_iris("x")) == [full]


def test_element_ids_get_one_spelling(spark):
    ids = [
        ' << <a>\t<p> "\\u0078"^^<xsd:string> >> ',
        '<<<a> <p> "x">>',
        "<<<a> <p>>>",
        "",
        None,
    ]
    canonical = syntax.canonical_id(syntax.element_id_parts("x"))
    assert evaluate(spark, ids, "string", canonical) == [
        ids[1],
        ids[1],
        None,
        None,
        None,
    ]


def test_packed_floats_keep_every_bit(spark):
    generator = random.Random(0)
    fractions = [0, 1, (1 << 23) - 1, *(generator.getrandbits(23) for _ in range(20))]
    sizes = [
        exponent << 23 | fraction for exponent in range(255) for fraction in fractions
    ]
    packed = [struct.pack(">2I", size, size | 1 << 31) for size in [*sizes, 255 << 23]]
    vectors = [
        *(struct.unpack(">2f", both) for both in packed),
        [],
        [math.nan],
        [1.0, None],
        None,
    ]
    results = evaluate(spark, vectors, "array<float>", containers.pack_floats("x"))
    assert results == [*packed, b"", None, None, None]
