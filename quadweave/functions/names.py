"""Encode vertex ids, labels and keys as IRIs, and decode them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.functions.columns import ColumnOrName, column, is_true, reusable
from quadweave.vocabulary import UUID_PREFIX

_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# Matches text whose percent escapes encode well-formed UTF-8 (the byte ranges of RFC 3629).
_UTF8_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_VALID_PERCENT_ENCODING = (
    rf"(?i)\A(?:[^%]++|%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_BYTE}"
    rf"|(?:%E0%[AB][0-9A-F]|%E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}|%ED%[89][0-9A-F]){_UTF8_CONTINUATION_BYTE}"
    rf"|(?:%F0%[9AB][0-9A-F]|%F[1-3]{_UTF8_CONTINUATION_BYTE}|%F4%8[0-9A-F]){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE})*+\z"
)


@reusable
def is_legal(name: ColumnOrName) -> Column:
    """Check that a label or key is valid: not null, not empty and not hidden (prefixed with ~)."""
    return is_true((column(name) != "") & ~column(name).startswith("~"))


@reusable
def local_name(iri: ColumnOrName) -> Column:
    """Extract the part of an IRI after the last #, falling back to the last / and then colon."""
    separator = F.when(column(iri).contains("#"), "#").when(
        column(iri).contains("/"), "/"
    )
    return F.call_function(
        "substring_index", column(iri), separator.otherwise(":"), F.lit(-1)
    )


def form_decode(text: ColumnOrName) -> Column:
    """URL-decode form-encoded text. Text with malformed or non-UTF-8 escapes is left unchanged."""
    text = column(text)
    is_decodable = ~text.contains("%") | text.rlike(_VALID_PERCENT_ENCODING)
    return F.when(is_decodable, F.try_url_decode(text)).otherwise(text)


@reusable
def encode_name(name: ColumnOrName, namespace: str) -> Column:
    """Form-encode a name and prefix it with `namespace`. An empty namespace leaves it unchanged."""
    return F.concat(F.lit(namespace), F.url_encode(name)) if namespace else column(name)


@reusable
def decode_name(iri: ColumnOrName, namespace: str) -> Column:
    """Decode a bare IRI to a name. IRIs outside `namespace` decode too, so names can collide."""
    return form_decode(local_name(iri)) if namespace else column(iri)


@reusable
def decode_resource(term: ColumnOrName, namespace: str) -> Column:
    """Return the decoded name of an IRI term, or the stored text of any other resource."""
    if not namespace:
        return terms.resource_text(term)
    decoded = decode_name(terms.iri_of(term), namespace)
    return F.when(terms.is_iri(term), decoded).otherwise(terms.resource_text(term))


@reusable
def encode_vertex_id(vertex_id: ColumnOrName, namespace: str) -> Column:
    """Encode a vertex id of any type as a bare IRI. UUIDs become case-preserving urn:uuid: IRIs."""
    id_string = column(vertex_id).cast("string")
    if not namespace:
        return id_string
    uuid_iri = F.concat(F.lit(UUID_PREFIX), id_string)
    return F.when(id_string.rlike(_UUID_PATTERN), uuid_iri).otherwise(
        encode_name(id_string, namespace)
    )


@reusable
def decode_vertex_id(term: ColumnOrName, namespace: str) -> Column:
    """Decode a vertex resource to its id. UUIDs are normalized to lower case."""
    name = decode_resource(term, namespace)
    return F.coalesce(F.lower(terms.uuid_of(term)), name) if namespace else name


def deterministic_uuid_term(purpose: str, *key_columns: ColumnOrName) -> Column:
    """Generate a deterministic urn:uuid: term for a new edge, list entry or vertex.

    The UUID is a hash of `purpose` and `key_columns` rather than a random value, so task retries
    and job reruns assign the same node to the same element.
    """
    parts = [F.coalesce(column(key).cast("string"), F.lit("")) for key in key_columns]
    digest = F.md5(F.concat_ws("\x1f", F.lit(purpose), *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", f"<{UUID_PREFIX}$1-$2-3$3-8$4-$5>"
    )
