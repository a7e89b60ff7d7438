"""Column functions for term text, the canonical string encoding of an RDF term.

    <iri>   _:label   "text"   "text"@lang   "text"^^<datatype>   <<s p o>>

Two terms are equal if and only if their term text is, so it serves as the join and grouping key.
The text of a quoted triple is also the id of the edge or vertex property that the triple
represents, so annotations can be matched to their owner with an equi-join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadweave.functions.columns import ColumnOrName, column, reusable
from quadweave.vocabulary import LANG_STRING, UUID_PREFIX, XSD_STRING

# Escape sequences used in literals. The backslash itself is handled separately.
_ESCAPES = {'"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _strip_delimiters(
    term: ColumnOrName, prefix_len: int, suffix_len: Column | int
) -> Column:
    return F.substr(
        term, F.lit(prefix_len + 1), F.length(term) - prefix_len - suffix_len
    )


def _literal_suffix(literal_term: ColumnOrName) -> Column:
    return F.substring_index(literal_term, '"', -1)


def escape(text: ColumnOrName) -> Column:
    """Escape text for use between the quotes of a literal."""
    escaped = _replace(text, "\\", r"\\")
    for character, sequence in _ESCAPES.items():
        escaped = _replace(escaped, character, sequence)
    return escaped


def unescape(escaped: ColumnOrName) -> Column:
    """Unescape the body of a literal. Inverse of `escape`."""
    # Swap escaped backslashes for an unused placeholder so they cannot start another escape.
    text = _replace(escaped, r"\\", r"\0")
    for character, sequence in _ESCAPES.items():
        text = _replace(text, sequence, character)
    return _replace(text, r"\0", "\\")


@reusable
def iri(bare: ColumnOrName) -> Column:
    """Format a bare IRI as term text."""
    return F.concat(F.lit("<"), bare, F.lit(">"))


@reusable
def literal(
    text: ColumnOrName, type_iri: ColumnOrName, tag: ColumnOrName | None = None
) -> Column:
    """Format a literal as term text. A language tag overrides the datatype (xsd:string if null)."""
    datatype_suffix = F.concat(F.lit("^^"), iri(type_iri))
    suffix = F.when(column(type_iri) != XSD_STRING, datatype_suffix).otherwise("")
    if tag is not None:
        suffix = F.coalesce(F.concat(F.lit("@"), tag), suffix)
    return F.concat(F.lit('"'), escape(text), F.lit('"'), suffix)


@reusable
def resource(text: ColumnOrName, term_kind: ColumnOrName) -> Column:
    """Format a stored IRI, blank node or quoted triple as term text."""
    return (
        F.when(column(term_kind) == "iri", iri(text))
        .when(column(term_kind) == "bnode", F.concat(F.lit("_:"), text))
        .otherwise(column(text))
    )


@reusable
def quoted(
    s: ColumnOrName = "s", p: ColumnOrName = "p", o: ColumnOrName = "o"
) -> Column:
    """Format a quoted triple as term text. `s` and `o` are term text and `p` is a bare IRI."""
    return F.concat(F.lit("<<"), s, F.lit(" <"), p, F.lit("> "), o, F.lit(">>"))


@reusable
def head(term: ColumnOrName) -> Column:
    """Return a term up to its first space: a whole typical resource, or a quoted triple prefix."""
    return F.substring_index(term, " ", 1)


@reusable
def graph_term(g: ColumnOrName) -> Column:
    """Convert a graph name to a non-null join key: term text, or empty for the default graph."""
    return F.coalesce(iri(g), F.lit(""))


@reusable
def graph_name(term: ColumnOrName) -> Column:
    """Return the bare graph IRI, or null for the default graph. Inverse of `graph_term`."""
    return F.when(column(term) != "", iri_of(term))


@reusable
def is_literal(term: ColumnOrName) -> Column:
    """Return whether a term is a literal."""
    return column(term).startswith('"')


@reusable
def is_quoted(term: ColumnOrName) -> Column:
    """Return whether a term is a quoted triple."""
    return column(term).startswith("<<")


@reusable
def is_iri(term: ColumnOrName) -> Column:
    """Return whether a term is an IRI."""
    return column(term).startswith("<") & ~is_quoted(term)


@reusable
def is_uuid(term: ColumnOrName) -> Column:
    """Return whether a term is a urn:uuid: IRI."""
    return column(term).startswith(f"<{UUID_PREFIX}")


@reusable
def kind(term: ColumnOrName) -> Column:
    """Classify a term as iri, bnode, literal or triple."""
    return (
        F.when(is_literal(term), "literal")
        .when(is_iri(term), "iri")
        .when(column(term).startswith("_:"), "bnode")
        .otherwise("triple")
    )


@reusable
def iri_of(term: ColumnOrName) -> Column:
    """Extract the bare IRI from a term. The term is assumed to be an IRI."""
    return _strip_delimiters(term, 1, 1)


@reusable
def uuid_of(term: ColumnOrName) -> Column:
    """Extract the UUID from a urn:uuid: IRI, or return null for any other term."""
    return F.when(is_uuid(term), _strip_delimiters(term, len(UUID_PREFIX) + 1, 1))


@reusable
def resource_text(term: ColumnOrName) -> Column:
    """Strip the IRI brackets or blank node prefix from a non-literal term."""
    return (
        F.when(is_iri(term), iri_of(term))
        .when(column(term).startswith("_:"), F.substr(term, F.lit(3)))
        .otherwise(column(term))
    )


@reusable
def literal_text(term: ColumnOrName) -> Column:
    """Return the unescaped text of a literal, or null for any other term."""
    body = _strip_delimiters(term, 1, F.length(_literal_suffix(term)) + 1)
    text = F.when(column(term).contains("\\"), unescape(body)).otherwise(body)
    return F.when(is_literal(term), text)


@reusable
def stored_text(term: ColumnOrName) -> Column:
    """Convert a term to the form stored in the `s` or `o` column of a quads table."""
    return F.coalesce(literal_text(term), resource_text(term))


@reusable
def datatype(term: ColumnOrName) -> Column:
    """Return the datatype IRI of a literal, or null for any other term."""
    suffix = _literal_suffix(term)
    suffix_type = F.when(suffix.startswith("@"), LANG_STRING).otherwise(
        _strip_delimiters(suffix, 3, 1)
    )
    return F.when(
        is_literal(term), F.when(suffix == "", XSD_STRING).otherwise(suffix_type)
    )


@reusable
def language(term: ColumnOrName) -> Column:
    """Return the language tag of a literal, or null if the term has none."""
    suffix = _literal_suffix(term)
    return F.when(is_literal(term) & suffix.startswith("@"), F.substr(suffix, F.lit(2)))
