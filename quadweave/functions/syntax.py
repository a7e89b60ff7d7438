"""Regex-based parsing of N-Quads-star statements and element ids into term text.

Quoted triples do not nest, so the grammar is regular. Quantifiers are possessive, so matching
takes linear time and constant stack space regardless of line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadweave.functions import terms
from quadweave.functions.columns import ColumnOrName, column, is_true, reusable
from quadweave.vocabulary import STANDARD_PREFIXES, XSD_STRING

_WHITESPACE = r"[ \t\r]++"
_OPTIONAL_WHITESPACE = r"[ \t\r]*+"
_BARE_IRI = r'[^ \t\r\n<>"\\]++'
_LABEL = r"[A-Za-z0-9_-]++"
_NOT_SURROGATE = r"(?![Dd][89A-Fa-f])\p{XDigit}{4}"
_SUPPLEMENTARY_PLANE = r"(?:0[1-9A-Fa-f]|10)\p{XDigit}{4}"
_UNICODE_ESCAPE = (
    rf"\\u{_NOT_SURROGATE}|\\U00(?:00{_NOT_SURROGATE}|{_SUPPLEMENTARY_PLANE})"
)
_STRING = rf'"(?:[^"\\\n\r]++|\\[\\"nrt]|{_UNICODE_ESCAPE})*+"'
_RESOURCE = rf"<{_BARE_IRI}>|_:{_LABEL}"

# An object is captured as a single group that excludes an explicit xsd:string suffix.
_XSD_STRING_SUFFIX = rf"\^\^<{XSD_STRING}>"
_LITERAL = rf"{_STRING}(?:@{_LABEL}|(?!{_XSD_STRING_SUFFIX})\^\^<{_BARE_IRI}>)?"
_OBJECT = rf'({_RESOURCE}|{_LITERAL})(?:(?<="){_XSD_STRING_SUFFIX})?'
_QUOTED_TRIPLE = rf"<<{_OPTIONAL_WHITESPACE}({_RESOURCE}){_WHITESPACE}<({_BARE_IRI})>{_WHITESPACE}{_OBJECT}{_OPTIONAL_WHITESPACE}>>"

_ELEMENT_ID = rf"\A{_OPTIONAL_WHITESPACE}{_QUOTED_TRIPLE}{_OPTIONAL_WHITESPACE}\z"
_STATEMENT = (
    rf"\A{_OPTIONAL_WHITESPACE}(?:({_RESOURCE})|{_QUOTED_TRIPLE}){_WHITESPACE}<({_BARE_IRI})>{_WHITESPACE}(?:{_OBJECT}|{_QUOTED_TRIPLE})"
    rf"(?:{_WHITESPACE}<({_BARE_IRI})>)?{_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE}\z"
)
_BLANK_OR_COMMENT = rf"\A{_OPTIONAL_WHITESPACE}(?:#|\z)"
_OUTSIDE_LITERALS = rf'(?=(?:[^"\\]++|{_STRING})*+\z)'


def _resolve_unicode_escapes(text: Column) -> Column:
    """Decode each Unicode escape, re-escaping the character where term text requires it."""

    def resolve_token(token: Column) -> Column:
        hex_digits = F.lpad(F.substr(token, F.lit(3)), 8, "0")
        # Prepend a byte order mark so the decoder does not strip an escaped U+FEFF.
        character = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), hex_digits)), "UTF-32")
        return F.when(token.rlike(r"\A\\[uU]"), terms.escape(character)).otherwise(
            token
        )

    tokens = F.regexp_extract_all(text, F.lit(r"[^\\]++|\\u.{4}|\\U.{8}|\\."), 0)
    return F.array_join(F.transform(tokens, resolve_token), "")


def _extract_regex_groups(text: ColumnOrName, pattern: str, num_groups: int) -> Column:
    """Extract all capture groups of matching text in one pass. Groups must not contain newlines."""
    template = "\n".join(f"${group}" for group in range(1, num_groups + 1))
    joined = F.regexp_replace(text, pattern, template)
    has_unicode_escapes = column(text).contains(r"\u") | column(text).contains(r"\U")
    return F.split(
        F.when(has_unicode_escapes, _resolve_unicode_escapes(joined)).otherwise(joined),
        "\n",
    )


@reusable
def is_statement(line: ColumnOrName) -> Column:
    """Return whether a line is a valid quad statement."""
    return is_true(column(line).rlike(_STATEMENT))


@reusable
def is_broken(line: ColumnOrName) -> Column:
    """Return whether a line is malformed: not a statement, null, blank or a comment."""
    return is_true(~column(line).rlike(_BLANK_OR_COMMENT)) & ~is_statement(line)


@reusable
def statement_parts(line: ColumnOrName) -> Column:
    """Split a valid statement into the capture groups that `statement_quad` expects."""
    return _extract_regex_groups(line, _STATEMENT, 10)


@reusable
def statement_quad(parts: ColumnOrName) -> Column:
    """Build a quad struct with g and p as bare IRIs and s and o as term text."""
    groups = column(parts)

    def build_term(offset: int) -> Column:
        quoted_triple = terms.quoted(
            groups[offset + 1], groups[offset + 2], groups[offset + 3]
        )
        return F.when(groups[offset] != "", groups[offset]).otherwise(quoted_triple)

    graph = F.when(groups[9] != "", groups[9])
    return F.struct(
        graph.alias("g"),
        build_term(0).alias("s"),
        groups[4].alias("p"),
        build_term(5).alias("o"),
    )


@reusable
def is_element_id(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one quoted triple, in any form valid in a statement."""
    return is_true(column(text).rlike(_ELEMENT_ID))


@reusable
def element_id_parts(text: ColumnOrName) -> Column:
    """Parse an element id into [subject, bare predicate, object], or null if it is malformed."""
    return F.when(is_element_id(text), _extract_regex_groups(text, _ELEMENT_ID, 3))


@reusable
def canonical_id(parts: ColumnOrName) -> Column:
    """Build the canonical id used by the store from the output of `element_id_parts`."""
    groups = column(parts)
    return terms.quoted(groups[0], groups[1], groups[2])


def _replace_prefixes(line: ColumnOrName, prefixes: dict[str, str]) -> Column:
    for old, new in prefixes.items():
        line = F.regexp_replace(
            line, f"<{re.escape(old)}{_OUTSIDE_LITERALS}", f"<{new}"
        )
    return line


def compact_iris(line: ColumnOrName) -> Column:
    """Compact the RDF, RDFS and XML Schema IRIs in a line to the store's prefixed form."""
    return _replace_prefixes(
        line, {namespace: prefix for prefix, namespace in STANDARD_PREFIXES.items()}
    )


def expand_iris(line: ColumnOrName) -> Column:
    """Expand the standard prefixes in a line to full IRIs. Inverse of `compact_iris`."""
    return _replace_prefixes(line, STANDARD_PREFIXES)


def format_statement() -> Column:
    """Format the g, s, p and o columns as an N-Quads-star statement."""
    return F.concat_ws(" ", "s", terms.iri("p"), "o", terms.iri("g"), F.lit("."))
