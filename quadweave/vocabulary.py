"""RDF vocabulary for mapping a property graph to triples."""

from enum import Enum

# IRIs of the storage format. `rdf:`, `rdfs:` and `xsd:` names are stored in this prefixed form.
RDF_TYPE = "rdf:type"
RDF_VALUE = "rdf:value"
LANG_STRING = "rdf:langString"
SEE_ALSO = "rdfs:seeAlso"
SUB_CLASS_OF = "rdfs:subClassOf"
SUB_PROPERTY_OF = "rdfs:subPropertyOf"
XSD_PREFIX = "xsd:"
XSD_STRING = "xsd:string"
UUID_PREFIX = "urn:uuid:"
ROLE_PREFIX = "graph:"
VARIABLES_CLASS = "graph:Variables"

# Namespace IRIs that these prefixes expand to in other RDF tools.
STANDARD_PREFIXES = {
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs:": "http://www.w3.org/2000/01/rdf-schema#",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
}

DEFAULT_VERTEX_LABEL = "vertex"

# Predicates that the storage format uses to encode graph structure.
STORAGE_PREDICATES = (RDF_TYPE, RDF_VALUE, SEE_ALSO, SUB_CLASS_OF, SUB_PROPERTY_OF)


class Role(Enum):
    """The property graph role that a declaration assigns to a class or predicate."""

    VERTEX = "Vertex"
    EDGE = "edge"
    VERTEX_PROPERTY = "vertexProperty"
    EDGE_PROPERTY = "edgeProperty"
    META_PROPERTY = "metaProperty"
    VARIABLE = "variable"

    @property
    def term(self) -> str:
        """The object of this role's declaration triples, as a serialized term."""
        return f"<{ROLE_PREFIX}{self.value}>"

    @property
    def declared_by(self) -> str:
        """The predicate of this role's declaration triples."""
        return SUB_CLASS_OF if self is Role.VERTEX else SUB_PROPERTY_OF


PREDICATE_ROLES = tuple(role for role in Role if role is not Role.VERTEX)
