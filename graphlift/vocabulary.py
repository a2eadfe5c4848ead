"""RDF namespaces, well-known terms and IRI builders for database objects.

Inside the library IRIs stay in prefixed form, as in ``rdf:type``. Only writers expand them.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

DEFAULT_BASE = "http://example.org/"
ENTITY_PREFIX = "i"

W3C_NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
    "prov": "http://www.w3.org/ns/prov#",
}

RDF_TYPE = "rdf:type"
RDFS_DOMAIN = "rdfs:domain"
RDFS_LABEL = "rdfs:label"
RDFS_RANGE = "rdfs:range"
RDFS_SUBCLASS_OF = "rdfs:subClassOf"
OWL_CLASS = "owl:Class"
OWL_SAME_AS = "owl:sameAs"

XSD_BOOLEAN = "xsd:boolean"
XSD_DATETIME = "xsd:dateTime"
XSD_DECIMAL = "xsd:decimal"
XSD_DOUBLE = "xsd:double"
XSD_INTEGER = "xsd:integer"
XSD_STRING = "xsd:string"

# Provenance properties that link an entity to the source column and table of a cell.
LITERAL_RECORD = "d:literalRecord"
USING_PREDICATE = "d:usingPred"
VALUE_IN_COLUMN = "d:valInColumn"
REFERENCED_IN_COLUMN = "d:inColumn"
COLUMN_TABLE = "d:table"

# Maps the entity and provenance prefixes used by legacy exports to their current equivalents.
LEGACY_NAMES = {"_:": f"{ENTITY_PREFIX}:", "dataset:": "d:"}
# The escape sequence some Prolog-based writers emit for a non-breaking space in a literal.
STRAY_ESCAPE = "\\240\\"

INSTANCE_GRAPH = "instance"
PROVENANCE_GRAPH = "prov"
SCHEMA_GRAPH = "schema"
CHUNKED_GRAPHS = (INSTANCE_GRAPH, PROVENANCE_GRAPH)


def common_namespaces(base: str = DEFAULT_BASE) -> dict[str, str]:
    """Return the namespaces shared by all graphs: entities (``i``), provenance (``d``) and W3C."""
    return {ENTITY_PREFIX: f"{base}instance#", "d": f"{base}dataset#", **W3C_NAMESPACES}


def database_namespaces(db_name: str, base: str = DEFAULT_BASE) -> dict[str, str]:
    """Return the common namespaces plus ``db`` for the database's ontology."""
    return {"db": f"{base}{encode_name(db_name)}#", **common_namespaces(base)}


def expand_name(iri: str, namespaces: Mapping[str, str]) -> str:
    """Expand a prefixed IRI string, or return it unchanged if the prefix is unknown."""
    prefix, colon, local_name = iri.partition(":")
    return namespaces[prefix] + local_name if colon and prefix in namespaces else iri


def encode_name(name: str) -> str:
    """Percent-encode everything but the unreserved characters of RFC 3986."""
    return quote(name, safe="")


def class_iri(table: str) -> str:
    """Return the class IRI for a table's rows."""
    return f"db:{encode_name(table)}"


def column_property(table: str, column: str) -> str:
    """Return the property IRI that links a row to its value in a column."""
    return "db:" + encode_name(f"{table}${column}")


def link_property(ref_table: str, ref_columns: Sequence[str]) -> str:
    """Return the property IRI for a foreign key. Keys with the same target share a property."""
    return "db:" + encode_name("$".join([f"fk-{ref_table}", *ref_columns]))


def row_prefix(table: str) -> str:
    """Return the IRI prefix unique to a table's rows."""
    return f"{ENTITY_PREFIX}:{encode_name(table)}/"


def column_node(db_name: str, table: str, column: str) -> str:
    """Return the IRI of a source column's node in the provenance graph."""
    return "d:" + "/".join(encode_name(name) for name in (db_name, table, column))
