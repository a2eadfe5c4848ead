"""Build and maintain RDF knowledge graphs from relational databases with Spark."""

from graphlift.model import Database, ForeignKey, Table
from graphlift.session import build_session, configure

__all__ = ["Database", "ForeignKey", "Table", "build_session", "configure"]
