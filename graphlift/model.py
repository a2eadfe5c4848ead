"""A relational database represented as DataFrames with declared primary and foreign keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from graphlift.functions.iris import KeyPart, keyed_row_iri, keyless_row_iri
from graphlift.operators.frames import with_optimizer_barrier, filter_join_null_safe


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the unique ``ref_columns`` of ``ref_table``, matched by position."""

    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.columns or len(self.columns) != len(self.ref_columns):
            raise ValueError(f"{self.columns} cannot be paired with {self.ref_columns}")


@dataclass(frozen=True)
class Table:
    """A source table. Without a primary key, a row is identified by all of its values.

    Source column names are arbitrary, so derived DataFrames use positional aliases. Use
    :meth:`cell` to resolve a source column to its alias.
    """

    name: str
    rows: DataFrame
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        key_cols = {
            *self.primary_key,
            *(name for key in self.foreign_keys for name in key.columns),
        }
        if unknown := key_cols - self.types.keys():
            raise ValueError(f"table {self.name!r} has no column {sorted(unknown)}")

    @cached_property
    def types(self) -> dict[str, DataType]:
        """The data type of each column, in schema order."""
        return {field.name: field.dataType for field in self.rows.schema}

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify an entity: the primary key if any, otherwise all columns."""
        return self.primary_key or tuple(self.types)

    @cached_property
    def cells(self) -> DataFrame:
        """The source rows with columns renamed to positional aliases."""
        return self.rows.toDF(*self._aliases.values())

    @cached_property
    def iri(self) -> Column:
        """The IRI of a row in :attr:`cells`, built from its :attr:`identity` columns."""
        parts = [
            KeyPart(name, self.cell(name), self.types[name]) for name in self.identity
        ]
        return (keyed_row_iri if self.primary_key else keyless_row_iri)(
            self.name, parts
        )

    @cached_property
    def named_rows(self) -> DataFrame:
        """All rows, including duplicates, with an ``iri`` column."""
        return self.cells.withColumn("iri", self.iri)

    @cached_property
    def entities(self) -> DataFrame:
        """One row per ``iri``, with its source row count in ``source_rows``.

        Only a table without a primary key needs a shuffle. It is grouped by all columns behind an
        optimizer barrier, so that every use within a job reuses the same shuffle.
        """
        if self.primary_key:
            return self.named_rows.withColumn("source_rows", lit(1).cast("bigint"))
        counts = self.named_rows.groupBy(self.named_rows.columns).count()
        return with_optimizer_barrier(
            counts.withColumnRenamed("count", "source_rows"), [*self._aliases.values()]
        )

    @cached_property
    def distinct_rows(self) -> DataFrame:
        """The aliased columns and ``iri`` of :attr:`entities`, for jobs that read them only once.

        Without a primary key, IRIs are computed after the shuffle, because a digest can be larger
        than the row itself.
        """
        deduplicated = self.cells if self.primary_key else self.cells.distinct()
        return deduplicated.withColumn("iri", self.iri)

    def cell(self, column: str) -> Column:
        """Resolve a source column in :attr:`cells`, :attr:`named_rows` and :attr:`entities`."""
        return col(self._aliases[column])

    def restricted_to(self, selected_rows: DataFrame) -> Table:
        """Return this table filtered to the entities that match the given rows of :attr:`cells`."""
        join_keys = [self._aliases[name] for name in self.identity]
        filtered = filter_join_null_safe(
            self.cells, selected_rows, join_keys, "left_semi"
        )
        return replace(self, rows=filtered.toDF(*self.types))

    @cached_property
    def _aliases(self) -> dict[str, str]:
        return {name: f"c{position}" for position, name in enumerate(self.types)}


@dataclass(frozen=True)
class Database:
    """A collection of tables whose foreign keys all reference tables in the collection."""

    name: str
    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        if not self.tables:
            raise ValueError(f"database {self.name!r} has no tables")
        columns_by_table = {table.name: table.types.keys() for table in self}
        for table in self:
            for key in table.foreign_keys:
                if not set(key.ref_columns) <= columns_by_table.get(
                    key.ref_table, set()
                ):
                    raise ValueError(
                        f"table {table.name!r} has {key}, whose target is unknown"
                    )

    def __iter__(self) -> Iterator[Table]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> Table:
        return self._by_name[name]

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.tables[0].rows.sparkSession

    @cached_property
    def _by_name(self) -> dict[str, Table]:
        return {table.name: table for table in self}
