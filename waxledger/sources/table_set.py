"""Storage-independent access to tables by name."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from waxledger import schema
from waxledger.operators.frames import union_all
from waxledger.runtime import files
from waxledger.schema import Table
from waxledger.sources.landing import LandingZone


@dataclass(frozen=True)
class TableLayout:
    """A table's storage paths: ``parts`` have disjoint keys, and ``patches`` apply in order."""

    parts: Sequence[str] = ()
    patches: Sequence[str] = ()


def _table_property(table: Table) -> property:
    return property(
        lambda self: self.read_once(table), doc=f"The rows of {table.name}."
    )


class TableSet(ABC):
    """A consistent set of tables, each read with its declared schema."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table as a DataFrame."""

    @abstractmethod
    def layout(self, table: Table) -> TableLayout:
        """Return the storage paths of a table."""

    def read_once(self, table: Table) -> DataFrame:
        """Read a table, deduplicating it if it has only key columns, as tag tables do.

        Loads never write duplicates, but other tools that append to tag tables can.
        """
        return self.read(table) if table.values else self.read(table).distinct()

    api_pages = _table_property(schema.API_PAGES)
    item_feed = _table_property(schema.ITEM_FEED)
    collection_items = _table_property(schema.COLLECTION_ITEMS)
    releases = _table_property(schema.RELEASES)
    artists = _table_property(schema.ARTISTS)
    release_artists = _table_property(schema.RELEASE_ARTISTS)
    release_genres = _table_property(schema.RELEASE_GENRES)
    release_styles = _table_property(schema.RELEASE_STYLES)

    @property
    def appearances(self) -> DataFrame:
        """Distinct ``(release_id, artist_id)`` pairs, regardless of the number of credits."""
        return self.release_artists.select("release_id", "artist_id").distinct()

    @property
    def copies_owned(self) -> DataFrame:
        """Item counts as ``(release_id, copies)``, pre-aggregated to avoid skewed join keys."""
        return self.collection_items.groupBy("release_id").agg(
            count("*").alias("copies")
        )

    @property
    def release_tags(self) -> DataFrame:
        """The union of the genre and style bridge tables, as ``(kind, release_id, tag)``."""
        return union_all(
            self.read(kind.bridge).select(
                lit(kind.name).alias("kind"),
                "release_id",
                col(kind.column).alias("tag"),
            )
            for kind in schema.TAG_KINDS
        )


@dataclass(frozen=True)
class TableFolder(TableSet):
    """A read-only folder with one ``<table>.parquet`` file or folder per table.

    The two input tables may instead be folders of JSON Lines, named ``<table>.json``.
    """

    spark: SparkSession
    location: str

    def landing(self, table: Table) -> LandingZone:
        base_path = f"{self.location}/{table.name}"
        is_input = table in (schema.API_PAGES, schema.ITEM_FEED)
        if is_input and files.exists(self.spark, f"{base_path}.json"):
            return LandingZone(f"{base_path}.json", "json")
        return LandingZone(f"{base_path}.parquet", "parquet")

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.landing(table).path)

    def layout(self, table: Table) -> TableLayout:
        return TableLayout(
            parts=[files.qualify_path(self.spark, self.landing(table).path)]
        )

    def read(self, table: Table) -> DataFrame:
        return self.landing(table).read(self.spark, table)
