"""Schemas of the two input tables and the eight stored tables.

Each table has a single definition that drives its read schema, merge logic, constraint checks and
database DDL.
"""

from __future__ import annotations

from dataclasses import dataclass

LAST_UPDATED_COLUMN = "last_updated_utc"


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum string length, in UTF-16 code units."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` lists the primary key columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The columns a merge updates from its source: all but the key and the update timestamp."""
        return [
            name
            for name in self.columns
            if name not in self.key and name != LAST_UPDATED_COLUMN
        ]

    @property
    def key_texts(self) -> list[str]:
        return [name for name in self.key if self.field(name).is_text]

    @property
    def stamped(self) -> bool:
        return LAST_UPDATED_COLUMN in self.columns

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def define_table(name: str, key: tuple[str, ...], /, **column_types: str) -> Table:
    """Define a table with no constraints other than its primary key."""
    return Table(
        name, key, tuple(Field(column, dtype) for column, dtype in column_types.items())
    )


def credits_type(id_type: str = "bigint") -> str:
    return f"array<struct<id: {id_type}, name: string, role: string, `join`: string, anv: string>>"


def release_type(id_type: str, year_type: str) -> str:
    """Return the DDL type of an item's ``basic_information`` struct, with the year unparsed."""
    return (
        f"struct<id: {id_type}, title: string, year: {year_type}, country: string, "
        "released: string, thumb: string, cover_image: string, resource_url: string, "
        f"artists: {credits_type(id_type)}, genres: array<string>, styles: array<string>>"
    )


API_PAGES = define_table(
    "api_pages",
    ("run_id", "page", "attempt"),
    run_id="bigint",
    page="int",
    attempt="int",
    account="string",
    fetched_at="timestamp_ntz",
    status="int",
    body="string",
)

ITEM_FEED = define_table(
    "item_feed",
    ("run_id", "page", "pos"),
    run_id="bigint",
    page="int",
    pos="int",
    account="string",
    fetched_at="timestamp_ntz",
    id="bigint",
    folder_id="bigint",
    date_added="string",
    rating="int",
    notes="string",
    basic_information=release_type("bigint", "string"),
)

# Columns, keys and string length limits of the relational model that dashboards are built on.
COLLECTION_ITEMS = Table(
    "collection_items",
    key=("collection_instance_id",),
    fields=(
        Field("collection_instance_id", "bigint", required=True),
        Field("folder_id", "bigint"),
        Field("release_id", "bigint", required=True),
        Field("date_added", "string", limit=64),
        Field("rating", "int"),
        Field("notes", "string"),
        Field(LAST_UPDATED_COLUMN, "timestamp_ntz", required=True),
    ),
)

RELEASES = Table(
    "releases",
    key=("release_id",),
    fields=(
        Field("release_id", "bigint", required=True),
        Field("title", "string", limit=512),
        Field("year", "int"),
        Field("country", "string", limit=128),
        Field("released", "string", limit=64),
        Field("thumb_url", "string", limit=1024),
        Field("cover_url", "string", limit=1024),
        Field("resource_url", "string", limit=1024),
        Field(LAST_UPDATED_COLUMN, "timestamp_ntz", required=True),
    ),
)

ARTISTS = Table(
    "artists",
    key=("artist_id",),
    fields=(
        Field("artist_id", "bigint", required=True),
        Field("name", "string", limit=512),
    ),
)

RELEASE_ARTISTS = Table(
    "release_artists",
    key=("release_id", "artist_id", "role", "anv"),
    fields=(
        Field("release_id", "bigint", required=True),
        Field("artist_id", "bigint", required=True),
        Field("role", "string", limit=256, required=True),
        Field("join_text", "string", limit=64),
        Field("anv", "string", limit=512, required=True),
    ),
)

_RELEASE_ID = Field("release_id", "bigint", required=True)
_GENRE_NAME = Field("genre_name", "string", limit=128, required=True)
_STYLE_NAME = Field("style_name", "string", limit=128, required=True)

GENRES = Table("genres", ("genre_name",), (_GENRE_NAME,))
STYLES = Table("styles", ("style_name",), (_STYLE_NAME,))
RELEASE_GENRES = Table(
    "release_genres", ("release_id", "genre_name"), (_RELEASE_ID, _GENRE_NAME)
)
RELEASE_STYLES = Table(
    "release_styles", ("release_id", "style_name"), (_RELEASE_ID, _STYLE_NAME)
)

UPDATABLE_TABLES = (COLLECTION_ITEMS, RELEASES, ARTISTS, RELEASE_ARTISTS)
STORED_TABLES = (*UPDATABLE_TABLES, GENRES, STYLES, RELEASE_GENRES, RELEASE_STYLES)


@dataclass(frozen=True)
class TagKind:
    """A tag type (genre or style) with its source array column, lookup table and bridge table."""

    name: str
    list_column: str
    column: str
    names: Table
    bridge: Table


GENRE = TagKind("genre", "genres", "genre_name", GENRES, RELEASE_GENRES)
STYLE = TagKind("style", "styles", "style_name", STYLES, RELEASE_STYLES)
TAG_KINDS = (GENRE, STYLE)

QUARANTINED_ITEMS = define_table(
    "quarantined_items",
    ITEM_FEED.key,
    run_id="bigint",
    page="int",
    pos="int",
    reason="string",
    item_json="string",
)

# Denormalized for dashboards, with one row per owned item. The list columns have no length limit.
FLAT_COLLECTION = Table(
    "flat_collection",
    key=COLLECTION_ITEMS.key,
    fields=(
        COLLECTION_ITEMS.field("collection_instance_id"),
        _RELEASE_ID,
        RELEASES.field("title"),
        RELEASES.field("year"),
        Field("artists", "string"),
        Field("genres", "string"),
        Field("styles", "string"),
        Field("date_added", "date"),
    ),
)
