"""Dashboard tables: a denormalized extract for import and pre-aggregated totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, lit, try_divide

from waxledger.functions.dates import parse_added_date
from waxledger.functions.measures import stars, known_release_year
from waxledger.operators.flatten import named_credits
from waxledger.operators.skew import join_skewed
from waxledger.runtime.scratch import new_scratch_path
from waxledger.runtime.settings import require_settings
from waxledger.schema import define_table
from waxledger.sources.warehouse import Warehouse, TableWrite, open_tables

EXTRACT = define_table(
    "dashboard_extract",
    ("collection_instance_id", "artist_id", "role", "anv", "genre_name"),
    collection_instance_id="bigint",
    release_id="bigint",
    title="string",
    year="int",
    date_added="date",
    artist_id="bigint",
    role="string",
    anv="string",
    artist="string",
    genre_name="string",
)


def run_extract(spark: SparkSession, location: str, target: str) -> str:
    """Write one row per item, credit and genre under ``target``, replacing the previous extract.

    Returns the directory containing the new extract's Parquet files. The previous extract's
    directory is left intact in case a tool is still importing it.
    """
    require_settings(location=location, target=target)
    tables = open_tables(spark, location)
    items = tables.collection_items.select(
        "collection_instance_id", "release_id", parse_added_date().alias("date_added")
    )
    credits = named_credits(tables.release_artists, tables.artists, "left")
    releases = (
        tables.releases.select("release_id", "title", "year")
        .join(tables.release_genres, "release_id", "left")
        .join(credits.withColumnRenamed("name", "artist"), "release_id", "left")
    )
    extract_df = join_skewed(
        items, releases, "release_id", spread_by=["collection_instance_id"]
    )
    committed = Warehouse.open(spark, target).commit(
        [TableWrite.replace(EXTRACT, extract_df)]
    )
    return committed.layout(EXTRACT).parts[0]


def dashboard_extract(spark: SparkSession, location: str) -> DataFrame:
    """Run ``run_extract`` against a scratch directory and return the extract.

    Items whose release has no credits or genres are kept, with nulls in those columns.
    """
    extract_path = run_extract(spark, location, new_scratch_path(spark, "extract"))
    return spark.read.schema(EXTRACT.ddl).parquet(extract_path)


def dashboard_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return item count, release count and mean rating, cubed by genre, decade and country.

    The ``by_*`` flags distinguish a subtotal from a null dimension value. An item is counted once
    per output row, so subtotals across genres are not the sum of the per-genre rows.
    """
    tables = open_tables(spark, location)
    release_stats = tables.collection_items.groupBy("release_id").agg(
        count("*").alias("item_count"),
        lit(1).alias("release_count"),
        F.sum(stars()).alias("star_total"),
        count(stars()).alias("rated_count"),
    )
    decade = known_release_year() - known_release_year() % 10
    releases = tables.releases.select("release_id", decade.alias("decade"), "country")
    enriched = release_stats.join(releases, "release_id")
    by_genre = enriched.join(tables.release_genres, "release_id", "left")
    combined = by_genre.withColumn("by_genre", lit(True)).unionByName(
        enriched.withColumn("by_genre", lit(False)), allowMissingColumns=True
    )
    genre_cols = ["by_genre", "genre_name"]
    dimensions = ["by_genre", "genre_name", "decade", "country"]
    sums = [
        F.sum(name).alias(name)
        for name in release_stats.columns
        if name != "release_id"
    ]
    grouping_sets = [
        genre_cols,
        [*genre_cols, "decade"],
        [*genre_cols, "country"],
        dimensions,
    ]
    return (
        combined.groupBy(*dimensions)
        .agg(*sums)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            *sums,
            (grouping("decade") == 0).alias("by_decade"),
            (grouping("country") == 0).alias("by_country"),
        )
        .select(
            "by_genre",
            "by_decade",
            "by_country",
            "genre_name",
            "decade",
            "country",
            "item_count",
            "release_count",
            try_divide("star_total", "rated_count").alias("avg_rating"),
        )
    )
