"""Scratch warehouses and landing zones for replaying a job without modifying its real tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from waxledger.runtime.scratch import new_scratch_path
from waxledger.schema import STORED_TABLES, Table
from waxledger.sources.landing import LandingZone
from waxledger.sources.table_set import TableFolder
from waxledger.sources.warehouse import Warehouse, open_tables

# Replays use a fixed load timestamp by default, so that their results are comparable.
REPLAY_LOAD_TIME = datetime(2025, 7, 1)


def create_scratch_warehouse(
    spark: SparkSession, location: str, tables: Iterable[Table] = STORED_TABLES
) -> str:
    """Shallow-clone the tables at ``location`` into a scratch warehouse and return its path."""
    warehouse = Warehouse.open(spark, new_scratch_path(spark, "warehouse"))
    return warehouse.create(tables, like=open_tables(spark, location)).location


def get_table_landing_zone(
    spark: SparkSession, location: str, table: Table
) -> LandingZone:
    """Return a landing zone over the files of an input table in a warehouse or table folder."""
    warehouse = Warehouse.open(spark, location)
    if warehouse.has(table):
        (folder,) = warehouse.layout(table).parts
        return LandingZone(folder, "parquet")
    return TableFolder(spark, location).landing(table)


def land_table_as_json(spark: SparkSession, location: str, table: Table) -> LandingZone:
    """Copy an input table from a table folder to a scratch landing zone as JSON Lines."""
    landing_zone = LandingZone(new_scratch_path(spark, "landing"))
    landing_zone.add(TableFolder(spark, location).read(table))
    return landing_zone
