"""Landing zones for fetched pages and decoded items, with batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waxledger.schema import Table

# A malformed line means a corrupt file, not a failed fetch, so fail fast instead of dropping it.
_READER_OPTIONS = {
    "json": {"mode": "FAILFAST", "lineSep": "\n"},
    "parquet": {},
}
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

FORMATS = tuple(_READER_OPTIONS)


@dataclass(frozen=True)
class LandingZone:
    """A folder of JSON Lines or Parquet files. Files must be added to it atomically."""

    path: str
    format: str = "json"
    files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown landing format {self.format!r}; use one of {FORMATS}"
            )

    def __str__(self) -> str:
        return self.path or ""

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all files as a batch, using the table's declared schema."""
        return spark.read.load(
            self.path, self.format, table.ddl, **_READER_OPTIONS[self.format]
        )

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Stream files as they arrive, oldest first."""
        # Use a glob pattern so that the path can be either a single file or a folder.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return spark.readStream.load(
            f"{parent}{separator}{{{name}}}",
            self.format,
            table.ddl,
            maxFilesPerTrigger=self.files_per_batch,
            **_READER_OPTIONS[self.format],
        )

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as new files, for example to replay an archive through the load jobs."""
        df.write.save(
            self.path, self.format, "append", timestampNTZFormat=_JSON_TIME_FORMAT
        )
