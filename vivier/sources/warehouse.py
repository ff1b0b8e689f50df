"""The layout of the output directory: its tables and how each is stored."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from vivier import schemas
from vivier.filesystem import glob_paths
from vivier.rules import Rules
from vivier.schemas import FLAG, TEXT, columns
from vivier.scratch import create_scratch_dir
from vivier.sources.appended import AppendOnlyTable
from vivier.sources.snapshots import SnapshotStore
from vivier.sources.versioned import VersionedTable, get_next_version_path

OFFER_BUCKET_BYTES = 256 * 1024**2


@dataclass(frozen=True)
class Warehouse:
    """All tables under one ``root``. These are the only state shared between jobs.

    ``initial_offers`` and ``initial_ledger`` seed the offer table and ledger. They are used until
    the warehouse has written its own, and are never modified. The offer table is bucketed so that
    loads do not shuffle it; the bucket count is ``offer_buckets``, or derived from the table size.
    """

    spark: SparkSession
    root: str
    initial_offers: DataFrame | None = None
    initial_ledger: DataFrame | None = None
    snapshot_format: str = "parquet"
    offer_buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> Warehouse:
        """Create a temporary warehouse that lasts as long as the Spark application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), **options)

    @property
    def bronze(self) -> AppendOnlyTable:
        """Raw records, failed responses and overridden keys, in separate ``area`` partitions."""
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/bronze",
            columns(schemas.LANDING, area=TEXT, board=TEXT, run=TEXT),
            partitions=("area", "board", "run"),
            file_format="json",
        )

    @property
    def compacted_archive(self) -> AppendOnlyTable:
        """The records of the file archive as JSON Lines, partitioned by board and day."""
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/compacted_archive",
            schemas.COMPACTED_RECORDS,
            keys=("file_path", "item_index"),
            partitions=("source", "run_date"),
            file_format="json",
        )

    def survivors(self, rules: Rules) -> AppendOnlyTable:
        """Return the table of Silver rows for all landed records that pass ``rules``."""
        path = f"{self.root}/survivors/{rules.fingerprint}"
        return AppendOnlyTable(self.spark, path, schemas.SCREENED_OFFERS)

    @property
    def silver(self) -> SnapshotStore:
        """One snapshot of screened offers per run."""
        return SnapshotStore(self.spark, f"{self.root}/silver", self.snapshot_format)

    @property
    def offers(self) -> VersionedTable:
        """The stored offers, one row per ID, from which every report is built."""
        return VersionedTable(
            self.spark,
            f"{self.root}/offers",
            schemas.OFFERS,
            key="id_offre",
            initial=self.initial_offers,
            nb_buckets=self.offer_buckets,
            bucket_bytes=OFFER_BUCKET_BYTES,
        )

    @property
    def tracked_offers(self) -> VersionedTable:
        """The offer table including each row's source lineage; all writes go through this."""
        return replace(self.offers, schema=schemas.TRACKED_OFFERS)

    @property
    def confirmations(self) -> AppendOnlyTable:
        """Loaded records that caused no change, by run. Only needed for late-arriving records."""
        schema = columns(
            id_offre=TEXT, refreshed_from=schemas.SOURCE_POSITION, run=TEXT
        )
        return AppendOnlyTable(
            self.spark, f"{self.root}/confirmations", schema, partitions=("run",)
        )

    @property
    def new_offers(self) -> AppendOnlyTable:
        """The offers inserted by each load, used to generate alerts."""
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/new_offers",
            columns(schemas.OFFERS, run=TEXT),
            keys=("id_offre",),
            partitions=("run",),
        )

    @property
    def outbox(self) -> AppendOnlyTable:
        """All generated alerts, ready to be posted and retained for retries."""
        return AppendOnlyTable(
            self.spark,
            f"{self.root}/outbox",
            schemas.OUTBOX,
            keys=("id_offre", "channel"),
        )

    @property
    def receipts(self) -> AppendOnlyTable:
        """One row per alert delivery attempt."""
        return AppendOnlyTable(self.spark, f"{self.root}/receipts", schemas.RECEIPTS)

    @property
    def ledger(self) -> VersionedTable:
        """The IDs that have been announced; ``added`` flags those from the latest update."""
        schema = columns(schemas.LEDGER, added=FLAG)
        return VersionedTable(
            self.spark, f"{self.root}/ledger", schema, "id_offre", self.initial_ledger
        )

    @property
    def screening_log(self) -> AppendOnlyTable:
        """Counts of screened and accepted records for each snapshot attempt."""
        return AppendOnlyTable(
            self.spark, f"{self.root}/logs/screening", schemas.SCREENING_COUNTS
        )

    @property
    def load_log(self) -> AppendOnlyTable:
        """Row counts of the offer table before and after each load attempt."""
        return AppendOnlyTable(
            self.spark, f"{self.root}/logs/loads", schemas.LOAD_COUNTS
        )

    def mart(self, name: str) -> VersionedTable:
        """Return the named star schema table."""
        return VersionedTable(self.spark, f"{self.root}/marts/{name}")

    def report(self, name: str) -> VersionedTable:
        """Return the named report table, which each run replaces."""
        return VersionedTable(self.spark, f"{self.root}/reports/{name}")

    def new_model_path(self, name: str) -> str:
        """Return the path for a newly fitted model; earlier versions are retained."""
        return get_next_version_path(self.spark, f"{self.root}/models/{name}")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def superseded(self) -> list[str]:
        """List the directories of superseded versions, which the warehouse's owner may expire."""
        derived_tables = [
            name
            for area in ("marts", "reports", "streamed")
            for name in glob_paths(self.spark, self.root, f"{area}/*")
        ]
        table_paths = [
            f"{self.root}/{name}" for name in ("offers", "ledger", *derived_tables)
        ]
        return [
            version_path
            for path in table_paths
            for version_path in VersionedTable(self.spark, path).superseded()
        ]
