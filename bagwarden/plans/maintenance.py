"""Incrementally update the tables derived from the history, and compact the history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lag, lead, lit, when

from bagwarden.functions.columns import set_fingerprint
from bagwarden.operators.history_checks import RECORD_VALUE_COLUMNS
from bagwarden.operators.holdings import get_current_checksums
from bagwarden.operators.operations import OPERATIONS_SCHEMA, compute_run_operations
from bagwarden.operators.pruning import prefilter
from bagwarden.operators.runs import (
    get_distinct_runs,
    bag_run_window,
    with_run_sequence,
    select_run_keys,
    timelines_by_bag,
)
from bagwarden.operators.skew import lookup_join, semi_join, split_by_bloom_filter
from bagwarden.schemas import (
    BAG_KEY,
    FILE_KEY,
    LONG,
    RECORDS_SCHEMA,
    RUN_KEY,
    RUN_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.stored import AppendTable, KeyedTable
from bagwarden.sources.tables import get_table_path

CURRENT_CHECKSUMS_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    file_name=STRING,
    file_md5sum=STRING,
    fixity_date=TIMESTAMP,
)
DROPPED_RUNS_SCHEMA = build_schema(RUN_LOG_SCHEMA, records=LONG, same_as=TIMESTAMP)


class CurrentFilesTable:
    """A stored table with the MD5 of every current file. An audit replaces the rows of the bags it covers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, CURRENT_CHECKSUMS_SCHEMA, BAG_KEY)

    def load(self, records: DataFrame) -> None:
        """Run the initial load from history records. No-op if already loaded."""
        self.table.merge(get_current_checksums(records), "history")

    def merge(self, records: DataFrame, batch: str) -> DataFrame:
        """Atomically replace the rows of all bags in ``records``. Idempotent per ``batch`` name.

        Return every file present before or after the merge, with its current values and merge ``action``.
        """
        records = materialize(records)
        audited_bags = select_run_keys(records).select(*BAG_KEY).distinct()
        old_checksums = self.table.read().selectExpr(
            *FILE_KEY, "file_md5sum AS old_md5sum"
        )
        self.table.merge(get_current_checksums(records), batch, clear=audited_bags)
        action = """
            CASE WHEN audited IS NULL THEN 'untouched'
                 WHEN old_md5sum IS NULL THEN 'inserted'
                 WHEN file_md5sum IS NULL THEN 'deleted'
                 WHEN file_md5sum != old_md5sum THEN 'updated'
                 ELSE 'confirmed' END AS action
        """
        joined = old_checksums.join(self.table.read(), FILE_KEY, "full")
        flagged = lookup_join(
            joined, audited_bags.withColumn("audited", lit(True)), BAG_KEY, "left"
        )
        return flagged.selectExpr(*CURRENT_CHECKSUMS_SCHEMA.names, action)


class MaterializedOperations:
    """A history loaded in numbered batches (deliveries), with an incrementally updated file operations table.

    A delivery affects only its own runs and the run after each of them. Only those are read, recomputed and
    rewritten, even for late-arriving data; all three tables are sorted by run to allow this data skipping.
    The ``delivery`` column holds the number of the delivery that introduced the row.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.history = AppendTable(
            spark,
            get_table_path(root, "file_records"),
            RECORDS_SCHEMA,
            sort_by=[*RUN_KEY, "file_name"],
        )
        self.runs = AppendTable(
            spark,
            f"{root}/runs",
            build_schema(RUN_LOG_SCHEMA, delivery=LONG),
            sort_by=RUN_KEY,
        )
        self.operations = KeyedTable(
            spark,
            f"{root}/operations",
            build_schema(OPERATIONS_SCHEMA, delivery=LONG),
            RUN_KEY,
        )

    def apply_all(self, deliveries: Iterable[DataFrame]) -> DataFrame:
        """Apply the deliveries, numbered from 1, skipping completed ones. Return the operations."""
        for delivery_no, records in enumerate(deliveries, start=1):
            self.apply(records, delivery_no)
        return self.operations.read()

    def apply(self, records: DataFrame, delivery_no: int) -> None:
        """Apply one delivery idempotently. Delivery numbers must be strictly increasing."""
        batch = f"delivery-{delivery_no:d}"
        if self.operations.has(batch):
            return
        delivery = lit(delivery_no).cast("long")
        # On a retry this may already include the delivery, which is safe because timelines ignore duplicates.
        existing_records = self.history.read()
        # Sorted writes evaluate their input an extra time to sample it, so materialize records and operations first.
        if not self.history.finish(batch):
            self.history.append(
                materialize(records.select(*RECORDS_SCHEMA.names)), batch
            )
        batch_records = self.history.read(batch)
        self.runs.append(
            get_distinct_runs(batch_records).withColumn("delivery", delivery), batch
        )

        bags = materialize(self.runs.read(batch).select(*BAG_KEY).distinct())
        runs = materialize(self._runs_around(bags, delivery_no))
        known_runs = runs.where("known")
        adjacent_records = materialize(
            self._checksums_in(existing_records, known_runs.select(*RUN_KEY))
        )
        input_records = batch_records.select(*adjacent_records.columns).union(
            adjacent_records
        )
        new_ops = compute_run_operations(
            input_records,
            runs.drop("known"),
            own_date="affected_date",
            gather=timelines_by_bag,
        )
        new_ops = materialize(new_ops).withColumn("delivery", delivery)

        # Only runs from earlier deliveries already have rows in the table.
        existing_ops = materialize(
            self.operations.read(
                known_runs.where("affected_date IS NOT NULL").select(*RUN_KEY)
            )
        )
        merged = (
            new_ops
            if existing_ops.isEmpty()
            else self._with_earlier_delivery(new_ops, existing_ops)
        )
        self.operations.merge(
            merged, batch, clear=existing_ops.select(*RUN_KEY).distinct()
        )

    @staticmethod
    def _checksums_in(records: DataFrame, runs: DataFrame) -> DataFrame:
        """Return the files and MD5s of ``runs`` without shuffling records. May include Bloom filter false positives."""
        candidates, _ = split_by_bloom_filter(prefilter(records, runs, *RUN_KEY), runs)
        return candidates.select(*FILE_KEY, "fixity_date", "file_md5sum")

    @staticmethod
    def _with_earlier_delivery(
        new_ops: DataFrame, existing_ops: DataFrame
    ) -> DataFrame:
        """Return ``new_ops``, preserving the original ``delivery`` of rows that are also in ``existing_ops``.

        Unlike a join's hash partitioning, range partitioning colocates a bag's rows, improving shuffle compression.
        """
        combined = new_ops.unionByName(
            existing_ops.withColumnRenamed("delivery", "since"),
            allowMissingColumns=True,
        )
        return (
            combined.repartitionByRange(*RUN_KEY, "file_name")
            .withColumn(
                "since",
                F.min("since").over(Window.partitionBy(*OPERATIONS_SCHEMA.names)),
            )
            .where("delivery IS NOT NULL")
            .select(
                *OPERATIONS_SCHEMA.names,
                coalesce("since", "delivery").alias("delivery"),
            )
        )

    def _runs_around(self, bags: DataFrame, delivery_no: int) -> DataFrame:
        """Return the sequenced runs affected by a delivery, plus their immediate predecessors.

        Only affected runs have an ``affected_date``. A run is ``known`` if an earlier delivery had records for it.
        """
        window = bag_run_window()

        def any_delivered_between(start: int, end: int) -> Column:
            return bool_or("delivered").over(window.rowsBetween(start, end))

        run_deliveries = semi_join(prefilter(self.runs.read(), bags, *BAG_KEY), bags)
        runs = run_deliveries.groupBy(*RUN_KEY).agg(
            (F.max("delivery") == delivery_no).alias("delivered"),
            bool_or(col("delivery") != delivery_no).alias("known"),
        )
        return (
            with_run_sequence(runs)
            .select(
                *RUN_KEY,
                "run_no",
                "known",
                when(any_delivered_between(-1, 0), col("fixity_date")).alias(
                    "affected_date"
                ),
                when(any_delivered_between(0, 1), col("next_date")).alias("next_date"),
            )
            .where("affected_date IS NOT NULL OR next_date IS NOT NULL")
        )


class CompactedHistory:
    """A copy of a history with duplicate rows and unchanged runs removed."""

    _BATCH = "compacted"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.history = AppendTable(
            spark, get_table_path(root, "file_records"), RECORDS_SCHEMA
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", RECORDS_SCHEMA)
        self.dropped_runs = AppendTable(
            spark, f"{root}/dropped_runs", DROPPED_RUNS_SCHEMA
        )

    def build(self, records: DataFrame) -> DataFrame:
        """Write and return the compacted history, retaining each bag's first and last run and every run with changes.

        Each dropped run is logged with ``same_as`` pointing to the identical retained run, which preserves the
        audit trail and allows its records to be restored. Rows with a null run or file key are quarantined.
        """
        has_keys = " AND ".join(
            f"{name} IS NOT NULL" for name in [*FILE_KEY, "fixity_date"]
        )
        deduplicated = materialize(
            records.where(has_keys).select(*RECORDS_SCHEMA.names).distinct()
        )

        window = bag_run_window()
        is_retained = (
            ~lag("state").over(window).eqNullSafe(col("state"))
            | lead("state").over(window).isNull()
        )
        runs = materialize(
            deduplicated.groupBy(*RUN_KEY)
            .agg(set_fingerprint("file_name", *RECORD_VALUE_COLUMNS).alias("state"))
            .withColumn("kept", is_retained)
            .withColumn(
                "same_as", F.max(expr("if(kept, fixity_date, NULL)")).over(window)
            )
        )
        self.quarantine.append(records.where(f"NOT ({has_keys})"), self._BATCH)
        self.dropped_runs.append(
            runs.where("NOT kept").withColumn("records", col("state.rows")), self._BATCH
        )
        self.history.append(
            semi_join(deduplicated, runs.where("kept").select(*RUN_KEY)), self._BATCH
        )
        return self.history.read()
