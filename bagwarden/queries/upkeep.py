"""Queries for table setup and maintenance."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from bagwarden.operators.records import build_audit_records
from bagwarden.operators.runs import compute_run_totals
from bagwarden.plans.audit import append_audit, get_audit_batch_name
from bagwarden.plans.maintenance import CompactedHistory, CurrentFilesTable
from bagwarden.queries.defaults import RUN_TIME
from bagwarden.schemas import RECORDS_SCHEMA
from bagwarden.session import materialize, new_work_folder
from bagwarden.sources.catalog import VIEWS, qualified_name, set_up_catalog
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.tables import read_table, read_tables


def append_run_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the history, append a new audit, retry the append, and return the resulting totals per run."""
    records, listing = read_tables(spark, data_dir, "file_records", "bucket_objects")
    history = AppendTable(spark, new_work_folder(spark, "history"), RECORDS_SCHEMA)
    history.append(records, "initial")
    audit_records = materialize(build_audit_records(listing, run_time))
    append_audit(audit_records, history, run_time)
    retry_result = append_audit(audit_records, history, run_time)
    return compute_run_totals(history.read(), retry_result)


def set_up_history_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table and views in a new database, load it, rerun setup, and describe each object."""
    database = f"archive_{uuid.uuid4().hex}"
    path = new_work_folder(spark, "history")
    set_up_catalog(spark, database, path).append(
        read_table(spark, data_dir, "file_records"), "initial"
    )
    set_up_catalog(spark, database, path)

    def describe_object(name: str) -> DataFrame:
        df = spark.table(qualified_name(database, name))
        is_view = (
            spark.catalog.getTable(qualified_name(database, name)).tableType == "VIEW"
        )
        return df.agg(
            lit(name).alias("object_name"),
            lit("view" if is_view else "table").alias("kind"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(describe_object, ["records", *VIEWS]))


def upsert_current_manifest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the current files table, upsert a new audit into it, and return the merge action for each file."""
    records, listing = read_tables(spark, data_dir, "file_records", "bucket_objects")
    current_files = CurrentFilesTable(spark, new_work_folder(spark, "current-files"))
    current_files.load(records)
    return current_files.merge(
        build_audit_records(listing, run_time), get_audit_batch_name(run_time)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history without duplicate rows or unchanged runs, and return the compacted table."""
    records = read_table(spark, data_dir, "file_records")
    return CompactedHistory(spark, new_work_folder(spark, "compacted")).build(records)
