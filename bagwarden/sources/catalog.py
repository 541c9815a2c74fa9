"""Registration of the history table and its views in the Spark catalog, so they can be queried by name."""

from pyspark.sql import SparkSession

from bagwarden.operators.name_views import CURRENT_MANIFEST_VIEW, FILE_OPERATIONS_VIEW
from bagwarden.schemas import RECORDS_SCHEMA
from bagwarden.sources.stored import AppendTable

VIEWS = {
    "current_manifest": CURRENT_MANIFEST_VIEW,
    "file_operations": FILE_OPERATIONS_VIEW,
}


def qualified_name(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def set_up_catalog(
    spark: SparkSession, database: str, history_path: str, table: str = "records"
) -> AppendTable:
    """Create the database, the history table at ``history_path`` and both views if they do not exist.

    Rows appended through the returned table are immediately visible in the views. Other sessions that have
    already read the table need ``REFRESH TABLE`` to see them. Catalog queries read all files currently present,
    so on object storage they may see a partially committed batch.
    """
    records_table = qualified_name(database, table)
    history = AppendTable(
        spark, history_path, RECORDS_SCHEMA, catalog_name=records_table
    )
    history.folder.make_folder()
    # Set the database location explicitly, because the default warehouse directory is local to this machine.
    location = (
        (history.folder / "_database").uri.replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)} LOCATION '{location}'"
    )
    if not spark.catalog.tableExists(records_table):
        spark.catalog.createTable(
            records_table,
            history.folder.uri,
            "parquet",
            RECORDS_SCHEMA,
            recursiveFileLookup="true",
        )
    for view, sql in VIEWS.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_name(database, view)} AS {sql.format(records=records_table)}"
        )
    return history
