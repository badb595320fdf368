"""Stored log tables: one Parquet dataset per table inside a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainhunt import schemas

# Table name -> declared schema. Reading with the declared schema keeps types
# stable across files and lets Parquet prune columns and push filters down.
TABLE_SCHEMAS = {
    "web_logs": schemas.WEB_LOGS,
    "process_events": schemas.PROCESS_EVENTS,
    "file_events": schemas.FILE_EVENTS,
    "network_connections": schemas.NETWORK_CONNECTIONS,
    "log_messages": schemas.LOG_MESSAGES,
    "threat_intel": schemas.THREAT_INTEL,
    "ioc_hashes": schemas.IOC_HASHES,
    "request_model": schemas.REQUEST_MODEL,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (a ``name.parquet`` file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of its files, in file order.

    A table stored as a single ``name.parquet`` file is picked out of ``folder``
    with a glob filter, since file streams watch directories.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


class LogTables:
    """Lazy handles on the stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
