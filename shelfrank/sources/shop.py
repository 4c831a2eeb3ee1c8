"""Read job inputs from a folder with one Parquet file or folder, `NAME.parquet`, per table.

Multiple comma-separated folders are supported; each table is read from the first that contains it.
A folder may also be a warehouse, so jobs can read tables and models written by upstream jobs.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import run_concurrently
from shelfrank.sources.files import Folder, escape_glob
from shelfrank.sources.schemas import SCHEMAS, check_schema, to_ddl
from shelfrank.sources.warehouse import Table, Warehouse


class Shop:
    """Read-only access to the input tables, always with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folders = str(data_dir).split(",")

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per loaded version of a customer account."""
        return self.table("accounts")

    @cached_property
    def invoices(self) -> DataFrame:
        """One row per loaded version of an invoice."""
        return self.table("invoices")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per loaded invoice line."""
        return self.table("invoice_items")

    def has(self, name: str) -> bool:
        """Return whether the table exists in any input folder."""
        return bool(self._find(name))

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(*self._paths(name))

    def stored(self, name: str) -> Table | None:
        """Return the named warehouse table from the first folder that contains it, or None."""
        tables = (Warehouse(self.spark, folder).table(name) for folder in self.folders)
        return next((table for table in tables if table.exists()), None)

    def saved_model(self, model_type: str, name: str | None = None) -> Table | None:
        """Return the model saved as `name`, raising `FileNotFoundError` if it does not exist.

        If `name` is omitted, use the released model for `model_type`. If there is no release,
        return the model named after `model_type`, or None if that does not exist.
        """
        if name is None and (release := self.stored(f"releases/{model_type}")):
            name = release.read().first().model_name
        model_table = self.stored(f"models/{name or model_type}")
        if name and not model_table:
            raise FileNotFoundError(
                f"no model has been saved as {name} in any of {self.folders}"
            )
        return model_table

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """Read existing and newly arriving files in `NAME.parquet` as a streaming DataFrame."""
        for folder in self.folders:
            if Folder(self.spark, table_path(folder, name)).exists():
                # Use a glob pattern so that the path can be either a single file or a folder.
                return (
                    self.spark.readStream.schema(to_ddl(SCHEMAS[name]))
                    .option("maxFilesPerTrigger", max_files_per_trigger)
                    .option("maxFileAge", "36500d")
                    .parquet(table_path(escape_glob(folder), f"{{{name}}}"))
                )
        raise FileNotFoundError(f"{name}.parquet is in none of {self.folders}")

    def check(self, *names: str) -> None:
        """Raise `SchemaMismatchError` if any named table's files do not match its declared schema."""

        def check_table(name: str) -> None:
            check_schema(
                self.spark.read.parquet(*self._paths(name), mergeSchema=True), name
            )

        run_concurrently(self.spark, *(partial(check_table, name) for name in names))

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes when these tables' files are added, removed or replaced."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files = reader.load([path for name in names for path in self._paths(name)])
        return files.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    def _paths(self, name: str) -> list[str]:
        if paths := self._find(name):
            return paths
        raise FileNotFoundError(f"the table {name} is in none of {self.folders}")

    def _find(self, name: str) -> list[str]:
        for folder in self.folders:
            if Folder(self.spark, table_path(folder, name)).exists():
                return [table_path(folder, name)]
            if warehouse_paths := Warehouse(self.spark, folder).table(name).folders():
                return warehouse_paths
        return []


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within an input folder."""
    return f"{folder}/{name}.parquet"
