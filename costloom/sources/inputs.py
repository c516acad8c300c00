"""Access to the input tables in a data directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom import files
from costloom.operators.normalize import (
    Delivery,
    build_raw_bill,
    current_deliveries,
    add_delivery_metadata,
)
from costloom.sources.csv_files import read_lookup_csv
from costloom.sources.schemas import INPUT_TABLES


class Inputs:
    """Reads `<data_dir>/<table>.parquet`, which may be a single file or a directory.

    The two manually maintained lookups may be provided as `<table>.csv` instead. A table stored elsewhere, such as
    in a catalog, can be passed as a DataFrame in a keyword argument named after the table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **tables: DataFrame):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.given = tables

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @cached_property
    def export(self) -> DataFrame:
        """All records from all deliveries. Summing them counts restated charges more than once."""
        return self.table("billing_export")

    @cached_property
    def deliveries(self) -> DataFrame:
        return add_delivery_metadata(self.table("export_deliveries"))

    @cached_property
    def overrides(self) -> DataFrame:
        return self._lookup("resource_overrides")

    @cached_property
    def cost_centre_map(self) -> DataFrame:
        return self._lookup("cost_centre_map")

    @cached_property
    def current(self) -> list[Delivery]:
        """The current delivery of each month, oldest month first."""
        return current_deliveries(self.deliveries)

    def is_current(self) -> Column:
        """Return a predicate matching rows that belong to a current delivery."""
        return F.col("delivery_id").isin(
            [delivery.delivery_id for delivery in self.current]
        )

    def months(self, month_filter: Collection[str] | None = None) -> list[str]:
        """Return the months that have a delivery, oldest first, optionally restricted to `month_filter`."""
        return [
            month
            for _, month, _ in self.current
            if month_filter is None or month in month_filter
        ]

    def months_from(self, months: Collection[str]) -> list[str]:
        """Return all delivered months from the earliest of `months` onward, since later months can backfill tags."""
        return [
            month
            for month in self.months()
            if any(month >= start_month for start_month in months)
        ]

    def raw_bill(
        self, months: Collection[str] | None = None, export: DataFrame | None = None
    ) -> DataFrame:
        """Return the typed charges of each month's current delivery from `export`, which defaults to the export table."""
        deliveries = [
            delivery
            for delivery in self.current
            if months is None or delivery.source_month in months
        ]
        return build_raw_bill(self.export if export is None else export, deliveries)

    def newest_billed_month(self) -> str | None:
        """Return the latest month whose current delivery has a charge. The scan stops at the first match."""
        return next(
            (
                month
                for month in reversed(self.months())
                if not self.raw_bill([month]).isEmpty()
            ),
            None,
        )

    def _lookup(self, name: str) -> DataFrame:
        csv_path = f"{self.data_dir}/{name}.csv"
        is_csv = name not in self.given and files.exists(self.spark, csv_path)
        return read_lookup_csv(self.spark, csv_path) if is_csv else self.table(name)
