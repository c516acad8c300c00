"""Tables maintained by the chargeback jobs under a single storage root."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from costloom import files
from costloom.layout import (
    ARCHIVE,
    BILL_KEY,
    CALCULATED_COLUMNS,
    EXPORT,
    BILL_VERSION_KEY,
    RAW_COLUMNS,
    VERSION_COLUMNS,
    build_bill_schema,
)
from costloom.operators.attribution import COST_CENTRE, RESOURCE_KEY
from costloom.sources.csv_files import bill_csv_table
from costloom.sources.stored import StoredTable, storage_root

# Stored with `fill_source` on each registered line so that its project can be recomputed.
ATTRIBUTION_LINEAGE_COLUMNS = ("traced_project", "parent_id", "is_rounding")

_BY_MONTH = ("source_month",)
_BY_VERSION = ("source_month", *VERSION_COLUMNS)
_RAW_COLUMNS = ("line_id", *BILL_KEY, "is_rounding", *RAW_COLUMNS)
_REGISTERED_COLUMNS = (
    "line_id",
    *BILL_KEY,
    "feed",
    "status",
    "fill_source",
    *CALCULATED_COLUMNS,
)
_OVERRIDE_COLUMNS = ("entry_no", "resource_id", "project", "origin", "bucket")
_LOOKUP_USE_COLUMNS = (
    *BILL_VERSION_KEY,
    "resource_id",
    "override",
    "tag_project",
    *COST_CENTRE,
)
_FILL_COLUMNS = (*RESOURCE_KEY, "fill_project", "fill_source", "has_gaps")
_CATALOG_COLUMNS = (
    *(
        *BILL_VERSION_KEY,
        "created_at",
        "filing_no",
        "is_retired",
        "bill_cycle",
        "bill_version",
    ),
    *("line_count", "billed_cost", "adjusted_cost", "total_cost", "gross_cost"),
)


class BillStore:
    """The chargeback pipeline's tables, listed in write order.

    last_merge        write-ahead snapshot of the latest merge result, saved before the overrides are updated
    overrides         each resource's override, with its `origin` (manual list or fleet tags)
    deliveries        the creation time of each raw bill's delivery
    raw               each month's typed charges
    traced            the raw bills with missing project tags filled
    month_tags        each month's projects with their cost centre, as CSV
    calculated        the registered bills of all feeds, final or estimated
    catalog           one row per registered bill (month, payer and version), written once the bill is complete
    lookup_uses       the overrides and cost centres used to calculate each registered bill
    first_tags        each resource's first tag in each delivery, used to compute fills without scanning the lines
    bases             the inputs behind each delivery's registered bill, used to skip recalculation
    calculated_csv    the latest final and estimated bill of each month, as CSV
    restating         the months with a restatement that has started but is not yet published
    history           the best bill version for each month and payer
    estimate          the bills in the history that are still estimates
    outcomes          the outcome for each bill from the latest publish of its month
    cycle_mismatches  the bills whose last usage falls outside their month, as of the last rebuild
    month_ends        the billed-through hour of each month in the history
    marker            a single row with the billed-through hour (high-water mark) of the history

    Each `feed` has its own raw, traced and month_tags tables; those of the archive feed are prefixed with `payer_`.
    All other tables are shared.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, feed: str = EXPORT
    ):
        self.spark = spark
        self.root = storage_root(spark, root)
        self.feed = feed
        prefix = "payer_" if feed == ARCHIVE else ""
        self.overrides = self._table("overrides", _OVERRIDE_COLUMNS, ["bucket"])
        merge_columns = (
            *_OVERRIDE_COLUMNS,
            "previous_project",
            "merge_action",
            "is_changed",
        )
        self.last_merge = self._table("overrides_last_merge", merge_columns, ["bucket"])
        self.deliveries = self._table(
            "deliveries", (*BILL_KEY, "created_at"), _BY_MONTH
        )
        self.raw = self._table(f"{prefix}raw", _RAW_COLUMNS, _BY_MONTH)
        self.traced = self._table(
            f"{prefix}traced", (*_RAW_COLUMNS, "fill_source"), _BY_MONTH
        )
        self.month_tags = bill_csv_table(
            spark,
            f"{self.root}/{prefix}month_tags",
            ("tag_project", *COST_CENTRE),
            _BY_MONTH,
        )
        self.calculated = self._table(
            "calculated",
            (*_REGISTERED_COLUMNS, *ATTRIBUTION_LINEAGE_COLUMNS),
            _BY_VERSION,
        )
        self.catalog = self._table("catalog", _CATALOG_COLUMNS, _BY_VERSION)
        self.lookup_uses = self._table("lookup_uses", _LOOKUP_USE_COLUMNS, _BY_VERSION)
        self.first_tags = self._table("first_tags", _FILL_COLUMNS, BILL_KEY)
        self.bases = self._table(
            "bases", ("delivery_id", "source", "fills", "filing"), ()
        )
        self.calculated_csv = bill_csv_table(
            spark,
            f"{self.root}/calculated_csv",
            CALCULATED_COLUMNS,
            ("status", *_BY_MONTH),
            is_bulky=True,
        )
        self.restating = self._table("restating", ("feed", *_BY_MONTH), ())
        self.history = self._table(
            "history", (*_REGISTERED_COLUMNS, "bill_version"), _BY_MONTH
        )
        self.estimate = self._table(
            "estimate", (*_REGISTERED_COLUMNS, "bill_version"), _BY_MONTH
        )
        self.outcomes = self._table(
            "outcomes", (*BILL_VERSION_KEY, "outcome"), _BY_MONTH
        )
        self.cycle_mismatches = self._table(
            "cycle_mismatches", (*BILL_VERSION_KEY, "bill_cycle"), ()
        )
        self.month_ends = self._table(
            "month_ends", ("payer_account_id", "bill_stop", *_BY_MONTH), _BY_MONTH
        )
        self.marker = self._table("marker", ("payer_account_id", "bill_stop"), ())

    def of(self, feed: str) -> "BillStore":
        """Return a store for `feed` under the same storage root."""
        return BillStore(self.spark, self.root, feed)

    def filed_lines(self, versions: Collection[tuple]) -> DataFrame:
        """Read the lines for the given catalog months and versions. Raise FileNotFoundError if a partition is missing."""
        for version in versions:
            if not self.calculated.has_partition(*version):
                raise FileNotFoundError(
                    f"The catalog lists a bill of {version}, but its lines are not stored"
                )
        return self.calculated.read(versions)

    def lost_override_buckets(self) -> list[str]:
        """Return the buckets lost when a merge failed mid-swap. Their rows can be recovered from `last_merge`."""
        if not files.exists(self.spark, f"{self.last_merge.path}/_SUCCESS"):
            return []
        return [
            bucket
            for bucket in self.last_merge.partitions()
            if not self.overrides.has_partition(bucket)
        ]

    def _table(
        self, name: str, columns: Sequence[str], partition_by: Sequence[str]
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{name}", build_bill_schema(columns), partition_by
        )
