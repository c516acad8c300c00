"""Register calculated bills from all feeds in one store and select the best versions.

A bill is one feed's lines for a month and payer. Every publishing job registers its bills here first, so the history
can always be rebuilt from the storage root alone.
"""

from collections.abc import Collection, Mapping
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.cells import allocated_cost_aggs, sum_or_zero, map_lookup
from costloom.layout import (
    ARCHIVE,
    CALCULATED_COLUMNS,
    DERIVED_HEADERS,
    ESTIMATED,
    EXPORT,
    BILL_VERSION_KEY,
    FINAL,
    NO_DELIVERY_ID,
    OUTSIDE,
    PAYER_MONTH_KEY,
)
from costloom.operators.attribution import COST_CENTRE, deduplicate_cost_centres
from costloom.operators.lookup import Lookup
from costloom.plans.store import BillStore
from costloom.session import run_concurrently
from costloom.sources.stored import Transform

# Columns set by the calculation. A delivery's other columns are immutable, so its fingerprint can skip them.
_FINGERPRINT_COLUMNS = ("unblended_cost", "tag_project", *DERIVED_HEADERS)


class PayerScope:
    """A filter on the distinct (payer, month) keys of the given DataFrame."""

    def __init__(self, df: DataFrame):
        # Wrap the join key in a struct so that null payers also match.
        keys = df.select(
            F.struct(*PAYER_MONTH_KEY).alias("payer_month"),
            F.lit(True).alias("is_chosen"),
        ).distinct()
        self._keys = Lookup(keys, ["payer_month"])

    def __bool__(self) -> bool:
        return not self._keys.is_empty

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `is_chosen` to bill lines or catalog entries, true where the payer and month are in scope."""
        spread_by = next(
            name
            for name in ("line_id", "resource_id", "delivery_id")
            if name in df.columns
        )
        joined = self._keys.attach(
            df.withColumn("payer_month", F.struct(*PAYER_MONTH_KEY)),
            spread_by=spread_by,
        )
        return joined.drop("payer_month").withColumn(
            "is_chosen", F.isnotnull("is_chosen")
        )

    def only(self, df: DataFrame) -> DataFrame:
        return self.mark(df).where("is_chosen").drop("is_chosen")

    def without(self, df: DataFrame) -> DataFrame:
        return self.mark(df).where("NOT is_chosen").drop("is_chosen")


def register_bills(
    store: BillStore,
    lines: DataFrame,
    months: Collection[str],
    deliveries: DataFrame | None = None,
    keep_filter: Transform | None = None,
    is_restated: bool = False,
    as_csv: bool = False,
    status_by_month: Mapping[str, str] | None = None,
    replaced_versions: Collection[tuple] = (),
) -> DataFrame:
    """Write the calculated `lines` for the store's feed, register them in the catalog, and return the stored lines.

    A bill without a catalog entry is never published. Each export delivery in `deliveries` overwrites only its own
    bills, and external files overwrite those matching `status_by_month`. Archive bills overwrite all of the feed's
    bills for `months`, except those selected by `keep_filter`. Export versions in `replaced_versions` are cleared if
    they receive no lines.

    Registering a bill makes it the latest for its month and payer, unless `is_restated` is set.
    """
    lines = lines.withColumn("feed", F.lit(store.feed))
    is_in_batch = F.col("feed") == store.feed
    if store.feed == EXPORT:
        is_in_batch &= F.col("delivery_id").isin(
            [row[0] for row in deliveries.select("delivery_id").collect()]
        )
    else:
        lines = lines.withColumn("delivery_id", F.lit(NO_DELIVERY_ID).cast("long"))
    if status_by_month:
        is_in_batch &= F.col("status") == map_lookup(
            F.col("source_month"), status_by_month
        )
    if store.feed == ARCHIVE:
        replaced_versions = list(
            product(months, [ARCHIVE], [FINAL, ESTIMATED], [NO_DELIVERY_ID])
        )
    store.calculated.replace_partitions(lines, replaced_versions, keep_filter)

    stored_lines = store.calculated.read(months).where(is_in_batch)
    new_lines = lines if keep_filter and store.feed == ARCHIVE else stored_lines
    store.catalog.finish_rewrite()
    entries = _assign_filing_numbers(
        store,
        _build_catalog_entries(new_lines, store.feed, deliveries),
        months,
        is_restated,
    )
    writes = [
        partial(
            store.catalog.replace_partitions, entries, replaced_versions, keep_filter
        )
    ]
    if store.feed != OUTSIDE:
        writes.append(
            partial(
                store.lookup_uses.replace_partitions,
                _build_lookup_uses(new_lines),
                replaced_versions,
                keep_filter,
            )
        )
    if as_csv:
        writes.append(partial(store.calculated_csv.replace_partitions, stored_lines))
    run_concurrently(store.spark, *writes)
    return stored_lines


def _build_catalog_entries(
    lines: DataFrame, feed: str, deliveries: DataFrame | None
) -> DataFrame:
    """Build one catalog entry per bill, with the metrics that are checked before publishing.

    `bill_version` is a content fingerprint, used to detect whether a recalculated bill differs from the
    published one. It sums the line hashes so that duplicate lines do not cancel out.
    """
    hash_columns = (
        "line_id",
        "fill_source",
        *(_FINGERPRINT_COLUMNS if feed == EXPORT else CALCULATED_COLUMNS),
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    line_hash = F.expr(
        f"xxhash64({', '.join(f'isnull({name}), {name}' for name in hash_columns)})"
    )
    entries = lines.groupBy(*BILL_VERSION_KEY).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("unblended_cost").alias("billed_cost"),
        *allocated_cost_aggs(),
        sum_or_zero(
            F.greatest(F.abs("adjusted_cost"), F.abs("total_cost")), "double"
        ).alias("gross_cost"),
        F.xxhash64(F.sum(F.shiftright(line_hash, 8).cast("decimal(18,0)"))).alias(
            "bill_version"
        ),
        # Aggregating the cycle as a string would force a sort-based aggregation.
        F.date_format(F.max(F.col("bill_cycle").try_cast("date")), "yyyy-MM").alias(
            "bill_cycle"
        ),
    )
    if feed != EXPORT:
        return entries
    return entries.join(deliveries.select("delivery_id", "created_at"), "delivery_id")


def _assign_filing_numbers(
    store: BillStore, entries: DataFrame, months: Collection[str], is_restated: bool
) -> DataFrame:
    """Assign new entries a `filing_no` after those of other feeds. An unchanged retired bill stays retired."""
    all_entries = entries.unionByName(
        store.catalog.read(months), allowMissingColumns=True
    ).repartition("source_month")
    filing_no = F.col("filing_no")
    next_no = (
        F.zeroifnull(
            F.max(F.when(F.col("feed") != store.feed, filing_no)).over(
                Window.partitionBy(*PAYER_MONTH_KEY)
            )
        )
        + 1
    )
    existing_no = F.max(F.when(F.lit(is_restated), filing_no)).over(
        Window.partitionBy(*BILL_VERSION_KEY)
    )
    was_retired = (
        F.bool_or("is_retired")
        .over(Window.partitionBy(*BILL_VERSION_KEY, "bill_version"))
        .eqNullSafe(True)
    )
    columns = {
        "is_new": filing_no.isNull(),
        "filing_no": F.coalesce(existing_no, next_no),
        "is_retired": was_retired,
    }
    return all_entries.withColumns(columns).where("is_new")


def _build_lookup_uses(lines: DataFrame) -> DataFrame:
    """Return the lookups each bill used: cost centres by project, and `override` by resource, including misses."""
    fill_source = F.col("fill_source")
    resource_id = F.when(~fill_source.isin("own", "month"), F.col("resource_id")).alias(
        "resource_id"
    )
    override = F.when(fill_source == "override", F.col("traced_project")).alias(
        "override"
    )
    return lines.select(
        *BILL_VERSION_KEY, resource_id, override, "tag_project", *COST_CENTRE
    ).distinct()


def find_remapped_bills(
    lookup_uses: DataFrame, cost_centre_map: DataFrame
) -> DataFrame:
    """Return the registered bills in `lookup_uses`, one row for each project whose cost centre has since changed."""
    projects = lookup_uses.select(
        F.struct(*BILL_VERSION_KEY).alias("bill"),
        "tag_project",
        F.struct(*COST_CENTRE).alias("used"),
    )
    joined = Lookup(deduplicate_cost_centres(cost_centre_map), ["tag_project"]).attach(
        projects.distinct(), spread_by="bill"
    )
    return joined.where(F.col("used") != F.struct(*COST_CENTRE)).select("bill.*")


def calculation_group_keys() -> list[Column | str]:
    """Return the keys that, with the version, identify a calculation. Deliveries and external files span all payers."""
    return [
        "source_month",
        "feed",
        F.when(F.col("feed") == ARCHIVE, F.col("payer_account_id")),
    ]


def mark_best(entries: DataFrame) -> DataFrame:
    """Set `is_best` on one entry per month and payer, preferring final bills and then the latest registered.

    Only each feed's best version of a month is eligible, so a payer missing from it has no bill from that feed.
    """
    is_active = F.col("is_retired").eqNullSafe(False)
    is_final = F.col("status") == FINAL
    version_order = (
        F.isnull("is_retired"),
        F.desc(is_final),
        F.desc("created_at"),
        F.desc("delivery_id"),
    )
    feed_window = Window.partitionBy(*calculation_group_keys()).orderBy(*version_order)
    entries = entries.withColumn(
        "takes_part", is_active & (F.rank().over(feed_window) == 1)
    )
    payer_month_window = Window.partitionBy(*PAYER_MONTH_KEY).orderBy(
        F.desc("takes_part"), F.desc(is_final), F.desc("filing_no")
    )
    return entries.withColumn(
        "is_best", F.col("takes_part") & (F.row_number().over(payer_month_window) == 1)
    )
