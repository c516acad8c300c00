"""Publish the billing history: exactly one bill per month and payer, using the final bill once available.

Publishing compares each table with the expected state in the catalog and overwrites the months that
differ. It keeps no other state, so a run interrupted at any point is completed by the next run.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import count_and_cost_aggs, sum_or_zero
from costloom.layout import (
    BILL_KEY,
    ESTIMATED,
    EXPORT,
    BILL_VERSION_KEY,
    FINAL,
    OUTSIDE,
    PAYER_MONTH_KEY,
    VERSION_COLUMNS,
)
from costloom.operators.classify import aggregate_and_classify
from costloom.operators.lookup import Lookup
from costloom.operators.period import compute_bill_periods, period_aggregates
from costloom.plans.arrivals import store_due_bills
from costloom.plans.catalog import PayerScope, calculation_group_keys, mark_best
from costloom.plans.store import BillStore
from costloom.session import run_concurrently
from costloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

_TABLES = ("history", "estimate")


class CostReconciliationError(ValueError):
    """Raised when a calculated bill does not reconcile with the amount the provider charged."""


class BillSelection:
    """The best bills among the given catalog entries, validated and compared with the published tables.

    `bills` has one row per entry, plus one for every other bill published in `months_to_compare`. If `payer_scope`
    is given, only its bills are selected. An entry without a line count is an estimate that was rejected before
    registration and is only reported. At most one row per month is collected to the driver.
    """

    def __init__(
        self,
        store: BillStore,
        entries: DataFrame,
        months_to_compare: Collection[str] = (),
        payer_scope: PayerScope | None = None,
    ):
        self.store = store
        value_columns = [
            *entries.drop(*BILL_VERSION_KEY, "bill_version").columns,
            *_TABLES,
        ]
        for table in _TABLES:
            published = (
                getattr(store, table)
                .read(months_to_compare)
                .groupBy(*BILL_VERSION_KEY, "bill_version")
            )
            entries = entries.unionByName(
                published.agg(F.count("*").alias(table)), allowMissingColumns=True
            )
        bills = entries.repartition("source_month").groupBy(
            *BILL_VERSION_KEY, "bill_version"
        )
        bills = _with_outcomes(
            mark_best(bills.agg(*[F.max(name).alias(name) for name in value_columns]))
        )
        bills = (
            bills.withColumn("is_chosen", F.lit(True))
            if payer_scope is None
            else payer_scope.mark(bills)
        )
        is_rejected = F.coalesce("line_count", *_TABLES).isNull()
        self.bills = materialize(
            bills.withColumn("is_chosen", F.col("is_chosen") | is_rejected)
        )
        best_bills = self.bills.where("is_chosen AND is_best").select(
            F.struct(*BILL_VERSION_KEY).alias("bill"), "bill_version"
        )
        self._versions, summaries = run_concurrently(
            store.spark,
            partial(Lookup, best_bills, ["bill"]),
            self._summaries().collect,
        )
        self.months = {
            summary.source_month: summary
            for summary in summaries
            if summary.versions or summary.refused
        }
        for summary in self.months.values():
            if summary.stray_cycle:
                log.warning(
                    "A bill of %s has the bill cycle %s",
                    summary.source_month,
                    summary.stray_cycle,
                )
            if summary.loss:
                raise CostReconciliationError(
                    f"A bill of {summary.source_month} allocates {summary.loss}"
                )

    def _summaries(self) -> DataFrame:
        is_best = F.col("is_best")
        version = F.struct(*VERSION_COLUMNS)
        cycle = F.coalesce("bill_cycle", F.lit("null"))
        is_held_back = F.col("outcome") == "held_back"
        return (
            self.bills.where("is_chosen")
            .groupBy("source_month")
            .agg(
                F.collect_set(F.when(is_best, version)).alias("versions"),
                F.collect_set(
                    F.when(is_held_back & ~F.col("is_retired"), version)
                ).alias("to_retire"),
                F.count_if(
                    is_held_back
                    & F.isnull("history")
                    & ~F.col("is_retired").eqNullSafe(True)
                ).alias("refused"),
                F.max(F.when(is_best & (cycle != F.col("source_month")), cycle)).alias(
                    "stray_cycle"
                ),
                F.max(F.when(is_best, F.col("loss"))).alias("loss"),
                *[
                    F.bool_or(
                        ~F.col(table).eqNullSafe(_expected_line_count(table))
                    ).alias(table)
                    for table in _TABLES
                ],
            )
        )

    def differing(self, table: str) -> list[str]:
        """Return the months where the history or estimate table differs from its best bills in version or row count."""
        return [month for month, summary in self.months.items() if summary[table]]

    def lines(
        self, months: Collection[str] | None = None, status: str | None = None
    ) -> DataFrame:
        """Read the stored lines of the best bills, optionally filtered by month or status. No other version is read."""
        selected_months = self.months if months is None else months
        versions = [
            (month, *version)
            for month in selected_months
            for version in self.months[month].versions
        ]
        stored_lines = self.store.filed_lines(
            [version for version in versions if status in (None, version[2])]
        )
        keyed_lines = stored_lines.withColumn("bill", F.struct(*BILL_VERSION_KEY))
        return (
            self._versions.attach(keyed_lines)
            .dropna(subset="bill_version")
            .drop("bill")
        )


def _expected_line_count(table: str) -> Column:
    belongs_in_table = (
        F.lit(True) if table == "history" else F.col("status") == ESTIMATED
    )
    return F.when(F.col("is_best") & belongs_in_table, F.col("line_count"))


def _with_outcomes(bills: DataFrame) -> DataFrame:
    """Add each bill's `outcome`, and a `loss` message if its allocated and billed costs do not reconcile."""
    is_best = F.col("is_best")
    payer_month_window = Window.partitionBy(*PAYER_MONTH_KEY)
    best_status = F.max(F.when(is_best, F.col("status"))).over(payer_month_window)
    is_orphaned = F.isnull("line_count") & F.coalesce(*_TABLES).isNotNull()
    outcome = (
        F.when(is_best & (F.col("history") == F.col("line_count")), "unchanged")
        .when(is_best & F.max("history").over(payer_month_window).isNull(), "added")
        .when(is_best, "replaced")
        .when(is_orphaned, F.when(best_status.isNull(), "withdrawn"))
        .when((F.col("status") == ESTIMATED) & (best_status == FINAL), "held_back")
        .otherwise("superseded")
    )
    calculation_window = Window.partitionBy(
        *calculation_group_keys(), "status", "delivery_id"
    )
    billed, gross, *allocated = (
        F.sum(cost).over(calculation_window)
        for cost in ("billed_cost", "gross_cost", "adjusted_cost", "total_cost")
    )
    exceeds_tolerance = F.greatest(
        *[F.abs(cost - billed) for cost in allocated]
    ) > 1e-6 + 1e-7 * F.nanvl(gross, F.lit(0.0))
    # Bills calculated by an external tool are exempt from reconciliation.
    loss_message = F.when(
        exceeds_tolerance & (F.col("feed") != OUTSIDE),
        F.printf(F.lit("%s and %s of %s"), *allocated, billed),
    )
    return bills.withColumns({"outcome": outcome, "loss": loss_message})


def publish(
    store: BillStore,
    entries: DataFrame,
    months: Collection[str],
    payer_scope: PayerScope | None = None,
    anew: bool = False,
) -> None:
    """Publish the best bills among the catalog `entries` for `months`, optionally limited to `payer_scope`.

    Only changed months are rewritten, unless `anew` forces a full reload. The `outcomes` table records whether each
    bill was added, replaced, reloaded, unchanged, superseded, withdrawn, or held_back because a final bill exists.
    """
    store.history.finish_rewrite(partial(write_freshness_marker, store))
    selection = BillSelection(store, entries, () if anew else months, payer_scope)
    keep_filter = None if payer_scope is None else payer_scope.without

    def sync_table(table: str, status: str | None) -> None:
        if changed_months := (
            list(selection.months) if anew else selection.differing(table)
        ):
            getattr(store, table).replace_partitions(
                selection.lines(changed_months, status), changed_months, keep_filter
            )

    outcomes = selection.bills.where("is_chosen").dropna(subset="outcome")
    outcomes = outcomes.replace("added", "reloaded", "outcome") if anew else outcomes
    run_concurrently(
        store.spark,
        partial(sync_table, "history", None),
        partial(sync_table, "estimate", ESTIMATED),
        lambda: store.outcomes.replace_partitions(
            outcomes.where(F.col("source_month").isin(*selection.months))
        ),
    )
    for month, summary in sorted(selection.months.items()):
        if summary.refused:
            log.warning(
                "Held back %d estimates of %s for a final; see %s",
                summary.refused,
                month,
                store.outcomes.path,
            )
    _retire_estimates(store, selection)
    write_freshness_marker(store, selection.months)


def _retire_estimates(store: BillStore, selection: BillSelection) -> None:
    """Retire catalog estimates superseded by a final bill. No job needs them again, so they can be expired."""
    versions = [
        (month, *version)
        for month, summary in selection.months.items()
        for version in summary.to_retire
    ]
    if versions:
        entries = selection.bills.dropna(subset="line_count").where(
            store.catalog.is_in(versions)
        )
        is_retired = F.col("is_retired") | (
            F.col("is_chosen") & (F.col("outcome") == "held_back")
        )
        store.catalog.rewrite(
            versions, lambda _: entries.withColumn("is_retired", is_retired)
        )


def rebuild(store: BillStore) -> None:
    """Fully overwrite the history and estimate tables with the best registered bills across all feeds.

    Registered bills whose billing cycle differs from their source month are written to `cycle_mismatches`.
    """
    catalog = store.catalog.read()
    selection = BillSelection(store, catalog)
    lines = selection.lines()
    estimated_lines = selection.lines(status=ESTIMATED)
    mismatches = catalog.where(~F.col("bill_cycle").eqNullSafe(F.col("source_month")))
    run_concurrently(
        store.spark,
        lambda: store.history.replace(lines),
        lambda: store.estimate.replace(estimated_lines),
        lambda: store.cycle_mismatches.replace(mismatches),
    )
    write_freshness_marker(store, store.month_ends.partitions())


def refresh_history(
    store: BillStore,
    months: Collection[str] | None = None,
    deliveries: DataFrame | None = None,
) -> None:
    """Incrementally refresh the tables, rewriting only months whose published bills are stale or incomplete.

    `months` limits the refresh to those months. `deliveries` limits export bills to those delivery IDs plus any
    final bills already published. Months without a bill are left unchanged.
    """
    months = store.catalog.partitions() if months is None else months
    entries = store.catalog.read(months)
    is_export = F.col("feed") == EXPORT
    if deliveries is not None:
        invoices = store.history.read(months).where(
            is_export & (F.col("status") == FINAL)
        )
        delivery_ids = (
            deliveries.select("delivery_id")
            .union(invoices.select("delivery_id"))
            .distinct()
        )
        entries = entries.where(~is_export).unionByName(
            entries.where(is_export).join(delivery_ids, "delivery_id")
        )
    publish(store, entries, months)


def reload_month(store: BillStore, month: str, *more_months: str) -> None:
    """Force a reload of the given months from their best bills, even if the history appears up to date."""
    if months := {month, *more_months}.intersection(store.catalog.partitions()):
        publish(store, store.catalog.read(months), months, anew=True)


def delete_rows(store: BillStore, condition: Column | str) -> list[str]:
    """Delete the history rows matching `condition` and return the months that were rewritten.

    A delete interrupted at any point can be completed by rerunning it.
    """
    return store.history.delete_where(
        condition, then=partial(write_freshness_marker, store)
    )


def compute_freshness(history: DataFrame) -> DataFrame:
    """Return one row with the latest `bill_stop`, breaking ties by the lowest payer account ID."""
    bill_stops = history.where(F.isnotnull("bill_stop")).select(
        "payer_account_id", "bill_stop"
    )
    return bill_stops.orderBy(
        F.desc("bill_stop"), F.asc_nulls_last("payer_account_id")
    ).limit(1)


def write_freshness_marker(store: BillStore, changed_months: Collection[str]) -> None:
    """Publish the freshness marker. It is written last so that consumers waiting on it see complete tables.

    Only months that changed or are missing from `month_ends` are read from the history; the rest use `month_ends`.
    """
    months = {
        *changed_months,
        *set(store.history.partitions()).difference(store.month_ends.partitions()),
    }
    by_bill_stop = store.history.read(months).groupBy("source_month", "bill_stop")
    store.month_ends.replace_partitions(
        by_bill_stop.agg(F.min("payer_account_id").alias("payer_account_id")), months
    )
    store.marker.replace(compute_freshness(store.month_ends.read()))


def read_published_lines(store: BillStore) -> DataFrame:
    """Return the union of the history and estimate tables, with each line's source in `table_name`."""
    history = store.history.read().withColumn("table_name", F.lit("history"))
    return history.unionByName(
        store.estimate.read().withColumn("table_name", F.lit("estimate"))
    )


def compute_published_totals(store: BillStore) -> DataFrame:
    """Aggregate line counts and costs in the history and estimate tables by month and account."""
    return (
        read_published_lines(store)
        .groupBy(
            "table_name", "source_month", "linked_account_id", "delivery_id", "status"
        )
        .agg(
            *count_and_cost_aggs(),
            sum_or_zero("adjusted_cost", "double").alias("adjusted_cost"),
        )
    )


def rebuild_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] = (),
) -> DataFrame:
    """Update every delivery's bill, rebuild both tables from all bills, and return the published totals.

    Bills that are already up to date are not recalculated, except for those in `months`.
    """
    store = BillStore(spark, root)
    store_due_bills(Inputs(spark, data_dir), store, months)
    rebuild(store)
    return compute_published_totals(store)


def refresh_latest_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] = (),
) -> DataFrame:
    """Calculate pending bills, overwrite the months whose best bill changed, and return the published totals.

    A bill is pending if its delivery is new, its tags or cost centres have changed, or its month is in `months`.
    """
    store = BillStore(spark, root)
    store_due_bills(Inputs(spark, data_dir), store, months)
    refresh_history(store)
    return compute_published_totals(store)


def freshness_marker(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a single-row marker with the hour up to which the current deliveries are billed."""
    store = BillStore(spark, root)
    payer_groups = materialize(
        aggregate_and_classify(
            Inputs(spark, data_dir).raw_bill(),
            ["payer_account_id"],
            period_aggregates(),
        )
    )
    store.marker.replace(
        compute_freshness(
            payer_groups.join(compute_bill_periods(payer_groups), list(BILL_KEY))
        )
    )
    return store.marker.read()
