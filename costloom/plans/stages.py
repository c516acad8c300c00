"""Pipeline stages from the export to the calculated bill.

Each `store_*` step writes one stage for the given months and leaves other months unchanged. The jobs below
them run a single stage. Each job reads its upstream stage from the store if that holds the current deliveries
for its months, and otherwise recomputes it from the export. Tags from outside the selected months are backfilled
only from the stored traced bill of the following month.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.layout import ARCHIVE, CALCULATED_COLUMNS, RAW_COLUMNS
from costloom.months import add_months
from costloom.operators import attribution
from costloom.operators.ledger import Ledger
from costloom.plans.catalog import register_bills
from costloom.plans.overrides import load_overrides
from costloom.plans.store import BillStore
from costloom.session import run_concurrently
from costloom.sources.inputs import Inputs
from costloom.sources.stored import StoredTable


def store_raw(inputs: Inputs, store: BillStore, months: Collection[str]) -> None:
    lines = inputs.raw_bill(months)
    deliveries = inputs.deliveries.where(inputs.is_current())
    run_concurrently(
        store.spark,
        lambda: store.raw.replace_partitions(lines, months),
        lambda: store.deliveries.replace_partitions(
            deliveries.where(F.col("source_month").isin(list(months)))
        ),
    )


def backfill_group_columns(store: BillStore) -> list[str]:
    """Return the columns that must match to backfill tags between bills. Archives use the delivery as a proxy for the payer."""
    return ["delivery_id"] if store.feed == ARCHIVE else []


def backfill_source_months(months: Collection[str]) -> set[str]:
    """Return the months outside `months` from which tags are directly backfilled."""
    return {add_months(month, 1) for month in months} - set(months)


def _read_anchor(store: BillStore, months: Collection[str]) -> DataFrame:
    return store.traced.read(backfill_source_months(months))


def store_traced(
    raw: DataFrame,
    overrides: DataFrame | None,
    store: BillStore,
    months: Collection[str],
    anchor: DataFrame | None = None,
) -> None:
    """Fill missing tags in `raw`, which covers `months`, and write the traced stage.

    If the month after one of them is already stored, it is used as a read-only backfill source. Pass `anchor`
    to backfill from that DataFrame instead.
    """
    anchor = _read_anchor(store, months) if anchor is None else anchor
    traced = Ledger.of(raw).trace(overrides, anchor, backfill_group_columns(store))
    store.traced.replace_partitions(traced.lines, months)


def store_month_tags(
    traced: DataFrame, inputs: Inputs, store: BillStore, months: Collection[str]
) -> None:
    tags = attribution.month_tags(traced, inputs.cost_centre_map)
    store.month_tags.replace_partitions(tags.hint("rebalance", "source_month"), months)


def calculate_stored(store: BillStore, months: Collection[str]) -> DataFrame:
    """Calculate the bills for `months` from their stored traced bills and tags."""
    traced = Ledger.for_calculation(store.traced.read(months))
    return traced.allocate(store.month_tags.read(months), with_periods=True).lines


def store_calculated(
    store: BillStore, months: Collection[str], is_restated: bool = False
) -> None:
    register_bills(
        store,
        calculate_stored(store, months),
        months,
        store.deliveries.read(months),
        is_restated=is_restated,
    )


def calculate_current(inputs: Inputs) -> DataFrame:
    """Calculate the bill for each month's current delivery directly from the export, without intermediate tables."""
    traced = Ledger.for_calculation(inputs.raw_bill()).trace(inputs.overrides)
    return traced.allocate(
        attribution.deduplicate_cost_centres(inputs.cost_centre_map), with_periods=True
    ).lines


def is_stage_current(
    table: StoredTable, inputs: Inputs, months: Collection[str]
) -> bool:
    """Return whether the stage table holds the current delivery for every month in `months`."""
    if not (months and all(map(table.has_partition, months))):
        return False
    current_rows = table.read(months).where(inputs.is_current())
    return table.partitions_of(current_rows) == sorted(months)


def _load_raw_bill(
    inputs: Inputs, store: BillStore, months: Collection[str]
) -> DataFrame:
    return (
        store.raw.read(months)
        if is_stage_current(store.raw, inputs, months)
        else inputs.raw_bill(months)
    )


def _load_traced_ledger(
    inputs: Inputs,
    store: BillStore,
    months: Collection[str],
    build_ledger: Callable[[DataFrame], Ledger],
) -> Ledger:
    if is_stage_current(store.traced, inputs, months):
        return build_ledger(store.traced.read(months))
    return build_ledger(_load_raw_bill(inputs, store, months)).trace(
        load_overrides(inputs, store), _read_anchor(store, months)
    )


def store_current_bills(
    inputs: Inputs, store: BillStore, months: Collection[str], as_csv: bool = False
) -> DataFrame:
    """Calculate and register the bill for each month's current delivery, and return the stored lines."""
    has_tags = all(map(store.month_tags.has_partition, months)) and is_stage_current(
        store.traced, inputs, months
    )
    cost_centres = (
        store.month_tags.read(months)
        if has_tags
        else attribution.deduplicate_cost_centres(inputs.cost_centre_map)
    )
    lines = (
        _load_traced_ledger(inputs, store, months, Ledger.for_calculation)
        .allocate(cost_centres, with_periods=True)
        .lines
    )
    return register_bills(
        store,
        lines,
        months,
        inputs.deliveries.where(inputs.is_current()),
        as_csv=as_csv,
    )


def store_bills_with_backfill(
    inputs: Inputs, store: BillStore, months: Collection[str]
) -> None:
    """Register the bills for `months` with the same result as a full run. Only tags are read from later months."""
    overrides = load_overrides(inputs, store)
    monthly_fills = attribution.build_monthly_fills(
        inputs.raw_bill(inputs.months_from(months))
    )
    fills = attribution.backfill_from_later_months(
        attribution.fill_from_overrides(monthly_fills, overrides)
    )
    traced = Ledger.for_calculation(inputs.raw_bill(months)).fill(fills)
    lines = traced.allocate(
        attribution.deduplicate_cost_centres(inputs.cost_centre_map), with_periods=True
    ).lines
    register_bills(store, lines, months, inputs.deliveries.where(inputs.is_current()))


def normalize_bill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Store each month's raw bill: the charges of its current delivery, with typed columns and cleaned project tags."""
    inputs = Inputs(spark, data_dir)
    store = BillStore(spark, root)
    months = inputs.months(months)
    store_raw(inputs, store, months)
    return store.raw.read(months).select("line_id", "source_month", *RAW_COLUMNS)


def trace_projects(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Store each month's traced bill, in which untagged lines are assigned their resource's project.

    `fill_source` records the source of the project: the line's `own` tag, the resource's first tag that `month`,
    its `override` (from the Parquet table or the CSV file), a `later_month`, or `none`.
    """
    inputs = Inputs(spark, data_dir)
    store = BillStore(spark, root)
    months = inputs.months(months)
    store_traced(
        _load_raw_bill(inputs, store, months),
        load_overrides(inputs, store),
        store,
        months,
    )
    project = F.col("tag_project").alias("project")
    return store.traced.read(months).select(
        "line_id", "source_month", "resource_id", project, "fill_source"
    )


def month_cost_tags(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Store each month's projects with their group and division. Nulls indicate missing cost-centre mappings."""
    inputs = Inputs(spark, data_dir)
    store = BillStore(spark, root)
    months = inputs.months(months)
    store_month_tags(
        _load_traced_ledger(inputs, store, months, Ledger.of).digest,
        inputs,
        store,
        months,
    )
    tags = store.month_tags.read(months)
    return tags.select(
        "source_month", F.col("tag_project").alias("project"), *attribution.COST_CENTRE
    )


def calculate_bill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Register each month's calculated bill as final or estimated, ready to publish, and also write it as CSV.

    Each charge is enriched with its project, cost centre, usage class and bill period. `adjusted_cost` includes
    amortized reservation fees, and `total_cost` also includes allocated untagged cost.
    """
    inputs = Inputs(spark, data_dir)
    store = BillStore(spark, root)
    bills = store_current_bills(inputs, store, inputs.months(months), as_csv=True)
    return bills.select("line_id", "source_month", "status", *CALCULATED_COLUMNS)
