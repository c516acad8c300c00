"""The stored override table, which merges the manual override list with fleet resource tags.

Each row records its `origin`. A fleet override takes precedence over the manual list and is retained after its resource
leaves the fleet. Manual rows mirror the list, so editing, reordering or deleting list entries always takes effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize_with_metrics
from costloom.operators.attribution import deduplicate_overrides
from costloom.plans.store import BillStore
from costloom.sources.inputs import Inputs

HAND, FLEET = "hand", "fleet"
NUM_BUCKETS = 8


def _read_stored_overrides(store: BillStore) -> DataFrame:
    recovered = store.last_merge.read(store.lost_override_buckets()).dropna(
        subset="project"
    )
    return store.overrides.read().union(recovered.select(store.overrides.schema.names))


def load_overrides(inputs: Inputs, store: BillStore) -> DataFrame:
    """Return the current manual overrides plus the stored fleet overrides, which take precedence."""
    if not store.overrides.exists():
        return inputs.overrides
    fleet_overrides = (
        _read_stored_overrides(store)
        .where(F.col("origin") == FLEET)
        .withColumn("entry_no", F.lit(-(2**63)))
    )
    columns = ["entry_no", "resource_id", "project"]
    return fleet_overrides.select(columns).union(inputs.overrides.select(columns))


def three_way_merge(
    stored: DataFrame,
    manual_overrides: DataFrame,
    fleet_overrides: DataFrame,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge stored, manual and fleet overrides into one row per resource, with its `project` and `origin`.

    `is_changed` flags rows that differ from `stored`. `previous_project` is the project before applying the new
    `fleet_overrides`, and `merge_action` records their effect. The project is null if a stored manual override has
    been removed from the list.
    """

    def select_project_as(df: DataFrame, alias: str) -> DataFrame:
        return df.select("resource_id", F.col("project").alias(alias))

    manual = select_project_as(
        deduplicate_overrides(manual_overrides.where(F.col("resource_id") != "")),
        "listed",
    )
    joined = stored.join(manual, "resource_id", "full").join(
        select_project_as(fleet_overrides, "offer"), "resource_id", "full"
    )
    fleet_project = F.col("offer")
    stored_fleet_project = F.when(F.col("origin") == FLEET, F.col("project"))
    previous_project = F.coalesce(stored_fleet_project, "listed")
    project = F.coalesce(fleet_project, previous_project)
    origin = F.when(
        F.coalesce(fleet_project, stored_fleet_project).isNull(), HAND
    ).otherwise(FLEET)
    action = (
        F.when(previous_project.isNull(), "inserted")
        .when(fleet_project != previous_project, "updated")
        .otherwise("kept")
    )
    return joined.select(
        "resource_id",
        project.alias("project"),
        previous_project.alias("previous_project"),
        action.alias("merge_action"),
        origin.alias("origin"),
        (
            ~(project.eqNullSafe(F.col("project")) & origin.eqNullSafe(F.col("origin")))
        ).alias("is_changed"),
        # There is one row per resource, so its entry number is always 1.
        F.lit(1).cast("long").alias("entry_no"),
        F.coalesce("bucket", F.pmod(F.hash("resource_id"), F.lit(num_buckets))).alias(
            "bucket"
        ),
    )


def store_overrides(
    store: BillStore,
    manual_overrides: DataFrame,
    fleet_overrides: DataFrame | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge the manual and any new fleet overrides into the stored table, and return its rows with their merge actions.

    Only hash buckets that contain changes are rewritten. If a run fails while swapping a bucket and loses it,
    the next run restores it.
    """
    table = store.overrides
    if lost_buckets := store.lost_override_buckets():
        table.replace_partitions(
            store.last_merge.read(lost_buckets).dropna(subset="project")
        )
    merged = three_way_merge(
        table.read(),
        manual_overrides,
        table.rows_of([]) if fleet_overrides is None else fleet_overrides,
        num_buckets,
    )
    merged, num_changed = materialize_with_metrics(
        merged.hint("rebalance", "bucket"), F.count_if("is_changed")
    )
    if num_changed:
        store.last_merge.replace(merged)
        table.merge(
            merged.where("is_changed"), ["resource_id"], is_delete=F.isnull("project")
        )
    return merged.dropna(subset="project")
