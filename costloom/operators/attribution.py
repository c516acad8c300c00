"""Attribute line items to projects, and projects to cost centres.

Each rule has two stages: one aggregates a bill into a lookup table with a row per resource or project,
and the other joins that table to the line items. Sorts and windows run only on the aggregated table,
so even a resource with billions of line items cannot skew them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.cells import blank_to_null
from costloom.functions.times import month_to_index, shift_month
from costloom.layout import BILL_KEY, FILE_ORDER
from costloom.operators.lookup import Lookup, mark_candidates

RESOURCE_KEY = ("resource_id", *BILL_KEY)
PARENT_KEY = ("parent_id", *BILL_KEY)
COST_CENTRE = ("project_group", "cost_division")

# Sentinel for rows aggregated across resources and projects. It cannot collide with real data, where blanks are null.
MULTIPLE_PROJECTS = ""


def _first_project() -> Column:
    """Return a group's first non-null project in file order."""
    return F.min_by(
        "tag_project", F.when(F.isnotnull("tag_project"), F.struct(*FILE_ORDER))
    )


def deduplicate_overrides(overrides: DataFrame) -> DataFrame:
    """Keep the first non-empty `project` override for each resource."""
    valid_overrides = overrides.where(
        F.isnotnull("resource_id") & (F.col("project") != "")
    )
    return valid_overrides.groupBy("resource_id").agg(
        F.min_by("project", "entry_no").alias("project")
    )


def _apply_fallback_project(
    fills: DataFrame, project: Column, source: str
) -> DataFrame:
    """Fall back to `project` where `fill_project` is null, and record its `source`."""
    return fills.withColumns(
        {
            "fill_project": F.coalesce("fill_project", project),
            "fill_source": F.coalesce(
                "fill_source", F.when(project.isNotNull(), source)
            ),
        }
    )


def build_monthly_fills(bill: DataFrame) -> DataFrame:
    """Return one row per resource and bill, with the resource's first tag in that bill as `fill_project`."""
    resources = (
        bill.where(F.col("resource_id") != MULTIPLE_PROJECTS)
        .groupBy(*RESOURCE_KEY)
        .agg(
            _first_project().alias("fill_project"),
            F.bool_or(F.isnull("tag_project")).alias("has_gaps"),
        )
    )
    return resources.withColumn(
        "fill_source", F.when(F.isnotnull("fill_project"), "month")
    )


def fill_from_overrides(fills: DataFrame, overrides: DataFrame) -> DataFrame:
    """Fill null `fill_project` values from the override list."""
    joined = fills.join(deduplicate_overrides(overrides), "resource_id", "left")
    return _apply_fallback_project(joined, F.col("project"), "override").drop("project")


def backfill_from_later_months(
    fills: DataFrame, anchor: DataFrame | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Backfill projects across the consecutive months in which a resource was billed.

    `fills` must hold one bill per month and value of the `per` columns. `anchor` holds traced line items from other
    months, which supply projects but are not repaired. Each window partition has one row per month, so no resource
    can overload a task.
    """
    if anchor is not None:
        anchor_fills = build_monthly_fills(anchor.where(F.isnotnull("tag_project")))
        fills = fills.unionByName(anchor_fills.withColumn("has_gaps", F.lit(False)))
    newest_first = Window.partitionBy("resource_id", *per).orderBy(
        F.desc("source_month")
    )
    running_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Gaps and islands: month index plus row number is constant within a run of consecutive months.
    runs = fills.withColumn(
        "run", month_to_index("source_month") + F.row_number().over(newest_first)
    )
    candidate = F.when(F.isnotnull("fill_project"), F.struct("run", "fill_project"))
    with_nearest = runs.withColumn(
        "nearest", F.last(candidate, ignorenulls=True).over(running_window)
    )
    backfill_project = F.when(
        F.col("nearest.run") == F.col("run"), F.col("nearest.fill_project")
    )
    return _apply_fallback_project(with_nearest, backfill_project, "later_month").drop(
        "run", "nearest"
    )


def backfill_from_next_month(fills: DataFrame, source_fills: DataFrame) -> DataFrame:
    """Backfill null `fill_project` values from the same resource's next month in `source_fills`.

    `fills` may hold several versions of a month; `source_fills` must hold only one.
    """
    next_month_fills = source_fills.select(
        "resource_id",
        shift_month("source_month", -1).alias("source_month"),
        F.col("fill_project").alias("lent"),
    )
    joined = fills.join(next_month_fills, ["resource_id", "source_month"], "left")
    return _apply_fallback_project(joined, F.col("lent"), "later_month").drop("lent")


def backfill_across_versions(
    fills: DataFrame, is_current: Column, anchor: DataFrame | None = None
) -> DataFrame:
    """Backfill months that have several versions, using only the current versions and `anchor` as sources."""
    return backfill_from_next_month(
        fills, backfill_from_later_months(fills.where(is_current), anchor)
    )


def _bill_identifier(keys: Sequence[str]) -> Column:
    """Build a string that distinguishes bills with the same `keys`."""
    return F.concat_ws("/", *[column for column in BILL_KEY if column not in keys])


def deduplicate_fills(fills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct fills per `keys` that untagged line items need, listing their bills in `fill_bills`.

    A resource usually keeps the same project from month to month, so this shrinks the table severalfold.
    """
    required_fills = fills.where("has_gaps").dropna(subset=["fill_project", *BILL_KEY])
    bill_ids = F.array_join(F.sort_array(F.collect_list(_bill_identifier(keys))), ",")
    return required_fills.groupBy(*keys, "fill_project", "fill_source").agg(
        bill_ids.alias("fill_bills")
    )


def fill_projects(bill: DataFrame, fills: Lookup) -> DataFrame:
    """Fill null project tags from the output of `deduplicate_fills`, recording their provenance in `fill_source`."""
    is_tagged = F.isnotnull("tag_project")
    filled_columns = {
        "tag_project": F.coalesce("tag_project", "fill_project"),
        "fill_source": F.coalesce(
            F.when(is_tagged, "own"), "fill_source", F.lit("none")
        ),
    }
    applies_to_bill = F.find_in_set(_bill_identifier(fills.keys), "fill_bills") > 0
    joined = fills.attach(
        bill, only=~is_tagged & F.isnotnull("resource_id"), where=[applies_to_bill]
    )
    return joined.withColumns(filled_columns).drop("fill_project", "fill_bills")


def get_parent_projects(bill: DataFrame) -> DataFrame:
    """Return the first project, per bill, of each instance referenced by a monitoring line item."""
    tagged = bill.where(
        (F.col("resource_id") != MULTIPLE_PROJECTS) & F.isnotnull("tag_project")
    ).select(
        F.col("resource_id").alias("parent_id"), *BILL_KEY, *FILE_ORDER, "tag_project"
    )
    monitoring = bill.where(F.isnotnull("parent_id")).select(
        *PARENT_KEY, F.lit(True).alias("is_watched")
    )
    candidates = mark_candidates(
        tagged, monitoring.select("parent_id"), "may_be_watched"
    ).where("may_be_watched")
    return (
        candidates.unionByName(monitoring, allowMissingColumns=True)
        .groupBy(*PARENT_KEY)
        .agg(F.when(F.bool_or("is_watched"), _first_project()).alias("parent_project"))
        .where(F.isnotnull("parent_project"))
    )


def inherit_projects(bill: DataFrame, parents: Lookup) -> DataFrame:
    """Assign monitoring line items to their instance's project and flag them as `inherited`.

    The previous project is kept in `traced_project`.
    """
    updates = {
        "tag_project": F.coalesce("parent_project", "tag_project"),
        "traced_project": F.col("tag_project"),
        "inherited": F.isnotnull("parent_project"),
    }
    return (
        parents.attach(bill, only=F.isnotnull("parent_id"))
        .withColumns(updates)
        .drop("parent_project")
    )


def assign_product(bill: DataFrame, product: str, project: str) -> DataFrame:
    """Assign all line items of `product` to `project`, overriding their tags."""
    assigned_project = F.when(F.col("product_name") == product, project).otherwise(
        F.col("tag_project")
    )
    return bill.withColumn("tag_project", assigned_project)


def deduplicate_cost_centres(cost_centre_map: DataFrame) -> DataFrame:
    """Keep the first mapping for each `tag_project`, so that duplicates cannot fan out line items in a join."""
    return (
        cost_centre_map.where(F.isnotnull("project"))
        .groupBy(F.col("project").alias("tag_project"))
        .agg(
            *[
                F.min_by(blank_to_null(column), "entry_no").alias(column)
                for column in COST_CENTRE
            ]
        )
    )


def distinct_projects(bill: DataFrame) -> DataFrame:
    return (
        bill.where(F.isnotnull("tag_project"))
        .select("source_month", "tag_project")
        .distinct()
    )


def month_tags(bill: DataFrame, cost_centre_map: DataFrame) -> DataFrame:
    """Return each month's projects with their cost centre, which is null for unmapped projects."""
    projects = distinct_projects(bill).join(
        deduplicate_cost_centres(cost_centre_map), "tag_project", "left"
    )
    return projects.select("source_month", "tag_project", *COST_CENTRE)
