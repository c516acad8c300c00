"""The cost calculation as a pipeline of steps that share one pre-aggregated digest of the bill.

Every step needs totals from the previous step. Computing them from the line items would scan the bill
once per step. The rules read only a few columns and are linear in the amounts, so line items can be
aggregated by those columns first. The resulting digest has a few rows per resource and month. Each step
builds its lookup from the digest and applies it to both the digest and the line items. Reports that
need only totals read the digest without rescanning the line items.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import count_and_cost_aggs
from costloom.functions.usage import DESCRIPTION_COLUMNS, monitored_instance_id
from costloom.layout import BILL_KEY
from costloom.operators import allocation, attribution
from costloom.operators.classify import classify
from costloom.operators.lookup import Lookup
from costloom.operators.period import compute_bill_periods, period_aggregates
from costloom.session import run_concurrently

Transform = Callable[[DataFrame], DataFrame]


class _LookupStep(NamedTuple):
    """A lookup table, its join keys and the function that applies it, which defaults to a left join.

    `census` holds the line counts of the rows that are joined to the table. It defaults to the whole digest.
    """

    table: DataFrame
    keys: Sequence[str]
    apply: Callable[[DataFrame, Lookup], DataFrame] = lambda df, lookup: lookup.attach(
        df
    )
    census: DataFrame | None = None

    def lookup(self, digest: DataFrame) -> Lookup:
        return Lookup(
            self.table,
            self.keys,
            digest if self.census is None else self.census,
            wide_rows=True,
        )

    def using(self, lookup: Lookup) -> Transform:
        return lambda df: self.apply(df, lookup)


@dataclass(frozen=True)
class Ledger:
    """A set of bills, their current digest, and the transforms that apply the same steps to the line items."""

    bill: DataFrame
    digest: DataFrame
    changes: tuple[Transform, ...] = ()
    first_digest: DataFrame | None = None

    @property
    def _groups(self) -> DataFrame:
        """The initial digest. Project-independent values are read from it to avoid recomputing the steps' joins."""
        return self.digest if self.first_digest is None else self.first_digest

    @cached_property
    def lines(self) -> DataFrame:
        """The line items with all steps so far applied."""
        return reduce(DataFrame.transform, self.changes, self.bill)

    @classmethod
    def of(
        cls, bill: DataFrame, by: Sequence[str] = (), measures: Sequence[Column] = ()
    ) -> Ledger:
        """Aggregate a raw bill for tag repair, with extra grouping columns `by` and extra `measures`."""
        return cls(
            bill, materialize(_aggregate_lines(bill, by, measures), compact=True)
        )

    @classmethod
    def for_allocation(
        cls, bill: DataFrame, by: Sequence[str] = (), measures: Sequence[Column] = ()
    ) -> Ledger:
        """Aggregate and classify a raw or traced bill for tag repair and `allocate`."""
        return cls._classified(bill, _aggregate_by_wording(bill, by, measures))

    @classmethod
    def for_calculation(cls, bill: DataFrame) -> Ledger:
        """Like `for_allocation`, for jobs that read `lines`. Also keeps the aggregates needed for bill periods.

        No step changes the project of a tagged, non-monitoring line item, so those amounts are summed across
        resources and projects. Each resource keeps only its tags, in rows with null descriptions and amounts.
        """
        is_final = (
            F.isnotnull("resource_id")
            & F.isnotnull("tag_project")
            & monitored_instance_id().isNull()
        )
        key_cols = ("resource_id", "tag_project")
        masked = {
            name: F.when(is_final, attribution.MULTIPLE_PROJECTS).otherwise(F.col(name))
            for name in key_cols
        }
        amounts = _aggregate_by_wording(
            bill.withColumns(masked), (), period_aggregates()
        )
        tags = _aggregate_lines(bill.where(is_final), (), ()).drop("unblended_cost")
        return cls._classified(
            bill, amounts.unionByName(tags, allowMissingColumns=True)
        )

    @classmethod
    def _classified(cls, bill: DataFrame, aggregated: DataFrame) -> Ledger:
        line_level_cols = (
            "usage_type",
            "item_description",
            "usage_quantity",
            "instance_type",
            "instance_size",
        )
        digest = materialize(
            classify(_with_parent_id(aggregated)).drop(*line_level_cols), compact=True
        )
        return cls(bill, digest, (_with_parent_id, classify))

    @classmethod
    def for_reallocation(cls, bill: DataFrame) -> Ledger:
        """Aggregate line items that already have `parent_id` and `adjusted_cost`, for tag repair and `reallocate`."""
        return cls.of(bill, ["parent_id"], [allocation.adjusted_total()])

    def union(self, other: Ledger) -> Ledger:
        """Union two ledgers. Both must be built the same way and have no steps applied yet."""
        return Ledger(
            self.bill.unionByName(other.bill),
            self.digest.unionByName(other.digest),
            self.changes,
        )

    def trace(
        self,
        overrides: DataFrame | None = None,
        anchor: DataFrame | None = None,
        per: Sequence[str] = (),
    ) -> Ledger:
        """Repair missing tags from the same month, then the overrides, then the following months.

        `anchor` holds already traced line items from the months after this ledger's. The backfill is
        partitioned by the `per` columns.
        """
        return self.fill(
            attribution.backfill_from_later_months(
                self._own_fills(overrides), anchor, per
            ),
            per,
        )

    def fill(self, fills: DataFrame, per: Sequence[str] = ()) -> Ledger:
        """Apply a table of fills built by the `attribution` module. See `trace` for `per`."""
        keys = ["resource_id", *per]
        untagged = self.digest.where(F.isnull("tag_project"))
        return self._apply(
            _LookupStep(
                attribution.deduplicate_fills(fills, keys),
                keys,
                attribution.fill_projects,
                untagged,
            )
        )

    def unclassified(self) -> Ledger:
        """Return a copy that skips classifying the line items, so they keep their original descriptions."""
        return replace(
            self,
            changes=tuple(
                transform for transform in self.changes if transform is not classify
            ),
        )

    def inherit_monitoring(self) -> Ledger:
        """Assign monitoring charges to the project of the monitored instance."""
        return self._apply(self._inheritance())

    def amortize(self) -> Ledger:
        """Amortise each pool's cost over its usage, as `adjusted_cost`."""
        return self._apply(self._amortization())

    def spread_untagged(self) -> Ledger:
        """Allocate each bill's untagged cost proportionally to its tagged line items, as `total_cost`."""
        uplifts = allocation.compute_uplift_factors(self.digest)
        return self._apply(
            _LookupStep(uplifts, BILL_KEY, allocation.spread_untagged, self._groups)
        )

    def allocate(
        self, cost_centres: DataFrame | None = None, with_periods: bool = False
    ) -> Ledger:
        """Fully allocate traced bills: inherit monitoring projects, amortise, then allocate untagged cost.

        `cost_centres` adds group and division from a table keyed by project, or by month and project.
        `with_periods` adds each bill's period and status, and requires a ledger built with `for_calculation`.
        """
        steps = [self._inheritance(), self._amortization()]
        if cost_centres is not None:
            steps.append(_build_cost_centre_step(cost_centres))
        if with_periods:
            steps.append(
                _LookupStep(
                    compute_bill_periods(self._groups), BILL_KEY, census=self._groups
                )
            )
        return self._apply(*steps).spread_untagged()

    def reallocate(self, cost_centres: DataFrame) -> Ledger:
        """Like `allocate`, but reuse the existing amortised costs, which do not depend on the project."""
        return self._apply(
            self._inheritance(), _build_cost_centre_step(cost_centres)
        ).spread_untagged()

    def _own_fills(self, overrides: DataFrame | None) -> DataFrame:
        fills = attribution.build_monthly_fills(self.digest)
        return (
            fills
            if overrides is None
            else attribution.fill_from_overrides(fills, overrides)
        )

    def _inheritance(self) -> _LookupStep:
        parents = attribution.get_parent_projects(self.digest)
        return _LookupStep(
            parents, attribution.PARENT_KEY, attribution.inherit_projects, self._groups
        )

    def _amortization(self) -> _LookupStep:
        rates = allocation.compute_pool_rates(self._groups).select(
            *allocation.POOL_KEY, "pool_rate"
        )
        return _LookupStep(
            rates, allocation.POOL_KEY, allocation.amortize, self._groups
        )

    def _apply(self, *steps: _LookupStep) -> Ledger:
        """Materialize the steps' lookup tables concurrently, then apply them in order."""
        lookups = run_concurrently(
            self.digest.sparkSession,
            *[partial(step.lookup, self.digest) for step in steps],
        )
        transforms = [step.using(lookup) for step, lookup in zip(steps, lookups)]
        digest = reduce(DataFrame.transform, transforms, self.digest)
        return Ledger(self.bill, digest, (*self.changes, *transforms), self._groups)


def _build_cost_centre_step(cost_centres: DataFrame) -> _LookupStep:
    """Build the cost centre lookup step from mapped projects only.

    Unmapped projects get nulls anyway. Dropping them makes the table scale with the mapping instead of the bill.
    """
    mapped = cost_centres.dropna(how="all", subset=attribution.COST_CENTRE)
    return _LookupStep(mapped, cost_centres.drop(*attribution.COST_CENTRE).columns)


def _with_parent_id(bill: DataFrame) -> DataFrame:
    return bill.withColumn("parent_id", monitored_instance_id())


def _aggregate_by_wording(
    bill: DataFrame, by: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    return _aggregate_lines(
        bill,
        [*DESCRIPTION_COLUMNS, *by],
        [F.sum("usage_quantity").alias("usage_quantity"), *measures],
    )


def _aggregate_lines(
    bill: DataFrame, by: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate line items, keeping each group's minimum `line_id` to preserve file order."""
    grouped = bill.groupBy(*attribution.RESOURCE_KEY, "tag_project", "is_rounding", *by)
    return grouped.agg(
        F.min("line_id").alias("line_id"), *count_and_cost_aggs(), *measures
    )
