"""Column expression helpers for long arrays and byte strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = [1 << bit for bit in reversed(range(31))]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute or copy it per element."""
    return F.transform(F.array(value), body)[0]


def binary_search_steps(array: Column) -> Column:
    """Return the descending power-of-two step sizes for a binary search over `array`."""
    n_steps = F.log2(F.size(array) + 0.5).cast("int") + 1
    return F.slice(F.lit(_POWERS_OF_TWO), -n_steps, n_steps)


def count_below(
    sorted_array: Column, bound: Column, steps: Column | None = None
) -> Column:
    """Count the elements less than `bound` in an ascending array. `steps` can be reused across binary searches."""

    def try_step(count: Column, step: Column) -> Column:
        candidate = count.bitwiseOR(step)
        return F.call_function(
            "if", F.try_element_at(sorted_array, candidate) < bound, candidate, count
        )

    return F.aggregate(
        binary_search_steps(sorted_array) if steps is None else steps,
        F.lit(0),
        try_step,
    )
