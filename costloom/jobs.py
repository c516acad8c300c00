"""Registry of jobs by name. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from costloom import fleet, learning, plans, reports, streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, reports, fleet, streaming, learning)
    for name in package.__all__
}
