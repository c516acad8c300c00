"""Helpers for joining results back to their source documents, regardless of any extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build a join key that handles null and duplicate ids. Rows with the same id and text share a key."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct next to its `key`, avoiding name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))
