"""Fuzzy name matching by edit distance that finds every match without a cross join.

Candidate pairs come from an equi-join on blocking keys that any two similar names are guaranteed to share.
The matching functions take and return normalized names.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.operators.graph import build_star_edges
from costloom.operators.lookup import Lookup

SEPARATORS = " \t\u00a0-"

# Only names up to this length use deletion keys, because the key count grows quadratically with length.
_MAX_DELETION_KEY_LENGTH = 40


def normalize_name(name: Column | str) -> Column:
    """Remove separators from a name and lowercase its ASCII letters."""
    return F.translate(name, ascii_uppercase + SEPARATORS, ascii_lowercase)


def _delete_char(text: Column, position: Column) -> Column:
    """Delete the character at `position`. A position just past the end leaves `text` unchanged."""
    return F.overlay(text, F.lit(""), position, 1)


def build_one_edit_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Build edges connecting distinct `name` values one edit apart, ignoring names shorter than `min_length`.

    Names that differ only by a substitution at the same position are linked as a star rather than pairwise.
    A name is also linked to any name produced by deleting one of its characters.
    """
    name = F.col("name")
    names = names.where(F.length(name) >= max(min_length, 1))
    positions = names.select(
        name, F.explode(F.sequence(F.lit(1), F.length(name))).alias("position")
    )
    deletions = materialize(
        positions.withColumn(
            "rest", _compact_key(_delete_char(name, F.col("position")))
        )
    )
    substitution_edges = build_star_edges(deletions, ["rest", "position"], "name")
    targets = names.select(_compact_key(name).alias("rest"), name.alias("target"))
    return (
        deletions.join(targets, "rest")
        .select(name.alias("source"), "target")
        .unionByName(substitution_edges)
    )


def _compact_key(text: Column) -> Column:
    """Return a join key of bounded length: `text` itself if short, otherwise its SHA-256 hash."""
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def match_within_two_edits(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match each `name` to every `known_name` within a Levenshtein `distance` of two.

    Two matching short names become equal after at most two deletions from each. Long known names are split
    into three segments instead: two edits leave at least one segment intact, shifted by at most two positions.
    """
    name = F.col("name")
    known_name = F.col("known_name")
    is_short = F.length(known_name) <= _MAX_DELETION_KEY_LENGTH
    index_keys = F.when(is_short, _deletion_keys(known_name)).otherwise(
        _segment_keys(known_name, slack=0)
    )
    empty_keys = F.array().cast("array<bigint>")
    probe_keys = F.concat(
        F.when(
            F.length(name) - 2 <= _MAX_DELETION_KEY_LENGTH, _deletion_keys(name)
        ).otherwise(empty_keys),
        F.when(
            F.length(name) + 2 > _MAX_DELETION_KEY_LENGTH, _segment_keys(name, slack=2)
        ).otherwise(empty_keys),
    )
    probes = names.select(name, F.explode(F.array_distinct(probe_keys)).alias("key"))
    name_index = known_names.select(
        known_name, F.explode(F.array_distinct(index_keys)).alias("key")
    )
    candidates = (
        Lookup(name_index, ["key"]).attach(probes, spread_by="name").drop("key")
    )
    return (
        candidates.withColumn("distance", F.levenshtein(name, known_name, 2))
        .where("distance >= 0")
        .distinct()
    )


def _deletion_keys(text: Column) -> Column:
    def hash_deletions(variant: Column, min_position: Column) -> Column:
        positions = F.sequence(
            F.least(min_position, F.length(variant) + 1), F.length(variant) + 1
        )
        return F.transform(
            positions, lambda pos: F.xxhash64(_delete_char(variant, pos))
        )

    first_positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.flatten(
        F.transform(
            first_positions, lambda pos: hash_deletions(_delete_char(text, pos), pos)
        )
    )


def _segment_keys(text: Column, slack: int) -> Column:
    """Return keys for the three segments of `text`, varying the name length and segment offsets by up to `slack`."""
    offsets = F.sequence(F.lit(-slack), F.lit(slack))

    def hash_segments(length: Column, shift: Column) -> Column:
        width = F.floor(length / 3).cast("int")
        segments = [F.substr(text, width * i + shift + 1, width) for i in range(3)]
        return F.array(
            *[
                F.xxhash64(length, F.lit(i), segment)
                for i, segment in enumerate(segments)
            ]
        )

    def hash_shifted_segments(length_delta: Column) -> Column:
        return F.flatten(
            F.transform(
                offsets,
                lambda shift: hash_segments(F.length(text) + length_delta, shift),
            )
        )

    return F.flatten(F.transform(offsets, hash_shifted_segments))
