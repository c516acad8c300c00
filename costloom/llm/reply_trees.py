"""Select the best branches of reply trees as training data.

The joins use only ids and scores. Message text is joined once, when the selected branches are formatted.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.numbering import ROWS_PER_CHUNK, explode_range, with_row_number
from costloom.operators.lookup import Lookup

MESSAGE_KEY = ["conv_id", "message_id"]

_TURN_ORDER = ("turn", "role", "text")

# Fraction of the broadcast limit given to each of: the scores, the selected branches, and all ancestor tables combined.
_BROADCAST_FRACTION = 1 / 6


def select_top_branches(replies: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on the top `per_tree` root-to-leaf paths of each tree, or on all paths if it is None.

    `replies` has `conv_id`, `message_id`, `parent_id` and `score`; other columns are ignored. The result has one
    row per path and message: `conv_id`, `leaf_id`, `branch_rank`, `branch_score`, `length`, `message_id` and
    `position` (0 at the root). A path's score is the mean of its non-null message scores. Ties are broken by
    longer path, then smaller leaf id.

    A message with a null or missing parent is a root. Messages are deduplicated by taking the maximum parent id
    and score. Messages with a null in either key column, and those in or below a cycle, are excluded.
    """
    nodes = replies.dropna(subset=MESSAGE_KEY).groupBy(MESSAGE_KEY)
    nodes = materialize(
        nodes.agg(F.max("parent_id").alias("parent_id"), F.max("score").alias("score"))
    )
    paths = _build_leaf_paths(nodes)
    scores = Lookup(
        nodes.select(*MESSAGE_KEY, F.struct("score").alias("message")),
        MESSAGE_KEY,
        share=_BROADCAST_FRACTION,
    )
    scored = scores.attach(paths, spread_by="leaf_id").where(F.isnotnull("message"))

    # Decimal addition is exact, so row order cannot affect tie-breaking.
    mean = F.avg(F.col("message.score").try_cast("decimal(28,9)")).cast("double")
    branches = scored.groupBy("conv_id", "leaf_id").agg(
        mean.alias("branch_score"), F.count("*").alias("length")
    )
    top_branches = Lookup(
        _filter_top_ranked(branches, per_tree),
        ["conv_id", "leaf_id"],
        share=_BROADCAST_FRACTION,
    )
    top_paths = top_branches.attach(paths, spread_by="height").where(
        F.col("height") < F.col("length")
    )
    position = (F.col("length") - 1 - F.col("height")).alias("position")
    return top_paths.select(
        "conv_id",
        "leaf_id",
        "branch_rank",
        "branch_score",
        "length",
        "message_id",
        position,
    )


def _filter_top_ranked(branches: DataFrame, per_tree: int | None) -> DataFrame:
    rank_order = [F.desc_nulls_last("branch_score"), F.desc("length"), F.asc("leaf_id")]
    if per_tree is None:
        return with_row_number(branches, "branch_rank", "conv_id", rank_order)
    # Spark also applies the rank limit before the shuffle, so few of a tree's branches reach its task.
    ranked = branches.withColumn(
        "branch_rank",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*rank_order)),
    )
    return ranked.where(F.col("branch_rank") <= per_tree).withColumn(
        "branch_rank", F.col("branch_rank").cast("long")
    )


def _build_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Pair each leaf with itself and all its ancestors, using pointer doubling.

    Each self-join of the ancestor table doubles the distance it spans, so a depth of d takes log d passes,
    and no pass produces unnecessary rows. Each pass materializes only the rows it adds.
    """
    jumps, prev_count = [], None
    ancestors = nodes.select(*MESSAGE_KEY, F.col("parent_id").alias("ancestor_id"))
    while not (
        jump := Lookup(
            ancestors.dropna(),
            MESSAGE_KEY,
            share=_BROADCAST_FRACTION / (2 << len(jumps)),
        )
    ).is_empty:
        # In a forest, the row count drops whenever the distance doubles. If it does not, only cycles remain.
        if jump.n_rows == prev_count:
            break
        jumps.append(jump)
        first_hop = jump.table.withColumnRenamed(
            "message_id", "start_id"
        ).withColumnRenamed("ancestor_id", "message_id")
        second_hop = jump.attach(first_hop, spread_by="start_id")
        ancestors = second_hop.select(
            "conv_id", F.col("start_id").alias("message_id"), "ancestor_id"
        )
        prev_count = jump.n_rows

    parents = nodes.select("conv_id", F.col("parent_id").alias("message_id"))
    leaves = nodes.join(
        parents.union(jump.table.select(MESSAGE_KEY)).distinct(),
        MESSAGE_KEY,
        "left_anti",
    )
    paths = [
        materialize(
            leaves.select(
                *MESSAGE_KEY,
                F.col("message_id").alias("leaf_id"),
                F.lit(0).alias("height"),
            )
        )
    ]
    # Apply the longest jumps first: they match few rows, so the tables stay small until the last passes.
    for level, jump in reversed(list(enumerate(jumps))):
        matched = jump.attach(
            reduce(DataFrame.union, paths), spread_by="leaf_id"
        ).dropna(subset="ancestor_id")
        ancestor_rows = matched.select(
            "conv_id", "ancestor_id", "leaf_id", F.col("height") + 2**level
        )
        paths.append(materialize(ancestor_rows.toDF(*paths[0].columns)))
    return reduce(DataFrame.union, paths)


def build_reply_chains(
    turns: DataFrame, turns_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Convert linear conversations to single-branch trees in which message n replies to message n - 1."""
    turn_counts = turns.groupBy("conv_id").count()
    numbered = explode_range(
        turn_counts, "message_id", F.lit(1), F.col("count"), turns_per_chunk
    ).drop("count")
    return numbered.withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )


def build_chain_messages(
    turns: DataFrame, turns_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Return `role` and `text` for every `build_reply_chains` message, numbered by turn, role and text, nulls last."""
    messages = turns.select("conv_id", *_TURN_ORDER)
    order = list(map(F.asc_nulls_last, _TURN_ORDER))
    return with_row_number(
        messages, "message_id", "conv_id", order, turns_per_chunk
    ).select(*MESSAGE_KEY, "role", "text")
