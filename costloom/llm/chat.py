"""Formatting conversations for training: marked turns, escaped control strings, and a loss mask."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.arrays import let
from costloom.llm.numbering import ROWS_PER_CHUNK
from costloom.llm.reply_trees import (
    MESSAGE_KEY,
    select_top_branches,
    build_chain_messages,
    build_reply_chains,
)
from costloom.llm.texts import valid_utf8_or_empty
from costloom.operators.lookup import Lookup

# The other half of the broadcast limit is for finding the branches.
_BROADCAST_FRACTION = 1 / 2


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, the role, `role_end`, the text and `turn_end`.

    Inside roles and texts, these three and the `reserved` strings get a backslash after their first character,
    and backslashes are doubled. No text can then forge a turn, and every text can be restored.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # The control strings of other common templates and tokenizers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def escape(self, text: Column | str) -> Column:
        controls = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        openings = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return F.regexp_replace(
            valid_utf8_or_empty(text), "|".join([r"\\", *openings]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column | str) -> Column:
        """The `role` and `text` of each turn, read back from a formatted conversation."""

        def read(turn: Column) -> Column:
            role = F.substring_index(turn, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)), lambda _, at: at > 0
            ),
            read,
        )

    def loss_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """All text under the loss mask, unescaped, with nothing in between."""

        def pieces(data: Column) -> Column:
            def cut(span: Column) -> Column:
                piece = F.substring(
                    data, span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
                )
                return self.unescape(piece.cast("string"))

            return F.transform(loss_spans, cut)

        return F.array_join(let(F.encode(formatted, "UTF-8"), pieces), "")


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """The best branches of `messages` (conv_id, message_id, parent_id, score, role, text), each as a conversation.

    See `best_branches` for the choice and `format_branches` for the result. Of a repeated message, the greatest
    role and text count.
    """
    content = messages.groupBy(MESSAGE_KEY).agg(
        F.max(F.struct("role", "text")).alias("content")
    )
    return format_branches(
        select_top_branches(messages, per_tree),
        content.select(*MESSAGE_KEY, "content.*"),
        template,
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Each conversation of `turns` (conv_id, turn, role, text), as `format_branches` describes it.

    Every row is a turn, repeated rows too. Ties in `turn` are ordered by role and text, and nulls come last.
    Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    # Inside a struct, a null id joins like any other value.
    turns = turns.withColumn("conv_id", F.struct(F.col("conv_id").alias("id")))
    turns_per_run = turns_per_part or ROWS_PER_CHUNK
    branches = select_top_branches(build_reply_chains(turns, turns_per_run))
    formatted = format_branches(
        branches, build_chain_messages(turns, turns_per_run), template, turns_per_part
    )
    return formatted.withColumn("conv_id", F.col("conv_id.id"))


def format_branches(
    branches: DataFrame,
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    loss_role: str = "assistant",
) -> DataFrame:
    """One conversation per branch: `conv_id`, `leaf_id`, `branch_rank`, `branch_score`, `formatted`, `loss_spans`.

    `messages` has one row per `conv_id` and `message_id`, with a `role` and `text` that read as empty if null.
    The spans are half-open ranges of the row's formatted UTF-8 bytes, one for each text of `loss_role`.

    A conversation is one row, whatever its length. For conversations that may be too long for a row, ask for
    `turns_per_part`: each then comes as `n_parts` rows, to be joined in the order of `part`, and no task gathers more.
    """
    places = Lookup(branches, MESSAGE_KEY, share=_BROADCAST_FRACTION)
    messages = messages.select(*MESSAGE_KEY, "role", "text")
    if places.is_small:
        turns = messages.join(F.broadcast(places.table), MESSAGE_KEY)
    else:
        turns = Lookup(messages, MESSAGE_KEY).attach(places.table, spread_by="leaf_id")
    parts = {}
    if turns_per_part:
        parts["part"] = F.floor(F.col("position") / turns_per_part)
        parts["n_parts"] = F.ceil(F.col("length") / turns_per_part)
    head = F.concat(
        F.lit(template.turn_start), template.escape("role"), F.lit(template.role_end)
    )
    turns = turns.withColumns({**parts, "text": template.escape("text")})
    turns = turns.withColumn("turn", F.concat(head, "text", F.lit(template.turn_end)))
    turns = turns.withColumn("text_bytes", F.octet_length("text")).drop("text")

    # With `n_parts` among the keys, a later filter on it is applied before anything is formatted.
    from_root = Window.partitionBy("conv_id", "leaf_id", *parts).orderBy("position")
    end = (
        F.sum(F.octet_length("turn")).over(from_root) - len(template.turn_end.encode())
    ).cast("int")
    span = F.struct(
        (F.col("end") - F.col("text_bytes")).alias("start_byte"),
        F.col("end").alias("end_byte"),
    )
    by_branch = turns.withColumn("end", end).groupBy(
        "conv_id", "leaf_id", "branch_rank", "branch_score", *parts
    )
    return by_branch.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )
