"""Conversations in order, as blocks of turns small enough for any task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BLOCK_TURNS = 4_096


def turn_blocks(conversations: DataFrame, *more: str, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, block, turns): the rows of every conversation by turn, ``block_turns`` turn numbers at a time.

    ``turns`` is an array of (turn, role, text) and the columns named in ``more``;
    rows without a turn come first, in a block of their own, and rows of the same
    turn are ordered by role and text. Blocks of a conversation follow each other
    by ``block``, nulls first, so a conversation of any length is spread over
    many tasks.
    """
    block = F.floor(F.col("turn") / F.lit(block_turns)).cast("long")
    return conversations.groupBy("conv_id", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", *more))).alias("turns"))


def by_conversation(blocks: DataFrame, *columns: str | Column) -> DataFrame:
    """``conv_id``, ``block`` and ``columns``, with all blocks of a conversation in one partition, in order.

    Choose narrow columns or read them as a stream: a conversation may have very many blocks.
    """
    return blocks.select("conv_id", "block", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "block")
