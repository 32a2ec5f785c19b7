"""Bitmap helpers for counting distinct steps exactly without shuffling individual rows.

Rows are grouped by the ``word_index`` of their step, and each sets one bit in that 64-bit word.
Duplicates set the same bit, and partial aggregation combines 64 consecutive steps into one row
before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    pmod,
    when,
)

from actigrid.functions.numeric import ColumnOrName, floor_div

STEPS_PER_WORD = 64


def word_index(step: ColumnOrName) -> Column:
    return floor_div(step, STEPS_PER_WORD)


def step_bitmask(step: ColumnOrName) -> Column:
    return _shift_left_by_step(step, 1)


def has_step(bitmap: Column, step: ColumnOrName = "step") -> Column:
    """Return whether the step's bit is set in its word's bitmap. A null bitmap counts as empty."""
    return coalesce(bitmap.bitwiseAND(step_bitmask(step)) != 0, lit(False))


def lower_steps_mask(step: ColumnOrName) -> Column:
    """Return a bitmask of all lower steps in the same word."""
    return bitwise_not(_shift_left_by_step(step, -1))


def presence_bitmap(step: ColumnOrName = "step", where: Column | None = None) -> Column:
    """Aggregate one word's steps into a bitmap, optionally filtered by ``where``."""
    return bit_or(
        step_bitmask(step)
        if where is None
        else when(where, step_bitmask(step)).otherwise(0)
    )


def count_present(bitmap: ColumnOrName) -> Column:
    """Count distinct steps by summing the set bits across words."""
    return F.sum(bit_count(bitmap))


def _shift_left_by_step(step: ColumnOrName, pattern: int) -> Column:
    position = pmod(step, lit(STEPS_PER_WORD)).cast("int")
    return call_function("shiftleft", lit(pattern).cast("long"), position)
