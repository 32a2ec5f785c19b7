"""Distance bands that score a sample's proximity to a sleep event."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when

from actigrid.functions.numeric import coalesce_zero

# Inclusive upper distance bound and weight of each default band.
BAND_ENDS = (1, 12, 36, 60, 90, 120, 150, 180, 240, 300, 360)
BAND_WEIGHTS = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
# Weight of the sample at the event itself.
PEAK_WEIGHT = 11

# The bands on both sides plus the peak must fit in a 64-bit mask.
_MAX_BANDS = 31


@dataclass(frozen=True)
class Bands:
    """Contiguous bands on each side of an event, with weights that decrease with distance."""

    ends: Sequence[int] = BAND_ENDS
    worths: Sequence[int] = BAND_WEIGHTS
    peak_worth: int = PEAK_WEIGHT

    def __post_init__(self) -> None:
        if not 0 < len(self.ends) == len(self.worths) <= _MAX_BANDS:
            raise ValueError(
                f"there must be 1 to {_MAX_BANDS} bands, each with an end and a worth"
            )
        adjacent_pairs = [
            *pairwise([0, *self.ends]),
            *pairwise([0, *reversed(self.worths)]),
        ]
        if not all(a < b for a, b in adjacent_pairs):
            raise ValueError(
                "band ends must rise and worths fall, and all must be positive"
            )

    @property
    def reach(self) -> int:
        return self.ends[-1]

    def worth(self, distance: Column) -> Column:
        """Return the weight at an absolute distance: 0 beyond the last band, null for null."""
        weight = when(distance > self.reach, 0)
        for end, band_weight in zip(self.ends, self.worths):
            weight = weight.when(distance <= end, band_weight)
        return weight

    def occupied(self, events: Column, position: Column) -> Column:
        """Return a bitmask of the bands around a position, peak included, that contain an event."""
        mask_literals = ", ".join(
            f"{1 << self._bit_at(x)}L" for x in range(-self.reach, self.reach + 1)
        )
        masks_by_offset = expr(f"array({mask_literals})")

        def set_event_bit(acc: Column, event: Column) -> Column:
            index = (event - position + self.reach).try_cast("int")
            return acc.bitwiseOR(coalesce_zero(get(masks_by_offset, index)))

        return aggregate(events, lit(0).cast("long"), set_event_bit)

    def terms(self, mask_col: str) -> list[Column]:
        """Return a score column for the peak and each band, given an ``occupied`` bitmask column.

        ``sw_before_N`` is set on samples that precede an event, ``sw_after_N`` on those after it.
        """
        return [
            expr(f"{term} as {name}") for name, term in self._terms(mask_col).items()
        ]

    def score(self, mask_col: str) -> Column:
        """Sum the ``terms``. The total can exceed the peak weight for closely spaced events."""
        return expr(" + ".join(self._terms(mask_col).values()))

    def _bit_at(self, offset: int) -> int:
        if offset == 0:
            return 0
        return (
            1
            + bisect_left(self.ends, abs(offset))
            + (len(self.ends) if offset < 0 else 0)
        )

    def _terms(self, mask_col: str) -> dict[str, str]:
        band_weights = (
            (f"sw_{side}_{x}", x) for side in ("before", "after") for x in self.worths
        )
        indexed_weights = enumerate([("peak", self.peak_worth), *band_weights])
        return {
            name: f"{weight} * getbit({mask_col}, {bit})"
            for bit, (name, weight) in indexed_weights
        }


DEFAULT_BANDS = Bands()
