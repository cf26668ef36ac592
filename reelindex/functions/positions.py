"""Gap (delta) encoding of term positions within a field.

A packed position (see ``place``) holds the text's array index in its high bits and the token position in its low bits.
A sorted list of packed positions is stored as gaps, which Parquet compresses much better. An absolute value is stored
at regular restart points, so decoding a position only sums a few gaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITION_BITS = 32
_RESTART_INTERVAL = 16


def place(array_index: Column, position: Column) -> Column:
    return F.shiftleft(array_index.cast("long"), _POSITION_BITS) + position


def element_index(packed_position: Column) -> Column:
    return F.shiftright(packed_position, _POSITION_BITS)


def to_gaps(places: Column) -> Column:
    return F.transform(
        places,
        lambda x, i: F.when(i % _RESTART_INTERVAL == 0, x).otherwise(
            x - F.get(places, i - 1)
        ),
    )


def decode_gaps(gaps: Column) -> Column:
    def decode_position(_: Column, i: Column) -> Column:
        gaps_since_restart = F.slice(
            gaps, i - i % _RESTART_INTERVAL + 1, i % _RESTART_INTERVAL + 1
        )
        return F.aggregate(
            gaps_since_restart, F.lit(0).cast("long"), lambda acc, gap: acc + gap
        )

    return F.transform(gaps, decode_position)
