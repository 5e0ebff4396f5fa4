"""A fixed-size bit table of hashes, to leave out in the scan what cannot match later.

The table takes 4 MB however many hashes it holds, so it may always be sent to
every task. It lets every hash that it holds pass, and others by chance; what
passes is then joined exactly. Once it is full it lets everything pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 25


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """2**TABLE_BITS flags as 64-bit words, combined on the executors; at most 2**(TABLE_BITS - 6) rows are fetched."""
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    words = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
