"""Sum large fixed-size arrays that the tasks of a job have filled.

Every task sends its array in blocks; the blocks are added up on the executors,
in a stream, so neither a task nor the driver ever holds more than one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 16
GROUPS = 256
SCHEMA = "block int, cells binary"


def to_blocks(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of SCHEMA that hold ``cells`` (any length), leaving out blocks of zeros."""
    for i, part in enumerate(np.array_split(cells, BLOCKS)):
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["block", "cells"])


def summed(blocks: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of all arrays of ``size`` cells sent with ``to_blocks``; zeros if there are none."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
                part = np.frombuffer(cells.as_buffer(), dtype)
                totals[block] = totals[block] + part if block in totals else part.copy()
        for block, cells in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([cells.tobytes()], pa.binary())], ["block", "cells"])

    # First in as many tasks as Spark deals out, for a block's share of each group of input tasks; then per block.
    group = F.pmod(F.spark_partition_id(), F.lit(GROUPS))
    shares = blocks.select("block", "cells", group.alias("_group")).repartition("block", "_group").select("block", "cells").mapInArrow(add, SCHEMA)
    out = np.array_split(np.zeros(size, dtype), BLOCKS)
    for row in shares.repartition(BLOCKS, "block").mapInArrow(add, SCHEMA).collect():
        out[row.block] = np.frombuffer(row.cells, dtype)
    return np.concatenate(out)
