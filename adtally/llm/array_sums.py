"""Adds up arrays that tasks computed, without one task or the driver receiving them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import packed

#: What a task's array looks like as rows: its pieces of ``PIECE`` bytes, each with its place.
PARTS = "place int, part binary"
PIECE = 1 << 16
#: Tasks are first added up in so many groups.
GROUPS = 1024


def pieces(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cuts a task's array into rows of ``PARTS``."""
    data = array.tobytes()
    cuts = range(0, len(data), PIECE)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int32()),
                                      pa.array([data[a:a + PIECE] for a in cuts], pa.binary())], ["place", "part"])


def add_up(parts: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of all tasks' arrays of ``size`` numbers of 8 bytes; zeros if there are none.

    Groups of tasks are added up first, so that no group holds more than a
    thousandth of the tasks' pieces or a thousand sums.
    """
    def add(table):
        arrays = [np.frombuffer(part, dtype) for part in table["part"].to_pylist()]
        return table.slice(0, 1).set_column(table.column_names.index("part"), "part", packed([np.sum(arrays, axis=0)]))

    some = (parts.withColumn("some", F.spark_partition_id() % GROUPS).groupBy("place", "some")
            .applyInArrow(add, f"{PARTS}, some int").drop("some"))
    rows = some.groupBy("place").applyInArrow(add, PARTS).orderBy("place").toArrow()
    return np.frombuffer(b"".join(rows["part"].to_pylist()) or bytes(8 * size), dtype)
