"""Raw data-subject request files.

Each line has six tab-separated cells: request time, id, an unnamed cell,
flag, action and e-mail. The unnamed cell is dropped; the other five keep the
names ``Date, Id, Flag, Action, User_Email`` and stay unchanged strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import empty_cell
from adtally.sources.tsv import read_tsv

REQUEST_COLUMNS = ("Date", "Id", "Flag", "Action", "User_Email")
# Positions of the named cells in a line; position 2 is the unnamed cell.
_POSITIONS = (0, 1, 3, 4, 5)


def name_request_cells(raw: DataFrame) -> DataFrame:
    """Name the five cells of a six-column request frame (any column names)."""
    cols = raw.columns
    return raw.select(*[empty_cell(F.col(cols[p])).alias(n)
                        for p, n in zip(_POSITIONS, REQUEST_COLUMNS)])


def read_privacy_requests(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read request files (six cells per line) into the five named columns."""
    return name_request_cells(read_tsv(spark, paths, 6))
