"""Sums by document of what blocks of a batch's words or n-grams contribute."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PARTIAL = "batch long, ids binary, sums binary"


def batch_key(number: int) -> int:
    """A key for the task's batch of this number, the same if the task runs again."""
    return (TaskContext.get().partitionId() << 32) + number


def totals(parts: DataFrame, names: list[str]) -> DataFrame:
    """Add up rows of PARTIAL: one array of ids and one of len(names) values for each id.

    The parts of a batch meet in one row group, so no row is made for every document and block. Returns
    batch, doc_id and the sums.
    """

    def add(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
        sums = np.frombuffer(b"".join(table.column("sums").to_pylist()), np.float64).reshape(-1, len(names))
        doc_id, place = np.unique(ids, return_inverse=True)
        columns = {n: np.bincount(place, sums[:, i], len(doc_id)).astype(np.float64) for i, n in enumerate(names)}
        return pa.table({"batch": np.full(len(doc_id), table.column("batch")[0].as_py()), "doc_id": doc_id} | columns)

    return parts.groupBy("batch").applyInArrow(add, "batch long, doc_id long, " + ", ".join(f"{n} double" for n in names))
