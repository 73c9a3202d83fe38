"""Picking rows by a long list of ids without shuffling the rest.

The ids are first reduced to hash slots, of which there are a fixed number, so
their list can always be broadcast. Only rows in a listed slot take part in the
exact join with the ids themselves; all other texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def _in_slots(docs: DataFrame, ids: DataFrame, id: str, how: str) -> DataFrame:
    slot = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(SLOTS))
    slots = ids.select(slot(F.col(id)).alias("_slot")).distinct()
    return docs.join(F.broadcast(slots), slot(docs[id]) == slots["_slot"], how)


def with_ids(docs: DataFrame, ids: DataFrame, id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``id`` stands in ``ids`` (which has only that column)."""
    return _in_slots(docs, ids, id, "left_semi").join(ids, id, "left_semi").select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame, id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``id`` does not stand in ``ids``; rows with a null id stay."""
    rest = _in_slots(docs, ids, id, "left_semi").join(ids, id, "left_anti").select(docs.columns)
    return _in_slots(docs, ids, id, "left_anti").union(rest)
