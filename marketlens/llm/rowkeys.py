"""Keys that name a document's row, also where its id is missing or repeated, and names for helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["no_id", "id", "text_hash"]


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """``no_id``, ``id`` and ``text_hash``: the document's id, or a hash of its text where the id is null, and that hash for every row.

    None is ever null, and rows with an id sort before those without one.
    Rows that repeat an id share a key only where their texts are equal.
    """
    return [F.col(doc_id).isNull().alias("no_id"), F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text)).alias("id"), F.xxhash64(text).alias("text_hash")]


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
