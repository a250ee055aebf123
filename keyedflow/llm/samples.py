"""Bounded, repeatable samples of labelled documents for training classifiers in the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import fold


@dataclass
class Sample:
    """Texts with 0/1 labels, and the share of label 1 among all labelled documents that could have been drawn."""

    texts: list[str]
    labels: list[int]
    langs: list[str | None]
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, held_out: int = 0) -> Sample:
    """Up to ``per_class`` documents of each label, drawn by a hash of their id outside the fold ``held_out``.

    Null ids and null labels are left out. An id with several labels counts by the largest, one with several texts
    by the least text. Only the drawn documents' texts reach the driver.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & (fold(F.col("doc_id")) != held_out))
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    counts = {r["y"]: r["count"] for r in usable.groupBy("y").count().collect()}
    order = F.xxhash64("doc_id")
    drawn = None
    for y in (0, 1):
        part = usable.filter(F.col("y") == y).orderBy(order, "doc_id").limit(per_class)
        drawn = part if drawn is None else drawn.unionByName(part)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    rows = texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "y").agg(F.min(F.struct("text", "lang")).alias("d"))
    found = rows.orderBy("doc_id").select("y", "d.text", "d.lang").collect()
    total = sum(counts.values())
    return Sample([r["text"] for r in found], [r["y"] for r in found], [r["lang"] for r in found], counts.get(1, 0) / total if total else 0.5)
