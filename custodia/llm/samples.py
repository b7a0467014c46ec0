"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HELD_OUT_FOLDS = 5


def held_out(id_col: str = "doc_id", folds: int = HELD_OUT_FOLDS) -> Column:
    """True for documents that no model learns from: crc32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % folds == 0, F.lit(False))


def sampled_rows(rows: DataFrame, ids: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """The rows of up to ``size`` of the ``ids``, those with the smallest hash.

    The ids are drawn first, so that only they are sorted and sent around, never the texts.
    """
    drawn = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(size)
    return rows.join(F.broadcast(drawn), id_col, "left_semi")


def sampled_texts(rows: DataFrame, ids: DataFrame, size: int) -> list[str]:
    """The texts of ``sampled_rows``, in the order of their ids."""
    found = sampled_rows(rows, ids, size).where("text IS NOT NULL").select("doc_id", "text").collect()
    return [r["text"] for r in sorted(found, key=lambda r: (str(r["doc_id"]), r["text"]))]
