"""Column expressions that several operators share."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def document_key() -> Column:
    """Tells documents apart by id and text, for tables where ids repeat or are missing."""
    return F.xxhash64("doc_id", "text")


def uniform(*columns: Column) -> Column:
    """A number from 0 up to 1 that depends only on the columns."""
    return F.xxhash64(*columns).bitwiseAND((1 << 52) - 1) / float(1 << 52)


def with_further_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``step`` for documents with any further columns, whatever their names.

    They travel in a single column, so that none can be taken for one of the step's own, and come back unchanged.
    Columns that the step adds replace those of the same name.
    """
    @wraps(step)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        further = [c for c in documents.columns if c not in DOCUMENT_COLUMNS]
        if not further:
            return step(documents, *args, **kwargs)
        known = [c for c in documents.columns if c in DOCUMENT_COLUMNS]
        out = step(documents.select(*known, F.struct(*[F.col(f"`{c}`") for c in further]).alias("further")), *args, **kwargs)
        added = [c for c in out.columns if c not in (*known, "further")]
        return out.select(*[F.col(c) if c in known else F.col("further")[c].alias(c) for c in documents.columns if c not in added],
                          *added)

    return run
