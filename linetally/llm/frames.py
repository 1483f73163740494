"""Pass texts through array functions while their rows' other columns ride along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import parts, utf8

#: Bytes of text worked on at once.
PART_BYTES = 2 << 20


def carried(docs: DataFrame, columns: Sequence[str]) -> T.StructType:
    """The type of the column ``row``: a struct of these columns."""
    return T.StructType([docs.schema[c] for c in columns] or [T.StructField("none", T.BooleanType())])


def row_of(columns: Sequence[str]) -> Column:
    """The column ``row`` that :func:`carried` describes."""
    return F.struct(*[F.col(f"`{c}`") for c in columns] or [F.lit(None).cast("boolean").alias("none")]).alias("row")


def with_row(docs: DataFrame, text_column: str, columns: Sequence[str]) -> DataFrame:
    """The columns ``text`` and ``row``, a struct of the given columns, so that no names can clash."""
    return docs.select(F.col(f"`{text_column}`").cast("string").alias("text"), row_of(columns))


def map_texts(
    docs: DataFrame,
    text_column: str,
    columns: Sequence[str],
    function: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array | np.ndarray]],
    result: str,
) -> DataFrame:
    """Apply a function of (bytes, offsets) to all texts; returns ``row`` and the function's columns.

    result: the function's columns as a DDL string. Nulls arrive as empty texts.
    """
    schema = T.StructType([T.StructField("row", carried(docs, columns)), *T.StructType.fromDDL(result).fields])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in parts(offsets, PART_BYTES):
                own = offsets[i : j + 1]
                made = function(data[own[0] : own[-1]], own - own[0])
                yield pa.RecordBatch.from_pydict({"row": batch.column("row").slice(i, j - i), **made})

    return with_row(docs, text_column, columns).mapInArrow(mapped, schema)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between neighbouring offsets."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])
