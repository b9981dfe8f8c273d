"""Run a function over document texts in Arrow batches, carrying other columns along untouched."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_texts(docs: DataFrame, compute: Callable[[list], Sequence], fields: str, text_col: str = "text",
              keep: Sequence[str] | None = None) -> DataFrame:
    """One output row per input row: ``row`` (a struct of the kept columns) and the computed ``fields``.

    ``compute`` gets the texts of a batch (``None`` for null) and returns one
    sequence per field.  Kept columns travel inside ``row``, so an input
    column may have the name of a computed one.  ``keep`` defaults to all.
    """
    keep = list(docs.columns if keep is None else keep)
    inside = text_col in keep
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    source = docs.select(row) if inside else docs.select(row, F.col(f"`{text_col}`").cast("string").alias("text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([source.schema["row"], *added.fields])
    position = keep.index(text_col) if inside else None

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(added)]
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(position) if inside else batch.column(1)
            made = compute(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([rows, *[pa.array(c, t) for c, t in zip(made, types, strict=True)]],
                                             names=["row", *added.names])

    return source.mapInArrow(run, schema)
