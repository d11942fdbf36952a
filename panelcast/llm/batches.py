"""Running a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], list], schema: str,
                rows_at_once: int = 1000) -> DataFrame:
    """Apply `fn` to `df` in Arrow batches; it returns one sequence per output column.

    `schema` is a DDL string. Batches are handled one by one, at most `rows_at_once` rows
    each, so what a task holds does not depend on the partition's size.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, rows_at_once) for b in batches
                      for i in range(0, b.num_rows, rows_at_once)):
            columns = fn(batch)
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                 for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column, null as empty, without copying the whole batch."""
    return (v.as_py() or b"" for v in column)


class RecentEntries(dict):
    """A cache that computes missing entries with `make` and holds at most twice `size`.

    When it is full, its entries become the older half, and those asked for again move
    back, so frequent keys are never lost.
    """

    def __init__(self, size: int, make: Callable):
        super().__init__()
        self.size, self.make, self.older = size, make, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the written rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
