"""Column-wise work on Arrow batches, in slices small enough for any text length."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructType

#: Text bytes and rows that one slice holds at most; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2000


def release_memory() -> None:
    """Gives freed memory back to the system, as worker processes live on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into consecutive slices of at most ``most`` bytes of one text column (a struct's first field)."""
    texts = batch.column(column)
    if pa.types.is_struct(texts.type):
        texts = texts.field(0)
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
    start = held = 0
    for row, length in enumerate(lengths):
        if row > start and (held + length > most or row - start >= SLICE_ROWS):
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if batch.num_rows > start:
        yield batch.slice(start)


def with_columns(
    docs: DataFrame, text: str, added: pa.Schema, compute: Callable[[pa.Array], list], finish: Callable[[], None] | None = None
) -> DataFrame:
    """Adds the columns that ``compute`` derives from a text column; replaces columns of the same names.

    ``compute`` gets a slice of the text column and returns one array per
    field of ``added``.  Names are compared without regard to case, as Spark does.
    ``finish`` runs at the end of each task, as worker processes live on.
    """
    names = {name.lower() for name in added.names}
    kept = [field for field in docs.schema.fields if field.name.lower() not in names]
    value, kind = F.col(f"`{text}`"), docs.schema[text].dataType
    # Numbered names inside, since any name may come in.
    passed = {f"kept{at}": F.col(f"`{field.name}`") for at, field in enumerate(kept)}
    kept_names = [field.name for field in kept]
    if text in kept_names and isinstance(kind, (StringType, BinaryType, StructType)):
        source = f"kept{kept_names.index(text)}"  # texts that stay are not passed twice
    else:
        source = "source"
        passed[source] = value if isinstance(kind, (BinaryType, StructType)) else value.cast("string")

    def extended(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, source):
            columns = [*part.columns[: len(kept)], *compute(part.column(source))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_names, *added.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from extended(batch)
            del batch  # freed before the next one is read
            release_memory()
        if finish:
            finish()
        release_memory()

    rows = docs.select(*[column.alias(name) for name, column in passed.items()])
    return rows.mapInArrow(run, StructType(kept + from_arrow_schema(added).fields))
