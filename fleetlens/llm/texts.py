"""Helpers that run inside tasks: walking Arrow batches of texts in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 4_000_000


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null is an empty text."""
    return [b"" if text is None else text for text in column.cast(pa.binary()).to_pylist()]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches of at most ``BLOCK_BYTES`` of text, with those texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.cumsum([0 if n is None else n for n in pc.binary_length(batch.column(column)).to_pylist()])
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + BLOCK_BYTES, "right")))
            part = batch.slice(start, end - start)
            yield part, utf8(part.column(column))
            start = end
