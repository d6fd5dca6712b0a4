"""Passing document texts to Python in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of ``batches`` (columns doc_id and text), in order, in slices of about
    ``size`` bytes of text and at least one document; a null text comes as an empty one."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        start = held = 0
        for i, text in enumerate(texts):
            held += len(text.as_buffer()) if text.is_valid else 0
            if held >= size or i == len(texts) - 1:
                yield ids[start:i + 1], [t or "" for t in texts[start:i + 1].to_pylist()]
                start, held = i + 1, 0
