"""Token ids of a corpus in flat files for random access by position.

A corpus is a set of file triples, one per range of document ids: ``.ids`` holds the token ids of
all documents one after another as unsigned integers of 16 or 32 bits, ``.offsets`` the 64-bit
position where each document starts (and, last, where the file ends), ``.docs`` the 64-bit document
ids.  A manifest row per file gives its first position in the whole corpus, from prefix sums of the
file lengths.  Files are little-endian and can be mapped into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.tokens import encoded_slices

MANIFEST = "path string, first_id bigint, n_docs bigint, n_tokens bigint, width int"
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 4 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      vocabulary: int = 65_536, id_col: str = "doc_id", text_col: str = "text"
                      ) -> DataFrame:
    """Write the token ids of ``docs`` in ascending order of their integer ids; return the manifest:
    ``path``, ``first_id``, ``n_docs``, ``n_tokens``, ``width`` (bytes per token id) and ``base``.

    ``folder`` is one that all executors reach (a local path or a URI known to Arrow).  Every
    attempt of a task writes files of its own, and the manifest names those of the attempts that
    counted.  A null text counts as empty, and each document ends with ``end_id``.  Documents
    without an id come first; those that share one are ordered by text.
    """
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        path = f"{base}/{uuid.uuid4().hex}"
        ids, ends, out = [], [np.zeros(1, np.int64)], None
        for doc_ids, tokens in encoded_slices(batches, tokenizer, end_id):
            out = out or system.open_output_stream(f"{path}.ids")
            out.write(np.frombuffer(b"".join(tokens), "<u4").astype(f"<u{width}").tobytes())
            ids.append(doc_ids.cast(pa.int64()).fill_null(NO_ID).to_numpy())
            ends.append(ends[-1][-1] + np.cumsum([len(t) // 4 for t in tokens]))
        if out is None:
            return
        out.close()
        for name, numbers in (("offsets", ends), ("docs", ids)):
            with system.open_output_stream(f"{path}.{name}") as file:
                file.write(np.concatenate(numbers).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "path": path, "first_id": int(ids[0][0]), "n_docs": sum(map(len, ids)),
            "n_tokens": int(ends[-1][-1]), "width": width}], pa.schema(
            [("path", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()),
             ("n_tokens", pa.int64()), ("width", pa.int32())]))

    chosen = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
    files = stored(chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(write, MANIFEST))
    before = W.orderBy("first_id").rowsBetween(W.unboundedPreceding, -1)
    return stored(files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in ``manifest``: ``doc_id``, ``start`` (token ids of all documents
    before it in the corpus) and ``ids`` (little-endian unsigned 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        local = isinstance(system, fs.LocalFileSystem)
        for file in (row for batch in batches for row in batch.to_pylist()):
            def numbers(name: str, kind: str, path: str = file["path"]) -> np.ndarray:
                if local:
                    return np.memmap(f"{path}.{name}", kind, "r")
                with system.open_input_file(f"{path}.{name}") as source:
                    return np.frombuffer(source.read(), kind)

            offsets, ids = numbers("offsets", "<i8"), numbers("docs", "<i8")
            tokens = numbers("ids", f"<u{file['width']}")
            at = 0
            while at < len(ids):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS)) - 1)
                to = min(to, len(ids))
                part = tokens[offsets[at]:offsets[to]].astype("<u4")
                bounds = (offsets[at:to + 1] - offsets[at]) * 4
                values = [part.data.cast("B")[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch(
                    [pa.array(ids[at:to], mask=np.asarray(ids[at:to] == NO_ID)),
                     pa.array(offsets[at:to] + file["base"]), pa.array(values, pa.binary())],
                    ["doc_id", "start", "ids"])
                at = to

    spread = manifest.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
