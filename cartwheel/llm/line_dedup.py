"""Lines that many documents share (boilerplate), removed from all of them.

Each text is cut into lines; a line's key ignores surrounding white space and ASCII case. Keys are
hashed to 64 bits, and only the hashes travel: one row for each distinct key of a document. Documents
are counted for each hash. Up to ``most_broadcast`` hashes over the threshold go to every task, and texts stay where they
are; more than that are joined to the documents that hold them. The other lines are put together again in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cartwheel.llm.storage import BROADCAST_ROWS, broadcast_if_small, saved

SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes | None) -> tuple[list[bytes], list[int | None]]:
    """Lines of ``text`` and the signed 64-bit hash of each key; a key without characters has none."""
    lines = (text or b"").split(b"\n")
    keys = (line.strip(SPACE).lower() for line in lines)
    return lines, [xxhash.xxh3_64_intdigest(k) - (1 << 63) if k else None for k in keys]


def _hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("__text").to_pylist():
                lines, keys = line_keys(text)
                found.append(list({k for line, k in zip(lines, keys) if k is not None
                                   and (min_chars <= 1 or len(line.strip(SPACE).decode()) >= min_chars)}))
            yield pa.RecordBatch.from_arrays([batch.column("__doc"), batch.column("__group"), pa.array(found, pa.list_(pa.int64()))],
                                             ["__doc", "__group", "keys"])
    return run


def _without(shared: np.ndarray | None):
    """Drop the lines whose keys are in ``shared`` (sorted), or else in the row's own list ``__common``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, own in zip(batch.column("__text").to_pylist(), batch.column("__common").to_pylist()):
                lines, keys = line_keys(text)
                if shared is not None:
                    found = np.array([k for k in keys if k is not None], dtype=np.int64)
                    own = found[shared[np.minimum(np.searchsorted(shared, found), len(shared) - 1)] == found].tolist() if len(shared) else None
                common = set(own or ())
                kept = [line for line, key in zip(lines, keys) if key not in common] if common else lines
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.binary()), pa.array(n_lines), pa.array(n_dropped)],
                                             [*batch.schema.names[:-2], "__text", "__lines", "__dropped"])
    return run


def document_key() -> Column:
    """The id of a document; one without an id goes by its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def drop_common_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      groups: DataFrame | None = None, most_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """``documents`` without the lines found in ``min_documents`` or more of them: all columns, ``n_lines``, ``n_dropped``.

    ``text`` holds the lines that stay. ``groups`` has a row ``doc_id, component_id`` for each document that counts as
    another one: all documents of a group count once, so that lines of a much copied document are not taken for boilerplate. Lines shorter than ``min_chars`` characters always stay. A null or empty text is one
    empty line. Rows that repeat a ``doc_id`` count as one document; a row without an id counts by its
    text. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    doc = document_key().alias("__doc")
    text = F.col("text").cast("binary").alias("__text")
    counted = documents.select(doc, text)
    if groups is None:
        counted = counted.withColumn("__group", F.col("__doc"))
    else:
        own = groups.select(F.col("doc_id").alias("__doc"), F.col("component_id").alias("__group"))
        counted = counted.join(broadcast_if_small(own), "__doc", "left").withColumn("__group", F.coalesce("__group", "__doc"))
    keys = (counted.mapInArrow(_hashes(min_chars), "__doc long, __group long, keys array<long>")
            .select("__doc", "__group", F.explode("keys").alias("key")))
    common = saved(keys.groupBy("key").agg(F.count_distinct("__group").alias("n")).where(F.col("n") >= min_documents).select("key"), "line_dedup")
    others = [c for c in columns if c != "text"]
    rows = documents.select(*others, doc, text)
    if common.count() <= most_broadcast:
        shared = np.sort(common.toPandas()["key"].to_numpy(dtype=np.int64))
        rows = rows.withColumn("__common", F.lit(None).cast("array<long>"))
    else:
        shared = None
        rows = rows.join(keys.join(common, "key").groupBy("__doc").agg(F.collect_set("key").alias("__common")), "__doc", "left")
    rows = rows.select(*others, "__text", "__common")
    schema = T.StructType([*documents.select(*others).schema, T.StructField("__text", T.BinaryType()),
                           T.StructField("__lines", T.LongType()), T.StructField("__dropped", T.LongType())])
    return (rows.mapInArrow(_without(shared), schema)
            .select(*[F.col("__text").cast("string").alias("text") if c == "text" else F.col(c) for c in columns],
                    F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped")))
