"""Count the tokens of each document in flat token files that have no index.

A file is a plain run of little-endian unsigned 16-bit ids, where a separator id ends each
document. Files are read in blocks of fixed size, by as many tasks as there are blocks. Each
task finds the separators in its block; a running maximum over the blocks of a file gives the
start of documents that reach across blocks.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.byte_bpe import word_ends
from carelake.llm.common import bounded_batches, stored, tokenizer_file

END = 49407
BLOCK = 1 << 22


def write_token_files(documents: DataFrame, folder: str, vocabulary_file: str | None = None, separator: int = END) -> DataFrame:
    """Tokenise ``documents`` into flat files, one per task, below ``folder``.

    ``folder`` is a path or URI that all executors share. Returns ``path``, ``document``
    (its place in the file, from 0) and ``doc_id``. Files of tasks that failed are not listed.
    """
    bounded_batches(documents.sparkSession)
    source = vocabulary_file or tokenizer_file("word_bpe_49k.json")

    def write(batches):
        vocabulary, out, done = word_ends(source), None, 0
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if out is None:
                store, place = FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0])
                out = store.open_output_stream(place)
            ids, at = vocabulary.encode(batch.column(1))
            out.write(np.insert(ids, at[1:], separator).astype("<u2").tobytes())
            number = np.arange(done, done + len(batch))
            done += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(batch), pa.string()), pa.array(number), batch.column(0)], ["path", "document", "doc_id"])
        if out is not None:
            out.close()

    return stored(documents.select("doc_id", "text").mapInArrow(write, "path string, document long, doc_id long"))


def document_lengths(files: DataFrame, separator: int = END, block: int = BLOCK) -> DataFrame:
    """``path``, ``document``, ``start`` and ``n_tokens`` of each document in the files of column ``path``.

    Separators are not counted. Two separators in a row hold an empty document; tokens after
    the last separator are one more. Empty files give no rows.
    """
    def sizes(batches):
        for batch in batches:
            found = [FileSystem.from_uri(p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.get_file_info(p).size for s, p in found], pa.int64())], ["path", "bytes"])

    def scan(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = FileSystem.from_uri(path)
                with store.open_input_file(place) as f:
                    ids = np.frombuffer(f.read_at(min(block, size - start), start), "<u2")
                ends = np.flatnonzero(ids == separator) + start // 2
                if start + block >= size and ids[-1] != separator:
                    ends = np.append(ends, size // 2)
                yield pa.RecordBatch.from_arrays([pa.array([path], pa.string()), pa.array([start], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "at", "ends"])

    blocks = (files.select("path").distinct().mapInArrow(sizes, "path string, bytes long").where("bytes > 0")
              .select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(block).cast("long"))).alias("at")))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.repartition("path", "at").mapInArrow(scan, "path string, at long, ends array<long>")
            .select("path", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
                    F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("done"))
            .select("path", "done", F.array_insert("ends", 1, F.col("last")).alias("edges"), F.posexplode("ends").alias("k", "end"))
            .select("path", (F.col("done") + F.col("k")).alias("document"), (F.col("edges")[F.col("k")] + 1).alias("start"),
                    (F.col("end") - F.col("edges")[F.col("k")] - 1).alias("n_tokens")))
