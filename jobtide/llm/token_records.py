"""Token ids as files of length-delimited binary records, with an index of offsets.

A record is: the payload's length (8 bytes), a masked checksum of those bytes
(4), the payload, a masked checksum of the payload (4), all little-endian.
The payload holds the document's id and the number of tokens before it in the
file (8 bytes each), then its token ids in 2 or 4 bytes each. The index, a
Parquet table, has one row per record, so a reader can visit records in any order.

Tasks write through pyarrow's file systems: a local or shared folder, HDFS or
an object store. A file gets its final name only when it is complete, and a
repeated task writes the same bytes again.
"""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.word_tokens import byte_level
from jobtide.sources.tables import fresh_dir

HEAD, INFO = "<QI", "<qq"  # lengths with their checksum; id and tokens before
INDEX = "doc_id long, file string, offset long, length long"


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked(size)) + payload + struct.pack("<I", masked(payload))


def read_record(source, offset: int) -> bytes:
    """The payload at ``offset``; raises ValueError if a checksum doesn't fit."""
    source.seek(offset)
    size, check = struct.unpack(HEAD, source.read(struct.calcsize(HEAD)))
    if masked(struct.pack("<Q", size)) != check:
        raise ValueError(f"damaged length at {offset}")
    payload = source.read(size)
    if struct.unpack("<I", source.read(4))[0] != masked(payload):
        raise ValueError(f"damaged record at {offset}")
    return payload


def file_system(folder: str):
    """pyarrow file system and path of a folder given as a path or a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def write_records(spark: SparkSession, docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each, and write them in ascending doc_id order.

    Returns the index (doc_id, file, offset, length), stored in ``folder``/index.
    File names ascend with the ids they hold. A null text counts as empty; its
    record holds the end id alone.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer_json).get_vocab_size()
    width = 2 if max(size - 1, end_id) < 1 << 16 else 4
    end = int(end_id).to_bytes(width, "little")

    def write(batches):
        encode = byte_level(tokenizer_json, f"<u{width}")
        task = TaskContext.get()
        system, base = file_system(folder)
        name = f"tokens-{width}-{task.partitionId():06d}.rec"
        draft = f"{base}/.{name}.{task.taskAttemptId()}"
        system.create_dir(base, recursive=True)
        at = before = 0
        with system.open_output_stream(draft) as out:
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for doc_id, tokens in zip(ids, encode(batch.column(1)), strict=True):
                    record = frame(struct.pack(INFO, doc_id, before) + tokens.tobytes() + end)
                    out.write(record)
                    rows.append((doc_id, name, at, len(record)))
                    at, before = at + len(record), before + len(tokens) + 1
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["doc_id", "file", "offset", "length"])
        system.move(draft, f"{base}/{name}")

    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ordered = (
        docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), content.alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index lists: (doc_id, file, before, n_tokens, ids_crc32).

    ``ids_crc32`` covers the ids as 4-byte little-endian integers.
    """

    def read(batches):
        system, base = file_system(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, system.open_input_file(f"{base}/{file}")
                payload = read_record(source, offset)
                ids = np.frombuffer(payload, dtype=f"<u{file.split('-')[1]}", offset=struct.calcsize(INFO))
                rows.append((*struct.unpack_from(INFO, payload), file, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            if rows:
                doc_id, before, files, n, crc = (pa.array(c) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([doc_id, files, before, n, crc], names=["doc_id", "file", "before", "n_tokens", "ids_crc32"])
        if source is not None:
            source.close()

    return index.select("file", "offset").mapInArrow(read, "doc_id long, file string, before long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, documents: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token records, read them back and give each one's place in the whole stream."""
    folder = fresh_dir(spark, "token-records")
    read = read_sequences(write_records(spark, documents, tokenizer_json, end_id, folder), folder)
    path = fresh_dir(spark, "token-sequences")
    read.write.parquet(path)
    read = spark.read.parquet(path)
    # One row per file: the window below runs over as many rows as there are files.
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return read.join(files, "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
