"""Documents as flat files of token ids that readers map into memory.

A dataset is a folder of shards.  Shard k holds ``k.ids``, the ids of its
documents in a row as unsigned integers, and ``k.docs``, three 64-bit integers per
document: its id, where its ids start within the shard, and whether it has an id
(a null id is written as 0, 0).  Documents stand in ascending order of id over all
shards.  What precedes a shard comes from prefix sums over the shards' sizes.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.llm.shared import bound_batches, settle, table, text_slices
from motionlens.llm.tokens import encoder
from motionlens.session import new_run_dir

SHARD = "shard int, documents long, tokens long, name string"


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int = 1) -> DataFrame:
    """Writes ``doc_id, text`` as shards below ``folder``; returns the shards in order
    with ``first_document`` and ``first_token``, the sizes of all before each.

    ``definition`` is a tokenizer's JSON text.  Every document ends with ``end_id``;
    a null text has nothing else.  Equal ids stay in one order, given by their texts.
    A task writes under a name of its own and reports it at its end, so a repeated or
    lost task leaves at most an unused file."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition)
        end = np.array([end_id], encode.dtype).tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, shard, count, tokens = uuid.uuid4().hex, None, 0, 0
        with (store.open_output_stream(f"{base}/{name}.ids") as ids,
              store.open_output_stream(f"{base}/{name}.docs") as docs):
            for batch in batches:
                shard = int(batch["shard"].iloc[0]) if len(batch) else shard
                numbers = iter(batch["doc_id"])
                for text in (t for part in text_slices(batch["text"]) for t in part):
                    number = next(numbers)
                    known = not pd.isna(number)
                    docs.write(np.array([int(number) if known else 0, tokens, known], "<i8").tobytes())
                    written = encode.encode(text) + end
                    ids.write(written)
                    tokens += len(written) // len(end)
                    count += 1
        if count:
            yield pd.DataFrame({"shard": [shard], "documents": [count], "tokens": [tokens], "name": [name]})

    bound_batches(documents.sparkSession)
    ordered = (documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
               .select(F.col("doc_id").cast("string"), "text",
                       F.spark_partition_id().alias("shard")))
    shards = settle(ordered.mapInPandas(write, SHARD), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumns({
        "first_document": F.coalesce(F.sum("documents").over(before), F.lit(0)),
        "first_token": F.coalesce(F.sum("tokens").over(before), F.lit(0))})


def read_token_files(shards: DataFrame, folder: str, dtype: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files alone.

    ``start`` counts the ids of all documents before it; the checksum is taken over
    its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(batch["name"], batch["first_token"]):
                docs = np.frombuffer(_content(store, f"{base}/{name}.docs"), "<i8").reshape(-1, 3)
                ids = np.frombuffer(_content(store, f"{base}/{name}.ids"), dtype)
                ends = np.r_[docs[1:, 1], len(ids)]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(docs[:, 1], ends)]
                yield pd.DataFrame({
                    "doc_id": pd.array(docs[:, 0], "Int64").copy(), "start": first + docs[:, 1],
                    "n_tokens": ends - docs[:, 1], "ids_crc32": sums,
                }).assign(doc_id=lambda d: d["doc_id"].where(docs[:, 2] == 1))

    spread = shards.repartition("name")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _content(store: fs.FileSystem, path: str):
    """A file's bytes: mapped if it is local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        with fs.LocalFileSystem(use_mmap=True).open_input_file(path) as file:
            return file.read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token files, read back: place, length and checksum of each.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    target = new_run_dir(spark, "token-files")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    shards = write_token_files(table(spark, folder, "documents"), target, definition)
    return read_token_files(shards, target, encoder(definition).dtype)
