"""Write and read a corpus as Huffman-encoded token ids.

A token folder contains:

- `shards/`: uncompressed Parquet files that, in file name order, list documents by ascending `doc_id`. Each row has
  `doc_id`, `n_tokens`, `coded` (the document's bitstream) and `checkpoints` (the bit offset of each block). Parquet is
  only a container format; it lets Spark's commit protocol write the shards safely on any file system.
- `index/`: for each non-empty `shard`, the global `offset` of its first token and its `size` in tokens.
- `code.json`: the code length of each token id, the number of ids per block and the shard count. It is written last.
"""

import json
import math
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.chunks import (
    Columns,
    map_batches,
    sum_over_batches,
    with_computed_columns,
)
from meteolake.llm.corpus import sanitise_text
from meteolake.llm.huffman import HuffmanCode, compute_code_lengths
from meteolake.llm.ragged import to_flat_bytes, from_flat_bytes, lengths_to_offsets
from meteolake.llm.tokenising import PieceTokeniser
from meteolake.operators.balance import lookup_join, repartition_if_small
from meteolake.operators.numbering import file_sort_keys
from meteolake.sources import files
from meteolake.sources.scratch import materialise, tidy

SHARD_BYTES = 32 * 2**20

_SHARD_SCHEMA = "doc_id long, n_tokens long, coded binary, checkpoints array<long>"
_INDEX_SCHEMA = "shard string, offset long, size long"


def get_default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE tokenizer under `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _CodeSpec:
    """A Huffman code spec small enough to serialise with each task. Lookup tables are built lazily on the worker."""

    def __init__(self, lengths: list[int], block_ids: int):
        self._lengths = np.array(lengths, np.uint8)
        self.block_ids = block_ids

    @cached_property
    def tables(self) -> HuffmanCode:
        return HuffmanCode(self._lengths, self.block_ids)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int = 0,
    max_code_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Tokenise each full `text` using `tokenizer_path`, append `eos_id`, and write the ids to a new token folder.

    The Huffman code is optimal for the corpus-wide token counts, with code lengths limited to `max_code_bits`. Texts are
    tokenised once, and only their encoded form is shuffled.

    Null or empty text produces only `eos_id`. All rows are written, including duplicates. Null document ids sort first,
    and rows with the same id are ordered by content hash. Other columns are ignored. Empty input produces a folder with
    no documents.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = PieceTokeniser(tokenizer_json)
    id_type = tokenizer.id_type
    vocabulary_size = tokenizer.vocabulary_size
    if not 0 <= eos_id < vocabulary_size:
        raise ValueError(f"The end id must be below {vocabulary_size}")

    def count_tokens(acc: np.ndarray, ids: pa.Array) -> None:
        acc += np.bincount(
            to_flat_bytes(ids)[0].view(id_type), minlength=vocabulary_size
        )

    with tidy():
        tokenised = materialise(
            _tokenise(documents, tokenizer_json, eos_id),
            "token-ids",
            compression="zstd",
        )
        token_counts = sum_over_batches(
            tokenised.select("ids"), count_tokens, (vocabulary_size,)
        )
        metadata = {
            "lengths": compute_code_lengths(token_counts, max_code_bits).tolist(),
            "block_ids": block_ids,
        }
        num_shards = math.ceil(token_counts @ metadata["lengths"] / 8 / SHARD_BYTES)
        encoded = _encode(tokenised, _CodeSpec(**metadata), id_type)
        sorted_rows = _partition_and_sort(
            encoded, max(num_shards, spark.sparkContext.defaultParallelism)
        )
        sorted_rows.write.parquet(f"{folder}/shards", compression="uncompressed")
    shards = _read_shards(spark, folder)
    _build_shard_index(shards).write.parquet(f"{folder}/index")
    files.create_text_atomically(
        spark,
        f"{folder}/code.json",
        json.dumps({**metadata, "shards": len(shards.inputFiles())}),
    )


def _tokenise(documents: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenise_batches(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the tokenizer here preserves its piece cache.
        worker_cache = broadcast_state.value
        for doc_ids, texts in batches:
            if "tokeniser" not in worker_cache:
                worker_cache["tokeniser"] = PieceTokeniser(worker_cache["definition"])
            ids, sizes = worker_cache["tokeniser"].encode(texts)
            ids_with_eos = np.insert(ids, np.cumsum(sizes), eos_id)
            yield doc_ids, from_flat_bytes(
                ids_with_eos.view(np.uint8),
                lengths_to_offsets(sizes + 1) * ids.itemsize,
            )

    texts = repartition_if_small(documents).select(
        F.col("doc_id").cast("long"), sanitise_text()
    )
    return map_batches(texts, tokenise_batches, "doc_id long, ids binary")


def _encode(tokenised: DataFrame, code_spec: _CodeSpec, id_type: np.dtype) -> DataFrame:
    def encode_batches(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        for doc_ids, ids in batches:
            id_bytes, offsets = to_flat_bytes(ids)
            sizes = np.diff(offsets) // id_type.itemsize
            yield doc_ids, sizes, *code_spec.tables.encode(
                id_bytes.view(id_type), sizes
            )

    return map_batches(tokenised, encode_batches, _SHARD_SCHEMA)


def _partition_and_sort(encoded: DataFrame, num_shards: int) -> DataFrame:
    # A unique row id lets a large group of duplicate rows span shards. Which duplicate gets which id does not matter.
    keyed = encoded.withColumns(
        {"content": F.xxhash64("coded"), "number": F.monotonically_increasing_id()}
    )
    sort_keys = ["doc_id", "content", "number"]
    return (
        keyed.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("content", "number")
    )


def _build_shard_index(shards: DataFrame) -> DataFrame:
    shard_sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # This unpartitioned window processes only one row per shard.
    end_offset = F.sum("size").over(Window.orderBy(*file_sort_keys(F.col("shard"))))
    return shard_sizes.select(
        "shard", (end_offset - F.col("size")).alias("offset"), "size"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `shard`, `row` and `ids` (packed as little-endian uint32).

    Like the other readers, this raises `ValueError` if the shard count differs from the count recorded at write time.
    """
    code_spec, rows, _ = _open(spark, folder)
    return _decode(rows, code_spec)


def verify_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all shards and return each document's `doc_id`, global `start` offset, `n_tokens` and `ids_crc32`."""
    code_spec, rows, index = _open(spark, folder)
    checksums = (
        _decode(rows, code_spec).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return _with_start_offset(checksums, index).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in the global offset range `[start, stop)`, for example to resume a training run.

    Returns one row per overlapping document, with its `doc_id` and the `start` and `ids` of the overlap. Only the
    overlapping shards are read, and only the overlapping blocks are decoded. A range with no tokens returns no rows.
    """
    code_spec, rows, index = _open(spark, folder)

    def overlaps(offset_column: str, size_column: str) -> Column:
        return F.greatest(offset_column, F.lit(start)) < F.least(
            F.col(offset_column) + F.col(size_column), F.lit(stop)
        )

    shard_names = [
        name
        for (name,) in index.filter(overlaps("offset", "size"))
        .select("shard")
        .collect()
    ]
    rows_in_range = _with_start_offset(
        rows.filter(F.col("shard").isin(shard_names)), index
    ).filter(overlaps("start", "n_tokens"))
    offset_in_doc = F.greatest(start - F.col("start"), F.lit(0))
    offset_in_block = offset_in_doc % code_spec.block_ids
    num_tokens = (
        F.least(stop - F.col("start"), "n_tokens") - offset_in_doc + offset_in_block
    )
    first_block = F.floor(offset_in_doc / code_spec.block_ids).cast("int")
    num_blocks = F.ceil(num_tokens / code_spec.block_ids).cast("int")
    sliced_rows = rows_in_range.withColumns(
        {
            "checkpoints": F.slice("checkpoints", first_block + 1, num_blocks),
            "n_tokens": num_tokens,
        }
    )
    ids = F.substr("ids", 4 * offset_in_block.cast("int") + 1).alias("ids")
    return _decode(sliced_rows, code_spec).select(
        "doc_id", (F.col("start") + offset_in_doc).alias("start"), ids
    )


def _open(spark: SparkSession, folder: str) -> tuple[_CodeSpec, DataFrame, DataFrame]:
    """Validate a token folder's shard count and return its code spec, shard rows and index."""
    metadata = json.loads(files.read_text(spark, f"{folder}/code.json"))
    rows = _read_shards(spark, folder)
    if (actual := len(rows.inputFiles())) != (expected := metadata.pop("shards")):
        raise ValueError(
            f"{folder} has {actual} shards, but was written with {expected}"
        )
    return (
        _CodeSpec(**metadata),
        rows,
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index"),
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return rows.select(
        "*",
        F.col("_metadata.file_name").alias("shard"),
        F.col("_metadata.row_index").alias("row"),
    )


def _decode(rows: DataFrame, code_spec: _CodeSpec) -> DataFrame:
    def decode_batch(
        encoded: pa.Array, checkpoints: pa.Array, sizes: pa.Array
    ) -> Columns:
        ids = code_spec.tables.decode(encoded, checkpoints, sizes.to_numpy()).astype(
            "<u4"
        )
        return [
            from_flat_bytes(
                ids.view(np.uint8), 4 * lengths_to_offsets(sizes.to_numpy())
            )
        ]

    inputs = [F.col(name) for name in ("coded", "checkpoints", "n_tokens")]
    return with_computed_columns(rows, inputs, decode_batch, "ids binary").drop(
        "coded", "checkpoints"
    )


def _with_start_offset(rows: DataFrame, index: DataFrame) -> DataFrame:
    # Each window partition is limited to the rows of one shard.
    with_end_offset = rows.withColumn(
        "end", F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("row"))
    )
    return lookup_join(with_end_offset, index, ["shard"]).withColumn(
        "start", F.col("offset") + F.col("end") - F.col("n_tokens")
    )
