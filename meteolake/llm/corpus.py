"""The corpus table reader and the column expressions shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import unused_column_name
from meteolake.sources.dataset import table_path

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitise_text(column: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to Unicode replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set excluded from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(True),
    )


def document_key() -> Column:
    """Build a key that identifies a document even if `doc_id` is null or duplicated. Keys sort by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitise_text()).alias("text_hash"),
    )


def join_on_document_key(
    documents: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialised table with one row per `key` (see `document_key`), adding its other columns."""
    join_key = unused_column_name("key", documents, lookup)
    added_columns = (
        [] if how in ("left_semi", "left_anti") else lookup.drop("key").columns
    )
    keyed_documents = documents.withColumn(join_key, document_key()).drop(
        *added_columns
    )
    return lookup_join(
        keyed_documents, lookup.withColumnRenamed("key", join_key), [join_key], how
    ).drop(join_key)
