"""Training, quality filtering, source mixing and export settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.corpus import is_held_out
from meteolake.llm.mixing import measure_documents, plan_mix, assign_cyclic_weights
from meteolake.llm.quality import QualityModel, train_quality_model
from meteolake.llm.token_files import (
    get_default_tokenizer_path,
    verify_token_files,
    write_token_files,
)
from meteolake.operators.balance import lookup_join
from meteolake.sources.scratch import materialise, scratch_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def build_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on labelled documents outside the holdout set. Documents with conflicting labels count as low quality."""
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return train_quality_model(
        lookup_join(
            documents.select("doc_id", "text"),
            materialise(train_labels, "labels"),
            ["doc_id"],
        )
    )


def mix_plan(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document sizes and the source mixing plan."""
    sizes = measure_documents(documents)
    return sizes, plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS
    )


def export_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files (to scratch space by default) and return their verification rows with a `folder` column."""
    spark = documents.sparkSession
    folder = folder or scratch_folder(spark, "tokens")
    write_token_files(documents, folder, get_default_tokenizer_path())
    return verify_token_files(spark, folder).withColumn("folder", F.lit(folder))
