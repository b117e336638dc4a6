"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, mixing, encoding.

Each stage takes the session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All stages except the last return the retained rows with the input columns unchanged. Null text is treated
as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import recipe
from meteolake.llm.corpus import read_corpus
from meteolake.llm.decontamination import decontaminate
from meteolake.llm.mixing import sample_mix
from meteolake.llm.quality import score_quality
from meteolake.llm.simhash import drop_near_duplicates
from meteolake.operators.frames import unused_column_name
from meteolake.sources.scratch import scratch_folder, tidy
from meteolake.sources.tables import AtomicTableSet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicate rows are either all kept or all dropped.

    The classifier is trained on the data directory's documents, since those are the texts the labels refer to.
    """
    model = recipe.build_quality_model(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    score_col = unused_column_name("score", docs)
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= recipe.MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Duplicate rows are either all kept or all dropped."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the mix plan, preserving its `doc_id`."""
    _, plan = recipe.mix_plan(docs)
    return sample_mix(docs, plan, recipe.MIX_BUDGET)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location, length and checksum."""
    return recipe.export_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet under `folder` for the next stage to read.

    `folder` defaults to a new scratch directory. Pass an interrupted run's folder to resume after its last completed stage.
    """
    docs = read_corpus(spark, sf_dir)
    folder = folder or scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        checkpoint = AtomicTableSet(spark, f"{folder}/{name}")
        with tidy():
            docs = (
                checkpoint.read()
                or checkpoint.publish({name: stage(spark, docs, sf_dir)})
            )[name]
    return docs
