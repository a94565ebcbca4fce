"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory, and returns documents with the
same schema. Each result is checkpointed to Parquet, so losing an executor only triggers recomputation within the
current stage. Every stage processes the full text, passes extra columns through, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from skyquilt.llm.contamination import decontaminate
from skyquilt.llm.corpus import load
from skyquilt.llm.language import fit_profiles, filter_by_language
from skyquilt.llm.mixing import apply_plan, build_mixing_plan
from skyquilt.llm.near_duplicates import drop_near_duplicates
from skyquilt.llm.queries import GRADE_WEIGHTS, fit_grade_classifier
from skyquilt.llm.secret_scan import mask_secrets
from skyquilt.workspace import checkpoint_as_parquet

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB unless the session already sets it.

    Each task holds several copies of a batch off-heap, where small executors have little memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    This drops null and empty texts. Duplicate rows and rows missing a label or id get no special handling.
    """
    _set_default_arrow_batch_size(spark)
    return filter_by_language(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster with at least 80% similarity on five-word shingles.

    Rows with the same id and text are deduplicated. Rows with no words or no id are never clustered and are kept.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark passage.

    Null and empty texts are kept. Duplicate rows and rows without an id are filtered on their text.
    """
    _set_default_arrow_batch_size(spark)
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, access keys, private keys and signed tokens. All rows are kept, and null texts stay null."""
    _set_default_arrow_batch_size(spark)
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that clean, low-quality and toxic text reach their target token proportions.

    Texts with no words are dropped. Duplicate rows are counted separately and each gets the same number of copies.
    """
    classifier = fit_grade_classifier(docs, load(spark, sf_dir, "labels"))
    return apply_plan(docs, build_mixing_plan(docs, classifier, GRADE_WEIGHTS))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs
