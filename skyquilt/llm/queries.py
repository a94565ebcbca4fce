"""Queries that run each corpus operator, with production settings, over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    crc32,
    get,
    lit,
    sort_array,
    substring_index,
    when,
)

from skyquilt.llm.contamination import find_benchmark_matches
from skyquilt.llm.corpus import load
from skyquilt.llm.domains import DomainClassifier, fit_domain_classifier
from skyquilt.llm.language import fit_profiles, detect_language
from skyquilt.llm.licenses import detect_licenses
from skyquilt.llm.main_text import extract_main_text
from skyquilt.llm.minhash import MinHash
from skyquilt.llm.mixing import build_mixing_plan
from skyquilt.llm.near_duplicates import find_near_duplicate_groups
from skyquilt.llm.quality import assess_quality
from skyquilt.llm.suffix_tree import fit_suffix_tree, score_documents
from skyquilt.llm.warc import extract_page_id, read_warc, write_warc
from skyquilt.sources.tables import DataLocation
from skyquilt.workspace import resolve_output_folder

# Target fraction of tokens per quality grade in the training mix.
GRADE_WEIGHTS = {"clean": 0.9, "low_quality": 0.05, "toxic": 0.05}


def _is_held_out(n_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def near_duplicates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group documents whose four-word shingle sets are at least 80% similar, marking each group's lowest id as kept."""
    return find_near_duplicate_groups(
        load(spark, data, "documents"), MinHash(shingle_words=4)
    ).drop("text_hash")


def fit_grade_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the grades in ``GRADE_WEIGHTS`` from the ``quality`` and ``toxic`` labels."""
    toxic, quality = col("toxic"), col("quality")
    grade = (
        when(quality == 0, "low_quality")
        .when(toxic == 1, "toxic")
        .when((toxic == 0) & (quality == 1), "clean")
    )
    return fit_domain_classifier(
        docs, labels.select("doc_id", grade.alias("domain")), list(GRADE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each document's sampling rate and copy count so that the corpus as a whole matches ``GRADE_WEIGHTS``."""
    docs = load(spark, data, "documents")
    classifier = fit_grade_classifier(docs, load(spark, data, "labels"))
    posterior_by_grade = {
        grade: col("posteriors")[index]
        for index, grade in enumerate(classifier.domains)
    }
    posteriors = [
        posterior_by_grade.get(grade, lit(0.0)).alias(f"p_{grade}")
        for grade in GRADE_WEIGHTS
    ]
    plan = build_mixing_plan(docs, classifier, GRADE_WEIGHTS)
    sources = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    return plan.join(sources, "doc_id", "left").select(
        "doc_id", "source", "n_tokens", "domain", *posteriors, "rate", "n_copies"
    )


def warc_round_trip(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read them back and return each record's metadata."""
    warc_dir = resolve_output_folder(spark, out_dir, "warc")
    write_warc(load(spark, data, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id(col("refers_to")).alias("refers_to"),
        "problem",
    )


def language_model_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score every document with a suffix tree language model trained on six sevenths of the corpus."""
    docs = load(spark, data, "documents")
    held_out = _is_held_out(7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def language_id(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict each document's language from its text, using profiles trained on three quarters of the corpus."""
    docs = load(spark, data, "documents")
    held_out = _is_held_out(4)
    prediction = detect_language(col("text"), fit_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def html_extraction(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the main text of every page, one block per line."""
    return extract_main_text(load(spark, data, "pages"))


def decontamination(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matched item ids, edit distance and coverage."""
    docs = load(spark, data, "documents")
    matches = find_benchmark_matches(docs, load(spark, data, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
        F.max("coverage").alias("coverage"),
    )
    docs_with_stats = docs.select("doc_id").join(match_stats, "doc_id", "left")
    return docs_with_stats.select(
        "doc_id",
        col("edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "edits",
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def license_scan(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each document's license notices and select the license with the highest coverage, the first on a tie."""
    scanned = load(spark, data, "documents").select(
        "doc_id", detect_licenses(col("text")).alias("notices")
    )
    best_match = get(
        F.filter(
            "notices",
            lambda notice: notice["coverage"] == array_max("notices.coverage"),
        ),
        0,
    )
    coverage = coalesce(best_match["coverage"], lit(0.0))
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        coverage.alias("coverage"),
        "notices",
    )


def quality_rules(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's quality metrics, line-filtered text and keep decision."""
    assessed = load(spark, data, "documents").select(
        "doc_id", assess_quality(col("text")).alias("quality")
    )
    return assessed.select("doc_id", "quality.*")
