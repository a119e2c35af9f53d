"""Queries that run each operator with default settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from riskloom.llm.decontamination import contamination_report
from riskloom.llm.kernels.pii_spans import BASE_KINDS
from riskloom.llm.knn_join import knn_join, quantize
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import cluster_near_duplicates
from riskloom.llm.personal_data import detect_pii
from riskloom.llm.quality import fit_quality_model, grade_quality
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.secret_scan import BASE_RULES, BlobScanCache
from riskloom.llm.token_rollups import TokenRollup, inserted, load_vocabularies
from riskloom.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from riskloom.llm.training_sample import is_held_out

N_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels for training, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.selectExpr("doc_id", "toxic AS label")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(col("embedding")).alias("vector"))
    return knn_join(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return per-document counts and a digest of the base rules' findings, plus all findings.

    Reusing ``ledger_dir`` makes the scan incremental: only new texts and changed rules are scanned.
    """
    scanned = BlobScanCache(spark, ledger_dir).scan(
        read_table(spark, data_dir, "documents")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id", *_span_report_columns(col("findings"), kinds), "blob_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be at least grade 1.

    Labels map to three grades: 0 is junk, 1 is well-formed but toxic, 2 is well-formed and non-toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    ratings = labels.selectExpr(
        "doc_id", "IF(quality = 0, 0, quality + 1 - toxic) AS label"
    )
    graded = grade_quality(docs, fit_quality_model(docs, ratings, n_grades=3))
    return graded.select(
        "doc_id", "keep", "tail_probability", "expected_grade", _held_out_column()
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and the kept text's digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% corpus budget with weights 3, 1, 2."""
    return mix_sources(read_table(spark, data_dir, "documents")).documents


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and per-language rejection flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    classified = classify_toxicity(docs, read_toxicity_training_labels(spark, data_dir))
    return classified.select(
        "doc_id", _held_out_column(), "score", predicted, "threshold", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items and where its closest match is."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the pattern-matched PII spans, plus all spans."""
    detections = detect_pii(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *_span_report_columns(col("spans"), BASE_KINDS))


def add_token_counts(
    spark: SparkSession,
    data_dir: str,
    rollup_dir: str,
    batch_id: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add the documents' token counts to the totals in ``rollup_dir``. Idempotent per ``batch_id``."""
    rollup = TokenRollup(spark, rollup_dir)
    changes = inserted(read_table(spark, data_dir, "documents"))
    rollup.commit(batch_id, changes, load_vocabularies(folder=tokenizer_dir))
    return rollup.totals()


def _held_out_column() -> Column:
    return is_held_out().alias("held_out")


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
