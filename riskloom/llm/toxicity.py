"""Toxicity scores from a convolutional classifier, with a rejection threshold per language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
)

from riskloom.llm.frames import (
    doc_id,
    join_lookup_table,
    map_texts,
    store,
    text_hash,
    anti_join_documents,
)
from riskloom.llm.kernels import convnet
from riskloom.llm.kernels.convnet import ConvNetSettings
from riskloom.llm.training_sample import (
    Parameters,
    SampleLimits,
    fit_on_sample,
    dedupe_labels,
)

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: ConvNetSettings = ConvNetSettings(),
) -> Parameters:
    """Train on a bounded sample of the documents listed in ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1 are ignored. With no valid labels, the model scores every text 1/3.
    """
    return fit_on_sample(
        docs, _clean_binary_labels(labels), limits, convnet.fit, settings
    )


def score_toxicity(docs: DataFrame, model: Parameters) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``text_hash`` and the full-text toxicity ``score`` for each row.

    The score depends only on the text. Null and empty texts score like out-of-vocabulary text.
    """
    passthrough_cols = [doc_id(), col("lang").cast("string"), text_hash()]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, passthrough_cols, convnet.probabilities, "score double", model_broadcast
    )


def fit_language_thresholds(
    scores: DataFrame, labels: DataFrame, regularization: float = 10.0
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes errors over all its labelled rows.

    Each candidate is penalized by ``regularization`` times its distance from 0.5, so languages with
    few labels stay near 0.5. Thresholds are multiples of 0.01. A null language forms its own group.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    bin_counts = (
        scores.join(_clean_binary_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "label")
        .count()
    )
    candidates = bin_counts.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(expr("sum(IF(int(step >= cut) = label, 0, count)) AS n_errors"))
    cost = col("n_errors") + regularization * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(cost, "threshold"))
    return (
        errors.withColumn("place", rank).filter("place = 1").select("lang", "threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: Parameters | None = None
) -> DataFrame:
    """Return the ``score_toxicity`` output with each row's ``threshold`` and ``rejected`` flag.

    If ``model`` is omitted, one is trained first. Languages without labels use a threshold of 0.5.
    Every row is classified, including duplicates and rows with a null ID. A score equal to the
    threshold is rejected.
    """
    scores = store(score_toxicity(docs, model or fit_toxicity(docs, labels)))
    thresholds = fit_language_thresholds(scores, labels).selectExpr(
        "array(lang) AS key", "threshold"
    )
    with_thresholds = join_lookup_table(
        scores.withColumn("key", array("lang")), store(thresholds), ["key"], "left"
    )
    with_thresholds = with_thresholds.drop("key").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: Parameters | None = None
) -> DataFrame:
    """Filter out the rows that ``classify_toxicity`` rejects."""
    return anti_join_documents(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def _clean_binary_labels(labels: DataFrame) -> DataFrame:
    return dedupe_labels(labels.filter(col("label").cast("int").isin(0, 1)))
