"""Document quality grading using ordinal regression trained on rated documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at

from riskloom.llm.frames import doc_id, map_texts
from riskloom.llm.kernels import ordinal
from riskloom.llm.kernels.ordinal import OrdinalSettings
from riskloom.llm.training_sample import Parameters, SampleLimits, fit_on_sample


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    sample_limits: SampleLimits = SampleLimits(),
    settings: OrdinalSettings = OrdinalSettings(),
) -> Parameters:
    """Fit shared ``weights`` and ordered ``thresholds`` on a bounded sample of rated documents.

    ``ratings`` has ``doc_id`` and ``label``, a grade from 0 (worst) to ``n_grades - 1``. Null and
    out-of-range ratings are ignored. If an id has multiple ratings, the highest is used. With no
    valid ratings, the model predicts a uniform distribution over grades.
    """
    if n_grades < 2:
        raise ValueError("a scale needs at least two grades")
    valid_ratings = ratings.filter(col("label").between(0, n_grades - 1))
    return fit_on_sample(
        docs, valid_ratings, sample_limits, ordinal.fit, n_grades, settings
    )


def grade_quality(
    docs: DataFrame, model: Parameters, min_grade: int = 1, min_probability: float = 0.5
) -> DataFrame:
    """Grade each row's full text and flag the rows likely to reach ``min_grade``.

    Returns ``doc_id``, ``expected_grade``, ``tails`` (P(grade >= 1), P(grade >= 2) and so on),
    ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep``, which is true when
    ``tail_probability >= min_probability``. Null texts are treated as empty. Duplicate rows and
    rows with a null id are graded normally.
    """
    if not 1 <= min_grade <= len(model["thresholds"]):
        raise ValueError(
            "min_grade must be a grade of the scale, other than the lowest"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "expected_grade double, tails array<double>"
    tail_probability = element_at("tails", min_grade)
    graded = map_texts(docs, [doc_id()], ordinal.grade_texts, schema, broadcast_model)
    return graded.withColumns(
        {
            "tail_probability": tail_probability,
            "keep": tail_probability >= min_probability,
        }
    )
