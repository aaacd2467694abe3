"""Models that predict whether an examiner added a citation and how often a patent is cited."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    sqrt,
    when,
    year,
)

from patentloom.functions.cells import readable_count, round_down, valid_date
from patentloom.functions.patents import office_code
from patentloom.learning.holdout import Fit, is_held_out
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.links import extract_links
from patentloom.operators.stored import get_current_records
from patentloom.operators.worklist import get_list_years
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from patentloom.schemas import TEXT_FIELDS
from patentloom.session import create_small_df

#: Predictions are rounded because their trailing digits depend on task completion order during training.
_ROUNDING_DIGITS = 8


def _categorical_feature(*cols: Column) -> Column:
    """Build a categorical feature, or a feature cross of several columns. Null is treated as its own category."""
    return concat_ws("/", *[coalesce(col.cast("string"), lit("?")) for col in cols])


def fit_examiner_model(backward: DataFrame, worklist_us: DataFrame) -> Fit:
    """Predict the ``probability`` that an examiner added each held-out backward link.

    Examiners favour recent prior art from their own office, and applicants their own patents. A logistic
    regression learns this from keys, dates and assignees, never from the citation markers. All features are
    categorical, so it trains on one weighted row per combination, regardless of the number of links. Each
    feature value has its own coefficient; their number is bounded by the pairs of two-character office codes.
    """
    labelled = skew_safe_join(
        extract_links(backward).where(F.col("cited_by").isNotNull()),
        get_list_years(worklist_us),
        "publication_number",
        "left",
    )
    cited_year = year(valid_date(F.col("publication_date")))
    age = F.col("year") - cited_year
    citing_office = office_code(F.col("publication_number"))
    cited_office = office_code(F.col("document"))
    features = {
        "age": _categorical_feature(
            when(age < 0, -1).when(age >= 30, 30).otherwise(round_down(age, 2))
        ),
        "undated_era": _categorical_feature(
            when(F.col("year").isNull(), round_down(cited_year, 10))
        ),
        "offices": _categorical_feature(citing_office, cited_office),
        "same_office": _categorical_feature(citing_office == cited_office),
        "same_owner": _categorical_feature(F.col("assignee") == F.col("firm")),
    }
    output_cols = ["shard", "id", "publication_number", "is_examiner"]
    feature_tokens = array(
        *[concat(lit(f"{name}="), value) for name, value in features.items()]
    ).alias("traits")
    examples = materialize(
        labelled.withColumn("is_examiner", F.col("cited_by") == "examiner").select(
            *output_cols, feature_tokens
        )
    )
    held_out = is_held_out(F.col("publication_number"))

    label = F.col("is_examiner").cast("double").alias("label")
    train_df = (
        examples.where(~held_out)
        .groupBy(label, "traits")
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudo-count of 0.5 per class keeps the model defined when the training set is empty or has a single class.
    prior = create_small_df(
        backward.sparkSession,
        [(0.0, ["prior"], 0.5), (1.0, ["prior"], 0.5)],
        train_df.schema,
    )
    train_df = materialize(train_df.unionByName(prior))
    vocab_size = train_df.select(explode("traits")).distinct().count()
    stages = [
        CountVectorizer(inputCol="traits", outputCol="features", vocabSize=vocab_size),
        LogisticRegression(
            weightCol="weight", regParam=0.002, standardization=False, tol=1e-4
        ),
    ]
    # Save and reload to drop the training summary, which references the session and cannot be serialized to tasks.
    path = scratch_path(backward.sparkSession, "model")
    Pipeline(stages=stages).fit(train_df).save(path)
    model = PipelineModel.load(path)

    scored = model.transform(examples.where(held_out))
    scored = scored.select(
        *output_cols,
        F.round(vector_to_array("probability")[1], _ROUNDING_DIGITS).alias(
            "probability"
        ),
    )
    scored, metrics = materialize_with_metrics(scored, n_held_out=count("*"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(scored.select(label, "probability"))
        if metrics["n_held_out"]
        else None
    )
    return Fit(scored, {**metrics, "area_under_roc": auc}, model)


def fit_impact_model(patents: DataFrame, worklist_us: DataFrame) -> Fit:
    """Predict ln(1 + citations) for each held-out patent from its age, claims, text lengths and status.

    Patents whose ``actual`` is well above ``predicted`` are cited more than expected. The ridge regression is
    solved with the normal equations in one pass over the patents.
    """

    def log_scale(value: Column) -> Column:
        return log1p(coalesce(value, lit(0)))

    numeric_cols = {f"{name}_size": log_scale(length(name)) for name in TEXT_FIELDS} | {
        "claim_count": log_scale(readable_count(F.col("total_number_of_claims"))),
        "reference_count": log_scale(readable_count(F.col("total_patent_citations"))),
    }
    categorical_cols = {
        "era": _categorical_feature(round_down(F.col("year"), 3)),
        "standing": _categorical_feature(F.col("status"), F.col("year").isNull()),
        "office": _categorical_feature(office_code(F.col("publication_number"))),
    }
    actual = log1p(readable_count(F.col("total_cited_by"))).alias("actual")
    records = get_current_records(
        patents,
        actual,
        "status",
        *[col.alias(name) for name, col in numeric_cols.items()],
    )
    examples = records.where(F.col("actual").isNotNull()).join(
        get_list_years(worklist_us), "publication_number", "left"
    )
    held_out = is_held_out(F.col("publication_number"))
    examples, train_stats = materialize_with_metrics(
        examples.withColumns(categorical_cols).select(
            "publication_number", "actual", *numeric_cols, *categorical_cols
        ),
        mean=avg(when(~held_out, F.col("actual"))),
    )

    if train_stats["mean"] is None:
        model = None
        scored = examples.withColumn("prediction", lit(0.0))
    else:
        stages = [
            FeatureHasher(
                inputCols=[*numeric_cols, *categorical_cols],
                outputCol="features",
                numFeatures=1 << 9,
            ),
            LinearRegression(labelCol="actual", solver="normal", regParam=0.01),
        ]
        model = Pipeline(stages=stages).fit(examples.where(~held_out))
        scored = model.transform(examples)

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((F.col("actual") - prediction) ** 2))

    predicted = F.round(greatest("prediction", lit(0.0)), _ROUNDING_DIGITS).alias(
        "predicted"
    )
    predictions, metrics = materialize_with_metrics(
        scored.where(held_out).select("publication_number", "actual", predicted),
        n_held_out=count("*"),
        rmse=rmse(F.col("predicted")),
        rmse_of_mean=rmse(lit(train_stats["mean"])),
    )
    return Fit(predictions, metrics, model)
