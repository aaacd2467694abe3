"""Industry classification and topic clustering of patent text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    lit,
    struct,
    unwrap_udt,
)

from patentloom.functions.text import words
from patentloom.learning.holdout import Fit, is_held_out
from patentloom.operators.ordering import top_k_per_key
from patentloom.operators.stored import get_current_records
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from patentloom.schemas import SUBJECT_FIELDS, TEXT_FIELDS

N_TOPICS = 12
#: Words are hashed into this many features, so a model's size does not grow with the vocabulary.
N_FEATURES = 1 << 15


def _build_hashing_tf(output_col: str) -> HashingTF:
    # Use binary term frequencies so that one very long description does not outweigh many patents.
    return HashingTF(
        inputCol="words", outputCol=output_col, numFeatures=N_FEATURES, binary=True
    )


def fit_industry_model(patents: DataFrame, codes: DataFrame) -> Fit:
    """Predict the industry code of patents that are held out or have no label in ``codes``.

    Complement naive Bayes (Rennie et al., 2003) trains in one pass and handles class imbalance.
    """
    texts = get_current_records(
        patents, array_distinct(words(*TEXT_FIELDS)).alias("words")
    )
    is_train = col("sic").isNotNull() & ~is_held_out(col("publication_number"))
    texts, train_stats = materialize_with_metrics(
        texts.join(codes, "publication_number", "left"), n_examples=count_if(is_train)
    )

    if train_stats["n_examples"]:
        stages = [
            StringIndexer(inputCol="sic", outputCol="label"),
            _build_hashing_tf("features"),
            NaiveBayes(modelType="complement"),
        ]
        indexer, *classifier_stages = (
            Pipeline(stages=stages).fit(texts.where(is_train)).stages
        )
        model = PipelineModel(
            [
                *classifier_stages,
                IndexToString(
                    inputCol="prediction",
                    outputCol="predicted_sic",
                    labels=indexer.labels,
                ),
            ]
        )
        scored = model.transform(texts.where(~is_train))
    else:
        model = None
        scored = texts.withColumn("predicted_sic", lit(None).cast("string"))
    predictions, metrics = materialize_with_metrics(
        scored.select("publication_number", "sic", "predicted_sic"),
        n_held_out=count("sic"),
        accuracy=avg((col("sic") == col("predicted_sic")).cast("int")),
    )
    return Fit(predictions, metrics, model)


def cluster_topics(
    patents: DataFrame, n_topics: int = N_TOPICS, max_iter: int = 12, seed: int = 1
) -> DataFrame:
    """Return each patent's ``topic`` and distinct ``words``, using k-means with cosine distance on TF-IDF vectors.

    Cosine distance is undefined for all-zero vectors, so those patents are excluded from the fit and get topic 0.
    """
    tokenized = get_current_records(
        patents, array_distinct(words(*SUBJECT_FIELDS)).alias("words")
    )
    texts, n_patents = materialize_with_count(
        tokenized.select("publication_number", "words")
    )
    default_topics = texts.withColumn("topic", lit(0))
    if not n_patents:
        return default_topics
    idf = IDF(inputCol="present", outputCol="features", minDocFreq=2)
    tfidf_model = Pipeline(stages=[_build_hashing_tf("present"), idf]).fit(texts)
    is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    vectors, metrics = materialize_with_metrics(
        tfidf_model.transform(texts).select(
            *texts.columns, "features", is_nonzero.alias("has_direction")
        ),
        n_usable=count_if("has_direction"),
    )
    if not metrics["n_usable"]:
        return default_topics
    nonzero_vectors = vectors.where("has_direction")
    # Sparse text vectors are nearly equidistant, so k-means|| initialization costs extra passes and finds worse topics.
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=max_iter,
        seed=seed,
        predictionCol="topic",
    )
    clustered = kmeans.fit(nonzero_vectors).transform(nonzero_vectors)
    zero_vectors = vectors.where(~col("has_direction")).withColumn("topic", lit(0))
    return materialize(
        clustered.unionByName(zero_vectors).select(*default_topics.columns)
    )


def describe_topics(topics: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each topic's ``n_patents`` and ``leading_words``, the words frequent in that topic and rare elsewhere."""
    word_counts = (
        topics.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    salience = (
        col("count")
        * (col("count") / F.sum("count").over(Window.partitionBy("word"))) ** 2
    )
    top_words = top_k_per_key(
        word_counts.withColumn("salience", salience),
        ["topic"],
        [desc("salience"), "word"],
        n_words,
    )
    words_by_topic = top_words.groupBy("topic").agg(
        array_sort(collect_list(struct("rank", "word")))["word"].alias("leading_words")
    )
    return (
        topics.groupBy("topic")
        .agg(count("*").alias("n_patents"))
        .join(words_by_topic, "topic", "left")
    )
