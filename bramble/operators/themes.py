"""Topics of a corpus without labels: k-means on the directions of TF-IDF vectors.

Words that many documents share are set aside, so that no topic consists of
them. The fitted topics are a Spark ML pipeline, which can be saved and places
later documents by the same vocabulary and weights.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.text import tokenize
from bramble.operators.iterate import materialize
from bramble.operators.topk import top_k

#: A small share that all vectors have in common: cosines are not defined for
#: the zero vector of a text without a known word.
SPARE = 1e-3


def _prepared(text: Column) -> list[Column]:
    return [tokenize(F.coalesce(text, F.lit(""))).alias("words"), F.lit(SPARE).alias("spare")]


def topic_words(words: DataFrame, size: int, common: float) -> list[str]:
    """The ``size`` words found in most documents, without those in more than the share ``common``.

    ``words`` has one array of words per document. A word of a single document
    cannot tie it to others and is left out.
    """
    n = words.count()
    spread = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    useful = spread.where((F.col("docs") > 1) & (F.col("docs") <= common * n))
    return [r["word"] for r in top_k(useful, [F.desc("docs"), F.asc("word")], size).collect()]


def fit_topics(docs: DataFrame, topics: int, size: int = 20_000, common: float = 0.1, starts: int = 3) -> PipelineModel | None:
    """Topics of the documents in column ``text``; None if no two documents share a word.

    k-means ends in a local optimum, so the tightest of ``starts`` runs counts.
    """
    words = materialize(docs.select(*_prepared(F.col("text"))).where(F.size("words") > 0), "document-words")
    vocabulary = topic_words(words, size, common)
    if not vocabulary:
        return None
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "words", "counts")
    counted = counter.transform(words)
    idf = IDF(inputCol="counts", outputCol="weights").fit(counted)
    direction = Normalizer(inputCol="weights", outputCol="direction")
    place = VectorAssembler(inputCols=["direction", "spare"], outputCol="place")
    vectors = materialize(place.transform(direction.transform(idf.transform(counted))).select("place"), "document-places")
    means = KMeans(k=topics, featuresCol="place", predictionCol="topic", distanceMeasure="cosine", maxIter=50)
    runs = [means.copy({means.seed: s}).fit(vectors) for s in range(starts)]
    return PipelineModel([counter, idf, direction, place, min(runs, key=lambda run: run.summary.trainingCost)])


def load_topics(path: str) -> PipelineModel:
    """Topics saved with ``model.save(path)``."""
    return PipelineModel.load(path)


def with_topic(docs: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Add ``topic``, the nearest one; texts without a known word get the topic nearest to none."""
    # Only the text goes through the pipeline's columns, so that no name can clash.
    placed = model.transform(docs.select(F.struct(*docs.columns).alias("doc"), *_prepared(F.col(text))))
    return placed.select("doc.*", "topic")


def leading_words(spark: SparkSession, model: PipelineModel, k: int = 10) -> DataFrame:
    """``(topic, rank, word, weight)``: the ``k`` heaviest words of every topic's centre."""
    vocabulary, centres = model.stages[0].vocabulary, model.stages[-1].clusterCenters()
    rows = [
        (topic, rank, vocabulary[i], float(centre[i]))
        for topic, centre in enumerate(centres)
        for rank, i in enumerate((-centre[:-1]).argsort(kind="stable")[:k], 1)
    ]
    return spark.createDataFrame(rows, "topic INT, rank INT, word STRING, weight DOUBLE")
