"""Music-topic judgements: how the keyword rule agrees with human labels, and a
learned classifier that can take the keyword rule's place in the ingest.

Labels are the majority of each post's non-null judgements, exact repeated
rows counted once, ties left unlabelled.  A post is the latest non-rejected
landed delivery of its id.  The classifier is a logistic regression on hashed
words, trained on the executors.

Labelled posts are scored by models that did not see their label: labelled ids
are split into folds by a hash of the id, and each fold is scored by a model
trained on the other folds.  Labels that a caller holds out are in no fold.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.text import fold_case
from postwright.operators.latest import latest_by_key
from postwright.plans import feed as fd
from postwright.session import job_dir
from postwright.sources.landing import write_landing
from postwright.sources.tables import LABELS, read_table
from postwright.streaming.ingest import Filter, read_store, start_ingest

FOLDS = 5
SEED = 42
NUM_FEATURES = 1 << 15


def majority_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(post_id, label): the majority of non-null judgements per post, ties dropped."""
    t = read_table(spark, folder, LABELS).distinct().where(F.col("is_music").isNotNull())
    agg = t.groupBy("post_id").agg(F.count(F.when(F.col("is_music"), 1)).alias("yes"),
                                   F.count(F.when(~F.col("is_music"), 1)).alias("no"))
    return agg.where(F.col("yes") != F.col("no")).select("post_id", (F.col("yes") > F.col("no")).alias("label"))


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-rejected landed delivery per id: id, text, excluded."""
    j = fd.judged(spark, folder).where(F.col("reason").isNull())
    return latest_by_key(j, "id", fd.ARRIVAL_ORDER, ["text", "excluded"])


def keyword_rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall and accuracy of keyword exclusion against labels."""
    p = latest_posts(spark, folder).join(majority_labels(spark, folder), F.col("id") == F.col("post_id"))
    c = p.agg(*[F.count(F.when(cond, 1)).alias(n) for n, cond in [
        ("tp", F.col("label") & F.col("excluded")), ("fp", ~F.col("label") & F.col("excluded")),
        ("fn", F.col("label") & ~F.col("excluded")), ("tn", ~F.col("label") & ~F.col("excluded"))]])

    def ratio(num, den):
        return F.when(den != 0, num / den).cast("double")

    return c.select("tp", "fp", "fn", "tn",
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                    ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"))


def word_features(posts: DataFrame) -> DataFrame:
    """Add ``features``: the words of the folded post text as hashed binary features."""
    tokens = RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{N}#@']+", gaps=True, toLowercase=False)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    doc = posts.withColumn("doc", fold_case(F.coalesce("text", F.lit(""))))
    return hashed.transform(tokens.transform(doc)).drop("doc", "words")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """A model of ``y`` (1 for music) from ``features``."""
    return LogisticRegression(featuresCol="features", labelCol="y", maxIter=30, regParam=0.03).fit(labelled)


def music_score(posts: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add ``name``: the model's probability that a post with ``features`` is about music."""
    for set_column, suffix in ((model.setProbabilityCol, "p"), (model.setRawPredictionCol, "r"), (model.setPredictionCol, "y")):
        set_column(f"_{suffix}")
    return model.transform(posts).withColumn(name, vector_to_array("_p")[1]).drop("_p", "_r", "_y")


def training_labels(spark: SparkSession, folder: str, held_out: DataFrame | None) -> DataFrame:
    """Majority labels without those of the ``held_out`` ids (column ``id``)."""
    labels = majority_labels(spark, folder)
    return labels if held_out is None else labels.join(held_out.select(F.col("id").alias("post_id")), "post_id", "left_anti")


def music_topic_classifier(spark: SparkSession, folder: str, held_out: DataFrame | None = None, model_path: str | None = None,
                           folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """A music score in [0, 1] and a judgement for every valid landed post id.

    Labels of the ``held_out`` ids are never read.  One model is trained per
    fold, on the labels of the other folds, and saved under
    ``model_path/fold=k``.  A labelled post is scored by the model of its own
    fold; any other post by the mean of all fold models.
    """
    path = model_path or job_dir(spark, "music_model")
    fold = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(folds))
    labels = training_labels(spark, folder, held_out).select(F.col("post_id").alias("id"), F.col("label").cast("double").alias("y"))
    posts = latest_posts(spark, folder).select("id", "text").join(labels, "id", "left")
    posts.withColumn("fold", F.when(F.col("y").isNotNull(), fold)).write.parquet(f"{path}/posts")
    scored = word_features(spark.read.parquet(f"{path}/posts"))
    labelled = scored.where("y is not null")
    for k in range(folds):
        model = train(labelled.where(F.col("fold") != k))
        model.save(f"{path}/fold={k}")
        scored = music_score(scored, model, f"s{k}")
    scores = [F.col(f"s{k}") for k in range(folds)]
    own = F.coalesce(*[F.when(F.col("fold") == k, s) for k, s in enumerate(scores)], sum(scores) / F.lit(folds))
    return scored.select("id", own.alias("music_score")).withColumn("is_music", F.col("music_score") >= 0.5)


def not_about_music(model: LogisticRegressionModel) -> Filter:
    """An ingest filter that keeps the deliveries which the model judges not to be about music."""
    return lambda valid: music_score(word_features(valid), model, "music_score").where("music_score < 0.5")


def learned_exclusion_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The streaming ingest with a trained music classifier in place of keyword exclusion, and each stored post's score."""
    work = work or job_dir(spark, "learned_exclusion")
    labels = majority_labels(spark, folder).select(F.col("post_id").alias("id"), F.col("label").cast("double").alias("y"))
    latest_posts(spark, folder).select("id", "text").join(labels, "id").write.parquet(f"{work}/labelled")
    model = train(word_features(spark.read.parquet(f"{work}/labelled")))
    model.save(f"{work}/model")
    write_landing(fd.landed(spark, folder), f"{work}/landing")
    start_ingest(spark, f"{work}/landing", f"{work}/ingest", not_about_music(model), trigger=None).awaitTermination()
    store = read_store(spark, f"{work}/ingest")
    return music_score(word_features(store), model, "music_score").select(*fd.STORE_COLUMNS, "music_score")
