"""The music classifier never learns from labels that are held out."""

from conftest import data_folder
from pyspark.sql import functions as F

from postwright.plans import topic
from postwright.sources.tables import read_table


def test_flipping_held_out_labels_changes_no_score(spark, monkeypatch):
    folder = data_folder("sf0.001")
    held_out = topic.majority_labels(spark, folder).where(F.pmod(F.xxhash64("post_id"), F.lit(5)) == 0).select(F.col("post_id").alias("id"))
    ids = [r.id for r in held_out.collect()]
    assert ids
    before = sorted(topic.music_topic_classifier(spark, folder, held_out).collect())

    def flipped(spark, folder, name):
        table = read_table(spark, folder, name)
        if name != "topic_labels":
            return table
        return table.withColumn("is_music", F.when(F.col("post_id").isin(ids), ~F.col("is_music")).otherwise(F.col("is_music")))

    monkeypatch.setattr(topic, "read_table", flipped)
    assert sorted(topic.music_topic_classifier(spark, folder, held_out).collect()) == before
    assert all(0 <= r.music_score <= 1 and r.is_music == (r.music_score >= 0.5) for r in before)
