import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from searchlake.llm.quality import best_bin_prior, describe, fit_quality, score_quality, text_features
from searchlake.llm.queries import quality_scores


def made_up(rng, good):
    """Made-up documents: sentences, or lists, stuttering and noise."""
    words = ["".join(rng.choice(["ka", "lo", "mi", "tu"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
    if good:
        return " ".join(w + rng.choice(["", "", "", ",", "."]) for w in words).capitalize()
    return rng.choice([" | ".join(words), " ".join(w for w in words[:12] for _ in range(5)), " ".join(w + rng.choice(["$$$", "###"]) for w in words)])


def test_held_out_accuracy_and_prior(spark, make_docs):
    rng = random.Random(3)
    kinds = [i % 10 < 7 for i in range(1500)]
    docs = make_docs([*((i, made_up(rng, good)) for i, good in enumerate(kinds)), (9000, None), (9001, ""), (9002, " \n"), (9003, made_up(rng, True) * 3000), (5, "again")])
    features = text_features(docs.withColumn("features", F.lit("x")))
    known = spark.createDataFrame([(i,) for i, good in enumerate(kinds) if good and i % 3 == 0] + [(None,)], "doc_id long")
    model = fit_quality(features, known)
    assert 0.6 < model.prior < 0.8
    scores = {r.id: r.score for r in score_quality(features, model).collect()}
    assert len(scores) == 1504 and all(0 <= s <= 1 for s in scores.values())
    unseen = [i for i in range(1500) if i % 3]
    assert np.mean([(scores[i] >= 0.5) == kinds[i] for i in unseen]) > 0.97


def test_features_count_whole_texts():
    text = "Aa aa b\nb " + "x" * 5_000_000
    first, second, empty = describe(pa.array([text, "one, two", None]))
    assert np.isclose(first[0], np.log1p(5)) and np.isclose(first[2], 4 * 2 / 5)  # aa after Aa, b after b
    assert np.isclose(second[0], np.log1p(2)) and second[2] == 0
    assert empty[0] == 0 and np.isfinite(empty).all()


def test_prior_of_counts():
    good, bad = np.zeros(1000, int), np.zeros(1000, int)
    good[600:], bad[:700] = 1000, 1000
    assert abs(best_bin_prior(good, 3 * good + 2 * bad) - 1_200_000 / 2_600_000) < 0.01
    assert best_bin_prior(good * 0, bad) == 0.5


def test_without_good_texts_or_documents(spark, make_docs):
    nobody = spark.createDataFrame([], "doc_id long")
    features = text_features(make_docs([(1, "a b")]))
    assert [r.score for r in score_quality(features, fit_quality(features, nobody)).collect()] == [0.5]
    none = text_features(make_docs([]))
    assert score_quality(none, fit_quality(none, nobody)).count() == 0


def test_labels_of_every_fifth_document_are_not_read(spark, make_docs, scratch_dir):
    """Made-up labels are wrong in the held-out fold, which must not change a score."""
    rng = random.Random(8)
    kinds = [i % 4 > 0 for i in range(400)]
    docs = make_docs([(i, made_up(rng, good)) for i, good in enumerate(kinds)])
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    results = []
    for name, table in (("right", labels), ("wrong", labels.withColumn("quality", F.when(fold == 0, 1 - F.col("quality")).otherwise(F.col("quality"))))):
        docs.coalesce(1).write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        table.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        results.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in quality_scores(spark, f"{scratch_dir}/{name}").collect()})
    assert results[0] == results[1]
    held = {r.doc_id for r in docs.where(fold == 0).collect()}
    assert {i for i, r in results[0].items() if r[0]} == held
