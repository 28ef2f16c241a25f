import random

from corpus_pipeline import STAGES, run


def test_stages_keep_clean_documents_and_columns(spark, make_docs, tokenizer, scratch_dir):
    """Made-up documents: clean ones, exact and near copies, and texts without letters."""
    rng = random.Random(4)
    clean = [(i, " ".join("".join(rng.choice(["ka", "lo", "mi"]) for _ in range(rng.randint(2, 6))) for _ in range(120)), "en", f"s{i % 3}") for i in range(60)]
    copies = [(100 + i, clean[i][1], "en", "s0") for i in range(10)]
    near = [(200 + i, clean[i][1] + " kami", "en", "s1") for i in range(10)]
    junk = [(300, None, "en", "s1"), (301, "12 34", None, None)]
    make_docs(clean + copies + near + junk).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for _, stage in STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir).cache()
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == [r[0] for r in clean + copies + near]
    assert left[1] == [r[0] for r in clean + near]
    assert left[2] == [r[0] for r in clean]
    assert set(left[3]) <= set(left[2]) and max(left[3].count(i) for i in left[3]) == 2
    packed = run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(left[3])


def test_empty_table(spark, make_docs, tokenizer, scratch_dir):
    make_docs([]).write.parquet(f"{scratch_dir}/documents.parquet")
    assert run(spark, scratch_dir).count() == 0
