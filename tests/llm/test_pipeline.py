"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_group_stays(spark):
    copied, clean, unnamed, repeated = (_words(80, i) for i in range(4))
    rows = [(1, copied), (2, copied + " end"), (2, clean),  # one id for a copy and for another text
            (None, unnamed), (None, unnamed), (None, unnamed + " end"), (None, copied),
            (5, repeated), (5, repeated), (6, None), (6, None), (None, " ")]
    found = corpus_pipeline.near_duplicates(spark, _documents(spark, rows), "").collect()
    texts = [(r.doc_id, r.text) for r in found]
    assert len([t for t in texts if t[0] is None and t[1] in (unnamed, unnamed + " end")]) == 1
    rest = [t for t in texts if not (t[1] or "").startswith(unnamed)]
    assert sorted(rest, key=str) == sorted([(1, copied), (2, clean), (5, repeated), (6, None), (6, None), (None, " ")], key=str)


def test_encoded_documents_decode_to_their_text(spark):
    texts = {1: "it's  fine\n\n é日本", 2: "", 3: None}
    found = corpus_pipeline.encode(spark, _documents(spark, texts.items()), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert all(r.round_trip for r in found) and {r.doc_id: len(r.ids) > 0 for r in found} == {1: True, 2: False, 3: False}


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    _documents(spark, []).selectExpr("'q' AS item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _documents(spark, []), str(tmp_path)).count() == 0


def test_all_stages_clean_a_small_corpus(spark, tmp_path):
    good, leaked, private = (_words(100, i) for i in range(10, 13))
    question = " ".join(leaked.split()[40:55])
    # The address is made up for the test.
    rows = [(1, good), (2, good), (3, leaked), (4, private + " write to jo.doe@example.org today"), (5, "too short"), (6, None), (7, "again and again " * 40)]
    _documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 4} and all(r.round_trip for r in found.values())
    assert found[1].decoded_sha256 == hashlib.sha256(good.encode()).hexdigest()
    assert found[4].decoded_sha256 != hashlib.sha256(rows[3][1].encode()).hexdigest()  # the address is gone
