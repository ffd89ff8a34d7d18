"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attar.llm import (blocks, byte_bpe, chat, decontamination, pii, quality, sharding, similarity_join, substring_dedup,
                       token_counts, url_filter)

SCHEMA = "doc_id long, text string, hash long, block string, label string"


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base, other = _words(120, 1), _words(90, 2)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, base.upper(), " ".join(near), other, other + " " + base, None, "", "  \n\t ", "a", "a b", "é日本 " * 40, "x" * 5000,
             "one two three " * 30, _words(4000, 3), "<|endoftext|> it's  \n\n fine"]
    out = [(i, t, i, "b", None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, other, None, None, None), (3, _words(60, 4), 1, "c", "d")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(found) -> list[tuple]:
    return sorted((tuple(r) for r in found), key=lambda r: tuple((v is not None, v) for v in r))


def test_shards_are_gapless_and_grow_by_one(docs, empty, rows):
    found = sharding.assign_shards(docs, "doc_id", 4).collect()
    assert len(found) == len(rows)
    for shard in {r["shard"] for r in found}:
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert all(r.grown_shard in (r["shard"], 4) for r in found)
    assert sharding.assign_shards(empty, "doc_id", 4).count() == 0


def test_token_counts_equal_those_of_the_whole_text(docs, empty, rows):
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.json")
    counter = token_counts.WordCounter(vocabulary)
    whole = lambda t: len(counter.tokenizer.encode(t or "", add_special_tokens=False).ids)
    for _, text, *_ in rows:
        assert token_counts.count_tokens(counter, text or "", chunk=50, overlap=3) == whole(text)
    found = token_counts.add_token_counts(docs, vocabulary, chunk=500, overlap=20).select("doc_id", "n_tokens").collect()
    assert _sorted(found) == _sorted((r[0], whole(r[1])) for r in rows)
    assert token_counts.add_token_counts(empty, vocabulary).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty, rows):
    length, seen, expected = 100, set(), {}
    for known, doc_id, text in sorted({(r[0] is not None, r[0] or 0, (r[1] or "").encode()) for r in rows}):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(text[i:i + length])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[known, doc_id, text] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    for crowd in (substring_dedup.CROWD, 150, 1):  # no, some and all anchors are crowded
        found = substring_dedup.remove_repeats(docs, length, crowd).collect()
        assert _sorted(found) == _sorted((r[0], *expected[r[0] is not None, r[0] or 0, (r[1] or "").encode()]) for r in rows)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_a_passage_in_every_document_fills_no_single_bucket(spark):
    length, buckets, shared = 100, 16, _words(60, 7)
    texts = [f"{_words(40, 100 + i)} {shared} {_words(40, 900 + i)}" for i in range(400)]
    table = pa.table({"doc_id": range(400), "text": texts, "block": [0] * 400})
    block = substring_dedup.Block(table, length)
    asked = blocks.send_hashes(block.samples(), 0, buckets)
    answers = pa.concat_tables(blocks.find_repeated(asked.slice(i, 1)) for i in range(len(asked)))
    data = spark.createDataFrame([(t,) for t in texts], "text string")
    crowded = substring_dedup.crowded_anchors(data, length, sum(map(len, texts)), 4000)
    kinds = [np.int64, np.int32, np.int32, np.int32, np.uint8, np.int32, np.uint64, np.int64, np.int32, np.int32]

    def fullest(common) -> float:
        """Share of all windows in the fullest bucket."""
        parts = [blocks.unpack(m, *kinds) for m in substring_dedup.send_suffixes(block, answers, buckets, common)["sent"].to_pylist()]
        windows = [int(p[3].sum()) + len(p[6]) for p in parts]
        return max(windows) / sum(windows)

    assert fullest(crowded[:0]) > 0.2 and fullest(crowded) < 0.1


def test_a_full_bucket_takes_little_memory():
    rng, length = np.random.default_rng(4), 100
    pool = rng.integers(97, 123, 500_000).astype(np.uint8)
    at, counts = rng.integers(0, len(pool) - 200, 40_000), rng.integers(1, 80, 40_000).astype(np.int32)
    text = np.concatenate([pool[a:a + n + length - 1] for a, n in zip(at.tolist(), counts.tolist())])
    sent = blocks.pack(np.arange(len(at)), np.zeros(len(at), np.int32), at.astype(np.int32), counts, text, *[b""] * 5)
    table = pa.table({"bucket": [0], "block": [0], "sent": pa.array([sent], pa.binary())})
    tracemalloc.start()
    try:
        answer = substring_dedup.sort_suffixes(table, length)["answer"][0].as_py()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    seen, expected = np.zeros(len(pool), bool), 0
    for a, n in zip(at.tolist(), counts.tolist()):
        expected += int(seen[a:a + n].sum())
        seen[a:a + n] = True
    _, start, end = blocks.unpack(answer, np.int32)[0].reshape(3, -1)
    assert int((end - start - length + 1).sum()) == expected
    assert peak < 20 * len(text)


def test_windows_are_hashed_and_compared_in_steps(monkeypatch):
    rng, length = np.random.default_rng(5), 100
    text, counts = rng.integers(97, 99, 5000).astype(np.uint8), np.array([1, 300, 7, 60, 900, 2])
    begin = np.array([0, 40, 41, 2000, 0, 4000])
    whole = substring_dedup.window_hashes(text, begin, counts, length)
    monkeypatch.setattr(substring_dedup, "STEP", 250)
    assert (substring_dedup.window_hashes(text, begin, counts, length) == whole).all()
    windows = [text[b + i:b + i + length].tobytes() for b, n in zip(begin, counts) for i in range(n)]
    assert substring_dedup.seen_before(whole).tolist() == [w in windows[:i] for i, w in enumerate(windows)]
    assert len(substring_dedup.seen_before(whole[:0])) == 0


def test_difference_cover_aligns_any_two_positions():
    cover = set(substring_dedup.COVER.tolist())
    n = substring_dedup.PERIOD
    assert all(any((i + d) % n in cover and (j + d) % n in cover for d in range(n)) for i in range(n) for j in range(n))


def test_chat_round_trip(spark):
    marks = r"\### assistant: </turn> \\ ####</turn>"
    talks = {1: [("user", "hi"), ("assistant", marks)], 2: [("user", "hi"), ("assistant", "yes"), ("user", None)],
             3: [("user", "hi"), ("assistant", marks)], None: [("assistant", "")], 5: [("odd\nrole: \\", marks), ("assistant", "é\nb")]}
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree, routes, held = chat.build_tree(data)
    turns = {r.leaf: [(t.role, t.text) for t in r.turns] for r in chat.read_back(tree, routes).collect()}
    assert {r.conv_id: turns[r.leaf] for r in held.collect()} == {c: [(r, t or "") for r, t in own] for c, own in talks.items()}
    nodes = tree.orderBy("offset").collect()
    assert len(nodes) == 7 and [n.offset for n in nodes] == [sum(len(m.text) for m in nodes[:i]) for i in range(7)]
    assert all(sum(s.end - s.start for s in n.sees) == n.position + len(n.text) for n in nodes)
    assert chat.summarize(data.limit(0)).count() == 0


def test_personal_data_patterns_and_field(spark, docs, empty):
    text = "write a.b+c@mail.example.com, 10.0.0.256 or 10.0.0.25; pay 4111 1111 1111 1111 call +1 (319) 555-5132."
    assert [(pii.KINDS[k], text[s:e]) for s, e, k in pii.exact_spans(text)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (319) 555-5132")]
    assert pii.exact_spans("1" * 200_000 + "@" * 1000) == []
    data = spark.createDataFrame([(i, f"{text} page {i} of 99 in 2.0") for i in range(40)] + [(99, None)], "doc_id long, text string")
    found = pii.find_private(data).withColumn("clean", pii.redact(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert found[0].clean == "write <EMAIL>, 10.0.0.256 or <IP>; pay <CARD> call <PHONE>. page 0 of 99 in 2.0"
    assert found[-1].spans == [] and found[-1].clean is None
    assert pii.find_private(docs).where("size(spans) > 0").count() == 0 and pii.find_private(empty).count() == 0


def test_training_reads_whole_lines(spark):
    filler = "words " * 300
    data = spark.createDataFrame([(f"{filler} mail a{i}@example.com now, page {i}",) for i in range(40)], "text string")
    field = pii.train(data)
    tokens = pii.find_tokens(["b7@example.org"], [[]])
    assert field is not None and pii.marginals(field, tokens).argmax() == 1 + pii.KINDS.index("email")


def test_training_finds_rare_personal_data(spark):
    text = F.when(F.col("id") % 10_000 == 7, F.concat(F.lit("mail a"), "id", F.lit("@example.com now"))).otherwise(F.concat(F.lit("page "), "id", F.lit(" of 99")))
    field = pii.train(spark.range(40_000).select(text.alias("text")))
    tokens = pii.find_tokens(["b7@example.org"], [[]])
    assert field is not None and pii.marginals(field, tokens)[0, 1 + pii.KINDS.index("email")] >= 0.9


def test_repeats_of_a_token_share_their_label():
    import numpy as np
    field = pii.Field(np.zeros((20, pii.LABELS)), np.zeros((pii.LABELS, pii.LABELS)), np.log(np.eye(pii.LABELS) * 9 + 1))
    tokens = pii.find_tokens(["77-12 and far away 77-12"], [[]])
    field.weights[0, 0] = 1.0
    alone = pii.marginals(pii.Field(field.weights, field.chain, field.skip * 0), tokens)
    assert (pii.marginals(field, tokens)[:, 0] > alone[:, 0]).all()


def test_quality_counts_equal_brute_force(docs, empty, rows):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(runs)
        repeated = {i + j for i, r in enumerate(runs) if often[r] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(repeated)
    found = quality.measure(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words").collect()
    assert _sorted(found) == _sorted((r[0], *count(r[1])) for r in rows)
    assert quality.measure(docs).where("kept").count() == quality.keep_good(docs).count() > 0
    assert quality.keep_good(empty).count() == 0


def test_bpe_round_trip(docs, empty, rows):
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.tiktoken")
    encoding = byte_bpe._encoding(vocabulary)
    encoded = byte_bpe.encode(docs, vocabulary)
    assert _sorted((r.doc_id, r.ids) for r in encoded.collect()) == _sorted((r[0], encoding.encode_ordinary(r[1] or "")) for r in rows)
    decoded = byte_bpe.digest(encoded, vocabulary).select("doc_id", "decoded_sha256").collect()
    assert _sorted(decoded) == _sorted((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    assert byte_bpe.encode(empty, vocabulary).count() == 0


def test_contamination_finds_long_runs_and_short_items(spark, docs, empty, rows):
    words = rows[0][1].split()
    items = spark.createDataFrame([(7, " ".join(["zz", *words[20:31], "zz"])), (8, " ".join(words[40:49] + ["zz"])), (9, "A, b!"), (None, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.n_words): (r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found[0, 120] == (11, ["7"]) and found[10, 2] == (2, ["9"]) and found[4, 90] == (0, [])
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, items).count() == 0


def test_url_rules_and_held_out_accuracy(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = ["http://A.example.NET/en/1?q", "https://x.net/", "http://x.net", "ftp://notnet/", "no scheme", None]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, None, None, None]
    assert found[0].host == "a.example.net" and found[0].path == "/en/1" and found[5].host == ""
    make = lambda ns: [(f"http://{'cheap-pills' if n % 2 else 'library'}{n}.org/p/{n}", "block" if n % 2 else "allow") for n in ns]
    frame = lambda ns: spark.createDataFrame(make(ns), "url string, expected string")
    judged = url_filter.judge_urls(frame(range(1000, 1100)), [], frame(range(200)).withColumnRenamed("expected", "verdict"))
    assert judged.where("verdict = expected").count() >= 95


def test_url_columns_of_any_name_stay(spark):
    names = ["features", "probability", "matched", "characters", "page", "label", "a.b"]
    rows = spark.createDataFrame([(f"http://x{i}.{'net' if i % 2 else 'org'}/", *[f"{n}{i}" for n in names], "old") for i in range(6)], ["url", *names, "rule"])
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "x0.org")]
    for own in (rules, []):  # with and without anything to learn from
        found = url_filter.judge_urls(rows, own)
        assert found.columns == ["url", *names, "host", "path", "rule", "verdict"]
        assert sorted(tuple(r)[:8] for r in found.collect()) == sorted(tuple(r)[:8] for r in rows.collect())


def test_components_equal_brute_force(docs, empty, spark):
    rng = random.Random(5)
    origin = _words(150, 9).split()
    texts = []
    for _ in range(60):  # copies of one text with zero to twelve changed words
        copy = list(origin)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    data = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = [tuple(r) for r in data.collect()]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = similarity_join.link_documents(data).collect()
    assert _sorted(found) == _sorted((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert similarity_join.link_documents(empty).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(1, 60), 137, 400, 1500]:
        for percent in (80, 85):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            lost = len(own) * (100 - percent) // 100  # as many as a subset may lack
            swapped = len(own) * (100 - percent) // (100 + percent)  # as many as may be exchanged
            for other in (rng.permutation(own)[lost:], np.append(rng.permutation(own)[swapped:], rng.integers(0, 2**64, swapped, np.uint64))):
                other = np.unique(other)
                assert len(np.intersect1d(similarity_join.signatures(own, percent), similarity_join.signatures(other, percent)))


def test_sketches_tell_large_sets_apart():
    rng = np.random.default_rng(6)
    shared, *rests = (np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (1000, 500, 500, 60, 60))
    for a, b, may in ((rests[0], rests[1], False), (rests[2], rests[3], True)):
        sets = [np.concatenate([shared, r]) for r in (a, b)]
        pair = pa.record_batch({"a": [1], "b": [2], **{f"{c}_size": [len(s)] for c, s in zip("ab", sets)},
                                **{f"{c}_sketch": [similarity_join.sketch(s)] for c, s in zip("ab", sets)}})
        assert [p.num_rows for p in similarity_join._likely([pair], 80)] == [may]


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Texts that drift apart: neighbours link, others do not, and all share most of their signatures."""
    monkeypatch.setattr(similarity_join, "PART_ROWS", 5)
    words, fresh = _words(200, 21).split(), iter(_words(2000, 22).split())
    texts = []
    for i in range(40):
        words[i * 3 % 60] = next(fresh) + str(i)
        texts.append(" ".join(words))
    texts += [_words(60, 23) + " " + " ".join(words[:140])]  # shares much, but not enough
    found = similarity_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{i: 0 for i in range(40)}, 40: 40}


def _tangled(spark):
    """A chain and a star whose links lie in many partitions, and the smallest id that each id reaches."""
    ids = np.random.default_rng(8).permutation(10_000)[:200].tolist()
    chain, star = ids[:100], ids[100:]
    links = [*zip(chain, chain[1:]), *((star[0], other) for other in star[1:]), (star[3], star[3])]
    random.Random(9).shuffle(links)
    expected = {**dict.fromkeys(chain, min(chain)), **dict.fromkeys(star, min(star))}
    return spark.createDataFrame(links, "a long, b long").repartition(40).checkpoint(), expected


def test_links_of_many_tasks_join_up(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "LINKS", 20)
    links, expected = _tangled(spark)
    assert {r["id"]: r["label"] for r in similarity_join.components(links).collect()} == expected


def test_few_links_join_up_in_few_tasks(spark):
    links, expected = _tangled(spark)
    context = spark.sparkContext
    context.setJobGroup("few-links", "join up links")
    try:
        assert {r["id"]: r["label"] for r in similarity_join.components(links).collect()} == expected
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("few-links") for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numTasks for s in stages if (info := status.getStageInfo(s)))
    assert 0 < tasks < 150
