"""Collocations against a version that counts every phrase with Python integers. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from attar.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows, least, top, covered=80):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= covered * f[p[i:i + n]]}
        scored = []
        for p, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in gone:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(n, seed):
    rng = random.Random(seed)
    words = ["The", "cat", "sat", "on", "É", "mat", "new", "York", "city", "of", "it's", "<b>"]
    rows = [("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for w in rng.choices(words, range(1, 13), k=rng.randint(0, 60))),
             rng.choice(["en", "en", "de", None, "und"])) for _ in range(n)]
    return [*rows, (None, "en"), ("", None), (" \t\n", "fr"), ("one two three four five " * 40, "en"), ("New York City. " * 35, "en"), *rows[:9]]


@pytest.mark.parametrize("top", [2000, 5])
def test_equals_plain_counts(spark, top):
    rows = texts(250, 1)
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = phrases.collocations(documents, least=6, top=top).collect()
    assert sorted(map(tuple, found)) == plain(rows, 6, top)


def test_names_of_languages_are_words_like_others(spark):
    rows = [(f"{word} {other}", lang) for n, word in enumerate(["de", "en", "und"]) for other in ["de", "en", "und"] for lang in ["de", "en", None] for _ in range(n + 2)]
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string").coalesce(1), least=2).collect()
    assert sorted(map(tuple, found)) == plain(rows, 2, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_bursting_and_spilling_keep_every_count(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    rng, trie, expected, runs = np.random.default_rng(5), phrases.Container(), Counter(), []
    for step in range(60):
        keys = rng.integers(0, 2**48, 40, dtype=np.uint64)
        keys[:20] = keys[:20] % np.uint64(300)  # many keys below one prefix
        expected.update(keys.tolist())
        keys, counts = np.unique(keys, return_counts=True)
        trie.add(keys, counts.astype(np.uint32))
        if step % 25 == 24:
            runs.append(trie.take())
    assert trie.children is not None
    runs.append(trie.take())
    assert all((keys[1:] > keys[:-1]).all() for keys, _ in runs) and trie.held() == 0
    keys, counts = phrases.merge(runs)
    assert dict(zip(keys.tolist(), counts.tolist())) == expected


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    import pyarrow as pa
    rows = texts(40, 2)
    batch = pa.RecordBatch.from_pydict({"lang": [r[1] or "und" for r in rows], "text": pa.array([r[0] for r in rows], pa.string())})
    count = lambda: sum((Counter(s.lang + str(h) for n in range(1, 5) for h in s.phrases(n)[1].tolist()) for s in phrases.stretches([batch])), Counter())
    whole = count()
    for size in (1, 30, 200):
        monkeypatch.setattr(phrases, "STRETCH", size)
        assert count() == whole
