"""Token files against the tokenizers library, and the wavelet matrix against plain lists."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attar.llm import jobs, token_counts, token_files
from attar.llm.wavelet import WaveletMatrix


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70000), max_size=60), st.integers(1, 150))
def test_wavelet_matrix_answers_like_a_list(some, times):
    ids = some * times
    matrix = WaveletMatrix.build(np.array(ids, np.uint32))
    again = WaveletMatrix.from_bytes(len(ids), *matrix.to_bytes())
    assert again.ids().tolist() == ids
    for at in range(0, len(ids), max(1, len(ids) // 7)):
        token = ids[at]
        assert again[at] == token
        assert again.count(token, at) == ids[:at].count(token)
        assert again.find(token, ids[:at].count(token)) == at
    assert again.count(70001) == 0
    assert again.count(1 << 30) == 0


TEXTS = [None, "", "one two  three", "ends with spaces  ", " \n begins so\n\n and on", "tabs\t and \r\n lines \n x", "it's we'll 123 4567 !? ...",
         "a <|endoftext|> b  <|endoftext|>", "äöü ñandú 漢字 and more   wide", "word " * 3000, "x" * 500, "one two  three"]


def library(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [token_files.END] for t in texts]


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    rows = [(i * 3, t, "shard", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows[::-1], "doc_id long, text string, shard string, bits int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.write_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(found, library(TEXTS), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_search_finds_every_occurrence_in_many_small_shards(spark, tmp_path):
    texts = TEXTS * 3
    rows = spark.createDataFrame([(None if i == 5 else i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")  # ids repeat and one is missing
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.tiktoken")
    token_files.write_tokens(rows, vocabulary, f"{tmp_path}/shards", special={"<|endoftext|>": 50256}, shard_tokens=200)
    ids = [(None if i == 5 else i // 2, t) for i, t in enumerate(library(texts))]
    token = library(["x two"])[0][1]
    expected = [(d, p) for d, own in ids for p, t in enumerate(own) if t == token]
    found = token_files.find_token(spark, f"{tmp_path}/shards", token).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    counts = token_files.count_token(spark, f"{tmp_path}/shards", token).collect()
    assert len(counts) > 2 and sum(r.n for r in counts) == len(expected)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.write_token_files(spark, str(tmp_path)).collect() == []
