"""Exact removal of repeated byte strings, by blockwise suffix sorting over a difference cover.

Sorting every suffix of a corpus at once needs many times its size. Here a
difference cover decides first which suffixes can have a twin: it samples
positions so that any two equal windows hold a sampled position at the same
distance from their starts. The samples are ranked once over the whole corpus;
a suffix without any repeated sample is unique and goes no further. The others
fall into buckets, which are sorted one at a time. Neighbouring suffixes travel
together, named by a short string that they share; where that string is so common
that its suffixes would fill a task, each suffix goes by its own hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attar.llm.blocks import BLOCK_BYTES, by_bucket, find_repeated, in_blocks, messages, pack, repeated_hashes, send_hashes, unpack
from attar.llm.hashing import prefix_sums, span_hashes, texts

#: Every distance below 57 is the difference of two of these modulo 57 (a perfect difference set).
PERIOD, COVER = 57, np.array([0, 1, 3, 13, 32, 36, 43, 52])
#: Length of the strings whose smallest hash names a suffix's bucket, so that neighbours travel together.
ANCHOR = 16
#: An anchor with this many windows in the corpus is crowded: its windows travel one by one.
CROWD = 1 << 20
#: Bytes of text, or hashes, that a task works on at once.
STEP = 1 << 20


def sampled_positions(n: int) -> np.ndarray:
    """The positions below n that the difference cover samples."""
    places = (np.arange(0, max(n, 0) + PERIOD, PERIOD)[:, None] + COVER).ravel()
    return places[places < n]


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window, by windows of doubling width."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - span:]) if span < width else low


def smallest_anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of a text, from the text's prefix sums."""
    at = np.arange(len(sums) - ANCHOR)
    return smallest_in_windows(span_hashes(sums, at, at + ANCHOR), length - ANCHOR + 1)


def crowded_anchors(documents: DataFrame, length: int, most_bytes: int, crowd: int) -> np.ndarray:
    """The anchors of at least ``crowd`` windows, sorted; any other has fewer than twice as many.

    A batch reports only anchors that are as dense in it as a crowded one is in
    the whole corpus of at most ``most_bytes``, so few counts leave a task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
            for text in texts(batch):
                total += len(text)
                if len(text) >= length:
                    low = smallest_anchors(prefix_sums(np.frombuffer(text, np.uint8)), length)
                    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
                    found.append(low[starts])
                    sizes.append(np.diff(starts, append=len(low)))
            anchors, place = np.unique(np.concatenate(found), return_inverse=True)
            windows = np.bincount(place, np.concatenate(sizes), len(anchors)).astype(np.int64)
            dense = windows * most_bytes >= total * crowd
            yield pa.RecordBatch.from_arrays([pa.array(anchors[dense].view(np.int64)), pa.array(windows[dense])], names=["anchor", "windows"])

    counts = documents.select("text").mapInArrow(count, "anchor long, windows long").groupBy("anchor").agg(F.sum("windows").alias("windows"))
    return np.sort(counts.where(F.col("windows") >= crowd).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64))


def window_hashes(text: np.ndarray, begin: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of fragments that begin at ``begin``, fragment after fragment.

    Some ``STEP`` bytes are hashed at a time, as sums and powers take many times the room of the text.
    """
    hashes = np.empty(counts.sum(dtype=np.int64), np.uint64)
    done, first = 0, 0
    sizes = np.cumsum(counts + np.int64(length - 1))
    while first < len(counts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + STEP, "right")))
        n = counts[first:last].astype(np.int64)
        held = np.concatenate([text[s:s + c + length - 1] for s, c in zip(begin[first:last].tolist(), n.tolist())])
        at = np.arange(n.sum()) + np.repeat(np.arange(len(n)) * (length - 1), n)
        hashes[done:done + len(at)] = span_hashes(prefix_sums(held), at, at + length)
        done, first = done + len(at), last
    return hashes


def seen_before(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash also stands earlier in the array; a part of all hashes is sorted at a time."""
    again = np.ones(len(hashes), bool)
    parts = np.uint64(len(hashes) // STEP + 1)
    for part in range(int(parts)):
        own = np.concatenate([s + np.flatnonzero(hashes[s:s + STEP] % parts == part) for s in range(0, len(hashes), STEP)] or [np.zeros(0, np.int64)])
        again[own[np.unique(hashes[own], return_index=True)[1]]] = False
    return again


def joined_spans(docs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Document, start and end of the runs that neighbouring windows make."""
    follows = (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1] + 1)
    heads, tails = np.ones(len(docs), bool), np.ones(len(docs), bool)
    heads[1:], tails[:-1] = ~follows, ~follows
    return np.stack([docs[heads], starts[heads], starts[tails] + length]).astype(np.int32)


class Block:
    """The distinct documents of a block in order, with what the steps need of each."""

    def __init__(self, table: pa.Table, length: int):
        self.number = table["block"][0].as_py()
        ids, texts = table["doc_id"].to_pylist(), [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]
        keys = [(i is not None, i or 0, t) for i, t in zip(ids, texts)]
        self.keys = sorted(set(keys))
        place = {k: i for i, k in enumerate(self.keys)}
        self.rows = [place[k] for k in keys]
        self.length = length
        self.sample_length = length - PERIOD + 1

    def samples(self) -> list[np.ndarray]:
        """Hash of the string at each sampled position of each document."""
        found = []
        for *_, text in self.keys:
            if len(text) < self.length:
                found.append(np.zeros(0, np.uint64))
                continue
            at = sampled_positions(len(text) - self.sample_length + 1)
            found.append(span_hashes(prefix_sums(np.frombuffer(text, np.uint8)), at, at + self.sample_length))
        return found


def send_suffixes(block: Block, answers: pa.Table, buckets: int, crowded: np.ndarray) -> pa.Table:
    """The suffixes that may have a twin, as fragments of text, each distinct fragment once.

    Suffixes with a ``crowded`` anchor go as hashes instead, each distinct one
    once and to the bucket of its hash. Repeats inside the block are known to be
    repeats; their spans travel along and come back with the answer.
    """
    samples = block.samples()
    hot = repeated_hashes(samples, answers, buckets)

    rows = []  # document, first and last window, smallest anchor and hash of each run of windows
    for d, own in enumerate(samples):
        text = np.frombuffer(block.keys[d][2], np.uint8)
        n = len(text) - block.length + 1
        if n <= 0 or not len(hot):
            continue
        twins = sampled_positions(len(text) - block.sample_length + 1)[hot[np.minimum(np.searchsorted(hot, own), len(hot) - 1)] == own]
        if not len(twins):
            continue
        edges = np.zeros(n + 1, np.int32)  # windows that hold a repeated sample
        np.add.at(edges, np.maximum(twins - PERIOD + 1, 0), 1)
        np.add.at(edges, np.minimum(twins + 1, n), -1)
        tied = np.cumsum(edges[:-1]) > 0
        sums = prefix_sums(text)
        low = smallest_anchors(sums, block.length)
        change = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (tied[1:] != tied[:-1])]))
        last = np.append(change[1:], n)
        keep = tied[change]
        start, end = change[keep], last[keep]
        rows.append((np.full(len(start), d), start, end, low[start], span_hashes(sums, start, end + block.length - 1)))
    doc, start, end, anchor, content = (np.concatenate(c) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    _, first = np.unique(content, return_index=True)
    new = np.zeros(len(doc), bool)
    new[first] = True
    repeats = np.stack([doc[~new], start[~new], end[~new] + block.length - 1]).astype(np.int32)

    doc, start, end, anchor = doc[new], start[new], end[new], anchor[new]
    ids = np.array([k[1] if k[0] else np.iinfo(np.int64).min for k in block.keys], np.int64)
    fragments = lambda own: b"".join(block.keys[d][2][i:j + block.length - 1] for d, i, j in zip(doc[own].tolist(), start[own].tolist(), end[own].tolist()))
    common = np.isin(anchor, crowded)
    single, alone = np.flatnonzero(common), np.flatnonzero(~common)
    sent = {}
    order, present, ends = by_bucket(anchor[alone], buckets)
    for bucket, s, e in zip(present.tolist(), ends, ends[1:]):
        own = alone[order[s:e]]
        sent[bucket] = [ids[doc[own]], doc[own].astype(np.int32), start[own].astype(np.int32), (end - start)[own].astype(np.int32), fragments(own)]

    single = single[np.lexsort((start[single], doc[single]))]
    counts = (end - start)[single]
    hashes = window_hashes(np.frombuffer(fragments(single), np.uint8), np.cumsum(counts + block.length - 1) - counts - block.length + 1, counts, block.length)
    owner = np.repeat(doc[single], counts)
    place = np.arange(len(hashes)) + np.repeat(start[single] - np.cumsum(counts) + counts, counts)
    hashes, first = np.unique(hashes, return_index=True)
    again = np.ones(len(owner), bool)
    again[first] = False
    repeats = np.concatenate([repeats, joined_spans(owner[again], place[again], block.length)], axis=1)
    order, present, ends = by_bucket(hashes, buckets)
    windows = {}
    for bucket, s, e in zip(present.tolist(), ends, ends[1:]):
        own = first[order[s:e]]
        windows[bucket] = [hashes[order[s:e]], ids[owner[own]], owner[own].astype(np.int32), place[own].astype(np.int32)]

    home = {block.number % buckets} if repeats.size else set()
    used = sorted({*sent, *windows, *home})
    return messages("sent", np.array(used, np.int32), block.number, [
        pack(*sent.get(b, [b""] * 5), repeats if b in home else b"", *windows.get(b, [b""] * 4)) for b in used])


def sort_suffixes(table: pa.Table, length: int) -> pa.Table:
    """Sort one bucket's suffixes to ``length`` bytes; all but the earliest of equal ones are repeats.

    Sorting by a 64-bit hash of the bytes groups equal suffixes as their
    alphabetical order would. Those that came as hashes are compared apart, as
    equal suffixes all come in the same way.
    """
    blocks = table["block"].to_pylist()
    parts = [unpack(m, np.int64, np.int32, np.int32, np.int32, np.uint8, np.int32, np.uint64, np.int64, np.int32, np.int32) for m in table["sent"].to_pylist()]
    ids, docs, starts, counts = (np.concatenate([p[k] for p in parts]) for k in range(4))
    text = np.concatenate([p[4] for p in parts])
    owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    begin = np.cumsum(counts + np.int64(length - 1)) - counts - length + 1
    order = np.lexsort((starts, docs, np.array(blocks)[owner], ids)) if len(ids) else np.zeros(0, np.int64)
    again = seen_before(window_hashes(text, begin[order], counts[order], length))
    del text
    # neighbouring repeats of a fragment make one span
    first = np.cumsum(counts[order], dtype=np.int64) - counts[order]
    edge = np.zeros(len(again) + 1, bool)
    edge[first] = edge[-1] = True
    heads = np.flatnonzero(again & (edge[:-1] | ~np.append(False, again[:-1])))
    tails = np.flatnonzero(again & (edge[1:] | ~np.append(again[1:], False)))
    at = np.searchsorted(first, heads, "right") - 1
    fragment = order[at]
    place = starts[fragment] + heads - first[at]
    spans = np.stack([docs[fragment], place, place + (tails - heads) + length]).astype(np.int32)
    singles = later_windows([p[6:] for p in parts], blocks, length)
    answers = []
    for i, part in enumerate(parts):
        answers.append(pack(np.concatenate([part[5].reshape(3, -1), spans[:, owner[fragment] == i], singles[i]], axis=1).astype(np.int32)))
    return pa.table({"bucket": table["bucket"], "block": table["block"], "answer": pa.array(answers, pa.binary())})


def later_windows(parts: list[list[np.ndarray]], blocks: list[int], length: int) -> list[np.ndarray]:
    """For each block, the spans of its single windows that are not the earliest with their hash."""
    hashes, ids, docs, starts = (np.concatenate([p[k] for p in parts]) for k in range(4))
    owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    order = np.lexsort((starts, docs, np.array(blocks)[owner], ids, hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    ends = np.cumsum([0, *[len(p[0]) for p in parts]])
    return [np.stack([docs[s:e], starts[s:e], starts[s:e] + length])[:, again[s:e]] for s, e in zip(ends, ends[1:])]


def cut(block: Block, answers: pa.Table) -> list[tuple[int, int, int, str]]:
    """Size, removed bytes, removed runs and digest of the rest, for each row of the block."""
    spans = np.concatenate([np.zeros((3, 0), np.int32), *[unpack(m, np.int32)[0].reshape(3, -1) for m in answers["answer"].to_pylist()]], axis=1)
    spans = spans[:, np.lexsort((spans[1], spans[0]))]
    bounds = np.searchsorted(spans[0], np.arange(len(block.keys) + 1))
    found = []
    for d, (*_, text) in enumerate(block.keys):
        own = spans[1:, bounds[d]:bounds[d + 1]]
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, own[0], 1)
        np.add.at(edges, own[1], -1)
        gone = np.cumsum(edges[:-1]) > 0
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rest = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
        found.append((len(text), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    return [found[d] for d in block.rows]


def remove_repeats(documents: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a row with a smaller doc_id, or before it in the same text. Null
    ids come first, null texts are empty, and texts shorter than ``length`` stay
    whole. Rows with the same id and text are one document and get the same
    result. ``length`` must be at least 72, so that a sampled string fits in.
    Anchors with ``crowd`` windows or more are spread over all buckets.
    """
    blocks, n = in_blocks(documents.select("doc_id", "text"))
    crowded = crowded_anchors(documents, length, n * BLOCK_BYTES, crowd)
    sent, asked = "bucket int, block int, sent binary", "bucket int, block int, answer binary"
    samples = blocks.groupBy("block").applyInArrow(lambda t: send_hashes(Block(t, length).samples(), t["block"][0].as_py(), n), sent)
    ranks = samples.groupBy("bucket").applyInArrow(find_repeated, asked)
    suffixes = blocks.groupBy("block").cogroup(ranks.groupBy("block")).applyInArrow(lambda t, a: send_suffixes(Block(t, length), a, n, crowded), sent)
    repeats = suffixes.groupBy("bucket").applyInArrow(lambda t: sort_suffixes(t, length), asked)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        size, removed, runs, digest = zip(*cut(Block(table, length), answers))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(runs, pa.int64()), "kept_sha256": pa.array(digest, pa.string())})

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
