"""Phrases of two to four words that belong together, by exact counts over a whole corpus.

A first pass finds which phrases are frequent at all. Each task counts hashed
phrases in a trie of bursting containers (after the HAT-trie of Askitis and Sinha,
2007) and spills its subtrees as sorted runs, which are merged for each range of
prefixes. The frequent keys go into a filter of fixed size. A second pass counts the
phrases behind them by their text. Each task passes its counts on in lists, one for each
bucket of hashes, and a bucket adds them up by language and text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attar.llm.blocks import pack, unpack
from attar.llm.filters import bit_filter, may_hold
from attar.llm.hashing import LOWER, gram_hashes, mix, prefix_sums, span_hashes, word_spans
from attar.session import checkpoint_root

LONGEST = 4
#: Bytes of text whose phrases are hashed at once, and of all texts behind one merged range of prefixes.
STRETCH, RANGE_BYTES = 1 << 20, 8 << 20
#: A key has 48 bits: the first 20 name the phrase's prefix, the others the phrase.
PREFIX_BITS, PHRASE_BITS = 20, 28
#: Phrases at which a container bursts, and at which a task spills.
BURST, HELD = 1 << 18, 1 << 21
#: log2 of the bits in the filter of frequent phrases (16 MB). A fuller filter lets more
#: phrases through to the exact count; raise it for corpora of many terabytes.
FILTER_BITS = 27
#: Distinct phrases that a task counts before it passes them on.
COUNTED = 1_000_000
#: The columns of counted phrases.
COUNTS = ["lang", "phrase", "words", "n"]

#: An odd factor that tells a language followed by a word from the word followed by the language.
_ORDER = np.uint64(0xD6E8FEB86659FD93)
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_IN_PIECE = np.ones(256, dtype=bool)
_IN_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = False
_IN_WORD = _IN_PIECE.copy()
_IN_WORD[list(b" \t")] = False


class Stretch:
    """The words of some texts in one language, and the phrases that start at each."""

    def __init__(self, lang: str, text: bytes):
        self.lang, self.data = lang, LOWER[np.frombuffer(text, np.uint8)]
        self.starts, self.ends = word_spans(self.data, _IN_WORD)
        own = np.frombuffer(lang.encode(), np.uint8)
        salt = span_hashes(prefix_sums(own), np.array([0]), np.array([len(own)]))
        # Language and word are chained, so "de" in an English text differs from "en" in a German one.
        self.words = mix(salt * _ORDER + span_hashes(prefix_sums(self.data), self.starts, self.ends))
        self.piece = np.concatenate([[0], np.cumsum(~_IN_PIECE[self.data])])[self.starts]

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each phrase of n words within a piece: its first word, its hash, and its 48-bit key."""
        last = len(self.words) - n + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.piece[:last] == self.piece[n - 1:])
        whole = gram_hashes(self.words, n)
        prefix = gram_hashes(self.words, max(n - 1, 1))[:last]
        keys = (prefix >> np.uint64(64 - PREFIX_BITS) << np.uint64(PHRASE_BITS)) | (whole >> np.uint64(64 - PHRASE_BITS))
        return first, whole[first], keys[first]

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + n - 1]].tobytes().split()).decode()


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    """All texts, joined by language and cut between pieces into stretches of bounded size."""
    for batch in batches:
        texts = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text or b"")
        for lang, own in texts.items():
            held, size = [], 0
            for text in own:
                start = 0
                while len(text) - start + size > STRETCH:
                    cut = _BREAK.search(text, start + STRETCH - size) if size < STRETCH else None
                    end = cut.end() if cut else start if size else len(text)
                    yield Stretch(lang, b"\n".join([*held, text[start:end]]))
                    held, size, start = [], 0, end
                held.append(text[start:])
                size += len(text) - start + 1
            yield Stretch(lang, b"\n".join(held))


class Container:
    """Part of the trie: counted keys below ``1 << bits`` with a common start, until it bursts into sixteen children."""

    def __init__(self, bits: int = PREFIX_BITS + PHRASE_BITS):
        self.bits, self.runs, self.size, self.children = bits, [], 0, None

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take sorted, distinct keys with their counts."""
        if self.children is None:
            self.runs.append((keys, counts))
            self.size += len(keys)
            if self.size <= BURST or len(self.runs) < 2:
                return
            keys, counts = self.take()
            if len(keys) <= BURST // 2 or self.bits <= PHRASE_BITS:
                self.runs, self.size = [(keys, counts)], len(keys)
                return
            self.children = [Container(self.bits - 4) for _ in range(16)]
        child = keys >> np.uint64(self.bits - 4) & np.uint64(15)
        cuts = np.searchsorted(child, np.arange(17))
        for node, start, end in zip(self.children, cuts, cuts[1:]):
            if end > start:
                node.add(keys[start:end], counts[start:end])

    def held(self) -> int:
        return self.size if self.children is None else sum(c.held() for c in self.children)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys below this node as one sorted run; the node is empty afterwards."""
        runs = self.runs if self.children is None else [c.take() for c in self.children]
        merged = merge(runs) if self.children is None else tuple(np.concatenate(part) for part in zip(*runs))
        self.runs, self.size, self.children = [], 0, None
        return merged


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run from several, with the counts of equal keys added up."""
    if not runs:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    if len(runs) == 1:
        return runs[0]
    keys, counts = (np.concatenate(part) for part in zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts, dtype=counts.dtype)


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _runs(trie: Container, ranges: int) -> Iterator[pa.RecordBatch]:
    """Empty the trie: its keys as one sorted run for each range of prefixes."""
    keys, counts = trie.take()
    at = ((keys >> np.uint64(PHRASE_BITS)) * np.uint64(ranges) >> np.uint64(PREFIX_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else []
    for start, end in zip(starts, [*starts[1:], len(at)]):
        run = pack(_planes(np.diff(keys[start:end], prepend=np.uint64(0))), _planes(counts[start:end]))
        yield pa.RecordBatch.from_pydict({"range": pa.array([at[start]], pa.int32()), "run": pa.array([run], pa.binary())})


def _count_keys(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    trie = Container()
    for stretch in stretches(batches):
        for n in range(1, LONGEST + 1):
            keys, counts = np.unique(stretch.phrases(n)[2], return_counts=True)
            trie.add(keys, counts.astype(np.uint32))
        if trie.held() > HELD:
            yield from _runs(trie, ranges)
    yield from _runs(trie, ranges)


def _frequent_keys(table: pa.Table, least: int) -> pa.Table:
    """Keys counted at least ``least`` times in all runs of a range, each followed by a second hash of it."""
    runs = []
    for message in table["run"].to_pylist():
        steps, counts = unpack(message, None, None)
        runs.append((np.cumsum(_values(steps, np.uint64)), _values(counts, np.uint32).astype(np.int64)))
    keys, counts = merge(runs)
    keys = keys[counts >= least]
    return pa.table({"key": pa.array(np.concatenate([keys, mix(keys)]).view(np.int64))})


class PhraseCounts:
    """The text and count of each phrase that a task has met, found by its hash."""

    def __init__(self):
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted by hash
        self.texts, self.langs, self.words, self.counts = [], [], array("i"), np.zeros(0, np.int64)

    def add(self, stretch: Stretch, n: int, hashes: np.ndarray, first: np.ndarray, times: np.ndarray) -> None:
        """Take the distinct, sorted hashes of phrases of n words, a place of each, and how often it occurs."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        self.counts[self.rows[at[known]]] += times[known]
        new = np.flatnonzero(~known)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.rows = np.insert(self.rows, at[new], len(self.counts) + np.arange(len(new)))
        self.counts = np.append(self.counts, times[new])
        self.texts += [stretch.text(start, n) for start in first[new].tolist()]
        self.langs += [stretch.lang] * len(new)
        self.words.extend([n] * len(new))

    def lists(self, buckets: int) -> pa.RecordBatch:
        """One row for each bucket of hashes, with the lists of its phrases."""
        bucket = (self.hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        rows, ends = pa.array(self.rows[order]), pa.array(np.append(starts, len(order)), pa.int32())
        columns = [pa.array(self.langs, pa.string()), pa.array(self.texts, pa.string()), pa.array(self.words, pa.int32()), pa.array(self.counts)]
        return pa.RecordBatch.from_arrays([pa.array(present), *[pa.ListArray.from_arrays(ends, c.take(rows)) for c in columns]], names=["bucket", *COUNTS])


def _count_texts(batches: Iterator[pa.RecordBatch], held, buckets: int) -> Iterator[pa.RecordBatch]:
    """By bucket, lists of languages, phrases, their numbers of words, and their counts; the phrase of no words counts all words."""
    frequent, found, total = held.value, PhraseCounts(), {}
    for stretch in stretches(batches):
        total[stretch.lang] = total.get(stretch.lang, 0) + len(stretch.words)
        for n in range(1, LONGEST + 1):
            first, whole, keys = stretch.phrases(n)
            kept = may_hold(frequent, keys) & may_hold(frequent, mix(keys))
            hashes, at, times = np.unique(whole[kept], return_index=True, return_counts=True)
            found.add(stretch, n, hashes, first[kept][at], times)
        if len(found.texts) > COUNTED:
            yield found.lists(buckets)
            found = PhraseCounts()
    yield found.lists(buckets)
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array([0], pa.int32()), "lang": pa.array([list(total)], pa.list_(pa.string())), "phrase": pa.array([[""] * len(total)], pa.list_(pa.string())),
        "words": pa.array([[0] * len(total)], pa.list_(pa.int32())), "n": pa.array([list(total.values())], pa.list_(pa.int64()))})


def _add_up(table: pa.Table, least: int) -> pa.Table:
    """The phrases of a bucket that all tasks together counted ``least`` times or more, and the numbers of all words."""
    flat = pa.table({c: pc.list_flatten(table[c]) for c in COUNTS})
    summed = flat.group_by(COUNTS[:3]).aggregate([("n", "sum")]).rename_columns(COUNTS)
    return summed.filter(pc.or_(pc.greater_equal(summed["n"], least), pc.equal(summed["words"], 0)))


def count_phrases(documents: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: every phrase of one to four words that occurs ``least`` times or more.

    A row with 0 words for each language gives the number of all its words.
    """
    checkpoint_root(documents.sparkSession)
    session = documents.sparkSession
    rows = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    ranges = min(max(math.ceil(size / RANGE_BYTES), int(session.conf.get("spark.sql.shuffle.partitions"))), 2**PREFIX_BITS)
    runs = rows.mapInArrow(lambda b: _count_keys(b, ranges), "range int, run binary")
    keys = runs.groupBy("range").applyInArrow(lambda t: _frequent_keys(t, least), "key long")
    held = session.sparkContext.broadcast(bit_filter(keys, "key", FILTER_BITS))
    counted = rows.mapInArrow(lambda b: _count_texts(b, held, ranges), "bucket int, lang array<string>, phrase array<string>, words array<int>, n array<long>")
    return counted.groupBy("bucket").applyInArrow(lambda t: _add_up(t, least), "lang string, phrase string, words int, n long").checkpoint()


def _wide(count: str) -> Column:
    """A count whose products may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of each language whose parts most rarely occur without each other.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; a phrase never
    crosses a cut. With ``a`` occurrences of the phrase, and ``l`` and ``r`` of its two
    parts, the score is floor(2000000 * a / (l + r)) at the cut where it is lowest. A
    phrase goes if a longer one that contains it has ``covered`` percent of its
    occurrences. Rows without a language form the language ``und``. Null, empty and
    blank texts add nothing; repeated rows count each time; other columns are ignored.
    """
    counted = count_phrases(documents, least)
    phrases = counted.where("words > 0")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    k = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = (candidates.select("*", k).withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("together", _wide("a") * 2_000_000).withColumn("score", F.expr("together div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.expr("""flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),
        i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")).alias("phrase")
    longer = (candidates.where("words > 2").select("lang", F.col("a").alias("longer"), inner)
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    inside = F.coalesce(_wide("longer") * 100 >= _wide("a") * covered, F.lit(False))
    kept = (scored.join(longer, ["lang", "phrase"], "left").where(~inside)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # no task has to sort a whole language
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = counted.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
