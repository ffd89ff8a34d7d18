"""Near-duplicate documents by an exact set-similarity join with PartEnum signatures.

A document is the set of its word n-grams. Two sets with a Jaccard similarity
of at least t differ in few elements, so if the domain of elements is divided
into more parts than that, some part is the same in both (Arasu, Ganti and
Kaushik, 2006). Sets of a size band that agree in a part share a signature;
only sets with a shared signature are compared, and those exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attar.llm.blocks import BLOCK_BYTES, by_bucket, pack, unpack
from attar.llm.filters import bit_filter, may_hold
from attar.llm.hashing import VISIBLE, gram_hashes, texts, word_hashes
from attar.session import checkpoint_root

#: Cells of the sketch that bounds how much two sets differ.
CELLS = 256
#: Members of a group that are compared with as many others in one step; larger groups are dealt into parts.
PART_ROWS = 4096
#: Links that a task joins up at once.
LINKS = 1 << 17


def shingles(text: bytes, k: int) -> np.ndarray:
    """Hashes of the distinct runs of k words, sorted; a shorter text is one run, one without words has none."""
    words = word_hashes(text, VISIBLE)
    return np.unique(gram_hashes(words, min(k, len(words)))) if len(words) else np.zeros(0, np.uint64)


def bands(size: int, percent: int) -> list[int]:
    """The size bands a set signs in: its own, and the next one if a similar set can lie there.

    Band b holds sizes from (100/percent)**b up to the next power, so similar
    sets lie in the same band or in neighbouring ones.
    """
    own = int(math.log(size) / math.log(100 / percent) + 1e-9)
    return [own, own + 1]


def _most(band: int, percent: int) -> int:
    """How many elements two similar sets that both sign in ``band`` can differ in."""
    largest = math.ceil((100 / percent) ** (band + 1))
    return (100 - percent) * 2 * largest // (100 + percent)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each signed part of the domain and size band.

    There are more parts than two similar sets can differ in, so they agree in
    more than ``spare`` of them. Each set leaves out its ``spare`` weakest parts,
    those with the fewest elements, as unrelated sets often share one. The
    strongest part that two similar sets agree in is signed by both.
    """
    found = []
    for band in bands(len(elements), percent):
        most = _most(band, percent)
        spare = 2 + most // 4
        parts = most + 1 + spare
        part = ((elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.zeros(parts, np.uint64)
        sums[part[starts]] = np.add.reduceat(elements * (elements | np.uint64(1)), starts)
        signed = np.argsort(counts, kind="stable")[spare:]
        found.append(gram_hashes(np.stack([sums[signed], signed.astype(np.uint64) + np.uint64(band << 40)], axis=1).ravel(), 2)[::2])
    return np.concatenate(found)


def sketch(elements: np.ndarray) -> bytes:
    """The number of elements in each of ``CELLS`` cells, up to 255. Sets differ in at least as many elements as these numbers add up to apart."""
    return np.minimum(np.bincount((elements % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def _set_id(elements: np.ndarray) -> int:
    """A 64-bit name for the set, from two sums over its elements."""
    sums = np.array([elements.sum(), (elements * (elements >> np.uint64(31) | np.uint64(1))).sum()], np.uint64)
    return int(gram_hashes(sums, 2).view(np.int64)[0])


def _pieces(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int | None]]]:
    """Rows with some 16 MB of text at a time (a longer text comes alone), their sets, and the names of the sets."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(piece)]):
            rows = batch.slice(start, end - start)
            sets = [shingles(t, k) for t in texts(rows)]
            yield rows, sets, [_set_id(s) if len(s) else None for s in sets]


def _send_signatures(batches: Iterable[pa.RecordBatch], k: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The signatures of each distinct set, packed by bucket: 32 bits that the bucket does not imply, and whose they are."""
    for _, sets, ids in _pieces(batches, k):
        distinct = {i: s for i, s in zip(ids, sets) if i is not None}
        if not distinct:
            continue
        names, signs = np.array(list(distinct), np.int64), [signatures(s, percent) for s in distinct.values()]
        owners, signs = np.repeat(np.arange(len(names)), [len(s) for s in signs]), np.concatenate(signs)
        order, present, ends = by_bucket(signs, buckets)
        short, owners = (signs[order] >> np.uint64(32)).astype(np.uint32), owners[order]
        sent = []
        for s, e in zip(ends, ends[1:]):
            here, owner = np.unique(owners[s:e], return_inverse=True)
            # Sorted numbers differ little in their high bytes, which compress well when they stand together.
            planes = [np.ascontiguousarray(x.astype(np.uint32).view(np.uint8).reshape(-1, 4).T) for x in (short[s:e], owner)]
            sent.append(pack(*planes, names[here]))
        yield pa.record_batch({"bucket": pa.array(present, pa.int32()), "sent": pa.array(sent, pa.binary())})


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _pair_up(table: pa.Table) -> pa.Table:
    """In a bucket, pair the sets of each signature with the one among them that meets the most others.

    That is usually the original of the copies. ``shared`` is the number of
    signatures in which the pair met.
    """
    parts = [unpack(m, np.uint8, np.uint8, np.int64) for m in table["sent"].to_pylist()]
    sign = np.concatenate([_numbers(p[0]) for p in parts])
    names, place = np.unique(np.concatenate([p[2][_numbers(p[1])] for p in parts]), return_inverse=True)
    both = np.unique(sign.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64))
    sign, place = both >> np.uint64(32), (both & np.uint64(2**32 - 1)).astype(np.int64)
    _, sizes = np.unique(sign, return_counts=True)
    size = np.repeat(sizes, sizes)
    sign, place, size, sizes = sign[size > 1], place[size > 1], size[size > 1], sizes[sizes > 1]
    meets = np.bincount(place, weights=size, minlength=len(names))
    order = np.lexsort((place, -meets[place], sign))
    hub = np.repeat(place[order][np.cumsum(sizes) - sizes], sizes)
    pairs, shared = np.unique(np.stack([hub, place], axis=1)[hub != place], axis=0, return_counts=True)
    return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]], "shared": shared})


def _describe(batches: Iterable[pa.RecordBatch], k: int, paired: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every document with its set's name and size, and a sketch of each set that the filter ``paired`` may hold, once a piece."""
    for rows, sets, ids in _pieces(batches, k):
        hit = may_hold(paired, np.array([i or 0 for i in ids], np.int64).view(np.uint64))
        first = {i: n for n, i in reversed(list(enumerate(ids))) if i is not None and hit[n]}
        sketches = [sketch(s) if first.get(i) == n else None for n, (i, s) in enumerate(zip(ids, sets))]
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array(ids, pa.int64()), "sketch": pa.array(sketches, pa.binary())})


def _join_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every id in up to some ``LINKS`` links at a time, and the smallest id that it reaches through these."""
    def labelled(links: list[np.ndarray]) -> pa.RecordBatch:
        ids, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        label = np.arange(len(ids))
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            for end in (a, b):
                np.minimum.at(label, label[end], low)
            while (label[label] != label).any():
                label = label[label]
        return pa.record_batch({"id": ids, "label": ids[label]})

    held, n = [], 0
    for batch in batches:
        held.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n += batch.num_rows
        if n >= LINKS:
            yield labelled(held)
            held, n = [], 0
    if n:
        yield labelled(held)


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that its links (a, b) reach.

    Tasks first join up the links that they hold. An id that got several labels
    links these, and such links are joined up in turn. They get few quickly, as
    ids are hashes; a task then takes up to ``LINKS`` of them, so short lists
    are not spread over many tasks and files.
    """
    tasks = math.ceil(links.count() / LINKS)
    near = links.select("a", "b").coalesce(max(tasks, 1)).mapInArrow(_join_up, "id long, label long")
    found = near.groupBy("id").agg(F.sort_array(F.collect_set("label")).alias("labels")).checkpoint()
    labels = found.select("id", F.col("labels")[0].alias("label"))
    between = found.where("size(labels) > 1").select(F.col("labels")[0].alias("a"), F.explode("labels").alias("b")).where("a != b").distinct().checkpoint()
    if between.isEmpty():
        return labels
    lower = components(between).select(F.col("id").alias("label"), F.col("label").alias("least"))
    return labels.join(lower, "label", "left").select("id", F.coalesce("least", "label").alias("label")).checkpoint()


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)


def _could_link(sizes: np.ndarray, others: np.ndarray, apart: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least ``apart`` elements may be similar enough."""
    return ((100 * np.minimum(sizes, others) >= percent * np.maximum(sizes, others))
            & ((100 + percent) * apart <= (100 - percent) * (sizes + others)))


def _likely(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sizes and sketches leave room for a link."""
    for batch in batches:
        apart = np.abs(_sketches(batch["a_sketch"]) - _sketches(batch["b_sketch"])).sum(axis=1, dtype=np.int64)
        fits = _could_link(batch["a_size"].to_numpy(), batch["b_size"].to_numpy(), apart, percent)
        yield batch.drop_columns(["a_size", "b_size", "a_sketch", "b_sketch"]).filter(pa.array(fits))


def _across(table: pa.Table, percent: int, nearest: bool) -> pa.Table:
    """Pairs of sets that met the same hub, are in different components and may link; or only the nearest one of each component."""
    hub, low, high, part, name, label, size, text = (table[c].to_numpy() for c in ("hub", "low", "high", "part", "set_id", "label", "size", "text_hash"))
    sketches = _sketches(table["sketch"])
    order = np.lexsort((high, low, hub))
    keys = np.stack([hub, low, high], axis=1)[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    found = [np.zeros((0, 4), np.int64)]
    for start, end in zip(starts, [*starts[1:], len(order)]):
        rows = order[start:end]
        left, right = rows[part[rows] == low[rows]], rows[part[rows] == high[rows]]
        step = max(1, 2**16 // max(1, len(right)))
        for at in range(0, len(left), step):
            x = left[at:at + step]
            i, j = np.nonzero((label[x][:, None] != label[right]) & _could_link(size[x][:, None], size[right], 0, percent))
            x, y = x[i], right[j]
            apart = np.abs(sketches[x] - sketches[y]).sum(axis=1, dtype=np.int64)
            fits = _could_link(size[x], size[y], apart, percent)
            x, y, apart = x[fits], y[fits], apart[fits]
            if nearest:
                closest = np.argsort(apart / (size[x] + size[y]), kind="stable")
                closest = closest[np.unique(label[x][closest], return_index=True)[1]]
                x, y = x[closest], y[closest]
            x, y = np.where(name[x] < name[y], (x, y), (y, x))
            found.append(np.stack([name[x], name[y], text[x], text[y]], axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table(dict(zip(("a", "b", "a_hash", "b_hash"), pairs.T)))


def _still_apart(hubs: DataFrame, labels: DataFrame, facts: DataFrame, percent: int, nearest: bool, buckets: int) -> DataFrame:
    """Pairs (a, b) of sets that met the same hub and may link, but are in different components so far.

    ``hubs`` lists those that each set met, so that labels and sketches are looked up once a set.
    The members of a large group are dealt into parts, and each two parts meet in one step.
    """
    labelled = hubs.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    group = Window.partitionBy("hub")
    met = (labelled.select("set_id", "label", F.explode("hubs").alias("hub"))
           .select("*", F.min("label").over(group).alias("least"), F.max("label").over(group).alias("most"), F.count("*").over(group).alias("members"))
           .where("least != most").groupBy("set_id", "label").agg(F.collect_list(F.struct("hub", F.ceil(F.col("members") / PART_ROWS).alias("parts"))).alias("hubs")))
    rows = (met.join(facts, "set_id").select("*", F.explode("hubs").alias("met"))
            .select("set_id", "label", "size", "sketch", "text_hash", "met.*").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    return (rows.drop("parts", "other").groupBy(F.pmod(F.xxhash64("hub", "low", "high"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(lambda t: _across(t, percent, nearest), "a long, b long, a_hash long, b_hash long").distinct())


def _verified(pairs: DataFrame, documents: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, compared element by element.

    Compressed texts take less room than their sets, so texts travel, one for each set.
    """
    pairs = pairs.checkpoint()
    wanted = bit_filter(pairs.select(F.explode(F.array("a_hash", "b_hash")).alias("text_hash")), "text_hash")

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(may_hold(wanted, batch.column("text_hash").to_numpy().view(np.uint64))))
            yield pa.record_batch({"text_hash": rows.column("text_hash"), "packed": pa.array([pack(t, level=3) for t in texts(rows)], pa.binary())})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements = lru_cache(maxsize=32)(lambda packed: shingles(unpack(packed, None)[0], k))  # the same hub comes often
        for batch in batches:
            similar = []
            for a, b in zip(batch["a_packed"], batch["b_packed"]):
                a, b = elements(a.as_py()), elements(b.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    packed = documents.select("text", "text_hash").mapInArrow(compress, "text_hash long, packed binary").dropDuplicates(["text_hash"])
    for c in "ab":
        pairs = pairs.join(packed.select(F.col("text_hash").alias(f"{c}_hash"), F.col("packed").alias(f"{c}_packed")), f"{c}_hash")
    return pairs.select("a", "b", "a_packed", "b_packed").mapInArrow(compare, "a long, b long")


def link_documents(documents: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the smallest doc_id that links reach.

    Two documents link if the sets of their runs of ``k`` words have a Jaccard
    similarity of at least ``percent`` / 100. Equal sets are one node, however
    many documents have them. Every set is first compared with one other, the hub
    with which it shares the most signatures, usually the original of the copies.
    Sets that met the same hub and are then still in different components are
    compared too, where sizes and sketches leave room for a link: first the
    nearest ones, then all that are left. No link that could join two components is missed.

    Null, empty and blank texts have no shingles and link with nothing. Null ids
    count as larger than all others. Repeated rows are in the same component.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    total = documents.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    buckets = max(math.ceil(total / BLOCK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    sent = documents.select("text").mapInArrow(lambda b: _send_signatures(b, k, percent, buckets), "bucket int, sent binary")
    spokes = (sent.groupBy("bucket").applyInArrow(_pair_up, "a long, b long, shared long")
              .groupBy("a", "b").agg(F.sum("shared").alias("shared")).checkpoint())

    paired = bit_filter(spokes.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id")
    rows = documents.mapInArrow(lambda b: _describe(b, k, paired),
                                "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary").checkpoint()
    facts = (rows.where("sketch is not null").select("set_id", F.col("n_shingles").alias("size"), "sketch", "text_hash")
             .dropDuplicates(["set_id"]).checkpoint())
    near = spokes.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("hub")).select("hub.a", "b")
    for c in "ab":
        near = near.join(facts.select(F.col("set_id").alias(c), *[F.col(o).alias(f"{c}_{o}") for o in ("size", "sketch")],
                                      F.col("text_hash").alias(f"{c}_hash")), c)
    likely = near.mapInArrow(lambda b: _likely(b, percent), "a long, b long, a_hash long, b_hash long")
    labels = components(_verified(likely, documents, k, percent).checkpoint())
    hubs = (spokes.select("b", "a").union(spokes.select("a", "a")).toDF("set_id", "hub")
            .groupBy("set_id").agg(F.collect_set("hub").alias("hubs")).checkpoint())
    for nearest in (True, False):
        more = _verified(_still_apart(hubs, labels, facts, percent, nearest, buckets), documents, k, percent).checkpoint()
        labels = components(labels.toDF("a", "b").union(more))

    named = rows.select("doc_id", "n_shingles", "set_id").join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("label", "set_id"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
