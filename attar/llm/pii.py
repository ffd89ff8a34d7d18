"""Personal data: exact patterns, widened by a skip-chain conditional random field.

The patterns find well-formed addresses and numbers. The field labels every
token with a digit or an at sign. Neighbouring tokens share a potential, and so
do repeats of a token anywhere in the document, so that loopy message passing
gives one entity the same label throughout (Sutton and McCallum, 2004).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

_HINT = re.compile("[0-9@]")
# A number can only begin where no digit stands before it; this keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every well-formed item, by start and then kind; offsets are code points."""
    if not _HINT.search(text):
        return []
    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


# --- the conditional random field: label 0 is "other", label k + 1 is KINDS[k] ---

LABELS = len(KINDS) + 1


@dataclass
class Tokens:
    """The candidate tokens of many documents, and the edges between them."""

    spans: np.ndarray      # document, start, end
    features: np.ndarray   # 0 or 1
    labels: np.ndarray     # from the exact spans
    chain: np.ndarray      # pairs of tokens with only one white-space character between them
    skip: np.ndarray       # pairs of a token and its last repeat


def _features(token: str) -> list[bool]:
    digits, dots = sum(c.isdigit() for c in token), token.count(".")
    letters, at = any(c.isalpha() for c in token), "@" in token
    return [True, at, at and "." in token[token.find("@"):], letters, "+" in token, "(" in token, "-" in token, "=" in token or '"' in token,
            digits == 0, digits == 1, digits in (2, 3), 4 <= digits < 8, 8 <= digits < 14, 14 <= digits < 20, digits > 19,
            dots == 0, dots == 3, dots > 3, not letters and dots == 3, not letters and 14 <= digits < 20]


def find_tokens(documents: list[str], spans: list[list[tuple[int, int, int]]]) -> Tokens:
    rows, features, labels, chain, skip = [], [], [], [], []
    for d, (text, own) in enumerate(zip(documents, spans)):
        if not _HINT.search(text):
            continue
        last, seen, next_span = -2, {}, 0
        for m in _TOKEN.finditer(text):
            token = m[0].rstrip(".,;:!?")
            start, end, n = m.start(), m.start() + len(token), len(rows)
            if not token:
                continue
            while next_span < len(own) and own[next_span][1] <= start:
                next_span += 1
            label = own[next_span][2] + 1 if next_span < len(own) and own[next_span][0] < end else 0
            rows.append((d, start, end))
            features.append(_features(token))
            labels.append(label)
            if last == start - 1:
                chain.append((n - 1, n))
            last = m.end()
            alike = "".join(c for c in token.lower() if c.isalnum())
            if alike in seen:
                skip.append((seen[alike], n))
            seen[alike] = n
    pairs = lambda p: np.array(p, dtype=np.int64).reshape(-1, 2)
    return Tokens(np.array(rows, dtype=np.int64).reshape(-1, 3), np.array(features, dtype=float).reshape(-1, len(_features(""))),
                  np.array(labels, dtype=np.int64), pairs(chain), pairs(skip))


@dataclass
class Field:
    """Weights of the features, and a log potential for the labels of each kind of edge."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


#: How often tokens have a set of features (as bits) and a label, or edges of a kind have two labels.
COUNTS = "kind string, a long, b long, n long"
#: The most that tokens of documents without personal data weigh in training, for each token of the others.
OTHERS = 10


def count_labels(tokens: Tokens) -> pa.Table:
    """The label statistics of the tokens, all that training needs of them."""
    features = tokens.features.astype(np.int64) @ (1 << np.arange(tokens.features.shape[1]))
    found = []
    for kind, a, b in [("token", features, tokens.labels), *[(k, tokens.labels[p[:, 0]], tokens.labels[p[:, 1]]) for k, p in (("chain", tokens.chain), ("skip", tokens.skip))]]:
        pairs, n = np.unique(np.stack([a, b], axis=1), axis=0, return_counts=True)
        found.append(pa.table({"kind": pa.array([kind] * len(n), pa.string()), "a": pairs[:, 0], "b": pairs[:, 1], "n": n}))
    return pa.concat_tables(found)


def fit(counts: pa.Table, steps: int = 400) -> Field:
    """Piecewise training: the node weights by logistic regression, each edge table by its label statistics."""
    kind, a, b, n = (counts[c].to_numpy() for c in ("kind", "a", "b", "n"))
    nodes = kind == "token"
    x, target = (a[nodes, None] >> np.arange(len(_features("")))) & 1, np.eye(LABELS)[b[nodes]]
    share = (n[nodes] / n[nodes].sum())[:, None]
    weights = np.zeros((x.shape[1], LABELS))
    for _ in range(steps):
        weights += 2.0 * (x.T @ (share * (target - _softmax(x @ weights))) - 1e-4 * weights)

    def table(edges: np.ndarray) -> np.ndarray:
        joint = np.eye(LABELS) * 0.5 + 0.5
        np.add.at(joint, (a[edges], b[edges]), n[edges])
        joint /= joint.sum()
        return np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))

    return Field(weights, table(kind == "chain"), table(kind == "skip"))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def marginals(field: Field, tokens: Tokens, rounds: int = 12) -> np.ndarray:
    """Probability of each label for each token, by damped loopy belief propagation over all edges at once."""
    scores = tokens.features @ field.weights
    source = np.concatenate([tokens.chain[:, 0], tokens.chain[:, 1], tokens.skip[:, 0], tokens.skip[:, 1]])
    target = np.concatenate([tokens.chain[:, 1], tokens.chain[:, 0], tokens.skip[:, 1], tokens.skip[:, 0]])
    c, s = len(tokens.chain), len(tokens.skip)
    back = np.concatenate([np.arange(c, 2 * c), np.arange(c), np.arange(2 * c + s, 2 * (c + s)), np.arange(2 * c, 2 * c + s)])
    kinds = [(slice(0, c), field.chain), (slice(c, 2 * c), field.chain.T), (slice(2 * c, 2 * c + s), field.skip), (slice(2 * c + s, None), field.skip.T)]
    messages = np.zeros((len(source), LABELS))
    for _ in range(rounds if len(source) else 0):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        new = np.empty_like(messages)
        for edges, table in kinds:
            new[edges] = np.log(_softmax(sent[edges]) @ np.exp(table))
        messages = 0.5 * messages + 0.5 * new
    np.add.at(scores, target, messages)
    return _softmax(scores)


def added_spans(field: Field, documents: list[str], exact: list[list[tuple[int, int, int]]], least: float = 0.9) -> list[list[tuple[int, int, int]]]:
    """Tokens outside the exact spans that the field labels with a probability of at least ``least``; neighbours join."""
    tokens = find_tokens(documents, exact)
    added: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    if not len(tokens.spans):
        return added
    likely = marginals(field, tokens)
    label = likely.argmax(axis=1)
    for i in np.flatnonzero((label > 0) & (likely.max(axis=1) >= least) & (tokens.labels == 0)):
        (d, start, end), own = tokens.spans[i].tolist(), added[tokens.spans[i][0]]
        if own and own[-1][2] == label[i] - 1 and own[-1][1] == start - 1:
            own[-1] = (own[-1][0], end, own[-1][2])
        else:
            own.append((start, end, int(label[i]) - 1))
    return added


def _strings(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def train(documents: DataFrame) -> Field | None:
    """Fit the field on all documents, labelled by the exact patterns; None if they hold no personal data.

    Tokens of documents without personal data weigh at most ``OTHERS`` times as
    much as the rest together, so that rare items are learned in a large corpus too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # only counts leave the task, not texts
            found = [(t, exact_spans(t)) for t in _strings(batch)]
            for private in (True, False):
                own = [f for f in found if bool(f[1]) == private]
                counts = count_labels(find_tokens([t for t, _ in own], [s for _, s in own]))
                yield from counts.append_column("private", pa.array([private] * len(counts), pa.bool_())).to_batches()

    texts = documents.select("text").where(F.col("text").rlike("[0-9@]"))
    keys = ["private", "kind", "a", "b"]
    counts = texts.mapInArrow(count, f"{COUNTS}, private boolean").groupBy(*keys).agg(F.sum("n").alias("n")).orderBy(*keys).toArrow()
    private, n = counts["private"].to_numpy(), counts["n"].to_numpy().astype(float)
    tokens = counts["kind"].to_numpy() == "token"
    if not (tokens & (counts["b"].to_numpy() > 0)).any():
        return None
    n[~private] *= min(1.0, OTHERS * n[tokens & private].sum() / max(n[tokens & ~private].sum(), 1.0))
    return fit(counts.set_column(counts.schema.get_field_index("n"), "n", pa.array(n)))


def find_private(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Spans are ordered by start, then kind. Those of the patterns are all kept;
    the field only adds tokens that none of them touches. Null and empty texts
    have no spans. Without personal data to learn from, only the patterns count.
    A column named ``spans`` is replaced; all others pass through.
    """
    documents = documents.drop("spans")
    field = field or train(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _strings(batch)
            exact = [exact_spans(t) for t in texts]
            more = added_spans(field, texts, exact) if field else [[]] * len(texts)
            spans = [[{"kind": KINDS[k], "start": s, "end": e, "exact": x} for s, e, k, x in
                      sorted([(*s, True) for s in own] + [(*s, False) for s in new], key=lambda s: (s[0], s[2], s[1]))]
                     for own, new in zip(exact, more)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _SPANS)], names=[*batch.schema.names, "spans"])

    return documents.mapInArrow(scan, documents.select("*", F.lit(None).cast(SPANS).alias("spans")).schema)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))
    cut = F.aggregate(spans, state, lambda a, s: F.when(s["start"] < a["upto"], F.struct(
        a["done"].alias("done"), F.greatest(a["upto"], s["end"]).alias("upto"))).otherwise(F.struct(
            F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("done"),
            s["end"].alias("upto"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(cut["done"], F.substring(text, cut["upto"] + 1, F.length(text))))
