"""Find e-mail addresses, IP addresses, card and phone numbers, consistently within each document.

Patterns give the certain spans. What merely looks like such data (an address
in another spelling, a number without its prefix) is decided by a skip-chain
conditional random field over all look-alikes of a document: each has a
potential for its shape, neighbours share one, and every repetition of the
digits or the address of a certain span shares one with that span, so that it
carries its label to all of them. Loopy belief propagation settles the labels.
The potentials of shapes and neighbours are learned piecewise from the certain
spans of all documents. What no pattern confirms teaches nothing: it may be
such data or not, and a document's result must not depend on how much of it
other documents hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)

UNTYPICAL = 0.5  # share of look-alikes taken to have the shape and neighbours of any kind, not of their own
AGREEMENT = 3.0  # log-potential of equal labels for repeated data
ROUNDS = 10
SAME_DIGITS = 7  # numbers are repetitions if their last digits agree

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOKALIKE = re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}|(?<![0-9])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """The check sum of card numbers: from the right, every second digit is doubled."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything the patterns confirm, by kind and start."""
    found = []
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
            last = match.end()
        else:
            last = at + 1
        at = text.find("@", last)
    if re.search("[0-9]", text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
                found.append((1, *match.span()))
        for match in _CARD.finditer(text):
            digits = re.sub("[ -]", "", match[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
        for match in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def lookalikes(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int | None]]:
    """Start, end and known kind of the certain spans and of all look-alikes that touch none of them."""
    nodes = sorted((start, end, kind) for kind, start, end in certain)
    if "@" not in text and not re.search("[0-9]{2}", text):
        return nodes
    free, position, covered = [], 0, 0
    for match in _LOOKALIKE.finditer(text):
        start, end = match.span()
        while position < len(nodes) and nodes[position][0] < end:
            covered = max(covered, nodes[position][1])
            position += 1
        if start >= covered:
            free.append((start, end, None))
    return sorted([*nodes, *free], key=lambda node: node[:2])


def shape(value: str) -> str:
    """A short description: address, or how many digits."""
    return "@" if "@" in value else str(min(sum(map(str.isdecimal, value)), 20))


def shapes_when_repeated(value: str) -> set[str]:
    """The shapes of a certain span and of what is left of it without its first groups of digits, such as a prefix."""
    if "@" in value:
        return {"@"}
    groups = re.findall("[0-9]+", value)
    rests = {"".join(groups[k:]) for k in range(len(groups))}
    return {shape(rest) for rest in rests if len(rest) >= SAME_DIGITS}


def identity(value: str) -> str:
    """What repetitions of the same data have in common."""
    if "@" in value:
        return value.strip(".,;:<>()[]\"'").lower()
    return re.sub("[^0-9]", "", value)[-SAME_DIGITS:]


def learn(docs: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Log-potentials of shapes and of neighbouring labels, from the certain spans of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                before = None
                for start, end, kind in sorted((start, end, kind) for kind, start, end in certain_spans(text or "")):
                    seen.update((name, kind) for name in shapes_when_repeated(text[start:end]))
                    if before is not None:
                        seen[f"after {before}", kind] += 1
                    before = kind
        rows = [(name, label, n) for (name, label), n in seen.items()]
        yield pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.int32(), pa.int64()))], names=["feature", "label", "n"])

    # Shapes are few by construction: addresses and up to 21 counts of digits.
    rows = docs.select("text").mapInArrow(count, "feature string, label int, n long").groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()
    counts: dict[str, np.ndarray] = {}
    for row in rows:
        counts.setdefault(row.feature, np.zeros(len(KINDS)))[row.label] += row.n
    after = np.array([counts.pop(f"after {kind}", np.zeros(len(KINDS))) for kind in range(len(KINDS))])
    potentials = dict(zip(counts, typical(np.array([*counts.values()])), strict=True)) if counts else {}
    neighbours = np.zeros((OTHER + 1, OTHER + 1))
    neighbours[:OTHER, :OTHER] = 0.5 * typical(after)[:, :OTHER]
    return potentials, neighbours


def typical(counts: np.ndarray) -> np.ndarray:
    """How much more often than the average kind each kind (column) has each feature (row), as log-potentials of all labels.

    Only shares count, so that more text of the same sort changes nothing.
    ``UNTYPICAL`` bounds them from below; kinds without any count and the label
    of other text are neutral.
    """
    total = counts.sum(axis=0)
    shares = counts / np.maximum(1, total)
    mean = shares.sum(axis=1, keepdims=True) / max(1, np.count_nonzero(total))
    ratio = np.divide(shares, mean, out=np.ones_like(shares), where=(mean > 0) & (total > 0))
    return np.hstack((np.log((1 - UNTYPICAL) * ratio + UNTYPICAL), np.zeros((len(counts), 1))))


def label(text: str, potentials: dict[str, np.ndarray], neighbours: np.ndarray) -> list[tuple[int, int, int]]:
    """Certain and inferred spans of a text, by kind and start."""
    certain = certain_spans(text)
    nodes = lookalikes(text, certain)
    if not certain or len(nodes) == len(certain):
        return certain
    unary = np.zeros((len(nodes), OTHER + 1))
    # Only repetitions of certain data are labelled, as one of its kinds; the rest has nothing to be consistent with.
    anchors: dict[str, dict[int, int]] = {}
    for k, (start, end, kind) in enumerate(nodes):
        if kind is not None:
            anchors.setdefault(identity(text[start:end]), {}).setdefault(kind, k)
    edges: list[tuple[int, int, np.ndarray]] = []
    agree = AGREEMENT * np.eye(OTHER + 1)
    repeated = False
    for k, (start, end, kind) in enumerate(nodes):
        if k:
            edges.append((k - 1, k, neighbours))
        if kind is not None:
            unary[k] = np.where(np.arange(OTHER + 1) == kind, 0, -np.inf)
            continue
        possible = anchors.get(identity(text[start:end]), {})
        unary[k] = np.where(np.isin(np.arange(OTHER + 1), [*possible, OTHER]), potentials.get(shape(text[start:end]), 0), -np.inf)
        edges += [(anchor, k, agree) for anchor in possible.values()]
        repeated = repeated or bool(possible)
    if not repeated:
        return certain
    first, second = (np.array([edge[side] for edge in edges]) for side in (0, 1))
    tables = np.array([edge[2] for edge in edges])
    forward = np.zeros((len(edges), OTHER + 1))
    backward = np.zeros_like(forward)
    for _ in range(ROUNDS):
        belief = unary.copy()
        np.add.at(belief, second, forward)
        np.add.at(belief, first, backward)
        sent = (belief[first] - backward)[:, :, None] + tables
        returned = (belief[second] - forward)[:, None, :] + tables
        forward = np.logaddexp.reduce(sent, axis=1)
        backward = np.logaddexp.reduce(returned, axis=2)
        forward -= forward.max(axis=1, keepdims=True)
        backward -= backward.max(axis=1, keepdims=True)
    belief = unary.copy()
    np.add.at(belief, second, forward)
    np.add.at(belief, first, backward)
    inferred = [(int(belief[k].argmax()), start, end) for k, (start, end, kind) in enumerate(nodes) if kind is None]
    return sorted([*certain, *(span for span in inferred if span[0] != OTHER)])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, certain, spans`` for every row: arrays of (kind, start, end) by kind and start.

    Positions are code points, ends exclusive. ``certain`` holds what the
    patterns confirm; ``spans`` holds these and the inferred ones. A null text is
    an empty one and has no spans. Repeated rows get equal results; other
    columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [text or "" for text in batch.column("text").to_pylist()]
            columns = [[sorted(certain_spans(text)) for text in whole], [label(text, *model.value) for text in whole]]
            named = [[[{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in row] for row in column] for column in columns]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(column, pa.list_(span)) for column in named)], names=["doc_id", "certain", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, certain {kind}, spans {kind}")
