"""Exact copies, the filter audit and resampling against plain-Python versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import pytest

from nestframe.llm.exact_dedup import copies
from nestframe.llm.filter_audit import FILTERS, failures, interactions
from nestframe.llm.resampling import resample

SCHEMA = "doc_id long, text string, source string, digest string, rank int, fails string, row long"


def made_up_rows() -> list[tuple]:
    """Invented texts with copies, odd letters, null and empty ones, one very long text, and clashing columns."""
    rng = random.Random(11)
    words = [f"word{k}" for k in range(300)] + ["Été", "ÉTÉ", "x-y", "TOTAL", "#tag", "naïve"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 19, 20, 21, 150, 199, 200, 201, 400]))) for _ in range(80)]
    texts += [texts[0].upper(), texts[0], texts[1], texts[1], texts[1].swapcase(), "", None, " ", "É", "é", "a " * 250, " ".join(rng.choices(words, k=50_000))]
    return [(3 * k, text, None if k % 9 == 0 else f"s{k % 3}", "x", 1, "y", 2) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(6)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.mark.parametrize("filter_bits", [1 << 16, 1 << 30])
def test_copies_match_grouping_all_texts(docs, filter_bits):
    rows = made_up_rows()
    sizes = Counter(lowered(row[1]) for row in rows)
    last = {lowered(row[1]): row[0] for row in rows}
    expected = {
        row[0]: (hashlib.sha256(lowered(row[1]).encode()).digest(), last[lowered(row[1])], sizes[lowered(row[1])], last[lowered(row[1])] == row[0])
        for row in rows
    }
    assert {row.doc_id: (bytes(row.digest), row.keep_id, row.group_size, row.kept) for row in copies(docs, filter_bits).collect()} == expected


def test_one_of_equal_rows_stays(spark):
    rows = [(1, "a"), (1, "A"), (1, "a"), (None, "a"), (None, "b"), (None, None), (2, "")]
    found = copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((row.keep_id or 0, row.doc_id or 0, row.group_size, row.kept) for row in found) == [
        (0, 0, 1, True), (1, 0, 4, False), (1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True), (2, 0, 2, False), (2, 2, 2, True)
    ]


def test_interactions_match_running_every_order(spark, docs):
    rows, fails, seen = made_up_rows(), {}, set()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        judged = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        fails[doc_id] = {name for name, failed in zip(FILTERS, judged, strict=True) if failed}
        seen.add(text)
    expected = {}
    for part in {row[2] or "" for row in rows}:
        own = [row[0] for row in rows if (row[2] or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in fails[k]]
                left = [k for k in left if name not in fails[k]]
                shapley[name] += len(gone)
                redundant = sum(name in fails[k] for k in own) - len(gone)
                unique = sum(fails[k] == {name} for k in own)
                losses = sum(k % 2 == 0 for k in gone), sum(k % 5 == 0 for k in gone)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, *losses, name]
        for (of, *_), counts in expected.items():
            if of == part:
                counts[-1] = shapley[counts[-1]]
    marked = failures(docs).selectExpr("part", "fails", "doc_id % 2 = 0 as good", "doc_id % 5 = 0 as toxic")
    assert {tuple(row[:3]): list(row[3:]) for row in interactions(marked).collect()} == expected


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_sorting_all_scores(spark, docs, longest):
    target = ["word1 word2 word3 Word1, naïve!", None, "", "word7 word1 word2"]

    def features(text: str | None) -> list[bytes]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return [" ".join(words[k : k + n]).encode() for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    def counted(texts: list[str | None]) -> Counter:
        return Counter(crc32(feature) % 50 for text in texts for feature in features(text))

    rows = made_up_rows()
    s, t = counted([row[1] for row in rows]), counted(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)}
    expected, eligible = {}, []
    for doc_id, text, *_ in rows:
        found = features(text)
        weight = sum(gain[crc32(feature) % 50] for feature in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [len(found), weight, score, None]
        if len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: len(eligible) * 30 // 100], 1):
        expected[doc_id][-1] = rank
    drawn = resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), 30, longest=longest, buckets=50)
    assert {row.doc_id: [row.n_features, row.weight, row.score, row.rank] for row in drawn.collect()} == expected


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = [(4, "a b")] * 5 + [(None, "a b"), (7, "a"), (8, None)]
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"), 60, min_words=2).collect()
    assert sorted((row.doc_id or 0, row.rank or 0) for row in drawn) == [(0, 0), (4, 0), (4, 0), (4, 1), (4, 2), (4, 3), (7, 0), (8, 0)]


def test_empty_tables(docs):
    empty = docs.filter("false")
    assert all(found.isEmpty() for found in (copies(empty), resample(empty, empty), interactions(failures(empty).selectExpr("part", "fails", "true as good", "true as toxic"))))
