"""Exact copies, near copies and repeated lines against plain versions."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd

from pricestruct.llm import components, dart_minhash, exact_dedup, line_dedup, near_dedup
from pricestruct.session import fresh_run_dir

DOCS = "doc_id long, text string"


def test_equal_texts_share_the_longest(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, ""), (6, " \t"), (7, "c"), (None, "c")]
    index = exact_dedup.DigestIndex.open(spark, fresh_run_dir(spark, "test-index"), buckets=4)
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS keep_id", "1 AS kept")
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 2, 2: 2, 3: 2, 4: 6, 5: 6, 6: 6, 7: 7, None: 7}
    assert {i for i, r in got.items() if r.kept} == {2, 6, 7}
    assert got[1].group_size == 3


def test_index_remembers_earlier_batches(spark):
    place = fresh_run_dir(spark, "test-index")
    first = exact_dedup.DigestIndex.open(spark, place, buckets=4)
    exact_dedup.deduplicate(spark.createDataFrame([(5, "one"), (6, "two")], DOCS), first).collect()
    again = exact_dedup.DigestIndex.open(spark, place, buckets=4)
    rows = exact_dedup.deduplicate(spark.createDataFrame([(1, "o n e"), (2, "three")], DOCS), again).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in rows} == {1: (5, False), 2: (2, True)}
    assert again.rows().count() == 3
    assert exact_dedup.deduplicate(spark.createDataFrame([], DOCS), again).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    left, right = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    k = 2048
    sets = np.repeat([0, 1], 300)
    both = dart_minhash.signatures(sets, np.tile(names, 2), np.concatenate([left, right]), 2, k)
    agree = np.mean(both[0] == both[1])
    alone = dart_minhash.signatures(sets[:300], names, right, 1, k)
    assert (alone[0] == both[1]).all()
    assert abs(agree - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.04


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_copies(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]
    base, other = words(200), words(200)
    rows = [(10, " ".join(base)), (11, " ".join(base).upper() + "!"), (20, " ".join(other)), (30, "two words"),
            (31, "Two, words"), (40, None), (41, ""), (42, "..."), (10, " ".join(base))]
    for i in range(40):        # a family of copies, each with one word changed
        changed = list(base)
        changed[rng.randrange(200)] = f"new{i}"
        rows.append((100 + i, " ".join(changed)))
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {10: 10, 11: 10, 20: 20, 30: 30, 31: 30, 40: 40, 41: 41, 42: 42} | {100 + i: 10 for i in range(40)}
    assert near_dedup.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies_among_pages_with_common_boilerplate(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    frame, rows = words(340), []
    for i in range(150):       # unrelated pages are alike by 0.74, the two versions of a page by 0.81
        own = words(60)
        rows += [(2 * i, " ".join(frame + own)), (2 * i + 1, " ".join(frame + own[:18] + words(42)))]
    runs = {i: set(zip(*(text.split()[k:] for k in range(5)))) for i, text in rows}
    alike = lambda a, b: len(runs[a] & runs[b]) / len(runs[a] | runs[b])
    assert all(alike(2 * i, 2 * i + 1) >= 0.8 for i in range(150)) and alike(0, 2) < 0.8
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: i // 2 * 2 for i in range(300)}


def test_near_copies_with_repeated_passages(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    rows = []
    for i in range(120):       # both versions of a page repeat a passage, some not as often or another one
        page, passage = words(300), words(20)
        for k in range(2):
            own = passage if i % 3 else words(20)
            rows.append((2 * i + k, " ".join(page[:rng.randint(240, 300)] + own * rng.randint(1, 12))))
    runs = {i: Counter(zip(*(text.split()[k:] for k in range(5)))) for i, text in rows}
    alike = {(i, j): (runs[i] & runs[j]).total() / (runs[i] | runs[j]).total() for i, j in combinations(runs, 2)}
    want = {j: i for (i, j), share in alike.items() if share >= 0.8}
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert 20 < len(want) < 100
    assert {i: c for i, c in got.items() if i != c} == want


def test_words_of_texts_in_and_outside_latin_1():
    text = "It's ÉTÉ_2²\xa0\x85\x1fµ-Straße " + "".join(map(chr, range(256)))
    for own in (text, text + " Ωmega’s"):
        assert near_dedup.words_of(own) == re.findall(r"\w+", own.lower())


def test_equal_texts_are_sketched_once():
    texts = pd.Series(["some words", None, "some words", "other words", "Some words!", ""])
    got = pd.concat(near_dedup.sketches(iter([texts])), ignore_index=True)
    assert got.digest[0] == got.digest[2] == got.digest[4] != got.digest[3] and got.digest[[1, 5]].isna().all()
    assert got.runs.notna().tolist() == [True, False, False, True, True, False]


def later_copies(docs, least):
    """Lines in later copies of repeated runs, by following every pair of equal lines."""
    seen, gone = defaultdict(list), defaultdict(set)
    full = {i: [(at, x.strip()) for at, x in enumerate((text or "").split("\n")) if x.strip()] for i, text in docs}
    lines = {i: [x for _, x in own] for i, own in full.items()}
    for i, own in sorted(lines.items()):
        for at, line in enumerate(own):
            for j, start in seen[line]:
                n = size = 0
                while at + n < len(own) and start + n < len(lines[j]) and own[at + n] == lines[j][start + n]:
                    size += len(own[at + n])
                    n += 1
                if size >= least:
                    gone[i].update(place for place, _ in full[i][at:at + n])
            seen[line].append((i, at))
    return gone


def test_repeated_runs_of_lines(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice(["a", "bb", "ccc", " dd ", ""]) for _ in range(rng.randrange(12)))) for i in range(30)]
    rows += [(90, None), (91, "")]
    gone = later_copies(rows, 7)
    assert any(len(x) > 3 for x in gone.values())
    got = {r.doc_id: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, DOCS), min_chars=7).collect()}
    for i, text in rows:
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[i])
        assert (got[i].text, got[i].n_removed) == (left, len(gone[i])), i


def test_repeated_runs_go_over_blank_lines(spark):
    verse = "short line\n\nnext line\n \nlast line"
    got = line_dedup.remove_repeats(spark.createDataFrame([(1, verse), (2, f"new\n{verse}")], DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (verse, 0), 2: ("new\n\n ", 3)}


def test_repeated_rows_and_empty_tables_of_lines(spark):
    line = re.sub("x", "long ", "xxxxx")
    rows = [(1, line), (1, line), (2, f"{line}\nnew"), (None, line)]
    got = line_dedup.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, ""), (1, ""), (2, "new")]
    assert line_dedup.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
