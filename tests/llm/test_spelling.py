"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from pricestruct.llm import spelling as S


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), counts.get(form[w])


@pytest.mark.parametrize("piece_blocks, pass_pieces", [(S.PIECE_BLOCKS, S.PASS_PIECES), (8, 5)])
def test_variants_by_brute_force(spark, monkeypatch, piece_blocks, pass_pieces):
    monkeypatch.setattr(S, "PIECE_BLOCKS", piece_blocks)
    monkeypatch.setattr(S, "PASS_PIECES", pass_pieces)
    rng = random.Random(4)
    words = ["letters"] * 3000 + ["lettres"] * 250 + ["lettrez"] * 20 + ["lettrezz"] * 2 + [None, "", "short"] * 3
    words += ["à" * 80] * 30 + ["à" * 79] * 3 + ["à" * 79 + "b"] * 2
    for _ in range(150):
        word = "".join(rng.choice("abcé÷") for _ in range(rng.randint(7, 9)))
        words += [word] * rng.choice([1, 2, 40])
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", "ÿ", word[at] * 2]) + word[at + 1:]] * rng.randint(1, 3)
    table = spark.createDataFrame([(w,) for w in words], "word string")
    assert sorted(map(tuple, S.spelling_variants(table).collect())) == sorted(plain(words))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, ÀB'c9d×e"), (2, None), (3, ""), (4, "漢 - ")], "doc_id long, text string")
    assert [r.word for r in S.words_of(docs).collect()] == ["Été", "Àb", "c", "d×e"]
    assert S.spelling_variants(S.words_of(docs)).count() == 0
    assert S.spelling_variants(S.words_of(docs.limit(0))).count() == 0
