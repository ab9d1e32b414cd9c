"""Language labels, secrets, pieces, token files and packing."""

import os
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricestruct.llm import language, near_dedup, packing, pieces, secret_scan, token_counts

DOCS = "doc_id long, text string"


def test_backpropagation_gives_the_slopes():
    rng = np.random.default_rng(2)
    net = language.GatedNetwork.fresh(["x", "y", "z"], 3, rng)
    for p in net.parameters:
        p[...] = rng.normal(0, 0.5, p.shape)
    net = language.GatedNetwork(net.languages, *(p.astype(np.float64) for p in net.parameters))
    codes = rng.integers(90, 130, (6, 4)).astype(np.uint8)
    target = np.array([0, 1, 2, 1])

    def loss():
        weight = language.letters(codes)
        return -(np.log(net.run(codes)[:, target, np.arange(4)]) * weight).sum() / weight.sum()

    for p, slope in zip(net.parameters, net.gradients(codes, target)):
        for at in [np.unravel_index(i, p.shape) for i in np.argsort(-np.abs(slope), axis=None)[:3]]:
            kept = p[at]
            p[at] = kept + 1e-2
            up = loss()
            p[at] = kept - 1e-2
            down = loss()
            p[at] = kept
            assert abs((up - down) / 2e-2 - slope[at]) < 2e-3 + 0.02 * abs(slope[at])


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    net = language.learn(docs.filter(~language.held_out()))
    got = language.identify(docs.filter(language.held_out() & docs.lang.isNotNull()), net)
    assert got.filter("lang = lang_pred").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], DOCS).selectExpr("*", "7 AS score")
    assert [(r.lang_pred, r.score) for r in language.identify(odd, net).collect()] == [("und", 0.0)] * 3
    assert language.learn(docs.limit(0)) is None
    assert language.identify(odd, None).count() == 3


# All credentials here are made up for the tests.
RANDOM = "q7Zp2LxV9bTn4KdR8sWm3YcF"


@pytest.mark.parametrize("text, spans", [
    (None, ""), ("", ""), ("token: short", ""),
    ("é token = \"abcdefghijkl\"", "assign:2:23"),
    ("API_KEY:abc-def_ghi.jk=", "assign:0:23"),
    ("token: secret: abcdefghijklmnop", ""),          # the first match takes the second word
    ("AKIA" + "Z9" * 7 + " AKIA" + "Z" * 13, "access:0:18"),
    ("x" + "0123456789abcdef" + "x 0123456789abcde", "hex:1:17"),
    (f"see {RANDOM}.", f"entropy:4:{4 + len(RANDOM)}"),
    (f"secret={RANDOM}", f"assign:0:{7 + len(RANDOM)}"),
    ("internationalizationally 2024-01-01-2024-01-01-00 123e4567-e89b-12d3-a456-4266AAAA4000", ""),
    ("path/to2/some-long/folder-name9", ""),
    ("internationalization2024 Monthly-Report_for2024-Final3", ""),
])
def test_secret_spans(spark, text, spans):
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], DOCS)).select(
        secret_scan.spell("secret_spans").alias("spans")).first()
    assert row.spans == spans


def test_random_keys_are_found(spark):
    rng = np.random.default_rng(6)
    small = list("abcdefghijklmnopqrstuvwxyz0123456789")
    for symbols in small, small + list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        keys = ["".join(rng.choice(symbols, 20)) for _ in range(500)]        # made up for the test
        keys = [key for key in keys if any(map(str.isdigit, key))]
        docs = spark.createDataFrame(list(enumerate(keys)), DOCS)
        found = secret_scan.find_secrets(docs).filter("size(secret_spans) > 0").count()
        assert found >= 0.97 * len(keys)


def test_peak_entropy_is_the_best_window(spark):
    text = "aaaaabcdabcdabca0Z-/+="
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(secret_scan.peak_entropy(df.t, 8)).first()[0]

    def entropy(s):
        p = np.array([s.count(c) for c in set(s)]) / len(s)
        return -(p * np.log2(p)).sum()

    assert got == pytest.approx(max(entropy(text[i:i + 8]) for i in range(len(text) - 7)))


def test_long_strings_take_time_in_proportion(spark):
    rng = np.random.default_rng(9)
    image = "".join(rng.choice(list(secret_scan.SYMBOLS[:64]), 300_000))        # made up for the test
    texts = [image, "a1-" * 100_000, "/ab" * 100_000, "0" * 300_000 + "/", "AKIA" + "Q7" * 8 + " ", f"{'0a' * 8} " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    started = time.monotonic()
    found = {r.doc_id: r.secret_spans for r in secret_scan.find_secrets(docs).select("doc_id", "secret_spans").collect()}
    assert time.monotonic() - started < 60
    assert [(s.start, s.end) for s in found[0]] == [(0, 300_000)] and not found[1] and not found[2]
    assert [(s.start, s.end) for s in found[5]] == [(17 * i, 17 * i + 16) for i in range(20_000)]


def test_fixed_forms_as_a_plain_scan_finds_them(spark, sf01):
    forms = [re.compile(p) for p in (secret_scan.ASSIGN, r"AKIA[A-Z0-9]+", r"[0-9a-f]+")]
    least = [lambda m: len(m[2]) >= 12, lambda m: len(m[0]) >= 18, lambda m: len(m[0]) >= 16]
    rows = secret_scan.find_secrets(spark.read.parquet(f"{sf01}/documents.parquet")).select("text", "secret_spans").collect()
    for row in rows:
        want = sorted((m.start(), k, m.end()) for k, form in enumerate(forms) for m in form.finditer(row.text or "") if least[k](m))
        assert [tuple(s) for s in row.secret_spans if s["rank"] < 3] == want
    assert sum(len(r.secret_spans) for r in rows) > 20


def test_redaction_keeps_the_rest(spark):
    rows = [(1, f"a {RANDOM} é AKIA{'Q7' * 8} z"), (2, None), (3, "plain")]
    got = secret_scan.redact(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.text for r in got] == ["a [secret] é [secret] z", None, "plain"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_best_segmentation_of_all(model):
    codec = pieces.PieceCodec(model)
    ids = {text: i for i, text in codec.texts.items()}
    for word in ("▁nation", "▁therein", "ations", "▁über"):
        best = -np.inf
        for n in range(len(word)):
            for cuts in combinations(range(1, len(word)), n):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                if all(p in ids for p in parts):
                    best = max(best, sum(codec.scores[ids[p]] for p in parts))
        assert sum(codec.scores[i] for i in codec.best_path(word)) == pytest.approx(best)


def test_no_piece_goes_over_from_one_run_to_another():
    assert pieces.character_runs(["ab", "cd", "x", "da", ",.", "--"]) == ["abcd", ",.", "-"]


def test_pieces_round_trip(spark, model):
    texts = ["Hello  world\n", "漢字 \U0001f600 ͸x", "a" * 5000, "", None, " lead and tail "]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == texts
    assert all(r.exact for r in got if r.text is not None)


def test_exact_is_read_from_the_ids(model):
    codec = pieces.PieceCodec(model)
    text = codec.model.normalize("hello")
    assert codec.encode_normalised(text)[1]
    unit = codec.units.findall(text)[0]
    codec.paths[unit] = codec.paths[unit] * 2
    assert not codec.encode_normalised(text)[1]


def test_token_files_over_block_edges(spark, tmp_path):
    files = {"a": [3, 4, 0, 0, 5, 6, 7, 8, 9, 1, 2, 0], "b": [1, 0, 2, 2, 2, 2, 2], "c": [], "d": [0]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.bin")
    got = token_counts.count_tokens(spark, f"file://{tmp_path}", 0, block_tokens=3).collect()
    rows = sorted((r.file[-5], r.doc_no, r.first_token, r.n_tokens, r.closed) for r in got)
    assert rows == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True),
                    ("b", 0, 0, 1, True), ("b", 1, 2, 5, False), ("d", 0, 0, 0, True)]


def test_packing_places_every_byte_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "x" * int(rng.integers(0, 60)) + str(i % 9), f"s{i % 5}" if i % 4 else None) for i in range(300)]
    rows += [(900, None, "s1"), (901, "", "s1"), (902, "é" * 130, "s2"), (902, "é" * 130, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = packing.pack(docs, capacity=100).toPandas()
    size = lambda t: len((t or "").encode())
    assert got["length"].sum() == sum(size(t) for _, t, _ in rows)
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    for _, bin_ in got.groupby("sequence_id"):
        bin_ = bin_.sort_values("sequence_offset")
        assert (bin_["sequence_offset"].to_numpy() == np.r_[0, bin_["length"].cumsum()[:-1]]).all()
        assert bin_["length"].sum() <= 100
        sources = [source[i] for i in bin_["doc_id"] if source[i]]
        assert len(sources) == len(set(sources))
        assert len({text[i] for i in bin_["doc_id"]}) == len(bin_)
    assert packing.pack(docs.limit(0)).count() == 0


def test_large_ids_beside_a_null(spark):
    rows = [(2 ** 60 + 1, "a", "x"), (None, "b", "y"), (2 ** 60 + 3, "c", None)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}


def test_near_copies_are_packed_apart(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "a"), (2, text + " ", "b"), (3, text.replace("word59", "end"), "c"), (3, "another text", "d")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    assert len(got) == 4 and len({r.sequence_id for r in got}) == 3


@pytest.mark.parametrize("work", [lambda docs: language.identify(docs, None), near_dedup.near_copies])
def test_python_tasks_get_few_texts_at_a_time(spark, work):
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, "10000")
    work(spark.createDataFrame([(1, "some words of a text")], "doc_id long, text string"))
    sizes = F.pandas_udf(lambda ids: ids * 0 + len(ids), "long")
    assert spark.range(0, 5000, 1, 1).select(sizes("id").alias("n")).agg(F.max("n")).first()[0] <= 1000
    spark.conf.set(rows, before)
