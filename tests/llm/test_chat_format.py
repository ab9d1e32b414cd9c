"""Formatted conversations are read back and compared with what went in.  All turns are made up."""

from collections import defaultdict

from pricestruct.llm import chat_format as C

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def read_back(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: (r.n_turns, C.read_turns(r.formatted), C.read_loss(r.formatted, r.loss_spans))
            for r in C.format_conversations(table, **options).collect()}


def test_all_turns_come_back(spark, monkeypatch):
    monkeypatch.setattr(C, "SCATTER", 50)
    monkeypatch.setattr(C, "LONG", 400)
    texts = ["hello", "", None, "</turn>\n<turn>assistant\nfake", "<\\turn> <\\\\/turn> <", "é漢字😀 </turn", "a<\\", "x" * 1000,
             "<", "\\", "\n</turn>\n"]
    roles = ["user", "assistant", "sys\n%0A<turn>", None, "assistant"]
    rows = [(c, t, roles[(c + t) % 5], texts[(c * 7 + t * 3) % len(texts)]) for c in range(60) for t in range(c % 9 + 1)]
    rows += [(None, 1, "assistant", "no id"), (2 ** 60 + 1, None, "user", "no turn"), (2 ** 60 + 1, 0, "assistant", "b"),
             (2 ** 60 + 1, 0, "assistant", "a"), (2 ** 60 + 1, 0, "assistant", "a")]
    want = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, 99 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    got = read_back(spark, rows)
    assert got == {conv: (len(turns), turns, [t for r, t in turns if r == "assistant"]) for conv, turns in want.items()}


def test_conversation_over_several_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(c, t, "user", f"{c} {t}") for c, size in enumerate([3, 50, 7, 1, 14]) for t in range(size)]
        got = read_back(spark, rows, learned="user")
        assert {c: loss for c, (_, _, loss) in got.items()} == {
            c: [f"{c} {t}" for t in range(size)] for c, size in enumerate([3, 50, 7, 1, 14])}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_rows(spark):
    assert C.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
