"""Nearest neighbours against brute force; chat formatting as an exact round trip."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm import chat, nearest


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(random.normal(size=(300, 8)))]
    vectors += [(i, vectors[5][1]) for i in range(300, 330)]  # ties
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    got = {}
    for r in nearest.nearest_neighbours(table.where("vec_id % 5 = 0 or vec_id > 900"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    want = {q: [(i, round(d, 9)) for d, i in sorted((float(np.linalg.norm(np.subtract(v, x))), i) for i, v in vectors if i != q)[:10]]
            for q, x in vectors if q % 5 == 0}
    assert got == want
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0


def test_repeated_rows_count_once(spark):
    random = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(100, 8)))]
    once, often = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, rows * 4))
    want = nearest.nearest_neighbours(once, once).collect()
    assert len(want) == 1000
    for table in (often, often.coalesce(1)):
        assert sorted(nearest.nearest_neighbours(table, table).collect()) == sorted(want)


def test_query_tiles_are_not_copied_for_each_candidate_tile(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = nearest.nearest_neighbours(table, table)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "explode" not in plan


# Invented records in several layouts, some quoting control strings.
RECORDS = {
    '{"prompt": "a", "completion": "b<|end|>"}': [("user", "a"), ("assistant", "b<|end|>")],
    '{"instruction": "i", "input": "x", "output": "[INST]"}': [("user", "i\n\nx"), ("assistant", "[INST]")],
    '{"instruction": "i", "input": null, "output": null}': [("user", "i"), ("assistant", "")],
    r'{"conversations": [{"from": "human", "value": "<\\|"}, {"from": "gpt", "value": "</s><<SYS>>"}]}': [("user", "<\\|"), ("assistant", "</s><<SYS>>")],
    '{"messages": [{"role": "<|turn|>", "content": "<"}]}': [("<|turn|>", "<")],
    '{"other": 1}': None, "no json": None,
}


def test_layouts_and_round_trip(spark):
    records = spark.createDataFrame([(r, 1) for r in RECORDS] + [(None, 1)], "record string, loss int")
    formatted = chat.format_turns(chat.canonical_turns(records))
    for r in formatted.withColumns({"back": chat.read_turns(F.col("formatted")), "learned": chat.learned_text("formatted", "loss")}).collect():
        turns = RECORDS.get(r.record)
        assert (r.back and [tuple(t) for t in r.back]) == turns
        assert r.learned == (None if turns is None else "".join(text for role, text in turns if role == "assistant"))


def test_rows_by_turn(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (1, 0, "user", "q"), (2, None, None, "x")]
    digests = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in digests} == {1: (3, 0), 2: (1, 0)}


def test_very_long_conversation(spark):
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.explode(F.array(*[F.struct(F.lit(i).alias("turn"), F.lit(role).alias("role"), text.alias("text"))
        for i, (role, text) in enumerate([("user", F.lit("q")), ("assistant", F.repeat(F.lit("[INST]x"), 3_000_000))])])).alias("t")).select("conv_id", "t.*")
    r = chat.conversation_digests(rows).first()
    assert (r.n_turns, r.loss_chars) == (2, 21_000_000)
