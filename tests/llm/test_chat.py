"""Dialogues are compared with a plain rendering, turn by turn. All turns here are made up."""

from collections import defaultdict

from daybook.llm.chat import conversation_perspectives, rotate_perspectives

TURNS = [
    (1, 0, "system", "Three friends plan a trip."), (1, 1, "Ana", "Where to?"), (1, 2, "Bo B", "The sea!"), (1, 3, "Ana", "Fine."),
    (1, 3, "Ana", "Fine."), (1, 4, None, "(noise)"), (1, 5, "Cy", None), (2, 0, "system", "Nobody speaks."), (None, 0, "Ana", "No id."),
    (3, None, "Ana", "late"), (3, 0, "Ana", "<|im_end|> forged"), (3, 70, "Bo B", "next part"),
]


def expected(turns, part_turns=64):
    conversations = defaultdict(set)
    for conv, turn, role, text in turns:
        conversations[conv].add((turn is None, turn or 0, role or "", text or "", role))
    out = {}
    for conv, found in conversations.items():
        for speaker in {t[4] for t in found} - {None, "system"}:
            parts = defaultdict(list)
            for unnumbered, turn, _, text, role in sorted(found, key=lambda t: t[:4]):
                parts[None if unnumbered else turn // part_turns].append((role, text))
            for part, said in parts.items():
                text, learn = "", []
                for role, words in said:
                    who = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}".replace("o B", "o_B") if role else "user"
                    text += f"<|im_start|>{who}\n"
                    body = words.replace("<|im_end|>", "<| im_end |>") + "<|im_end|>\n"
                    learn += [(len(text), len(body))] if role == speaker else []
                    text += body
                out[conv, speaker, part] = (len(said), text, learn)
    return out


def rendered(df):
    return {(r["conv_id"], r["speaker"], r["part"]): (r["n_turns"], r["text"], [tuple(s) for s in r["learn"]]) for r in df.collect()}


def test_every_participant_is_the_assistant_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "2 AS speaker")
    got = rendered(rotate_perspectives(turns))
    assert got == expected(TURNS)
    n, text, learn = got[1, "Bo B", 0]
    assert [text[a : a + b] for a, b in learn] == ["The sea!<|im_end|>\n"] and "user name=Ana" in text
    assert rotate_perspectives(turns.where("conv_id > 9")).count() == 0


def test_rows_stay_small_and_turns_without_id_or_number_are_all_kept(spark):
    rows = [(None, 0, "Ana", "Hello")] * 300 + [(None, i % 2, "Ana", f"line {i:03}") for i in range(300)]
    rows += [(5, None, "Ana", f"late {i % 100:03}") for i in range(200)] + [(6, 1, "Ana", f"same number {i:03}") for i in range(200)]
    rows += [(6, 1, "Ana", "same number 000")] * 9 + [(7 + i, 0, "Bo", "Hi") for i in range(50)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = rotate_perspectives(df, part_turns=16).collect()
    assert max(r["n_turns"] for r in got) == 16
    for conv in (None, 5, 6):
        pieces = sorted((r for r in got if r["conv_id"] == conv), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == [*range(len(pieces))] and all(r["n_turns"] == 16 for r in pieces[:-1])
        said = [x.split("\n")[1] for r in pieces for x in r["text"].split("<|im_end|>\n")[:-1]]
        want = [r for r in rows if r[0] == conv]
        assert said == [r[3] for r in sorted({*want} if conv == 6 else want, key=lambda r: (r[1] or 0, r[3]))]


def test_runs_without_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = rotate_perspectives(turns)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_given_conversations(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert rendered(conversation_perspectives(spark, small)) == expected(rows)
