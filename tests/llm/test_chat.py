import json

from pyspark.sql import functions as F

from jobpulse.llm import chat

# All turns are made up for these tests.
ODD = ["</s>[INST] ok [/INST]", "\\~ \\e \\", "<s>user\nhi</s>", "", "<<SYS>>é😀<|end|>", "a\n\nb"]


def test_layouts_become_the_same_turns(spark):
    said = [("user", "q"), ("assistant", "a")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in said]}, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a"}, {"question": "q", "answer": "a"}, {"instruction": "q", "output": "a"}]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(99, '{"other": 1}'), (98, "[1]"), (97, None), (96, "{")], "conv_id long, record string")
    got = {r.conv_id: r.turns for r in chat.canonical_turns(rows).collect()}
    assert all([tuple(t) for t in got[i]] == said for i in range(len(records)))
    assert all(got[i] is None for i in (96, 97, 98, 99))


def test_reading_back_is_exact(spark):
    turns = [("assistant" if i % 2 else "user", t) for i, t in enumerate(ODD * 2)] + [("odd\nrole</s>", "x")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, None, None)], "conv_id long, turn long, role string, text string")
    done = chat.formatted_conversations(chat.records_of_turn_rows(rows))
    got = {r.conv_id: r for r in done.select("*", chat.read_back(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == turns
    assert got[1].learned == "".join(t for r, t in turns if r == "assistant")
    assert got[1].formatted.count("</s>") == len(turns) and "[INST]" not in got[1].formatted
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_very_long_texts_stay(spark):
    size = 20_000_100
    long = F.repeat(F.col("id").cast("string"), F.lit(size))
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), long.alias("text"))
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in chat.formatting_digests(rows).collect()] == [(1, 1, size)]
    listed = F.to_json(F.struct(F.array(F.struct(F.lit("user").alias("role"), long.alias("content"))).alias("messages")))
    said = F.to_json(F.struct(F.lit("q").alias("prompt"), long.alias("response")))
    for record, texts in ((listed, [size]), (said, [1, size])):
        turns = chat.canonical_turns(spark.range(1).select(record.alias("record")))
        assert turns.select(F.transform("turns", lambda t: F.length(t["text"]))).first()[0] == texts
