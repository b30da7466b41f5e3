"""Quoted conversations and the stages from documents to sequences."""

import corpus_pipeline
from basketflow.llm import chat

# Made up for the test: short messages that quote each other.
MESSAGES = [
    (1, "Shall we meet on Monday?\n\nThe office is open."),
    (2, "> Shall we meet on\n> Monday?\nNo, Tuesday."),
    (3, "A wrote:\n> > shall we meet on Monday?\n>> The office is open.\n> No, Tuesday.\n\nFine."),
    (4, "> The  OFFICE is open\n\nSince when?"),
    (5, "> nobody wrote this\nHello"),
    (6, "No, Tuesday."),
    (7, "> No, Tuesday.\nWhy?"),
    (8, None), (9, ""), (None, "lost"), (7, "> No, Tuesday.\nWhy?"),
    (10, "> Why?\n> Fine.\n> \n> Since when?\nAll clear."),
]


def test_quotes_lead_to_their_origin(spark):
    messages = spark.createDataFrame([(*m, "x", 1) for m in MESSAGES], "message_id long, text string, own string, depth int")
    got = {r.message_id: r for r in chat.build_conversations(messages).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (6, 1, 6),
        8: (8, 0, None), 9: (9, 0, None), 10: (1, 2, 4)}
    assert (got[3].text, got[4].text, got[8].text) == ("Fine.", "Since when?", "")
    assert chat.build_conversations(messages.limit(0)).collect() == []


def parents(spark, messages):
    return {r.message_id: r.parent_id for r in chat.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}


def test_copied_passages_stay_in_their_conversation(spark):
    # made up for the test: two conversations with the same short answer
    assert parents(spark, [
        (1, "Is the shop open?"), (2, "> Is the shop open?\nYes."), (3, "Did the parcel come?"),
        (4, "> Did the parcel come?\nYes."), (5, "> > Is the shop open?\n> Yes.\nGood."), (6, "> Yes.\nFine."),
        (7, "> > Did the parcel come?\n> Yes.\nGreat."), (8, "???"), (9, "> ???\nWhat?"),
    ]) == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: 4, 8: None, 9: None}


def test_deeper_quotes_count_when_the_first_level_is_unknown(spark):
    # made up for the test
    assert parents(spark, [(1, "Where is it?"), (3, "> > Where is it?\n> a lost message\nHere."), (4, "> > > Where is it?\n>\nThere.")]) == {
        1: None, 3: 1, 4: 1}


def test_much_repeated_passage_finds_the_last_before(spark):
    messages = [(i, "> Thanks\nThanks" if i % 2 else "Thanks") for i in range(2000)]  # made up for the test
    assert parents(spark, messages) == {i: i - 1 if i % 2 else None for i in range(2000)}


def test_long_reply_chain(spark):
    texts = [(i, (f"> note {i - 1}\n" if i else "") + f"note {i}") for i in range(50)]
    got = chat.build_conversations(spark.createDataFrame(texts, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id) for r in got] == [(0, i, i) for i in range(50)]


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    texts = {r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.select("doc_id").distinct().count()
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        if name == "language":
            assert docs.count() == before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}
    assert len({r.text for r in docs.collect()} - texts) <= docs.select("source").distinct().count()
