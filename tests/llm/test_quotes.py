import random

from crustline.llm import quotes


def test_threads_are_rebuilt_from_quotes(spark):
    # Made-up mails: a thread with nested quotes, a cut quote, a second answer and odd ones.
    mails = [
        (1, "a", "Shall we meet?\nAt noon."),
        (2, "b", "Yes.\nOn Monday, a wrote:\n> Shall we meet?\n> At noon."),
        (3, "a", "Good.\n> Yes.\n>> Shall we meet?\n> > At  NOON."),
        (4, "c", "Me too.\n> Good."),
        (5, "d", "No.\n> Shall we meet?\n> At noon."),
        (6, "e", "> words nobody wrote\nHm."),
        (7, "f", None),
        (8, "f", ""),
        (9, "a", "Shall we meet?\nAt noon."),
        (10, "g", "> > > "),
    ]
    messages = spark.createDataFrame(mails, "message_id long, role string, text string")
    rows = {r.message_id: (r.thread_id, r.depth, r.parent_id, r.text) for r in quotes.link_quotes(messages.union(messages)).collect()}
    assert rows == {
        1: (1, 0, None, "Shall we meet?\nAt noon."),
        2: (1, 1, 1, "Yes."),
        3: (1, 2, 2, "Good."),
        4: (1, 3, 3, "Me too."),
        5: (1, 1, 1, "No."),
        6: (6, 0, None, "Hm."),
        7: (7, 0, None, ""),
        8: (8, 0, None, ""),
        9: (9, 0, None, "Shall we meet?\nAt noon."),
        10: (10, 0, None, ""),
    }


def test_parts_and_several_passages_find_their_messages(spark):
    # Made-up mails: quotes of a part, of two messages, and of a text that an older thread has too.
    mails = [
        (1, "Yes."),
        (2, "Shall we meet at noon? The room is free.\nBring the plans."),
        (3, "Yes.\nOn Monday, a wrote:\n> Shall we meet at noon? The room is free.\n> Bring the plans."),
        (4, "Fine.\n> Yes.\n> On Monday, a wrote:\n>> Shall we meet at noon? The room is free.\n>> Bring the plans."),
        (5, "Which room?\n> The room is free."),
        (6, "> Which room?\nThe large one.\n> Fine.\nGood."),
        (7, "> bring the\nWhich?\n> plans nobody made\nNone."),
    ]
    rows = quotes.link_quotes(spark.createDataFrame([(i, "a", t) for i, t in mails], "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.thread_id, r.parent_id) for r in rows} == {
        1: (1, None), 2: (2, None), 3: (2, 2), 4: (2, 3), 5: (2, 2), 6: (2, 5), 7: (2, 2),
    }


def test_equal_openings_stay_apart(spark):
    # Made-up mails: two conversations that open alike, an answer that fits both, and rows without a number.
    mails = [(1, "Hi"), (2, "Hello A\n> Hi"), (3, "Hi"), (4, "Hello B\n> Hi"), (5, "How are you?\n> Hello A\n>> Hi"), (None, "Hi"), (None, "Lost\n> Hi")]
    rows = quotes.link_quotes(spark.createDataFrame([(i, "a", t) for i, t in mails], "message_id long, role string, text string")).collect()
    assert {r.message_id: (r.thread_id, r.parent_id, r.n_candidates) for r in rows if r.message_id} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (3, None, 0), 4: (3, 3, 2), 5: (1, 2, 1),
    }
    assert sorted((r.text, r.thread_id, r.depth) for r in rows if r.message_id is None) == [("Hi", None, 0), ("Lost", None, 0)]


def test_shared_passages_match_a_plain_search(spark):
    # Made-up mails that say and quote few different things, so that most quotes fit many messages.
    rng = random.Random(3)
    said = [rng.choice(["yes", "no", "perhaps", "at noon"]) for _ in range(600)]
    quoted = [rng.choice([None, "yes", "no", "perhaps", "at noon", "never said"]) for _ in said]
    mails = [(i, "a", text + (f"\n> {quote}" if quote else "")) for i, (text, quote) in enumerate(zip(said, quoted))]
    rows = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()
    fits = [[j for j in range(i) if said[j] == quote] for i, quote in enumerate(quoted)]
    assert {r.message_id: (r.parent_id, r.n_candidates) for r in rows} == {i: (max(x, default=None), len(x)) for i, x in enumerate(fits)}


def test_long_thread_keeps_its_order(spark):
    # A made-up thread of 70 mails, each quoting the one before.
    mails = [(i, "a", f"mail {i}" + (f"\n> mail {i - 1}" if i else "")) for i in range(70)]
    rows = quotes.link_quotes(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()
    assert sorted((r.message_id, r.thread_id, r.depth) for r in rows) == [(i, 0, i) for i in range(70)]


def test_empty_table(spark):
    assert quotes.link_quotes(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0
