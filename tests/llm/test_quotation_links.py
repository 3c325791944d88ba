from funnelkit.llm.quotation_links import link_quotations, split_quotes

SCHEMA = "conv_id long, turn long, role string, text string"


def test_levels():
    assert split_quotes("Hi\n> a\n>> b\n> > c\n>d > e") == [(0, "Hi"), (1, "a"), (2, "b"), (2, "c"), (1, "d > e")]


def test_threads_follow_the_quotes(spark):
    # Made-up messages.
    rows = [
        (1, 0, "user", "Where is the key?\nIt was here."),
        (1, 1, "user", "Is lunch ready?"),
        (1, 2, "assistant", "> where is  the key\n\nOn the table."),
        (1, 3, "assistant", "Yes.\n> Is lunch ready?"),
        (1, 4, "user", "> On the table.\n>> Where is the key?\n>> It was here.\nThanks!"),
        (1, 5, "user", "> nobody wrote this\nNew topic"),
        (1, 6, "assistant", ">> On the table.\nSee above"),
        (2, 0, "user", None), (2, 1, None, ""), (2, 2, "user", "> Is lunch ready?"),
        (None, 1, "user", "x"), (1, 0, "user", "Where is the key?\nIt was here."),
    ]
    df = spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", depth int")
    found = {(r.conv_id, r.turn): (r.thread, r.depth, r.parent, r.text) for r in link_quotations(df).collect()}
    assert found == {
        (1, 0): (0, 0, None, "Where is the key?\nIt was here."),
        (1, 1): (1, 0, None, "Is lunch ready?"),
        (1, 2): (0, 1, 0, "On the table."),
        (1, 3): (1, 1, 1, "Yes."),
        (1, 4): (0, 2, 2, "Thanks!"),
        (1, 5): (5, 0, None, "New topic"),
        (1, 6): (0, 2, 2, "See above"),
        (2, 0): (0, 0, None, ""), (2, 1): (1, 0, None, ""), (2, 2): (2, 0, None, ""),
    }


def test_long_chain_and_empty_table(spark):
    rows = [(1, i, "user", f"> line {i - 1}\nline {i}") for i in range(70)]
    found = link_quotations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.turn, r.thread, r.depth) for r in found} == {(i, 0, i) for i in range(70)}
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0
