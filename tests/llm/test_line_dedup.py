import hashlib
import random
import re

from funnelkit.llm.line_dedup import LineRuns, drop_repeated_lines

LONG = "This line is long enough to be compared between documents"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(docs):
    def key(line):
        return re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).translate(FOLD)

    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc)
    result = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or doc == max(holders[key(x)])]
        result[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def run(spark, docs, **options):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = drop_repeated_lines(df, **options).collect()
    return {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows}


def test_equals_plain_version(spark):
    rng = random.Random(3)
    pool = [f"{LONG} number {i}" for i in range(12)] + ["short", "", "É" + LONG, "é" + LONG, "x" * 40, "x" * 39]
    decorate = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: x + " "]
    docs = [(i, "\n".join(rng.choice(decorate)(rng.choice(pool)) for _ in range(rng.randrange(8)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n" * 5), (103, (LONG + "\n") * 3000)]
    assert run(spark, docs) == by_hand(docs)
    assert run(spark, docs, batches=1) == run(spark, docs, batches=9, fan_out=3)


def test_empty_table_and_clashing_columns(spark):
    assert run(spark, []) == {}
    docs = spark.createDataFrame([(i, LONG, "own", i) for i in range(5)], "doc_id long, text string, n_lines string, line_hash int")
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(5)] == ["", "", "", "", LONG]
    assert [rows[i].line_hash for i in range(5)] == list(range(5)) and rows[0].n_lines == 1


def test_rows_of_one_document_count_once(spark):
    assert {v[1] for v in run(spark, [(1, LONG)] * 3 + [(2, LONG), (3, LONG), (4, LONG)]).values()} == {0}


def test_runs_hold_each_hash_once(spark):
    runs = LineRuns(spark, fan_out=2)
    for batch in ([1, 2, 3], [2, 3, 4], [5], [1, 5, 6]):
        rows = [(h, h, 10 - batch[0]) for h in batch]
        runs.add(spark.createDataFrame(rows, "line_hash long, line_check long, keeper long"))
    assert sorted(r.line_hash for r in runs.rows().collect()) == [1, 2, 3, 4, 5, 6]
    assert sum(map(len, runs.levels)) == 1
