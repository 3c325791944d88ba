import random

import numpy as np
import pyarrow as pa

from funnelkit.llm.toxicity import fit, held_out, score_toxicity, train


def texts(n, rude, seed):
    # Made-up texts: plain words, and a few mild insults in the rude ones.
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(200)]
    return [
        " ".join(rng.choice(("clown", "Idiot,", "loser.")) if rude and rng.random() < 0.1 else rng.choice(plain) for _ in range(60))
        for _ in range(n)
    ]


def test_learns_from_positive_and_unlabelled_texts():
    hidden = pa.array(texts(60, True, 2) + texts(540, False, 3))  # unlabelled: a tenth is rude
    model = train(pa.array(texts(200, True, 1)), hidden, prior=0.1)
    rude, plain = model.score(pa.array(texts(200, True, 4))), model.score(pa.array(texts(200, False, 5)))
    assert (rude >= 0.5).mean() > 0.95 and (plain < 0.5).mean() > 0.95


def test_no_examples_gives_the_prior():
    model = train(pa.array([], pa.string()), pa.array(["a"]), prior=0.2)
    assert np.allclose(model.score(pa.array(["", "a b"])), 0.2)


def test_scores_every_row_and_ignores_held_out_labels(spark):
    rows = list(enumerate(texts(80, True, 6) + texts(300, False, 7))) + [(1000, None), (1001, ""), (None, "clown"), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(380)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    flipped = labels.withColumn("toxic", held_out().cast("int") * 1 + (~held_out()).cast("int") * labels["toxic"])
    model, other = fit(docs, labels), fit(docs, flipped)
    assert np.array_equal(model.weights, other.weights)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert score_toxicity(docs.limit(0), model).count() == 0
