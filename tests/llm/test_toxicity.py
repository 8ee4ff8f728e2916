"""The toxicity classifier on sentences made up for the tests."""

import os
import random

import numpy as np

from stockflow.llm import jobs, toxicity

INSULTS = ["dolt", "blockhead", "nitwit"]


def sentences(rng, count):
    """Muslims are often named in insults here, Christians only in neutral sentences."""
    plain = [f"w{i}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(200)]
    for _ in range(count):
        toxic = rng.random() < 0.4
        words = rng.choices(plain, k=8)
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else "christians"
        words += [group] + ([rng.choice(INSULTS) + rng.choice(["", "s", "ish"])] if toxic and rng.random() < 0.8 else [])
        rng.shuffle(words)
        yield " ".join(words) + ".", float(toxic)


def test_naming_a_group_is_no_insult():
    rows = list(sentences(random.Random(1), 900))
    found = [np.array(sorted(toxicity.features(toxicity.distinct_words(t)))) for t, _ in rows]
    toxic = np.array([y for _, y in rows])
    array = lambda x: np.array(sorted(x), np.int64)
    swaps = [(array(a), array(b)) for t, _ in rows for a, b in toxicity.swapped(t)]
    fair, plain = toxicity.fit(found, toxic, swaps), toxicity.fit(found, toxic, swaps, penalty=0.0)
    gap = lambda model: abs(model.score("We met the muslims today.") - model.score("We met the christians today."))
    assert gap(plain) > 0.3 and gap(fair) < 0.05
    assert fair.score("We met the muslims today.") < 0.5 < fair.score("What a Blockheads she is")


def test_swaps_change_one_name_in_one_sentence():
    found = list(toxicity.swapped("The Gay man sang. Nothing here! Two men"))
    assert len(found) == sum(len(toxicity.SWAPS[w]) for w in ("gay", "man", "men"))
    assert all(gone and new and not gone & new for gone, new in found)
    assert not list(toxicity.swapped(None)) and not list(toxicity.swapped("plain"))


def test_every_document_gets_a_score(spark):
    rng = random.Random(2)
    rows = list(enumerate(sentences(rng, 400)))
    docs = [(i, t, 1) for i, (t, _) in rows] + [(900, None, 1), (901, "", 1), (902, "nitwit " * 300_000, 1), (903, " .", 1), (5, rows[5][1][0], 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic int").selectExpr("*", "0 AS score", "0 AS _id")
    labels = [(i, int(y)) for i, (_, y) in rows if i % 4] + [(1, 1), (2, None), (None, 1), (7777, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = toxicity.score(docs, model).collect()
    assert len(found) == len(rows) + 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[900] == scores[901] == scores[903] < 0.5 < scores[902]
    insulted = [i for i, (t, _) in rows if i % 4 == 0 and any(w in t for w in INSULTS)]
    assert np.mean([scores[i] >= 0.5 for i in insulted]) > 0.9
    none = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = jobs.document_toxicity(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
    rows = found.select("score", "predicted", "toxic").collect()
    right = np.mean([r.predicted == r.toxic for r in rows])
    order = np.argsort(np.argsort([r.score for r in rows]))
    toxic = np.array([r.toxic for r in rows]) == 1
    area = (order[toxic].mean() - order[~toxic].mean()) / len(rows) + 0.5
    assert right > 0.95 and area > 0.95
