"""Operations on conversations, vectors and source trees; all rows are made up for the tests."""

import numpy as np
import pytest

from stockflow.llm import chat, embeddings, jobs, licenses, search

EVENTS = "conv_id long, seq long, position long, kind string, role string, text string"


def formatted(spark, events):
    frame = chat.format_conversations(spark.createDataFrame(events, EVENTS))
    rows = frame.select("conv_id", chat.turns_of(frame["formatted"]).alias("turns"),
                        chat.learned_text(frame["formatted"], frame["learned"]).alias("learned")).collect()
    return {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows}


def test_deltas_edits_and_regenerations_fold_into_messages(spark):
    log = [(1, 1, 0, "message", "user", "hi"), (1, 2, 1, "delta", "assistant", "he"),
           (1, 3, 1, "delta", "assistant", "llo"), (1, 4, 2, "message", "user", "more"),
           (1, 5, 1, "regenerate", "assistant", None), (1, 6, 1, "delta", "assistant", "good "),
           (1, 7, 1, "delta", "assistant", "day"), (2, 1, 0, "message", "user", "old"),
           (2, 2, 1, "message", "assistant", "answer"), (2, 3, 0, "edit", "user", "new")]
    assert formatted(spark, log) == {1: ([("user", "hi"), ("assistant", "good day")], "good day"),
                                     2: ([("user", "new")], "")}


def test_control_strings_in_texts_come_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nx", "<\\|", "<\\\\||>", "<", "|", "", None, "a\n\nb", "\\n"]
    log = [(i, j, j, "message", role, text) for i, text in enumerate(texts)
           for j, role in enumerate(["user\\n\n<|", None, "assistant"])]
    for i, (turns, learned) in formatted(spark, log).items():
        assert turns == [("user\\n\n<|", texts[i] or ""), ("", texts[i] or ""), ("assistant", texts[i] or "")]
        assert learned == (texts[i] or "")
    assert formatted(spark, []) == {}


def test_repeated_turns_stay(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "b"), (None, 1, None, None)]
    frame = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.n_turns for r in frame.collect()} == {1: 3, None: 1}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + rng.normal(size=8) * 0.25).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[7][1], 1) for i in range(20)]  # copies
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, [1.0, None] * 4, 1), (503, [float("nan")] * 8, 1),
             (504, rows[7][1], None), (505, [1.0, 2.0], 1), (506, [1.0, 2.0], 1), (507, [], 1),
             (508, [float("inf")] * 8, 0), (509, [1e300] * 8, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


@pytest.mark.parametrize("cell_rows, block_rows", [(20_000, 4096), (40, 16)])
def test_vector_links_equal_a_comparison_of_all_pairs(vectors, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embeddings, "ROWS_PER_CELL", cell_rows)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rows = [r for r in vectors.collect() if r.embedding and None not in r.embedding and r.label is not None
            and np.isfinite(r.embedding).all() and any(r.embedding)]
    unit = {r.vec_id: np.array(r.embedding) / max(r.embedding, key=abs) for r in rows}
    unit = {i: v * np.sign(rows[n].embedding[int(np.abs(rows[n].embedding).argmax())]) / np.linalg.norm(v)
            for n, (i, v) in enumerate(unit.items())}
    near = {a.vec_id: [b.vec_id for b in rows if b.label == a.label and len(b.embedding) == len(a.embedding)
                       and unit[a.vec_id] @ unit[b.vec_id] >= 0.93] for a in rows}
    group = {r.vec_id: r.vec_id for r in vectors.collect()}
    for _ in range(len(near)):
        before = dict(group)
        for a, others in near.items():
            group[a] = min(group[b] for b in others)
        if group == before:
            break
    found = {r.vec_id: r for r in embeddings.near_duplicates(vectors).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near.get(i, [i])) - 1 for i in group}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_top_k_equals_full_sorting(vectors, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 50)
    usual = vectors.where("vec_id < 509")
    rows = [(r.vec_id, [int(np.floor(256 * x)) for x in r.embedding]) for r in usual.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    want = set()
    for q, v in rows:
        if q % 50 == 5 or q % 100 == 7:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    found = search.top_k(usual, usual.where("vec_id % 50 = 5 OR vec_id % 100 = 7"))
    assert {tuple(r) for r in found.collect()} == want
    assert search.top_k(usual.limit(0), usual.limit(0)).count() == 0


def test_search_sends_no_more_sampled_vectors_from_more_tasks(spark, monkeypatch):
    sent = []
    to_pandas = type(spark.range(1)).toPandas

    def counted(df):
        sent.extend(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())
        return to_pandas(df)

    monkeypatch.setattr(type(spark.range(1)), "toPandas", counted)
    vectors = spark.range(0, 20_000, 1, 40).selectExpr("id AS vec_id", "array(sin(id), cos(id)) AS embedding", "0 AS label")
    search.top_k(vectors, vectors.where("vec_id < 3"))
    assert len(sent) == 40 and 0 < sum(sent) < 1.2 * search.SAMPLE_ROWS


def test_search_computes_fewer_products_the_more_vectors_there_are():
    rng = np.random.default_rng(5)
    shares = []
    for count in (500, 8000):
        vectors = np.floor(256 * rng.normal(size=(count, 64)) * np.linspace(2, 0.2, 64) @ np.linalg.qr(rng.normal(size=(64, 64)))[0])
        directions = search.main_directions(vectors[:400])
        found = search.best_of_block(vectors[:50].astype(np.int64), np.arange(50), vectors.astype(np.int64), np.arange(count), 5, directions)
        scores = vectors[:50] @ vectors.T
        scores[np.arange(50), np.arange(50)] = -np.inf
        assert sorted(found[2]) == sorted(-np.sort(-scores, axis=1)[:, :5].ravel())
        shares.append(found[3] / scores.size)
    assert shares[1] < shares[0] < 0.25 and shares[1] < 0.05


def test_licences_are_declared_or_inherited(spark):
    rows = [(1, "a/LICENSE", "x\nReleased under the MIT License.\ny"), (2, "a/b/c/code.py", "print"),
            (3, "a/b/own.py", "# Licensed under the Apache License, Version 2.0."), (4, "z/code.py", "none"),
            (5, "a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            (6, "a/b/d/e/f.py", None), (7, None, "text"), (8, "top.py", "A license to sail is not a notice at all here.")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: (r.license, r.inherited_from) for r in found.collect()} == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: (None, None), 5: ("GPL-3.0", None),
        6: ("GPL-3.0", "a/b/d"), 7: (None, None), 8: (None, None)}


def test_short_notices_are_not_filtered_out(spark):
    lines = {"CC BY-NC 4.0": "CC-BY-NC-4.0", "Released under MIT": "MIT", "BSD 3-Clause": "BSD-3-Clause",
             "Apache 2.0": "Apache-2.0", "Stock moves by 2.0 units": None}
    files = spark.createDataFrame([(line, line) for line in lines], "id string, text string")
    assert {r.id: r.license for r in licenses.declared(files).collect()} == {k: v for k, v in lines.items() if v}


def test_usual_forms_of_licences_are_found(spark):
    bsd = ("Copyright 2020 Ann. All rights reserved.\nRedistribution in binary form must reproduce the above notice in "
           "the documentation\nand/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY "
           "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    texts = {
        "Licensed under the MIT License.": "MIT", "MIT License\n\nCopyright (c) 2020 Ann": "MIT",
        "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later", "/* SPDX-License-Identifier: MIT */": "MIT",
        "# SPDX-License-Identifier: (MIT OR Zlib) AND ISC\ncode": "(MIT OR Zlib) AND ISC",
        "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": "GPL-3.0",
        " * under the terms of the GNU Lesser General\n * Public License as published by the Free Software\n"
        " * Foundation; either version 2.1 of the License": "LGPL-2.1",
        "word " * 300 + "and it is licensed under the Apache License, Version 2.0 (the License); " + "word " * 300: "Apache-2.0",
        "Permission is hereby granted, free of\ncharge, to any person obtaining a copy\nof this software and": "MIT",
        bsd.format(""): "BSD-2-Clause",
        bsd.format("3. Neither the name of the University nor the names of its\ncontributors may be used to endorse or "
                   "promote products.\n"): "BSD-3-Clause",
        "Licensed under CC BY-NC 4.0. Nd so on": "CC-BY-NC-4.0",
        "Copyright 2020 Ann. All rights reserved.": "proprietary",
        "The general public moved a license to version 3 of the shelf.": None, "er kam mit\nmit der Lizenz": None}
    files = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = {r.id: r.license for r in licenses.declared(files).collect()}
    assert {text: found.get(i) for i, text in enumerate(texts)} == texts
