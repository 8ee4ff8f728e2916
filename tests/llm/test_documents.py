"""Operations on documents against plain models; all texts here are made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest

from stockflow.llm import credentials, language, mixing, packing, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, size string"
WORDS = "stock moves from the first shelf to another one while nobody counts it again".split()


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(20 + 37 * i, i), "en", f"s{i % 3}", "clash") for i in range(30)]
    rows += [(100 + i, prose(60, 1), "en", None, None) for i in range(5)]  # copies
    rows += [(200, None, None, "s0", None), (201, "", "en", "s1", None), (202, " \t\n", "en", "s4", None),
             (203, "É1 ²x <|endoftext|> ﬁ ΑΣ a\tb… it's", "fr", "s1", None), (204, "lone", "en", "s1", None)]
    rows += [(300, prose(9000, 3), "de", "s2", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sequences_hold_every_token_once_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity=512).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(found) == set(texts)
    for doc, pieces in found.items():
        pieces.sort()
        want = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p[3] for p in pieces) == want
        assert [p[:3] for p in pieces] == [(i, 512 * i, len(p[3]) // 4) for i, p in enumerate(pieces)]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    total = sum(n for places in sequences.values() for _, n in places)
    assert len(sequences) <= -(-total // 512) + 2


def test_packing_nothing_gives_nothing(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("rows_per_range", [4, 10_000])
def test_mix_meets_every_target(docs, rows_per_range, monkeypatch):
    monkeypatch.setattr(mixing.plan_mix, "__defaults__", (mixing.WEIGHTS, 1.5, 2, rows_per_range))
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixing.mix(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert len(rows) == len(source) and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * sizes[s] for s in sizes)
    # Sources that are not full share by weight: 3, 1, 2, repeating in code-point order.
    weight = dict(zip(sorted(s for s in sizes if s) + [None], [3, 1, 2, 3, 1]))
    level = {round(target[s] / weight[s], 6) for s in sizes if target[s] < 2 * sizes[s] - 1e-9}
    assert len(level) <= 1
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())


def test_mixed_documents_have_the_words_taken(docs, nothing):
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    words, texts = defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs)
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").encode().split())
        assert r.text is None or texts[r.doc_id].startswith(r.text)
    assert mixed.columns == docs.columns
    assert {d: n for d, n in words.items() if n} == {d: n for d, n in taken.items() if n}
    assert mixing.mixed_documents(nothing).count() == 0


def test_fingerprint_groups_equal_a_comparison_of_all_pairs(spark, docs):
    rows = simhash.near_duplicates(docs, max_bits=6).collect()
    fps = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {d: d for d in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            low = min(group[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 6)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert fps[200] == fps[201] == fps[202] == 0 and len({fps[100 + i] for i in range(5)}) == 1
    kept = simhash.one_of_each(docs, max_bits=6)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group.values()}) and kept.columns == docs.columns


def test_more_fingerprints_need_more_bands_to_agree(spark, monkeypatch):
    assert [simhash.bands_to_agree(n) for n in (1000, 10 ** 7, 10 ** 9, 10 ** 12)] == [1, 1, 2, 4]
    rng = np.random.default_rng(8)
    fps = np.unique(rng.integers(-2 ** 63, 2 ** 63, 300))
    near = [int(f) ^ int(sum(1 << int(b) for b in rng.choice(63, n, replace=False))) for n in range(1, 7) for f in fps[:40]]
    every = np.unique(np.concatenate([fps, np.array(near, np.int64)]))
    apart = np.bitwise_count(every.view(np.uint64)[:, None] ^ every.view(np.uint64)[None])
    want = {int(f) for f in every[((apart <= 4).sum(1) > 1)]}
    frame = spark.createDataFrame([(int(f),) for f in every], "fp long")
    for agreeing in (1, 2, 3):
        monkeypatch.setattr(simhash, "bands_to_agree", lambda count, bits: agreeing)
        assert {r.node for r in simhash.link_fingerprints(frame).collect()} == want


def test_crowded_leaves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    chain = [0, *np.bitwise_or.accumulate([1 << i for i in range(60)]).tolist()]
    linked = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in chain], "fp long"))
    assert {r.node: r.component for r in linked.collect()} == dict.fromkeys(chain, 0)


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "Ärger IN the\tİstanbul store in THE night shift"
    words = ["Ärger", "in", "the", "İstanbul", "store", "in", "the", "night shift"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)


def test_language_of_held_out_sentences(spark, nothing):
    made = {"en": "the and with that this from have", "de": "der die und nicht ein mit auf",
            "fr": "le les une est dans pour avec"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(made[lang].split(), 12)), lang) for i in range(90) for lang in [[*made][i % 3]]]
    frame = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 %", None)], "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 60 OR doc_id >= 900"))
    found = {r.doc_id: r for r in language.identify(frame, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i >= 60)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language.identify(nothing, language.train(nothing)).count() == 0


@pytest.mark.parametrize("text, kinds", [
    ("password = 'hunter22x' and passwd: abc", ["assign"]),
    ("API_KEY=abc.def-123, ToKeN:\"zzzzzz\"", ["assign", "assign"]),
    ("secret=token:abcdefgh", []),  # the first match takes the second name, then fails
    ("AKIA" + "Z" * 16 + " AKIAshort", ["access"]),
    ("0123456789abcdef01234567 and 0123456789abcdef", ["hex"]),
    ("client_id=shop-7 goes with nothing", []),
    ("client_id=shop-7 then Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9", ["identifier", "opaque"]),
    ("client_id=shop-7" + " far" * 80 + " Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9", []),
    ("https://db.example.com password=hunter22x", ["endpoint", "assign"]),
    ("https://api.example.com/v1 Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9", ["endpoint", "opaque"]),
    ("Zx9" * 100 + " client_id=shop-7", ["opaque", "identifier"]),
    ("client_id=" + "shop-7" * 50 + " " + "Zx9" * 100, ["identifier", "opaque"]),
    ("Zx9" * 100 + " " * 200 + "client_id=shop-7", ["opaque", "identifier"]),
    ("Zx9" * 100 + " " * 201 + "client_id=shop-7", []),
    ("ſecret=abcdefgh", []), ("", []), (None, []),
])
def test_credentials_in_made_up_texts(text, kinds):
    assert [kind for _, _, kind in credentials.find_spans(text)] == kinds


def test_a_key_beside_its_endpoint_is_masked():
    text = "call https://api.example.com/v1 " + "Zx9" * 13 + "Q now"  # a made-up key
    assert credentials.mask(text, credentials.find_spans(text)) == "call [endpoint] [opaque] now"


def test_masked_documents_keep_all_else(spark, nothing):
    rows = [(1, "é password=hunter22x end", "a"), (2, None, "b"), (3, "plain", None)]  # a made-up password
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    masked = credentials.masked_documents(frame)
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [(1, "é [assign] end", "a"), *rows[1:]]
    assert credentials.scan(nothing).count() == 0


def test_grades_of_held_out_documents(spark, nothing):
    def made(i, grade):
        words = prose(40, i).split()
        return " ".join(words[:20] + [["filth", "spam %%%", ""][grade]] + words[20:])

    rows = [(i, made(i, i % 3), i % 3) for i in range(300)]
    frame = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, grade int")
    model = quality.train(frame, frame.where("doc_id < 240"))
    found = {r.doc_id: r for r in quality.grade(frame, model, wanted=2).collect()}
    right = [found[i].kept == (grade == 2) for i, _, grade in rows if i >= 240]
    assert np.mean(right) > 0.95 and len(found) == 301
    assert all(0 <= r.expected_grade <= 2 for r in found.values())
    assert quality.grade(nothing, quality.train(nothing, frame), wanted=2).count() == 0


def test_short_texts_are_not_ambiguous(spark):
    made = {"en": "the and with that this from have", "de": "der die und nicht ein mit auf"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(made[lang].split(), 12)), lang)
            for i in range(40) for lang in [["en", "de"][i % 2]]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for words in (1, 2, 3, 5):
        assert not any(model.predict(" ".join([w] * words))[2] for text in made.values() for w in text.split())
    assert model.predict("zz xx qq " * 20)[2] and not model.predict("zz xx")[2]


def test_one_row_of_each_group_stays(spark):
    """Null and repeated ids, and columns named like those used inside."""
    rows = [(1, prose(60, 1)), (1, prose(60, 1)), (2, prose(60, 1)), (None, prose(80, 2)), (None, prose(80, 2)),
            (None, prose(90, 3)), (3, prose(90, 3)), (3, prose(70, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS fp", "3 AS _kept", "4 AS doc")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [rows[0], rows[3], rows[6], rows[7]], key=str)


def test_mixing_keeps_columns_of_any_name(docs):
    more = docs.selectExpr("*", "doc_id AS _source", "doc_id AS epochs", "doc_id AS taken", "doc_id AS _key", "doc_id AS copy")
    mixed = mixing.mixed_documents(more)
    assert mixed.columns == more.columns
    assert mixed.where("NOT (_source <=> doc_id AND epochs <=> doc_id AND taken <=> doc_id AND copy <=> doc_id)").count() == 0


def test_grades_without_ratings(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for ratings in ([], [(1, 0)], [(2, 1), (1, 0)]):
        ratings = spark.createDataFrame(ratings, "doc_id long, grade int")
        found = quality.grade(docs, quality.train(docs, ratings, highest=2), wanted=2).collect()
        assert len(found) == 2 and all(0 <= r.tail_probability <= 1 for r in found)
