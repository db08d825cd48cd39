"""Document operators against brute-force versions, on small rows with odd cases.

All texts, insults and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pagelake.llm import fingerprints, jaccard, language, links, mixing, pieces, pseudolikelihood, repeats, setsketch, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component string, _runs string, size string"
WORDS = "the of and river stone cloud bird light over under green small tall window paper engine".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "s", "ing", str(rng.randint(1, 99)))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Plain and edited copies, a shared passage, repeats, nulls, blanks and a long text, with columns that clash with internal names."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    for i in range(10):
        words = texts[i].split()
        if len(words) > 30:
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 40)
    texts += [prose(rng, 25) + " " + passage, prose(rng, 30) + " " + passage, passage + "\n" + prose(rng, 20), texts[3], texts[3], "", None, " \t\n", "é" * 40, "Ab cd", "aB  CD", prose(rng, 9000)]
    texts += ["over and over. " * 60, "again " + "over and over. " * 30]
    order = list(range(len(texts)))
    rng.shuffle(order)
    made = [(k * 3, texts[i], "en", rng.choice(("a", "b", "c", None)), None, "x", "y", "z") for k, i in enumerate(order)]
    return made


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


@pytest.mark.parametrize("operator, percent", [(jaccard, 80), (setsketch, 85)])
def test_near_duplicates_match_all_pairs(documents, rows, nothing, operator, percent):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in operator.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert operator.near_duplicates(nothing).count() == 0
    if operator is jaccard:
        kept = jaccard.keep_one_of_each(documents)
        assert kept.columns == documents.columns and kept.count() == len(set(group.values()))


def test_a_pair_that_shares_many_signatures_is_listed_once_per_centre(spark):
    around = spark.createDataFrame([(1, doc) for _ in range(50) for doc in (2, 3)], "centre long, doc_id long")
    a, b = (spark.createDataFrame([(i, 9, [0] * 8) for i in (1, 2, 3)], f"{x} long, n_{x} long, parity_{x} array<long>") for x in "ab")
    unlinked = spark.createDataFrame([], "node long, component long")
    assert links.pairs_apart(around, unlinked, a, b, 80).collect() == [(3, 2)]


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(2)
    for size in (1, 4, 30, 100, 700):
        counts = np.full(300, size)
        sets, signed = jaccard.signatures(counts, rng.integers(0, 1 << 52, counts.sum(), dtype=np.uint64))
        pairs = np.unique(np.stack([sets.astype(np.uint64), signed]), axis=1)
        assert set(sets.tolist()) == set(range(300))
        assert len(np.unique(pairs[1])) == pairs.shape[1]


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, left, right = (rng.integers(0, 1 << 52, n, dtype=np.uint64) for n in (900, 50, 60))
    a, b, both = np.append(shared, left), np.append(shared, right), np.concatenate([shared, left, right])
    one, other, union = setsketch.registers(np.array([len(a), len(b), len(both)]), np.concatenate([a, b, both]))
    assert (np.minimum(one, other) == union).all()
    sizes = np.array([float(len(a))]), np.array([float(len(b))])
    assert setsketch.likely(one[None], other[None], *sizes).all()
    far = setsketch.registers(np.array([len(b)]), rng.integers(0, 1 << 52, len(b), dtype=np.uint64))
    assert not setsketch.likely(one[None], far, *sizes).any()


def test_repeats_match_a_byte_by_byte_search(documents, rows, nothing):
    first: dict[bytes, int] = {}
    want = {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        want[doc] = (sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    for together in (repeats.TOGETHER, 2):  # the second leaves common phrases to be aggregated string by string
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(documents, together).collect()}
        assert got == want
    assert repeats.cut_repeats(nothing).count() == 0
    assert repeats.keep_first_passages(documents).columns == documents.columns


def test_runs_of_a_batch_are_joined_in_little_memory():
    kind = pa.list_(pa.struct([("starts", pa.list_(pa.int64())), ("start", pa.int64()), ("stop", pa.int64())]))
    some = [{"starts": [100, 0], "start": 0, "stop": 50}, {"starts": [40], "start": 10, "stop": 60}, {"starts": [7], "start": 300, "stop": 350}]
    found = pa.array([[], some, None, some[:1]] * 5000, kind)
    tracemalloc.start()
    joined = repeats.maximal_runs(found.slice(1))
    assert tracemalloc.get_traced_memory()[1] < 10 * found.nbytes
    tracemalloc.stop()
    one, other = [{"start": 0, "stop": 150}, {"start": 307, "stop": 357}], [{"start": 0, "stop": 50}, {"start": 100, "stop": 150}]
    assert joined.to_pylist() == ([[], one, [], other] * 5000)[1:]
    assert repeats.maximal_runs(found.slice(0, 1)).to_pylist() == [[]]


def test_mix_reaches_every_target(documents, rows, nothing):
    mixed = mixing.mix(documents).collect()
    assert len(mixed) == len(rows)
    total = sum(r["size"] for r in mixed)
    by_source: dict = {}
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        taken = by_source.setdefault(r.source, [r.target, r.source_size, 0, 0])
        taken[2] += r["size"] * r.copies
        taken[3] = max(taken[3], r["size"])
    assert sum(t for t, *_ in by_source.values()) == pytest.approx(1.5 * total)
    for target, size, taken, largest in by_source.values():
        # a source whose words are mostly in one document can only come as near as half of it
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= max(3, 0.02 * target, largest / 2 if largest > size / 2 else 0)
    assert sorted((r.doc_id, r.copies) for r in mixing.mix(documents.repartition(5)).collect()) == sorted((r.doc_id, r.copies) for r in mixed)
    assert mixing.mix(nothing).count() == 0


def test_fingerprints_measure_what_versions_share(documents, rows, nothing):
    def parts(text):
        return set(re.findall("[^\n]{1,96}\n?|\n", text))

    def like(a, b):
        a, b = parts(a), parts(b)
        return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0

    ordered = [(r[0], r[1] or "") for r in sorted(rows, key=lambda r: -r[0])]
    got = {r.doc_id: r for r in fingerprints.edited_neighbours(documents).collect()}
    assert len(got) == len(rows)
    prints: dict[str, str] = {}
    for k, (doc, text) in enumerate(ordered):
        following, half = ordered[(k + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc].near_edited == pytest.approx(like(text, edited)) and got[doc].near_next == pytest.approx(like(text, following))
        assert prints.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint
    assert fingerprints.edited_neighbours(nothing).count() == 0


def test_pieces_equal_the_library(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.encoder(pieces.read_model(path)).library
    rng = random.Random(1)
    encoder = pieces.encoder(pieces.read_model(path))
    for _ in range(2000):
        text = "".join(rng.choice("abcdefghij etaoin\n.,;()é日\r\t  ▁😀\x00") for _ in range(rng.randint(0, 60)))
        assert list(memoryview(encoder.encode(text)).cast("i")) == library.encode(text, add_eos=True)
    for r in pieces.encode_documents(documents, path).collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert r.token_ids == ids and r.decoded == library.decode(ids)


def test_languages_are_told_apart(spark, documents, nothing):
    rng = random.Random(2)
    syllables = {"aa": "ka to mi ru".split(), "bb": "schl ung eit pf".split()}
    made = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i in range(80) for lang in syllables]
    known = spark.createDataFrame(made, "doc_id long, text string, lang string")
    asked = known.unionByName(spark.createDataFrame([(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], known.schema))
    found = language.identify(asked, known.where("doc_id < 40")).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify(documents, nothing).collect()} == {"und"}


def test_a_language_of_copies_is_learned_and_number_signs_are_no_letters(spark):
    made = [(i, "schlung eitpf ungschl " * 3, "bb") for i in range(3000)] + [(i, f"kato miru toka {'ka' * (i % 9)} mi", "aa") for i in range(60)]
    known = spark.createDataFrame(made, "doc_id long, text string, lang string")
    bits, languages = language.labelled_sample(known, per_language=5)
    assert languages.count("bb") == 1 and 1 <= languages.count("aa") <= 9 and len(bits) == len(languages)
    asked = spark.createDataFrame([(1, "eitpf schlung"), (2, "miru kato"), (3, "\u00bd 5\u00b2")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, known).collect()} == {1: "bb", 2: "aa", 3: "und"}


def test_mix_targets_follow_the_weights_and_columns_of_any_name_survive(spark):
    """Sources weigh 3, 1, 2, 3: shares of 150% of all words, at most twice a source's own, the excess shared anew."""
    words = {"a": 100, "b": 400, "c": 400, None: 100}
    made = [(10 * n + k, source, "w " * (size // 10), n, k, "x", "y", 7) for n, (source, size) in enumerate(words.items()) for k in range(10)]
    names = "doc_id long, source string, text string, _source int, _size int, _range string, _copy string, size int"
    docs = spark.createDataFrame(made, names)
    weights, left, want = dict(zip(words, (3, 1, 2, 3))), 1.5 * sum(words.values()), {}
    while over := [s for s in weights if s not in want and left * weights[s] / sum(w for t, w in weights.items() if t not in want) > 2 * words[s]]:
        want |= {s: 2.0 * words[s] for s in over}
        left = 1.5 * sum(words.values()) - sum(want.values())
    open_ = [s for s in weights if s not in want]
    want |= {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
    mixed = mixing.mix(docs).collect()
    assert all(abs(r.target - want[r.source]) < 1e-6 for r in mixed)
    assert all(abs(sum(r.size * r.copies for r in mixed if r.source == s) - want[s]) <= words[s] // 10 for s in words)
    repeated = mixing.repeat_documents(docs)
    assert repeated.schema == docs.schema and set(map(tuple, repeated.collect())) <= set(made)
    assert repeated.count() == sum(r.copies for r in mixed)


def test_toxic_documents_are_found(spark, documents, nothing):
    """``blarg`` and its like are made-up insults."""
    rng = random.Random(3)
    insults = ["blarg", "snork", "fleeb"]
    made = []
    for i in range(400):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            for insult in rng.sample(insults, rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), insult)
        made.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 200").select("doc_id", "toxic")
    graded = toxicity.grade(table.drop("toxic"), labels).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) and 0 <= r.severity <= 2 for r in graded)
    assert toxicity.keep_clean(documents, labels.where("false")).count() == documents.count()
    assert toxicity.grade(nothing, labels).count() == 0


def test_likelihood_prefers_text_like_the_corpus(spark, documents, nothing):
    scored = {r.doc_id: r for r in pseudolikelihood.scored(documents).collect()}
    assert len(scored) == documents.count()
    for r in scored.values():
        assert r.n_tokens == len((r.text or "").split()) and (r.log_prob < 0 if r.n_tokens else r.log_prob == 0)
    assert pseudolikelihood.scored(nothing).count() == 0


def test_training_learns_the_order_of_words(spark):
    """Both last texts have the same words, so that only what was learned about neighbours tells them apart."""
    cycle = [f"w{i}" for i in range(12)]
    ordered = [" ".join(cycle[(start + i) % 12] for i in range(60)) for start in range(12)]
    shuffled = " ".join(random.Random(2).sample(ordered[0].split(), 60))
    table = spark.createDataFrame(list(enumerate(ordered * 300 + [ordered[0], shuffled])), "doc_id long, text string").repartition(2)
    found = {r.doc_id: r.log_prob for r in pseudolikelihood.scored(table).where("doc_id >= 3600").collect()}
    guess = 60 * math.log(1 / 12)
    assert found[3600] > guess / 2 > guess > found[3601]


def test_every_position_is_trained_on_once():
    texts = [np.arange(1, size + 1) for size in (5, 0, 1, 40, 2)]
    _, at = pseudolikelihood.laid_out(texts)
    rounds = [pseudolikelihood.trained_in(turn, texts, at) for turn in range(pseudolikelihood.TRAINING_ROUNDS)]
    assert sorted(np.concatenate(rounds)) == sorted(at)


def test_every_word_has_its_own_likelihood(spark, monkeypatch):
    """``zzing`` and ``qqing`` end alike and are both too rare for a token of their own, but one is more frequent."""
    rng = random.Random(4)
    common = [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices(common, k=60)) + (" qqing" if i % 50 == 0 else " zzing" if i % 5 == 0 else "") for i in range(110)]
    texts += ["w1 w2 zzing w3 w4", "w1 w2 qqing w3 w4"] + ["w5 w6 qqing"] * 3 + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = {word: " ".join(filter(None, texts)).split().count(word) for word in ("zzing", "qqing")}
    found = []
    for known in (1_000_000, 200):  # all words known to every task; the rarer ones joined
        monkeypatch.setattr(pseudolikelihood, "KNOWN", known)
        found.append({r.doc_id: r.log_prob for r in pseudolikelihood.scored(table).collect()})
        assert len(found[-1]) == len(texts)
        assert abs(found[-1][110] - found[-1][111] - math.log(count["zzing"] / count["qqing"])) < 1e-3
    assert all(abs(found[0][i] - found[1][i]) < 1e-2 for i in found[0])
