"""The text corpus operators against brute force, exact round trips and odd rows.
All texts here are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from leaguelens.llm import jaccard, language, lexicon, mixing, quality, repeats, token_files, toxicity, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FORM = "doc_id long, text string, lang string, source string, size string, _key string"


def made_up_rows() -> list[tuple]:
    random = np.random.default_rng(11)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(random.choice(vocabulary, n)) for n in (120, 90, 200, 60, 75)]
    texts = [*base, base[0], base[0] + " End", base[1][:200] + " x " + base[2], base[3] + "\n" + base[3], None, "", " \n\t", "one", "One", "two words",
             "| " * 80, "a a a a " * 40, "é\x1d  日本 " * 30, " ".join(random.choice(vocabulary, 30_000))]
    rows = [(k + 1, t, ("en", None, "fr")[k % 3], ("a", "b", None)[k % 3], "x", "y") for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, base[4], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), FORM).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], FORM)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_quality_measures_equal_plain_counts(docs):
    measures = (quality.n_words, quality.word_chars, quality.n_symbols, quality.n_dup_lines, quality.n_repeat_words)
    found = by_id(quality.judge(docs, report=measures, fraction=1.0), *(m.__name__ for m in measures), "rejected_by")
    for doc_id, text, *_ in made_up_rows():
        words = WORD.findall(text or "")
        threes = list(zip(words, words[1:], words[2:]))
        seen = Counter(threes)
        repeated = {k + j for k, t in enumerate(threes) if seen[t] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        plain = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert found[doc_id][:5] == plain
        if len(words) < 50 or 100 * len(repeated) > 50 * len(words):
            assert found[doc_id][5]


def test_mix_meets_its_targets_and_reruns_agree(docs):
    rows = mixing.mix(docs).collect()
    assert all(0 <= r.copies <= 3 for r in rows) and len(rows) == len(made_up_rows())
    assert by_id(mixing.mix(docs), "copies") == by_id(mixing.mix(docs.repartition(1)), "copies")


def test_knapsack_fills_the_budget():
    sizes = np.array([7, 7, 13, 40, 5, 0])
    assert sizes[mixing.fill(sizes, 27)].sum() == 27
    assert not mixing.fill(sizes, 0).any()


@pytest.mark.parametrize("size, least", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, size, least):
    rows = [(d, t) for d, t, *_ in made_up_rows() if d is not None]
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= least * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(jaccard.similar_documents(docs, size, least), "n_shingles", "component_id")
    assert {d: found[d] for d in sets} == {d: (len(sets[d]), component[d]) for d in sets}
    assert found[None][1] is None


def test_every_text_counts_for_its_shingles(spark):
    texts = spark.createDataFrame([("a b c",)] * 9 + [("a b d",)] * 2 + [("e f",)] * 33 + [(None,)], "text string").repartition(3)
    levels = jaccard.shingle_levels(texts, 2, jaccard.shingle_slots(texts))
    # a b in 11 texts, b c in 9, b d in 2 and e f in 33
    assert sorted(levels[levels > 0].tolist()) == [1, 3, 3, 5]


def test_index_lists_are_read_from_the_first_large_set():
    held = np.array([[0, 0], [0, 3], [0, 7], [1, 2], [1, 7], [2, 1]])  # list, set
    lists = jaccard.IndexLists(held[:, 0], held[:, 1], 8)
    assert lists.read(np.array([0, 1, 2]), 3, 8).tolist() == [3, 7, 7]
    assert lists.counted(np.array([0, 1, 2]), 3, 8).tolist() == [1, 0, 0, 0, 2]


def test_overlaps_equal_all_pairs():
    random = np.random.default_rng(4)
    base = [random.integers(0, 5000, n) for n in (40, 60, 90, 130)]
    sets = [np.unique(np.append(random.permutation(b)[:-int(random.integers(1, 12))], random.integers(0, 5000, 3))).astype(np.uint64) for b in base * 40]
    parent = list(range(len(sets)))
    expected = list(range(len(sets)))
    for a, b in zip(*jaccard.overlaps(sets, 80)):
        parent = [min(parent[a], parent[b]) if p in (parent[a], parent[b]) else p for p in parent]
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                expected = [min(expected[a], expected[b]) if p in (expected[a], expected[b]) else p for p in expected]
    assert parent == expected


def test_repeats_are_cut_exactly(docs):
    rows = {d: WORD.findall(t or "") for d, t, *_ in made_up_rows() if d is not None}
    first: dict = {}
    for d, w in sorted(rows.items()):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), d)
    found = by_id(repeats.remove_repeats(docs), "n_words", "n_removed", "text")
    for d, w in rows.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < d for j in range(50)}
        assert found[d][:2] == (len(w), len(gone))
        assert WORD.findall(found[d][2] or "") == [x for k, x in enumerate(w) if k not in gone]


def test_token_files_give_back_every_id(spark, docs, scratch):
    from tokenizers import Tokenizer

    definition = lexicon.definition_of("byte_bpe_50k.json")
    token_files.write_tokens(docs, definition, f"{scratch}/tokens", 2)
    rows = token_files.read_documents(spark, f"{scratch}/tokens").orderBy("start").collect()
    plain = Tokenizer.from_str(definition)
    texts = {d: t for d, t, *_ in made_up_rows()}
    start = 0
    for row in rows:
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    ids = np.random.default_rng(0).integers(0, 1 << 20, 3000)
    levels = token_files.pack(ids)
    assert [token_files.token_at(*levels, k) for k in range(3000)] == ids.tolist()


def test_lexicon_encodes_as_the_tokenizer_does(docs):
    from tokenizers import Tokenizer

    definition = lexicon.definition_of("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    found = by_id(lexicon.encode(docs, definition, lexicon_words=100), "ids", "decoded")
    for doc_id, text, *_ in made_up_rows():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id][0], "<u4").tolist() == ids
        assert found[doc_id][1] == plain.decode(ids, skip_special_tokens=False)


def test_languages_are_told_apart(spark):
    rows = [(k, t * 5, lang) for k, (t, lang) in enumerate([("the cat and the dog ", "en"), ("der hund und die katze ", "de"), ("le chat et la souris ", "fr")] * 5)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "die katze und der hund"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert by_id(language.identify(asked, model), "lang_pred") == {1: ("en",), 2: ("de",), 3: ("und",), 4: ("und",), 5: ("und",)}


def test_letters_newer_than_python_are_encoded_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    definition = lexicon.definition_of("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    texts = ["\u1c89bc \u1c89", "one \ua7cb\ua7da two", "x\U00010d50y z", "\u0378 é"]
    found = by_id(lexicon.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition), "ids", "decoded")
    for k, text in enumerate(texts):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[k][0], "<u4").tolist() == ids
        assert found[k][1] == plain.decode(ids, skip_special_tokens=False)


def test_frequent_words_are_no_more_than_asked_for(spark):
    texts = spark.createDataFrame([(" ".join(["often"] * 90 + ["rather"] * 40 + [w for w in ("a", "b", "c") for _ in range(3)]),)], "text string")
    tokenizer = lexicon.WordTokenizer(lexicon.definition_of("word_bpe_49k.json"))
    assert [lexicon.frequent_words(texts, tokenizer, most) for most in (0, 1, 4, 5)] == [[], ["often"], ["often", "rather"], ["a", "b", "c", "often", "rather"]]


def test_mix_allows_any_column_names(spark):
    rows = spark.createDataFrame([(k, "a b c", "s", k, k, k, k) for k in range(4)], "doc_id long, text string, source string, pool int, passes int, slots int, budget int")
    assert [tuple(r)[3:7] for r in mixing.mix(rows).orderBy("doc_id").collect()] == [(k, k, k, k) for k in range(4)]


def test_digest_of_kept_words(spark, scratch):
    texts = [" one  two\u2028", "one \u2028", "one \x85", "\tone\n two\r\n", "", None, " "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for doc_id, (digest,) in by_id(repeats.documents_without_repeats(spark, scratch), "kept_sha256").items():
        assert digest == hashlib.sha256(" ".join(WORD.findall(texts[doc_id] or "")).encode()).hexdigest()


def test_urls_without_known_words_have_the_odds_of_all(spark):
    found = ["http://a.com/de/%d" % k for k in range(20)] + ["http://b.org/x", "http://zz.net/q", None]
    pages = spark.createDataFrame([(u, "") for u in found], "url string, html string")
    assert [r.verdict for r in urls.judge_urls(pages, urls.RULES).collect() if r.rule is None] == ["block", "block"]


def test_toxic_examples_vote(spark):
    rows = [(k, f"some text {k} " + ("vile rotten" if k % 4 == 0 else "nice day"), int(k % 4 == 0)) for k in range(80)]
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "so vile, and Rotten!"), (2, "a nice text"), (3, None), (4, "")], "doc_id long, text string")
    assert by_id(toxicity.score_toxicity(asked, index), "predicted") == {1: (1,), 2: (0,), 3: (0,), 4: (0,)}


def test_words_that_come_back_are_terms_of_their_own():
    memory = toxicity.TermMemory({"bad": 0, "bad+": 1, "good+": 2})
    assert memory.counts("Bad good, bad! good") == {0: 2}
    assert memory.counts("bad bad bad good good good") == {0: 3, 1: 3, 2: 3}
    assert memory.counts(None) == {}


def test_a_copy_of_the_only_toxic_example_is_toxic(spark):
    random = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 300, 40)) for _ in range(60)]  # made up
    examples = spark.createDataFrame([(k, t, int(k == 7)) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    asked = [texts[7], texts[7].upper() + " more", texts[8], "w1 w2", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), toxicity.build_index(examples))
    found = {r.doc_id: r for r in scored.collect()}
    assert [found[k].predicted for k in range(6)] == [1, 1, 0, 0, 0, 0]
    assert found[0].evidence == [7] and found[2].evidence == [8] and found[5].evidence == []


def test_url_rules_come_before_the_classifier(spark):
    pages = [(1, "http://A.example.org/es/1?x", "<p>the ring</p>"), (2, "http://example.org/x", ""), (3, "http://thering.net/a", None), (4, None, None), (5, "no url", "x")]
    rows = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[2].rule == "org/" and rows[3].rule is None and rows[4].host == rows[5].path == ""
    assert urls.segment("thering", {"the": 9, "ring": 5}, 100) == ["the", "ring"]


def test_every_page_counts_for_the_classifier(spark):
    found = ["http://a.com/de/%d" % k for k in range(50)] + ["http://b.org/de/a", "http://b.org/de/b", "http://c.net/de/"]
    pages = spark.createDataFrame([(u, "") for u in found], "url string, html string")
    assert [r.verdict for r in urls.judge_urls(pages, urls.RULES).collect() if r.host == "c.net"] == ["block"]
