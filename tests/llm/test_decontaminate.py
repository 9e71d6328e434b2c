"""Passages of test items against a search by hand. All texts are made up."""

import random
import re

from leaguelens.llm import decontaminate as d

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    doc, hit, met = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(size, len(item))
        for i in range(len(item) - n + 1) if n else ():
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == item[i:i + n]:
                    hit.update(range(j, j + n))
                    met.add(str(item_id))
    return len(doc), hit, sorted(met)


def test_hits_match_a_search_by_hand(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = ["a", "b", "C", "É1", "de", "2", "x"]

    def text(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(n))

    items = [(k, text(draw.choice([2, 3, 5, 8, 12, 30]))) for k in range(12)] + [(12, None), (13, " .-"), (3, text(9)), (14, text(6))]
    docs = [(k, text(draw.randint(0, 60)) + draw.choice(items)[1 if k % 3 else 1].__str__() + text(4)) for k in range(60)] + [(60, None), (61, ""), (62, text(5000)), (62, items[0][1])]
    frame = spark.createDataFrame([(*r, 7) for r in docs], "doc_id long, text string, _hits int")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    for size, item_bytes in ((4, 4 << 20), (10, 4 << 20), (4, 150)):  # the last makes several automata
        monkeypatch.setattr(d, "ITEM_BYTES", item_bytes)
        rows = d.find_items(frame, items_frame, size).collect()
        assert len(rows) == len(docs)
        for r in rows:
            got = {i for s in r["_hits"] for i in range(s["first"], s["end"])}
            assert (r["_n_words"], got, r["_items"]) == by_hand(r["text"], items, size)


def test_passages_are_cut_by_length_or_share(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Before. One, two three FOUR five! after"), (2, "one two three four"), (3, "é one two three x y z é"), (4, None)], "doc_id long, text string")

    def cut(**limits):
        return {r.doc_id: (r.text, r.n_removed) for r in d.remove_items(docs, items, 3, **limits).collect()}

    assert cut() == {1: ("Before. ! after", 5), 2: ("", 4), 3: ("é  x y z é", 3), 4: (None, 0)}
    assert cut(longest=4) == {1: ("Before. ! after", 5), 2: ("one two three four", 0), 3: ("é one two three x y z é", 0), 4: (None, 0)}
    assert cut(longest=9, share=0.9)[2] == ("", 4)


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [(r["_n_words"], r["_hits"], r["_items"]) for r in d.find_items(docs, none).collect()] == [(2, [], [])]
    assert d.find_items(docs.limit(0), none).collect() == []
