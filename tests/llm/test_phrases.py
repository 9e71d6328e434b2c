"""Phrase mining against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from leaguelens.llm import phrases as p


def plain(docs, longest, least, count):
    n, f = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in f.items() if a >= least and len(k) > 2}
    out = {}
    for key, a in candidates.items():
        lang, words = key[0], key[1:]
        inside = (b >= a for k, b in candidates.items() if k[0] == lang and len(k) > len(key)
                  and any(k[i:i + len(words)] == words for i in range(1, len(k))))
        if not any(inside):
            cuts = [(1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    return [(lang, i + 1, w.decode(), -a, left, right, n[lang], -s)
            for lang, rows in sorted(out.items()) for i, (s, a, w, left, right) in enumerate(sorted(rows)[:count])]


def test_phrases_match_plain_counting(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["la", "de", "Of", "the", "É", "x y", "(made", "up)", "rare"]
    docs = []
    for k in range(60):
        words = [draw.choice(vocabulary[:4 + k % 6]) + draw.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(draw.randint(0, 120))]
        docs.append((draw.choice(["en", "fr", None, "und"]), "".join(words) + "always the same five words here"))
    docs += docs[:3] + [("en", None), ("en", ""), (None, " . "), ("xx", "alone")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, a int").repartition(5)
    for together, words in ((1 << 21, 1 << 21), (40, 500)):  # the second passes parts on early and has broad prefixes
        monkeypatch.setattr(p, "COUNTED_TOGETHER", together)
        monkeypatch.setattr(p, "SHARE_WORDS", words)
        got = p.best_phrases(p.frequent_phrases(df, 5, 6), 40).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in got] == plain(docs, 5, 6, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**14 + 1, 10**17 + 3, 3 * 10**14 + 1, 7 * 10**14 + 5
    row = [("en", "x y", 2, a, n, 0, [left], [right])]
    df = spark.createDataFrame(row, "lang string, phrase string, size int, a long, n long, held long, lefts array<long>, rights array<long>")
    assert p.best_phrases(df).first().score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert p.best_phrases(p.frequent_phrases(spark.createDataFrame([], "lang string, text string"))).collect() == []


def test_words_of_different_languages_have_different_names():
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr"]), pa.array(["same", "same"])], ["lang", "text"])
    assert len(np.unique(p._named_words(batch)[1])) == 2
