"""URL filters: given rules first, then a classifier over the words in the URL.

Names in a host run words together. They are cut into words by the most likely
segmentation (Viterbi) under the word counts of the pages' own text; then a
multinomial naive Bayes classifier scores the words of host and path. It learns
from the URLs that the rules decide and judges the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.text import slices
from leaguelens.sources.store import materialize

LONGEST_WORD = 20
TAG = re.compile("<[^>]*>")
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks what starts with ``where``: a host with its subdomains, and a path."""

    where: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.where.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def host_of(url: Column) -> Column:
    """What stands behind the first ``://`` up to a slash, question mark or hash."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), A_TO_Z, A_TO_Z.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    longest = sorted(rules, key=lambda r: -len(r.where))
    return F.coalesce(*(F.when(r.fits(host, path), getattr(r, value)) for r in longest), F.lit(None).cast("string"))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up a name; unknown ones lose by length."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end], 0)
            chance = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the words of page texts in each task; the empty word has their sum."""
    parts: Counter = Counter()
    for batch in slices(batches, "html"):
        for html in batch.column("html").to_pylist():
            parts.update(TAG.sub(" ", html or "").lower().split())
    words: Counter = Counter()
    for part, n in parts.items():
        word = part.strip(".,;:!?\"'()")
        if word.isalpha() and len(word) <= LONGEST_WORD:
            words[word] += n
    words[""] = sum(words.values())
    names = list(words)
    for at in range(0, len(names), 50_000):
        some = names[at:at + 50_000]
        yield pa.RecordBatch.from_pydict({"word": pa.array(some, pa.string()), "n": pa.array([words[w] for w in some], pa.int64())})


def _segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())
        cut = [segment(name, counts := {k["word"]: k["n"] for k in known}, max(counts.get("", 0), 10)) for name, known in rows]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(cut, pa.list_(pa.string()))], ["name", "words"])


def segmented_names(names: DataFrame, pages: DataFrame) -> DataFrame:
    """The words of each distinct ``name``. Only words that a name contains are
    brought together with it, so no task needs the whole vocabulary."""
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))).alias("start")
    parts = names.select("name", starts).select("name", "start", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_WORD))).alias("length"))
    parts = parts.where("length = 0 or start + length <= length(name) + 1")
    parts = materialize(names.sparkSession, parts.select("name", F.expr("substring(name, start, length)").alias("word")).distinct(), "name-parts")
    counted = pages.select("html").mapInArrow(_word_counts, "word string, n long")
    counted = counted.join(parts.select("word").distinct(), "word").groupBy("word").agg(F.sum("n").alias("n"))
    known = parts.join(counted, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))  # as many as a name has parts
    return known.mapInArrow(_segmented, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict`` (allow or block) and ``score``, the log-odds for allow where
    no rule fits.

    A null URL, or one without ``://``, has an empty host and path. Verdicts
    depend on the host and on the path with its numbers made equal; the
    classifier learns from every page that a rule decides. A URL without a known
    word has the odds of all those pages; even odds allow. Existing columns with
    the names of new ones are replaced. Pages need an ``html`` column.
    """
    spark = pages.sparkSession
    judged = pages.drop("host", "path", "rule", "verdict", "score")
    judged = judged.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    judged = (judged.withColumn("rule", _first_rule(rules, F.col("host"), F.col("path"), "where"))
              .withColumn("_ruled", _first_rule(rules, F.col("host"), F.col("path"), "verdict"))
              .withColumn("_shape", F.regexp_replace("path", "[0-9]+", "0")))
    forms = materialize(spark, judged.groupBy("host", "_shape", "_ruled").agg(F.count("*").alias("_pages")), "url-forms")
    names = forms.select(F.explode(F.split("host", r"\.")).alias("name")).where("name != ''").distinct()
    words = materialize(spark, segmented_names(names, pages), "host-words")

    hosts = forms.select("host").distinct().select("host", F.explode(F.split("host", r"\.")).alias("name"))
    tokens = hosts.join(words, "name").select("host", F.explode("words").alias("token"))
    in_host = tokens.groupBy("host").agg(F.collect_list(F.concat(F.lit("host:"), "token")).alias("_words"))
    in_path = F.transform(F.filter(F.split(F.lower("_shape"), "[^\\p{L}\\p{N}]+"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    tokens = forms.join(in_host, "host", "left").withColumn("tokens", F.concat(F.coalesce("_words", F.array().cast("array<string>")), in_path))
    tokens = materialize(spark, tokens.drop("_words"), "url-tokens")

    def pages_with(verdict: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_ruled") == verdict, F.col("_pages"))), F.lit(0))

    one = tokens.where("_ruled is not null").select("_ruled", "_pages", F.explode("tokens").alias("token"))
    counts = one.groupBy("token").agg(pages_with("allow").alias("allow"), pages_with("block").alias("block"))
    counts = materialize(spark, counts, "url-model")
    sums = counts.agg(F.coalesce(F.sum("allow"), F.lit(0)).alias("a"), F.coalesce(F.sum("block"), F.lit(0)).alias("b"), F.count("*").alias("v")).first()
    prior = tokens.agg(pages_with("allow").alias("a"), pages_with("block").alias("b")).first()
    prior = math.log((prior.a + 1) / (prior.b + 1))
    odds = F.log((F.col("allow") + 1) / (sums.a + sums.v + 1)) - F.log((F.col("block") + 1) / (sums.b + sums.v + 1))
    scored = (tokens.where("_ruled is null").select("host", "_shape", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("host", "_shape").agg((F.sum(odds) + prior).alias("score")))
    scored = scored.toDF("_host", "_form", "score")
    judged = judged.join(scored, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_form")) & F.col("_ruled").isNull(), "left")
    judged = judged.withColumn("score", F.when(F.col("_ruled").isNull(), F.coalesce("score", F.lit(prior))))
    verdict = F.coalesce("_ruled", F.when(F.col("score") < 0, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("_ruled", "_shape", "_host", "_form")


RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
         Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "score")
