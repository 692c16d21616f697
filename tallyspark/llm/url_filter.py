"""Decides on web addresses: by rules first, else by the words in them.

Names such as ``cheapcarsonline`` are cut into words with a unigram model: of all
ways to cut a name, a Viterbi search takes the one with the most probable words. Their
frequencies come from the pages' own text. A multinomial naive Bayes model then weighs
the words of host and path. It learns from the addresses that a rule decides, except for the names
that the rules themselves ask for, and from a list of words that speak for blocking. All
evidence counts as a share, so the same address gets the same verdict in a larger table of the same kind.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.ordering import stored

LONGEST = 24  # letters in a word
BLOCKED_WORDS = ("adult", "casino", "gambling", "porn", "sex", "spam", "viagra", "warez", "xxx")
BLOCKED_SHARE = 0.5  # of the blocked words, for each word of the list
EVEN = 0.001  # share that every word has on both sides
PRIOR = -3.0  # log odds for blocking before any word is read
UNKNOWN = 10.0  # how improbable a stretch is that is no known word, besides 3 for each letter


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (host and path, such as ``net/es/``) that fits, else null.

    A rule fits its host and all hosts below it if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda name: (len(name), name)):
        domain, slash, rest = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, name).otherwise(found)
    return found


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable cut of ``name`` into words. A stretch that is no known word is improbable, more so with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + (math.log(counts[word] / total) if (word := name[start:end]) in counts else -UNKNOWN - 3.0 * (end - start)), start)
                        for start in range(max(0, end - LONGEST), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_counts(texts: Column, pages: DataFrame) -> DataFrame:
    """``word, n`` over the visible text of all pages."""
    visible = F.regexp_replace(F.regexp_replace(F.lower(texts), r"(?s)<(script|style)\b.*?</\1>", " "), r"(?s)<[^>]*>", " ")
    return (pages.select(F.explode(F.regexp_extract_all(visible, F.lit("[a-z]+"), F.lit(0))).alias("word"))
            .where(F.length("word").between(2, LONGEST)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` of distinct names. Only words that occur in a name reach the task that cuts it."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    places = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(2), F.lit(LONGEST))
    inside = F.array_distinct(F.flatten(F.transform(places, lambda at: F.transform(lengths, lambda n: F.substring(F.col("name"), at, n)))))
    known = (names.select("name", F.explode(inside).alias("word")).join(counts, "word")
             .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts")))
    cut = F.udf(lambda name, counts: segment(name, dict(counts or {}), max(total, 2)), T.ArrayType(T.StringType()), useArrow=True)
    return names.join(known, "name", "left").select("name", cut("name", "counts").alias("words"))


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, words, score`` of every page.

    ``rules`` maps rules to ``allow`` or ``block``. ``score`` is the log odds for
    blocking of the words of host and path; it decides where no rule fits. A
    null address, or one without ``://``, has neither host nor path, no words, and is
    allowed or blocked by the odds alone. Repeated pages stay repeated.
    """
    named = pages.select(pages[id_col].alias("page_id"), host(pages[url_col]).alias("host"), path(pages[url_col]).alias("path"))
    ruled = named.withColumn("rule", rule(rules, F.col("host"), F.col("path")))
    names = F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit("[a-z]+"), F.lit(0))
    ruled = stored(ruled.withColumn("names", names), "addresses")
    said = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")] if rules else F.lit(None)
    # Addresses with the same names are judged once.
    kinds = stored(ruled.groupBy("names").agg(F.count_if(said == "allow").alias("allow"), F.count_if(said == "block").alias("block")), "names")
    asked = sorted({name for rule in rules for name in re.findall("[a-z]+", rule.lower())})
    taught = [F.when(~F.col("name").isin(asked), F.col(side)).otherwise(0).alias(side) for side in ("allow", "block")]
    each = kinds.select("names", "allow", "block", F.posexplode("names").alias("place", "name")).select("names", "place", "name", *taught)
    cut = stored(_segmented(each.select("name").distinct(), stored(word_counts(pages[text_col], pages), "words")), "segments")
    words = stored(each.join(cut, "name").select("names", "allow", "block", "place", F.explode("words").alias("word")), "words")
    table = words.groupBy("word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    allowed, blocked = (x or 1 for x in table.agg(F.sum("allow"), F.sum("block")).first())
    listed = F.when(F.col("word").isin(*BLOCKED_WORDS), BLOCKED_SHARE).otherwise(0.0)
    odds = table.select("word", F.log((F.col("block") / blocked + listed + EVEN) / (F.col("allow") / allowed + EVEN)).alias("odds"))
    scored = stored(words.join(odds, "word").groupBy("names").agg(
        F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words"), F.sum("odds").alias("odds")), "odds")
    score = F.coalesce("odds", F.lit(0.0)) + PRIOR
    return ruled.join(scored, "names", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(said, F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"), score.alias("score"))
