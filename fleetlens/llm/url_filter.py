"""Judge web addresses by curated rules, and by the words in them.

Host names run words together. A unigram model splits each part of a host name
into its most probable words, and naive Bayes scores them with the words of the
path. The word counts come from the pages' own texts. The classifier starts
from a few words that mark unwanted sites: addresses with such a word are its
examples for blocking, all others for allowing, and it learns from them what
else unwanted addresses have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import lower_ascii, read_table, small_side, stored

# (host, path, verdict): fits the host and its subdomains, and paths that begin
# like this. The longest rule that fits decides.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# What follows a host's own names: the last part, with the general part that many
# countries put before it (co.uk), and perhaps a port.
PUBLIC_SUFFIX = r"\.(((ac|co|com|edu|go|gob|gouv|gov|ltd|mil|ne|net|or|org|plc)\.[a-z]{2})|[^.]*)\.?(:[0-9]*)?$"
# Words that mark an address as an example for blocking, by topic.
BLOCKED_WORDS = tuple(
    (
        "ads adserver adware advert adverts track tracker trackers tracking popup popups clickbait "
        "spam spams spammer spammers spamming farm farms phishing malware spyware ransomware botnet scam scams scammer "
        "casino casinos bet bets betting bettor gamble gambler gamblers gambling poker roulette blackjack jackpot jackpots slots sportsbook bookmaker bookmakers "
        "adult adults porn porno pornos pornography xxx sex sexy sexual erotic erotica nude nudes nudity naked hentai milf fetish camgirl camgirls escort escorts hookup hookups "
        "pill pills viagra cialis levitra steroid steroids "
        "loan loans payday "
        "torrent torrents warez crack cracked cracks keygen keygens pirated"
    ).split()
)
LONGEST_WORD = 20
# A word that no page has costs as much as one seen this often, and a further
# factor for each letter.
UNSEEN, PER_LETTER = 0.01, 0.1


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name`` (Viterbi over its ends)."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[start:end]) or UNSEEN * PER_LETTER ** (end - start)
            options.append((best[start][0] + math.log(seen / (total + 1)), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _split_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [
            best_split(r["name"], {c["piece"]: c["n"] for c in r["counts"]}, r["total"]) for r in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(split, pa.list_(pa.string()))], ["name", "words"])


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split each ``name`` into words, given ``words`` (word, n).

    A name meets only the counts of its own substrings, by a join, so the
    vocabulary is never gathered in one place. Returns ``name`` and ``words``.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    ends = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.char_length("name")))
    starts = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("start")
    pieces = names.where("name != ''").select("name", starts, ends.alias("sizes")).select(
        "name", F.explode(F.transform("sizes", lambda size: F.substring(F.col("name"), F.col("start"), size))).alias("piece")
    )
    known = pieces.distinct().join(words.withColumnRenamed("word", "piece"), "piece", "left")
    found = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("piece", "n"))).alias("counts")
    return known.groupBy("name").agg(found).withColumn("total", F.lit(total).cast("long")).mapInArrow(
        _split_names, "name string, words array<string>"
    )


def page_words(pages: DataFrame) -> DataFrame:
    """How often each word of letters a-z occurs in the pages' visible text."""
    text = F.lower(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    word = F.explode(F.regexp_extract_all(text, F.lit(r"[a-z]+"), F.lit(0))).alias("word")
    return pages.where("html is not null").select(word).where(F.char_length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


def judge_addresses(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its address.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (that decided, or null),
    ``verdict``, ``words`` (of the host without its public suffix, and of the
    path) and ``block_score`` (log odds for blocking; 0 without known words). An
    address that is null or has no ``://`` has an empty host and path and is
    allowed, as is a score of 0. Repeated rows are judged alike.
    """
    host, path = address_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    names = F.split(F.regexp_replace("host", PUBLIC_SUFFIX, ""), r"[^a-z]+")
    in_path = F.filter(F.split(F.lower("path"), r"[^a-z]+"), lambda w: w != "")
    # Addresses with the same words are scored once.
    keyed = rows.withColumns({"names": F.filter(names, lambda w: w != ""), "in_path": in_path})
    keyed = keyed.withColumn("key", F.xxhash64("names", "in_path"))
    kinds = keyed.groupBy("key").agg(
        F.first("names").alias("names"), F.first("in_path").alias("in_path"), F.count("*").alias("n")
    )
    kinds = stored(kinds, "address-words")
    split = segment_names(kinds.select(F.explode("names").alias("name")).distinct(), stored(page_words(pages), "page-words"))
    in_host = kinds.select("key", "n", F.explode("names").alias("name")).join(split, "name")
    tokens = in_host.select("key", "n", F.explode("words").alias("word")).unionByName(
        kinds.select("key", "n", F.explode("in_path").alias("word"))
    )
    listed = tokens.groupBy("key", "n").agg(F.sort_array(F.collect_list("word")).alias("words"))
    marked = F.arrays_overlap("words", F.array(*map(F.lit, BLOCKED_WORDS)))
    listed = stored(listed.withColumn("marked", marked), "address-tokens")
    bad, good = F.when(F.col("marked"), F.col("n")).otherwise(0), F.when(F.col("marked"), 0).otherwise(F.col("n"))
    sites = listed.agg(F.sum(bad), F.sum(good)).first()
    counts = listed.select(bad.alias("bad"), good.alias("good"), F.explode("words").alias("word"))
    counts = stored(counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "word-classes")
    sums = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    chance = lambda kind: F.log((F.col(kind) + 1) / float((sums[kind] or 0) + sums["n"] + 1))
    weights = small_side(counts.select("word", (chance("bad") - chance("good")).alias("odds")), 40)
    prior = math.log(((sites[0] or 0) + 1) / ((sites[1] or 0) + 1))
    scores = listed.select("key", "words", F.explode("words").alias("word")).join(weights, "word").groupBy("key").agg(
        (F.sum("odds") + prior).alias("score"), F.first("words").alias("words")
    )
    scores = small_side(stored(scores, "address-scores"), 200)
    score = F.coalesce("score", F.lit(0.0))
    return keyed.join(scores, "key", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
        score.alias("block_score"),
    )


def page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(read_table(spark, folder, "pages"))
