"""Quality rules: a ledger of failed rules, and policies that read it.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a new policy version, or the effect of dropping
a rule, needs no second pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import GAP_CHARACTERS, WORD_GAP, read_table

SYMBOLS = "#*$%&|<>"

# Rule name: condition over the measurements under which a document fails. The
# position in this list is the rule's bit, so new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "all_upper",
    "exclamations": "10 * n_exclamations > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Policy version: the rules that reject a document. "base" holds the rules that
# no later version may drop.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of these rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _bound(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may read it often."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column) -> Column:
    """Count the words that lie in a three-word window found more than once.

    ``windows`` has the hash of each window by position. Sorting brings equal
    hashes together. Few repeated hashes are looked up directly; where a text
    repeats itself much, the windows are sorted along with their positions.
    """

    def by_lookup(repeated: Column) -> Column:
        return F.array_compact(F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i)))

    def by_position(rows: Column) -> Column:
        last = F.size(rows) - 1

        def start(row: Column, k: Column) -> Column:
            before = (k > 0) & (F.get(rows, k - 1)["h"] == row["h"])
            after = (k < last) & (F.get(rows, k + 1)["h"] == row["h"])
            return F.when(before | after, row["i"])

        return F.array_compact(F.transform(rows, start))

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _bound(
        F.sort_array(windows),
        lambda s: F.array_distinct(F.array_compact(F.transform(s, lambda h, k: F.when((k > 0) & (F.get(s, k - 1) == h), h)))),
    )
    return _bound(
        repeated,
        lambda r: covered(F.when(F.size(r) <= 50, by_lookup(r)).otherwise(_bound(placed, by_position))),
    )


def _repeated_words(words: Column) -> Column:
    def of_hashes(hashes: Column) -> Column:
        n = F.size(hashes)
        windows = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(n - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )
        return _bound(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered_words(w)),
        )

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure every document once and store which rules it fails.

    Words are runs of characters other than ASCII white space. Columns:
    ``doc_id``; the measurements ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``n_exclamations``, ``all_upper`` (it has letters, none in lower case); and
    ``failures``, one bit per rule in the order of RULES. A null or empty text
    has no words and measures 0 throughout. Repeated rows are measured alike;
    other columns of the table are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    gaps = F.lit(GAP_CHARACTERS)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, gaps) != "")
    words = F.filter(F.split(F.btrim(text, gaps), WORD_GAP), lambda word: word != "")
    without = lambda characters: F.char_length(text) - F.char_length(F.translate(text, characters, ""))
    measured = docs.select(
        "doc_id",
        _bound(
            words,
            lambda w: F.struct(
                F.size(w).alias("n"),
                F.char_length(F.array_join(w, "")).alias("chars"),
                _repeated_words(w).alias("repeated"),
            ),
        ).alias("words"),
        F.when(text.rlike(f"[{SYMBOLS}]"), without(SYMBOLS)).otherwise(0).alias("n_symbols"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        F.when(text.contains("!"), without("!")).otherwise(0).alias("n_exclamations"),
        ((F.upper(text) == text) & (F.lower(text) != text)).alias("all_upper"),
    )
    ledger = measured.select(
        "doc_id",
        F.col("words.n").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("n_exclamations").cast("long").alias("n_exclamations"),
        "all_upper",
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return ledger.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def apply_policy(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """Add ``base_failed`` and ``kept`` under one policy version."""
    fails = lambda mask: F.col("failures").bitwiseAND(F.lit(mask)) != 0
    base, policy = policy_mask(POLICIES["base"]), policy_mask(POLICIES[version])
    return ledger.withColumns({"base_failed": fails(base), "kept": ~fails(base | policy)})


def ablations(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """What each rule of a policy does: one row per rule.

    Documents with the same failure bits are counted first, so the report is
    worked out from at most one row per bit pattern. Columns: ``rule``,
    ``failing`` (documents that fail it), ``only_this_rule`` (documents that the
    policy would keep without it).
    """
    mask = policy_mask(POLICIES[version])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in POLICIES[version]]))
    each = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.rule", "r.bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    return apply_policy(rule_ledger(read_table(spark, folder, "documents")))


def drop_poor_documents(docs: DataFrame, version: str = "v1") -> DataFrame:
    """Keep the rows whose text passes the policy, with all their columns."""
    row = F.struct(*[F.col(c) for c in docs.columns])
    judged = apply_policy(rule_ledger(docs.select(row.alias("doc_id"), F.col("text"))), version)
    return judged.where("kept").select("doc_id.*")
