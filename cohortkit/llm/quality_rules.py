"""Quality rules as a ledger of bits: every rule is evaluated once per text,
and policies and ablations then read only the stored bits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import SPACES, durable, let, word_list
from cohortkit.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
# Words in a window whose repetition counts.
WINDOW = 5

# Each rule has the bit of its place, so new rules go to the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 3 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 12 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 4 * F.col("n_lines"),
    "few_letters": lambda: 10 * F.col("n_letters") < 4 * F.col("word_chars"),
    "capitals": lambda: 10 * F.col("n_capitals") > 5 * F.col("n_letters"),
}

# The rules each version of the policy applies.  A published version never changes.
POLICIES = {
    1: ("few_words", "repeated_windows", "short_words", "long_words", "symbols", "repeated_lines"),
    2: tuple(RULES),
}
BASE = ("few_words", "repeated_windows")


def _rest(text: Column, pattern: str) -> Column:
    """How many characters stay when all matches of ``pattern`` go."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur more than once, given each
    window's hash in order: equal windows meet by sorting, and each repeated
    one adds the words that the one before it did not cover."""

    def repeated(s: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["at"]))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("at"))
    add = lambda done, at: F.struct((done["words"] + F.least(at - done["at"], F.lit(WINDOW))).alias("words"), at.alias("at"))
    return F.aggregate(let(F.sort_array(placed), repeated), none, add, lambda done: done["words"])


def _repeat_words(words: Column) -> Column:
    def windows(h: Column) -> Column:
        whole = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))
        return F.slice(whole, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    # Most texts repeat nothing, which a set tells without sorting.
    return let(hashed, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))


def measure(text: Column) -> list[Column]:
    """The measurements that rules read, as long columns; NULL counts as an
    empty text.

    n_words; word_chars (code points in words); n_symbols; n_lines (lines
    with a word) and n_dup_lines (those equal to an earlier one);
    n_repeat_words (words in windows of five that occur twice or more, the
    first occurrence included); n_letters and n_capitals.
    """
    text = F.coalesce(text, F.lit(""))
    counted = let(word_list(text), lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    full = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    lines = let(full, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return [
        counted.alias("__words"),
        lines.alias("__lines"),
        _rest(text, f"[{SPACES}]+").alias("word_chars"),
        _rest(text, f"[^{SYMBOLS}]+").alias("n_symbols"),
        _rest(text, r"\P{L}+").alias("n_letters"),
        _rest(text, r"\P{Lu}+").alias("n_capitals"),
    ]


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of :func:`measure` and ``failures``, whose bit
    k is set where the text breaks the k-th rule of :data:`RULES`.

    One row per row of ``docs``, in one pass without a shuffle.  A NULL text
    is judged as an empty one, and a NULL doc_id stays NULL.
    """
    measured = docs.select("doc_id", *measure(F.col("text")))
    names = {"__words": ("n_words", "n_repeat_words"), "__lines": ("n_lines", "n_dup_lines")}
    flat = [F.col(s)[n].cast("long").alias(n) for s, parts in names.items() for n in parts]
    measured = measured.select("doc_id", *flat, "word_chars", "n_symbols", "n_letters", "n_capitals")
    failures = F.lit(0).cast("long")
    for bit, broken in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(broken(), F.lit(1 << bit).cast("long")).otherwise(0))
    return measured.withColumn("failures", failures)


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(n) for n in names)


def breaks(names: tuple[str, ...]) -> Column:
    """Whether a row of the ledger breaks any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(names)).cast("long")) != 0


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with ``kept``: whether no rule of that policy is broken."""
    return ledger.withColumn("kept", ~breaks(POLICIES[version]))


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does to the corpus: how many texts break it
    (n_failed), how many break no other rule (n_only), and how many the policy
    would keep without it (n_kept_without).

    Texts are first counted per combination of broken rules, of which there
    are few, so a report over any number of texts moves a few rows.  An empty
    ledger gives zeros.
    """
    rules = POLICIES[version]
    broken = F.col("failures").bitwiseAND(F.lit(rule_mask(rules)).cast("long"))
    combined = ledger.groupBy(broken.alias("broken")).agg(F.count("*").alias("n"))
    counts = []
    for name in rules:
        bit = F.lit(rule_mask((name,))).cast("long")
        others = F.col("broken").bitwiseAND(F.bitwise_not(bit))
        hit = F.col("broken").bitwiseAND(bit) != 0
        sums = [F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)) for c in (hit, hit & (others == 0), others == 0)]
        counts.append(F.struct(F.lit(name).alias("rule"), *(s.alias(n) for s, n in zip(sums, ("n_failed", "n_only", "n_kept_without")))))
    return combined.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger of all documents under the latest policy."""
    ledger = apply_policy(durable(rule_ledger(read_table(spark, data_dir, "documents"))), max(POLICIES))
    return ledger.withColumn("base_failed", breaks(BASE))


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality rule removes from the documents, alone and with others."""
    return ablations(rule_ledger(read_table(spark, data_dir, "documents")), max(POLICIES))
