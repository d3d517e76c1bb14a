"""URL filter: rules by host and path first, then a weighted vocabulary.

One Aho-Corasick pass over the URL finds strict and soft terms that stand as
whole words.  One strict term or several distinct soft ones reject a URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import read_table

# Words that alone tell of pornography, gambling, piracy or fraud.
STRICT = ("casino", "casinos", "cialis", "gambling", "hentai", "malware", "phishing", "porn", "porno", "sportsbook", "viagra", "warez", "xxx")
# Words that honest sites use too, but seldom together.
SOFT = (
    "adult", "ads", "bet", "bets", "betting", "bonus", "cheap", "clickbait", "coupon", "crack", "cracked", "dating", "discount", "escort", "escorts",
    "free", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "sex", "sexy", "slots", "spam", "torrent", "tracker", "winner",
)
# Distinct soft terms that reject a URL together.
SOFT_LIMIT = 2

# What to do with a host and its subdomains under a path.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def vocabulary(strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for weight, words in ((1, soft), (SOFT_LIMIT, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def is_rejected(url: str, terms: ahocorasick.Automaton) -> bool:
    """Whether the distinct whole-word terms of a URL weigh enough."""
    url, found = url.lower(), {}
    if not len(terms):
        return False
    for end, (word, weight) in terms.iter(url):
        start = end - len(word) + 1
        if not (start and url[start - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            found[word] = weight
    return sum(found.values()) >= SOFT_LIMIT


def _judge(strict: Sequence[str], soft: Sequence[str]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary(strict, soft)
        for batch in batches:
            rejected = [is_rejected(u or "", terms) for u in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(rejected, pa.bool_())], ["page_id", "host", "path", "rejected"])

    return judge


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose
    path begins ``path``; else NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> DataFrame:
    """page_id, host, path, the rule that decided (or NULL) and the verdict.

    The host follows the first ``://`` and has A-Z lower-cased.  A URL that is
    NULL or has no ``://`` has an empty host and path; no rule fits it, and
    the vocabulary judges what text there is.  ``strict`` and ``soft`` are
    lower-case words; one may be in both and is then strict.
    """
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    path = F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), r"^[^?#]*", 0)
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("rest")).withColumn("host", F.regexp_extract("rest", r"^[^/?#]*", 0))
    parts = parts.select("page_id", "url", lower.alias("host"), path.alias("path"))
    judged = parts.mapInArrow(_judge(strict, soft), "page_id long, host string, path string, rejected boolean")
    ruled = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.when(F.col("rejected"), "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return filter_urls(read_table(spark, data_dir, "pages"))
