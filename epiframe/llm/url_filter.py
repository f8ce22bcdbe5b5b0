"""URL filtering: host and path rules first, a character language-model ratio for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators.keys import broadcast_if_small
from epiframe.sources.store import materialize


@dataclass(frozen=True)
class UrlRule:
    """A decision for a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

#: Characters that a context holds at most; every gram has one more.
CONTEXT = 3
#: Weight of a shorter context's estimate, in observed characters.
PRIOR = 4.0
#: Characters a URL is taken to be written in, for the estimate without any context.
ALPHABET = 64.0


def filter_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, tail: float = 0.05, least_right: float = 0.8
) -> DataFrame:
    """Judge every page's URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns a row per
    input row: ``page_id``, ``host`` (after the first ``://``, A-Z in lower case), ``path``,
    ``rule`` (the longest that fits, or null), ``verdict`` (``allow`` or ``block``) and
    ``score``. A null URL, or one without ``://``, has an empty host and path.

    The URLs on which a rule decides are the examples. Of no URL do the models see what rules
    may speak of: the last labels of the host and the first folders of the path, as many as the
    longest rule names. So they learn what else such URLs have in common, and not the rules.
    Four fifths of the examples give two smoothed variable-order Markov models, of accepted and
    of rejected URLs.
    ``score`` is the difference of the two log-likelihoods per character. The other fifth sets
    the threshold: halfway between the score that a share ``tail`` of accepted URLs falls below
    and the one that as many rejected URLs exceed. A URL without a rule is blocked when its
    score is below it. If that would judge less than ``least_right`` of either kind of held-out
    examples rightly, or there are none, all URLs without a rule are allowed.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.select("*", _ruling(rules, "name").alias("rule"), _ruling(rules, "verdict").alias("ruled"))
    labels, folders = F.split("host", r"\."), F.split(F.lower("path"), "/")
    hidden_labels = max(rule.host.count(".") + 1 for rule in rules)
    hidden_folders = max(rule.path.count("/") for rule in rules)
    shown = F.array_join(F.slice(labels, F.lit(1), F.greatest(F.size(labels) - hidden_labels, F.lit(0))), ".")
    rest = F.concat(shown, F.lit("/"), F.array_join(F.slice(folders, F.lit(hidden_folders + 1), F.size(folders)), "/"))
    urls = materialize(
        urls.select(
            "*",
            F.monotonically_increasing_id().alias("_row"),
            F.concat(F.lit("^" * CONTEXT), rest, F.lit("$")).alias("_text"),
            (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_out"),
        )
    )
    example = F.when(~F.col("held_out"), F.col("ruled")).alias("example")
    parts = F.expr(f"transform(sequence(1, length(_text) - {CONTEXT}), i -> substr(_text, i, {CONTEXT + 1}))")
    grams = urls.select("_row", example, F.explode(parts).alias("gram"))
    ratios = broadcast_if_small(materialize(gram_scores(grams)))
    scored = grams.select("_row", "gram").join(ratios, "gram").groupBy("_row").agg(F.avg("ratio").alias("score"))
    scores = materialize(urls.join(scored, "_row").select("page_id", "host", "path", "rule", "ruled", "held_out", "score"))
    threshold = _threshold(scores.where("held_out and ruled is not null"), tail, least_right)
    judged = F.lit("allow") if threshold is None else F.when(F.col("score") < threshold, "block").otherwise("allow")
    return scores.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")


def _threshold(examples: DataFrame, tail: float, least_right: float) -> float | None:
    """The score that divides held-out examples, or None where the models don't tell them apart."""
    accepted, rejected = (F.when(F.col("ruled") == kind, F.col("score")) for kind in ("allow", "block"))
    low, high = examples.agg(F.percentile_approx(accepted, tail), F.percentile_approx(rejected, 1 - tail)).first()
    if low is None or high is None:
        return None
    threshold = (low + high) / 2
    right = examples.agg(
        F.avg((accepted >= threshold).cast("double")), F.avg((rejected < threshold).cast("double"))
    ).first()
    return threshold if min(right) >= least_right else None


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def _ruling(rules: tuple[UrlRule, ...], field: str) -> Column:
    """``field`` of the longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + rule.host)) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, getattr(rule, field)).otherwise(found)
    return found


def gram_scores(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each gram's last character after the ones before it.

    Grams are counted before the shuffle. Counts of shorter contexts are sums over that table
    of distinct grams, which the alphabet bounds. An estimate adds the next
    shorter context's estimate with weight ``PRIOR``, so a context counts for more the more
    often it was seen, and unseen ones fall back.
    """
    counts = grams.groupBy("gram").agg(
        F.count_if(F.col("example") == "allow").alias("accepted"), F.count_if(F.col("example") == "block").alias("rejected")
    )
    kinds = ("accepted", "rejected")
    counts = materialize(counts)
    scored = counts.select("gram")
    for length in range(1, CONTEXT + 1):
        # The last ``length`` context characters, without and with the one they predict.
        for name, width in (("seen", length), ("hit", length + 1)):
            part = F.substring("gram", CONTEXT + 1 - length, width)
            sums = counts.groupBy(part.alias("part")).agg(*[F.sum(k).alias(f"{name}_{length}_{k}") for k in kinds])
            scored = scored.join(sums, part == F.col("part")).drop("part")
    estimates = {}
    for kind in kinds:
        estimate = F.lit(1 / ALPHABET)
        for length in range(1, CONTEXT + 1):
            seen, hit = F.col(f"seen_{length}_{kind}"), F.col(f"hit_{length}_{kind}")
            estimate = (hit + PRIOR * estimate) / (seen + PRIOR)
        estimates[kind] = estimate
    return scored.select("gram", (F.ln(estimates["accepted"]) - F.ln(estimates["rejected"])).alias("ratio"))
