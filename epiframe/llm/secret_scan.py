"""Secret scanning: a trigram index picks the documents on which a rule's pattern runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.trigrams import trigram_query
from epiframe.sources.store import materialize


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of a group of a match.

    The pattern is read by both Java and Python, and matches do not overlap.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


#: From the BEGIN line through the END line, or else through what follows of the key: long
#: runs of base64, shorter ones that fill a line or end in padding, and encryption headers.
#: Possessive repeats keep the work in proportion to the text and the stack flat.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----(?:BEGIN|END) )){0,20000}+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:\\[nrt]|[\s\"'+>\\])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/]++={1,2}+)"
    r"|(?:\r?\n|\\n)[\x20\t>]*+[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))*+)"
)

#: Rules in the order that breaks ties between spans of the same start.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_api", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: every match of every rule in the whole text.

    ``docs`` needs ``doc_id`` and ``text``; all columns are kept, but for one already named
    ``secret_spans``, which is replaced. A span has ``start`` and ``end`` (code points, end
    exclusive), ``rule`` (its place in ``rules``) and ``kind``; spans are sorted. A null or
    empty text has none, and every input row is returned once, repeated rows too.

    Each pattern's mandatory trigrams form a Boolean query. Postings of these trigrams are
    intersected by document, and a pattern runs only on the documents its query finds;
    patterns without mandatory trigrams run on all.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("secret_spans", "_id", "_rules")
    if indexed:
        found = materialize(candidates(postings(docs, indexed), indexed))
        found = found.withColumnRenamed("doc_id", "_id")
        docs = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
    spans = []
    for place, rule in enumerate(rules):
        runs = F.array_contains("_rules", rule.kind) if rule.kind in indexed else F.lit(True)
        spans.append(F.when(runs & text.rlike(rule.pattern), _matches(text, rule, place)).otherwise(_no_spans()))
    return docs.withColumn("secret_spans", F.array_sort(F.concat(*spans))).drop("_id", "_rules")


def postings(docs: DataFrame, queries: dict) -> DataFrame:
    """Inverted index over the trigrams that the queries name: ``gram`` and ``doc_id``.

    Grams are matched in lower-cased text. One row per gram and input row that holds it, so
    a gram of very many documents spreads over all tasks.
    """
    grams = sorted({g for query in queries.values() for clause in query for option in clause for g in option})
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams]))
    return lowered.select("doc_id", F.explode(held).alias("gram"))


def candidates(index: DataFrame, queries: dict) -> DataFrame:
    """Documents for which a rule's trigram query holds: ``doc_id`` and ``_rules``.

    A document meets an alternative when it is in all its grams' postings, a clause when it
    meets one alternative, and the query when it meets every clause. The document leads
    every grouping, so its postings are shuffled once.
    """
    terms = [
        (gram, kind, len(query), c, o, len(option))
        for kind, query in queries.items()
        for c, clause in enumerate(query)
        for o, option in enumerate(clause)
        for gram in option
    ]
    columns = "gram string, kind string, clauses int, clause int, option int, grams int"
    named = F.broadcast(index.sparkSession.createDataFrame(terms, columns))  # as many rows as the rules have grams
    return (
        index.repartition("doc_id")
        .distinct()
        .join(named, "gram")
        .groupBy("doc_id", "kind", "clauses", "clause", "option", "grams")
        .count()
        .where("count = grams")
        .groupBy("doc_id", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("_rules"))
    )


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; spans that overlap become one."""
    merged = F.aggregate(
        spans,
        F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when(
            F.size(done) > 0,
            F.when(
                s["start"] < F.element_at(done, -1)["end"],
                F.concat(
                    F.slice(done, F.lit(1), F.size(done) - 1),
                    F.array(
                        F.struct(
                            F.element_at(done, -1)["start"].alias("start"),
                            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                        )
                    ),
                ),
            ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))),
        ).otherwise(F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))),
    )
    starts = F.concat(F.array(F.lit(0)), merged["end"])
    ends = F.concat(merged["start"], F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(kept, mask)).otherwise(text)


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start: int, end: int, rule: int, kind: string>>)")


def _matches(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans of a rule's matches: the text between matches gives their positions."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    sized = F.zip_with(
        F.arrays_zip(whole.alias("whole"), checked.alias("checked")),
        F.slice(between, F.lit(1), F.size(between) - 1),
        lambda match, gap: F.struct(
            F.length(gap).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["checked"]) >= rule.least_length).alias("holds"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + match["length"]
        span = F.struct(
            begin.alias("start"), end.alias("end"), F.lit(place).alias("rule"), F.lit(rule.kind).alias("kind")
        )
        spans = F.when(match["holds"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(sized, start, step, lambda state: state["spans"])


def secret_digests(docs: DataFrame, base_kinds: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts and positions of the secrets in every document.

    Returns ``doc_id``, ``n_<kind>`` for each of ``base_kinds``, ``base_sha256`` (digest of
    the spans of these kinds) and ``spans``: all spans as ``kind:start:end``, comma-joined.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(docs.select("doc_id", "text"))
    counts = [
        F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*base_kinds))
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans")
    )
