"""Secrets in documents, found through an inverted index of trigrams.

Every rule is a regular expression.  The literal text that a match must
contain gives a Boolean query over trigrams: all trigrams of one of the
alternatives, for every such stretch.  The index lists the documents of each
trigram that some rule asks for; intersecting the lists gives the candidates on
which the expression itself runs.  A rule that demands no literal text of three
characters or more runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.stages import Stage


@dataclass(frozen=True)
class Rule:
    """A match counts when ``group`` of the expression has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Token formats that their issuers publish.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + TOKEN_RULES
REPLACEMENT = "[SECRET]"
#: Alternatives that one stretch of literal text may have before it is given up.
_MOST_ALTERNATIVES = 64

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What a match of ``pattern`` must contain, in lower case.

    The result is a list of conditions that all hold; each is a list of trigram
    sets of which one is complete.  An empty list means that nothing is certain.
    """
    stretches: list[set[str]] = []

    def literals(item) -> set[str] | None:
        """All texts that a part of the pattern stands for, or None when they can't be listed."""
        kind, value = str(item[0]), item[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind == "SUBPATTERN":
            return sequence(value[-1])
        if kind == "BRANCH":
            branches = [sequence(b) for b in value[1]]
            return None if None in branches else set().union(*branches)
        if kind == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            once = sequence(value[2])
            return None if once is None else once | {""}
        return None

    def sequence(items) -> set[str] | None:
        texts = {""}
        for item in items:
            more = literals(item)
            if more is None or len(texts) * len(more) > _MOST_ALTERNATIVES:
                return None
            texts = {a + b for a in texts for b in more}
        return texts

    now = {""}
    for item in regex_parser.parse(pattern):
        more = literals(item)
        if more is None or len(now) * len(more) > _MOST_ALTERNATIVES:
            stretches.append(now)
            now = more or {""}
        else:
            now = {a + b for a in now for b in more}
    stretches.append(now)
    query = [{frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts} for texts in stretches if min(map(len, texts)) >= 3]
    # An alternative that asks for more than another adds nothing.
    return [sorted((a for a in texts if not any(b < a for b in texts)), key=sorted) for texts in query]


def _row_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``row_key``) for each wanted trigram in a document's text."""
    held = F.array_compact(F.array(*(F.when(F.contains(F.col("low"), F.lit(t)), F.lit(t)) for t in trigrams)))
    return (docs.select(_row_key().alias("row_key"), F.lower("text").alias("low"))
            .select("row_key", F.explode(held).alias("trigram")))


def candidate_rules(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect postings: for each document (``row_key``) the ``rules`` whose query it satisfies."""
    def holds(query: Query) -> Column:
        every = [reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, sorted(t))), "trigrams")) == 0 for t in texts])
                 for texts in query]
        return reduce(Column.__and__, every)

    together = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("trigrams"))
    rules = F.array_compact(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())))
    return together.select("row_key", rules.alias("rules")).filter(F.size("rules") > 0)


def _matches(rule: Rule, rank: int) -> Column:
    """All matches of one rule as (start, rank, end, kind), from the texts between them and their own lengths."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("counted"))
    span = "array<struct<start:int,rank:int,end:int,kind:string>>"

    def place(done: Column, item: Column) -> Column:
        start = done.at + F.char_length(item.gap)
        end = start + F.coalesce(F.char_length(item.match), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.char_length(item.counted) >= rule.least, F.concat(done.spans, one))
                        .otherwise(done.spans).alias("spans"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")), place, lambda d: d.spans)
    return F.when(F.col("text").rlike(rule.pattern), placed).otherwise(F.array().cast(span))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: an array of ``start``, ``rank``, ``end`` and ``kind``.

    Positions count characters and exclude the end; spans are sorted by start
    and by the rules' order.  Matches of one rule don't overlap, those of two
    rules may.  A missing or empty text has none.  Rows that share an
    identifier are each judged by their own text.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for texts in q for one in texts for t in one})
    key, wanted = "secret scan key", "secret scan rules"
    postings = Stage("trigram-index").keep(trigram_postings(docs, trigrams))
    candidates = candidate_rules(postings, indexed).select(F.col("row_key").alias(key), F.col("rules").alias(wanted))
    keyed = docs.withColumn(key, _row_key()).join(candidates, key, "left")
    spans = [_matches(r, i) if r.kind not in indexed else F.when(F.array_contains(wanted, r.kind), _matches(r, i))
             for i, r in enumerate(rules)]
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return keyed.withColumn("secrets", F.sort_array(F.concat(*(F.coalesce(s, empty) for s in spans)))).drop(key, wanted)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; ``n_chars``, where present, is counted again.

    All rows and columns stay.  Spans that overlap or touch become one mark.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring("text", done.at + 1, span.start - done.at)
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(
            (span.start > done.at) | (F.size(done.parts) == 0), F.concat(done.parts, F.array(before, F.lit(REPLACEMENT)))
        ).otherwise(done.parts).alias("parts"))

    clean = F.aggregate("secrets", start, cut, lambda d: F.concat(
        F.array_join(d.parts, ""), F.substring("text", d["at"] + 1, F.char_length("text"))))
    found = find_secrets(docs)
    out = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.rank < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
