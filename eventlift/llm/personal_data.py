"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form.  A word that hardly occurs without one of
them reveals it just as well: a name beside its e-mail address, say.  How much a word reveals is
measured over the whole corpus, as the information that it gives about the protected value (their
pointwise mutual information), relative to all the information in that value.  Words above
``DISCLOSURE`` are replaced too, wherever they stand: beside the value, further on, or in other texts.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlift.llm.saved import saved

#: The share of a value's information that a word may give; above it, the word is replaced.
DISCLOSURE = 0.9
#: Different contexts in which a word must stand beside a value.  Copies of a text are one context.
LEAST_CONTEXTS = 3
#: Characters before and after a value whose words are examined.
CONTEXT_CHARS = 80
#: Rows of a table of short keys that is sent to every task; a larger one is joined by its key.
SENT_ROWS = 1_000_000
#: Matches that are listed in one go; every further match copies that list.
RUN_MATCHES = 200

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "term")

# Possessive quantifiers change no match here: what follows never fits into what stands before.  Where a
# long run can't match, the look-behind saves trying again from each of its characters; \G still lets
# a match begin where the last one ended.
_LOCAL, _NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_NAME}++(?:\.{_NAME}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}[\p{L}\p{M}'-]+\p{L}"


def matches(text: Column, pattern: str) -> Column:
    """Each match of ``pattern``: ``start`` and ``stop`` in characters, and its ``value``."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("gap"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,stop:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.length(piece["value"])
        found = F.struct(start.alias("start"), stop.alias("stop"), piece["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def listed_runs(pieces: Column) -> Column:
        def add_run(runs: Column, first: Column) -> Column:
            at = F.coalesce(F.try_element_at(runs, F.lit(-1))["at"], F.lit(0))
            return F.concat(runs, F.array(F.aggregate(F.slice(pieces, first + 1, F.lit(RUN_MATCHES)), F.struct(at.alias("at"), none.alias("found")), add)))

        no_runs = F.array().cast("array<struct<at:int,found:array<struct<start:int,stop:int,value:string>>>>")
        return F.aggregate(F.sequence(F.lit(0), F.size(pieces), F.lit(RUN_MATCHES)), no_runs, add_run, lambda runs: F.flatten(runs["found"]))

    return F.transform(F.array(pieces), listed_runs)[0]  # within transform, the pieces are computed once


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def personal_spans(text: Column) -> Column:
    """Addresses and numbers in ``text``: ``start``, ``place`` (of the kind in KINDS), ``stop``, ``value``."""
    none = F.array().cast("array<struct<start:int,place:int,stop:int,value:string>>")
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][0-9 -]{10}"), "phone": text.contains("+")}

    def spans(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
        place = F.lit(KINDS.index(kind)).alias("place")
        return F.when(hints[kind], F.transform(valid, lambda m: F.struct(m["start"], place, m["stop"], m["value"]))).otherwise(none)

    return F.array_sort(F.concat(*[spans(kind) for kind in PATTERNS]))


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end of each, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["place"]], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap are replaced as one, by the first one's kind."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.struct(span["stop"].alias("at"), F.concat(state["out"], F.array(before, names[span["place"]])).alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(F.struct(F.greatest(state["at"], span["stop"]).alias("at"), state["out"].alias("out")))

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), add, joined)


def words_beside(spans: DataFrame) -> DataFrame:
    """Words near each protected value: the text that holds them (``text_key``), ``value``, ``term``, and the context."""
    one = spans.select("text_key", F.explode("contexts").alias("c"))
    beside = F.concat(
        F.transform(matches(F.col("c.before"), _WORD), lambda m: F.struct(F.lower(m["value"]).alias("term"), (m["start"] > 0).alias("whole"))),
        F.transform(matches(F.col("c.after"), _WORD), lambda m: F.struct(F.lower(m["value"]).alias("term"), (m["stop"] < CONTEXT_CHARS).alias("whole"))),
    )
    context = F.xxhash64("c.before", "c.after").alias("context")
    words = one.select("text_key", F.lower("c.value").alias("value"), context, F.explode(beside).alias("w"))
    # A word at the very edge of a context may be cut.
    return words.where("w.whole").select("text_key", "value", "context", "w.term")


def sent(table: DataFrame) -> DataFrame:
    """``table``, marked to be sent to every task unless it is too large for that."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def disclosing_words(docs: DataFrame, keys: DataFrame, beside: DataFrame, disclosure: float, least_contexts: int) -> DataFrame:
    """Pairs ``value``, ``term`` where the word gives at least the share ``disclosure`` of the value's information.

    ``keys`` holds the ``text_key`` of every row of ``docs``.  Copies of a text count as one text throughout.  Words are
    counted in all texts only if some word stands beside a value in enough contexts.
    """
    together = beside.groupBy("value", "term").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text_key").alias("n_both"))
    together = saved(together.where(F.col("contexts") >= least_contexts))
    if together.isEmpty():
        return together.select("value", "term")
    values = beside.groupBy("value").agg(F.countDistinct("text_key").alias("n_value"))
    distinct = keys.groupBy("text_key").agg(F.count("*").alias("copies"))
    repeated = saved(distinct.where("copies > 1"))
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
    # Each of n copies adds one nth, so that no text has to move to meet its copies.
    part = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    terms = texts.join(sent(repeated), "text_key", "left").select(part.alias("part"), F.explode(words).alias("term"))
    terms = terms.groupBy("term").agg(F.round(F.sum("part")).alias("n_term"))
    total = distinct.agg(F.count("*").alias("n_all"))
    known = together.join(terms, "term").join(values, "value").crossJoin(F.broadcast(total))  # a single row
    given = F.log(F.col("n_both") * F.col("n_all") / (F.col("n_term") * F.col("n_value")))
    return known.where(given >= disclosure * F.log(F.col("n_all") / F.col("n_value"))).where("n_value < n_all").select("value", "term")


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Personal data of every row: ``doc_id``, ``text_key`` (a hash of the text), and spans.

    ``base`` holds addresses and numbers, ``found`` also every occurrence of the words that give them away.  A NULL text is
    empty; repeated rows each get their spans; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text")).withColumn("base", personal_spans(F.col("text")))
    contexts = F.transform(
        "base",
        lambda s: F.struct(
            s["value"].alias("value"),
            F.substring("text", F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
            F.substring("text", s["stop"] + 1, F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    base = saved(base.select("doc_id", F.xxhash64("text").alias("text_key"), "base", contexts.alias("contexts")))
    beside = words_beside(base.where(F.size("base") > 0))
    telling = saved(disclosing_words(docs, base.select("text_key"), beside, disclosure, least_contexts).select("term").distinct())
    if telling.isEmpty():
        return base.select("doc_id", "text_key", "base", F.col("base").alias("found"))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("term")
    holders = saved(texts.select("text_key", terms).join(sent(telling), "term").select("text_key").distinct())
    if holders.count() <= SENT_ROWS:  # places are worked out only where there is something to find; with more, in all texts, so that none moves
        texts = texts.join(F.broadcast(holders), "text_key", "left_semi")
    words = texts.select("doc_id", "text_key", F.explode(matches(F.col("text"), _WORD)).alias("w"))
    told = words.select("doc_id", "text_key", "w.start", "w.stop", F.lower("w.value").alias("term")).join(sent(telling), "term")
    span = F.struct("start", F.lit(KINDS.index("term")).alias("place"), "stop", F.col("term").alias("value"))
    added = told.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).agg(F.collect_set(span).alias("added"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    found = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start:int,place:int,stop:int,value:string>>"))))
    return base.join(added, same, "left").select("doc_id", "text_key", "base", found.alias("found"))


def number_of(kind: str, spans: Column) -> Column:
    place = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["place"] == place)).cast("bigint")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Every row's counts of each kind, all spans, a digest of the spans found by form, and the text without them.

    ``clean_text`` has the kind in brackets in place of each span; a NULL text gives an empty one.
    """
    spans = personal_data(docs).where(F.size("found") > 0).dropDuplicates(["doc_id", "text_key"]).withColumnRenamed("doc_id", "in_doc").withColumnRenamed("text_key", "in_text")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_text")), "left")
    none = F.array().cast(spans.schema["found"].dataType)
    base, found = F.coalesce("base", none), F.coalesce("found", none)
    counts = [number_of(kind, base).alias(f"n_{kind}") for kind in PATTERNS]
    clean = F.when(F.col("found").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("found")))
    return rows.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"), clean.alias("clean_text"))
