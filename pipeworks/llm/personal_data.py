"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and checked
(octets, the card's check digit, lengths). A found value is a protected entity: taking it
out is not enough where other words appear in hardly any text without it. Most values
stand in one text only and tell nothing by themselves, so their class is an entity too: the
domain of an e-mail address, the kind of any other value.

The corpus tells which words disclose an entity, from counts of different texts, each taken
as a whole. P(entity | word) is smoothed towards P(entity), as if ``SMOOTHING`` further
texts had the word, so that one shared text is no evidence. A word discloses an entity when
P(entity | word) is at least one half and log2(P(entity | word) / P(entity)) reaches
``DISCLOSED_BITS``. It is marked wherever it stands, also in texts without the entity.

Everything runs as DataFrame expressions. Null and empty texts hold nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: A match starts where the last one ended or where no earlier start could match, which
#: keeps the search linear in texts with very long runs of such characters.
EMAIL_CHARS = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{EMAIL_CHARS}]))[{EMAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{N}])"
SMOOTHING = 2.0
DISCLOSED_BITS = 6.0
SPANS = "array<struct<kind:string,start:int,stop:int,value:string>>"


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Every match with its place, from the matches and the lengths of what lies between."""
    pattern = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), between, lambda v, n: F.struct(v.alias("v"), n.alias("n"))
    )

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["n"]
        stop = start + F.coalesce(F.length(x["v"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), x["v"].alias("value"))
        spans = F.when(x["v"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(stop.alias("at"), spans.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(found, start, place, lambda state: state["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.lpad(x, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """The checked matches of all kinds, by kind and place."""

    def of_kind(kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind], kind), lambda x: _valid(kind, x["value"]))
        return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))

    return F.concat(*map(of_kind, KINDS))


def _replaced(text: Column, spans: Column, put: Callable[[Column, Column], Column]) -> Column:
    """The text with ``put(kind, length)`` in the place of every span.

    Where spans overlap, the one that starts first is replaced, and of two with one start
    the longer.
    """
    order = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(s["start"].alias("start"), (-s["stop"]).alias("back"), s["kind"].alias("kind")),
        )
    )

    def replace(state: Column, s: Column) -> Column:
        before = text.substr(state["at"] + 1, s["start"] - state["at"])
        new = put(s["kind"], -s["back"] - s["start"])
        done = F.struct((-s["back"]).alias("at"), F.concat(state["out"], before, new).alias("out"))
        return F.when(s["start"] >= state["at"], done).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(order, start, replace, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with line breaks over its personal data; all else keeps its place."""
    blank = _replaced(text, spans, lambda kind, length: F.repeat(F.lit("\n"), length))
    return F.when(F.size(spans) > 0, blank).otherwise(text)


def _entities(spans: Column) -> Column:
    """The different values among the spans, and their classes."""

    def value_and_class(s: Column) -> Column:
        value = F.lower(s["value"])
        domain = F.concat(F.lit("email:@"), F.substring_index(value, "@", -1))
        return F.array(F.concat(s["kind"], F.lit(":"), value), F.when(s["kind"] == "email", domain).otherwise(s["kind"]))

    return F.array_distinct(F.flatten(F.transform(spans, value_and_class)))


def _disclosing_terms(said: DataFrame) -> DataFrame:
    """The words (term) that disclose an entity, from rows (share, entities, words) of texts.

    The ``share`` of a text is one over its number of copies, so that sums count different texts.
    """
    total = said.agg(F.sum("share")).first()[0] or 1.0

    def discloses(n_both: str, n_term: str) -> Column:
        known = F.col("n_entity") / total
        given = (F.col(n_both) + SMOOTHING * known) / (F.col(n_term) + SMOOTHING)
        return (given >= 0.5) & (F.log2(given / known) >= DISCLOSED_BITS)

    terms = F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term")
    holding = said.where(F.size("entities") > 0)
    held = holding.select("share", "words", F.explode("entities").alias("entity"))
    entities = held.groupBy("entity").agg(F.sum("share").alias("n_entity"))
    # No word can disclose an entity that one found in all of its texts and no other would not.
    entities = stored(entities.where(discloses("n_entity", "n_entity")), "entities")
    pairs = held.join(entities, "entity").select("entity", "n_entity", "share", terms)
    pairs = pairs.groupBy("entity", "n_entity", "term").agg(F.sum("share").alias("n_both"))
    pairs = stored(pairs.where(discloses("n_both", "n_both")), "pairs")
    spoken = said.select("share", terms).groupBy("term").agg(F.sum("share").alias("n_term"))
    return pairs.join(spoken, "term").where(discloses("n_both", "n_term")).select("term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, spans, terms) for every row of ``docs`` (doc_id, text).

    ``spans`` holds the personal data by kind and place, ``terms`` the words outside it that
    disclose personal data. Places are code points from 0, their ends exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).withColumn("spans", personal_spans(F.col("text")))
    found = found.withColumn("text_key", F.xxhash64("text"))
    rest = _blanked(F.col("text"), F.col("spans"))
    words = F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)))
    said = stored(found.select("text_key", _entities(F.col("spans")).alias("entities"), words.alias("words")), "words")
    copies = said.groupBy("text_key").agg((1 / F.count("*")).alias("share")).where("share < 1")
    shared = said.join(stored(copies, "copies"), "text_key", "left").withColumn("share", F.coalesce("share", F.lit(1.0)))
    telling = stored(_disclosing_terms(shared), "telling")
    marks = said.select("text_key", F.explode("words").alias("word")).withColumn("term", F.lower("word"))
    marks = marks.join(telling, "term", "left_semi").groupBy("text_key")
    marks = stored(marks.agg(F.array_join(F.collect_set("word"), "|").alias("any")), "marks")
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), "any", F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.when(F.col("any").isNotNull(), matches(rest, whole, TERM)).otherwise(F.array().cast(SPANS))
    return found.join(marks, "text_key", "left").select("doc_id", "text", "spans", terms.alias("terms"))


def sanitised(text: Column, spans: Column, terms: Column) -> Column:
    """The text with personal data generalised to its kind and disclosing words removed."""
    return _replaced(
        text,
        F.concat(spans, terms),
        lambda kind, length: F.when(kind == TERM, "").otherwise(F.concat(F.lit("<"), kind, F.lit(">"))),
    )
