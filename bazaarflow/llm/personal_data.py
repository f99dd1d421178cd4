"""Find personal data and the words that give it away.

E-mail and IP addresses, card numbers and phone numbers are found by their
form.  Removing them isn't enough when the other words of the text still tell
whose they are.  So the corpus is asked how strongly a word reveals such an
entity: the pointwise mutual information of the two over all distinct texts,
as a share of what knowing the entity itself would tell.  Words above a
threshold are spans to remove as well, wherever they stand in a text that
holds the entity.

Most entities stand in one text only.  Counts are therefore smoothed, and the
same is asked of what an entity has in common with others: its mail domain,
network, card issuer or phone exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.llm.joins import broadcast_if_small
from bazaarflow.sources.warehouse import materialize

#: Each kind's form; the quick test spares most texts the search for it.
#: Possessive repeats match the same text as plain ones here, without recursion or retries.
#: A match starts where no character of its first run stands before it, or right after another match.
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = {
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "[0-9][0-9 -]{10}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
TERM = "term"
TERM_WORD = r"[\p{L}\p{M}]{3,}+"
#: The share of an entity's information that a word may reveal.
MAX_DISCLOSURE = 0.8


def matches(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as an array of ``(start, end, value)`` in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        found,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )
    empty = F.struct(
        F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans")
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pieces, empty, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' checksum holds: every second one from the right is doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = digit * (2 - place % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a kind's form is one."""
    count = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """All personal data of a text as an array of ``(kind, start, end, value)``, by kind and then place."""

    def of(kind: str) -> Column:
        pattern, sign = KINDS[kind]
        held = F.filter(matches(text, pattern), lambda m: _holds(kind, m["value"]))
        spans = F.transform(held, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"]))
        return F.when(F.contains(text, F.lit(sign)) if sign == "@" else F.rlike(text, F.lit(sign)), spans).otherwise(
            F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
        )

    return F.concat(*map(of, KINDS))


def _keys(entity: Column) -> Column:
    """An entity as it is told apart from others, and what it shares with its like."""
    kind, value = entity["kind"], F.lower(entity["value"])
    digits = _digits(value)
    exact = F.when(kind.isin("card", "phone"), digits).otherwise(value)
    shared = (
        F.when(kind == "email", F.substring_index(value, "@", -1))
        .when(kind == "ip", F.substring_index(value, ".", 3))
        .when(kind == "card", F.substring(digits, 1, 6))
        .otherwise(F.substring(digits, F.lit(1), F.length(digits) - 4))
    )
    return F.array(F.xxhash64(kind, exact), F.xxhash64(kind, F.lit("shared"), shared))


def _words_by_place(texts: DataFrame) -> DataFrame:
    """``(text_hash, word, places)``: where each word of the distinct ``texts(text_hash, text)`` stands."""
    words = F.regexp_extract_all("text", F.lit(TERM_WORD), F.lit(0))
    pieces = F.arrays_zip(F.split("text", TERM_WORD, -1).alias("gap"), words.alias("word"))
    running = Window.partitionBy("text_hash").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (
        texts.select("text_hash", F.posexplode(pieces).alias("n", "piece"))
        .filter(F.col("piece.word").isNotNull())
        .select("text_hash", "n", "piece.word", F.length("piece.word").alias("size"), F.length("piece.gap").alias("gap"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(running).cast("int"))
        .groupBy("text_hash", F.lower("word").alias("word"))
        .agg(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "end")).alias("places"))
    )


def _holders(found: DataFrame) -> DataFrame:
    """``(text_hash, entity, holders)``: the entities of each text and the number of texts that hold them.

    Entities that stand in the same texts have the same counts with every
    word, so they are one here.
    """
    keys = materialize(
        found.filter(F.size("own") > 0)
        .select("text_hash", F.explode(F.array_distinct(F.flatten(F.transform("own", _keys)))).alias("key"))
        .distinct()
    )
    alike = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.bit_xor("text_hash").alias("texts"))
    return (
        keys.join(alike, "key").select("text_hash", F.xxhash64("holders", "texts").alias("entity"), "holders").distinct()
    )


def _spread(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``(word, spread)``: the number of distinct texts with each word; ``copies(text_hash, n)`` are the repeated ones."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM_WORD), F.lit(0)))
    return (
        docs.select("text", F.xxhash64("text").alias("text_hash"))
        .join(broadcast_if_small(copies), "text_hash", "left")
        .select(F.explode(words).alias("word"), (1 / F.coalesce("n", F.lit(1))).alias("part"))
        .groupBy("word")
        .agg(F.round(F.sum("part")).alias("spread"))
    )


def revealing_words(words: DataFrame, holders: DataFrame, spread: DataFrame, texts: int) -> DataFrame:
    """``(entity, word)`` pairs whose disclosure is above ``MAX_DISCLOSURE``.

    How likely a text with the word holds the entity is smoothed by one more
    text that holds it as likely as any of the ``texts``.
    """
    rate = F.col("holders") / texts
    likely = (F.col("together") + rate) / (F.col("spread") + 1)
    return (
        words.select("text_hash", "word")
        .join(holders, "text_hash")
        .groupBy("entity", "word")
        .agg(F.count(F.lit(1)).alias("together"), F.first("holders").alias("holders"))
        .join(spread, "word")
        .filter((rate < 1) & (F.log(likely / rate) >= -MAX_DISCLOSURE * F.log(rate)))
        .select("entity", "word")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, spans)`` per row; a span is ``(kind, start, end)`` in code points.

    Kinds come in the order of ``KINDS`` and then ``term`` for revealing words,
    each by place.  NULL and empty texts have no spans.  Rows are told apart
    by ``doc_id`` and text: rows that repeat both have the same spans.
    """
    text = F.col("text")
    found = materialize(
        docs.select("doc_id", text, F.xxhash64("text").alias("text_hash"), entities(F.coalesce(text, F.lit(""))).alias("own"))
        .select("doc_id", "text_hash", "own", F.when(F.size("own") > 0, text).alias("text"))
    )
    counts = materialize(found.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")))
    holding = found.filter(F.col("text").isNotNull()).select("text_hash", "text").dropDuplicates(["text_hash"])
    words = materialize(_words_by_place(holding))
    holders = broadcast_if_small(materialize(_holders(found)))
    spread = _spread(docs, counts.filter(F.col("n") > 1))
    revealing = broadcast_if_small(materialize(revealing_words(words, holders, spread, counts.count())))
    terms = materialize(
        words.join(holders, "text_hash")
        .join(revealing, ["entity", "word"], "left_semi")
        .groupBy("text_hash")
        .agg(F.sort_array(F.flatten(F.collect_set("places"))).alias("terms"))
    )
    own = F.transform("own", lambda e: F.struct(e["kind"], e["start"], e["end"]))
    hidden = F.filter("terms", lambda t: ~F.exists("own", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    more = F.transform(hidden, lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"], t["end"]))
    return found.join(terms, "text_hash", "left").select(
        "doc_id", "text_hash", F.when(F.col("terms").isNull(), own).otherwise(F.concat(own, more)).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; where spans overlap, the first one counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, span["end"]).otherwise(done["at"]).alias("at"),
            F.when(fresh, F.concat(done["out"], between, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["out"]).alias("out"),
        )

    return F.aggregate(
        ordered, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
