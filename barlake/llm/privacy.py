"""Find personal data and the words that give it away, and take both out of the texts.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A word can reveal such
an entity without matching any pattern, as a name next to the same address again and again does.
Over the whole corpus, the pointwise mutual information of a word and an entity is compared with all
the information that the entity carries: a word that gives away more than a set share of it is marked
wherever it stands. Both are counted over distinct surroundings (the words before and after), so
copies of a text prove nothing. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged

# Patterns by kind, in output order. Possessive repeats and the start conditions only save time: a
# match begins where the last one ended or where no character of its first part stands before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}[\p{L}\p{M}'-]{2,}+"
_SPAN = "array<struct<start:int,stop:int,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _totals_before(numbers: Column, width: int = 256) -> Column:
    """For each number of a non-empty array, the sum of all before it.

    A growing array is copied for every element added to it, so sums are made for ``width`` numbers at
    a time and then shifted by the sum of the earlier ones."""

    def add(sums: Column, n: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + n)

    def shifted(parts: Column) -> Column:
        before = F.slice(F.aggregate(F.transform(parts, lambda s: F.element_at(s, -1)), F.array(F.lit(0)), add), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, before, lambda s, n: F.transform(F.slice(s, 1, F.size(s) - 1), lambda x: x + n)))

    def in_parts(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_), F.lit(width))
        return _bound(F.transform(starts, lambda i: F.aggregate(F.slice(all_, i, width), F.array(F.lit(0)), add)), shifted)

    return _bound(numbers, in_parts)


def spans(text: Column, pattern: str) -> Column:
    """Every match of a pattern: its start and end in code points, and its text."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    pieces = F.filter(pieces, lambda p: p["value"].isNotNull())

    def placed(found: Column) -> Column:
        before = _totals_before(F.transform(found, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"])))
        return F.zip_with(found, before, span)

    def span(piece: Column, before: Column) -> Column:
        start = before + F.char_length(piece["gap"])
        return F.struct(start.alias("start"), (start + F.char_length(piece["value"])).alias("stop"), piece["value"].alias("value"))

    return F.when(text.rlike(pattern), _bound(pieces, placed)).otherwise(F.array().cast(_SPAN))


def luhn(digits: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(padded, i, F.lit(1))
        # Every second digit counts double, less 9 above 9.
        return total + F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579")).otherwise(digit).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(16, 19) & luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _listed(kind: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))


def personal_data(
    docs: DataFrame,
    disclosure: float = 0.8,
    min_contexts: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id``, arrays of spans by kind, and ``term``, spans of revealing words.

    A word reveals an entity that stands in at least ``min_contexts`` places when it stands by it (in
    the same line) in as many distinct surroundings and its mutual information with the entity is at least ``disclosure`` of
    the entity's own. A null text is empty and has no spans. Rows equal in id and text have equal
    spans. An empty table gives an empty result."""
    return _found_spans(docs, disclosure, min_contexts, id_col, text_col).drop("text_key")


def without_personal_data(
    docs: DataFrame,
    disclosure: float = 0.8,
    min_contexts: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with a label such as ``[email]`` in place of each span that ``personal_data`` finds.

    Revealing words become ``[term]``. Spans that overlap become one label, that of the first. All
    other columns, and texts without spans, stay as they are."""
    found = _found_spans(docs, disclosure, min_contexts, id_col, text_col)
    listed = F.concat(*[_with_label(k) for k in (*PATTERNS, "term")])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.array_sort(listed).alias("_spans"))
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_id", "_key"])
    same = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_key"])
    text = F.when(F.col("_spans").isNull(), docs[text_col]).otherwise(_labelled(docs[text_col], F.col("_spans")))
    return docs.join(found, same, "left").select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def _with_label(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(f"[{kind}]").alias("label")))


def _labelled(text: Column, found: Column) -> Column:
    """The text with the label of each span, in order of their starts, in its place."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, span["label"])))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), parts.alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(found, begin, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))


def _found_spans(docs: DataFrame, disclosure: float, min_contexts: int, id_col: str, text_col: str) -> DataFrame:
    """The result of ``personal_data`` with ``text_key``, a hash of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    found = rows.select(
        "doc_id",
        "text_key",
        *[F.when(F.contains("text", F.lit(_NEEDS[k])), spans(F.col("text"), p)).alias(k) for k, p in PATTERNS.items()],
    )
    found = staged(
        found.select(
            "doc_id",
            "text_key",
            *[F.coalesce(_checked(k), F.array().cast(_SPAN)).alias(k) for k in PATTERNS],
        ),
        "personal-data",
    )
    # Stored, so that Spark knows their size and can look words up without a shuffle where they are few.
    terms = staged(_revealing_terms(rows, found, disclosure, min_contexts), "revealing-terms")
    if terms.isEmpty():
        return found.withColumn("term", F.array().cast(_SPAN))
    # Few texts hold a revealing word; only in these are the places of words worked out.
    held = rows.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("word"))
    texts = staged(held.join(terms, "word").select("text_key").distinct(), "revealing-texts")
    words = rows.join(texts, "text_key", "left_semi").select("doc_id", "text_key", F.explode(spans(F.col("text"), _WORD)).alias("span"))
    marked = (
        words.join(terms, F.lower("span.value") == F.col("word"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.array_sort(F.collect_set("span")).alias("term"))
    )
    same = found["doc_id"].eqNullSafe(marked["_id"]) & (found["text_key"] == marked["_key"])
    return found.join(marked, same, "left").select(
        "doc_id", "text_key", *PATTERNS, F.coalesce("term", F.array().cast(_SPAN)).alias("term")
    )


def _surroundings(lines: DataFrame, line: Column, *keep: str) -> DataFrame:
    """Each word of each line in lower case, with a hash of the words around it."""
    words = lines.select(*keep, F.regexp_extract_all(F.lower(line), F.lit(_WORD), F.lit(0)).alias("words"))
    before = F.concat(F.array(F.lit("")), F.col("words"))
    after = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    words = words.select(*keep, F.explode(F.arrays_zip("words", before.alias("before"), after.alias("after"))).alias("w"))
    words = words.where("w.words is not null")
    return words.select(*keep, F.col("w.words").alias("word"), F.xxhash64("w.before", "w.after").alias("around"))


def _revealing_terms(rows: DataFrame, found: DataFrame, disclosure: float, min_contexts: int) -> DataFrame:
    places = found.select("text_key", F.explode(F.concat(*PATTERNS)).alias("span"))
    places = places.select("text_key", F.col("span.value").alias("entity"), F.col("span.start").alias("start"))
    # Copies of a text add no surroundings, but one long text can hold many.
    repeated = places.groupBy("entity").agg(F.count_distinct("text_key", "start").alias("n")).where(F.col("n") >= min_contexts)
    entities = staged(places.join(repeated, "entity").select("entity", F.col("text_key").alias("_key")).distinct(), "repeated-entities")
    if entities.isEmpty():
        return entities.select(F.col("entity").alias("word"))
    lines = rows.select("text_key", F.explode(F.split("text", "\n")).alias("line"))
    near = lines.join(entities, (lines["text_key"] == entities["_key"])).where(F.contains("line", "entity"))
    together = _surroundings(near, F.replace("line", "entity", F.lit("\n")), "entity")
    together = together.distinct().groupBy("entity", "word").agg(F.count("*").alias("both")).where(F.col("both") >= min_contexts)
    together = staged(together, "revealing-candidates")
    if together.isEmpty():
        return together.select("word")
    total = rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0]
    weight = near.select("entity", "line").distinct().groupBy("entity").agg(F.count("*").alias("lines"))
    information = F.log2(F.lit(total) / F.col("lines"))
    # A word tells enough if it has at most this many surroundings in all.
    most = F.col("both") * F.pow(F.lit(2.0), (1 - disclosure) * information)
    together = together.join(weight, "entity").groupBy("word").agg(F.max(most).alias("most"))
    # Most candidates are common words. A part of the lines already shows too many surroundings of these,
    # so that only the others need to be counted in all lines.
    part = lines.where(F.pmod(F.xxhash64("line"), F.lit(16)) == 0)
    shown = _surroundings(part, F.col("line")).distinct().groupBy("word").agg(F.count("*").alias("alone"))
    common = shown.join(together, "word").where(F.col("alone") > F.col("most")).select("word")
    together = staged(together.join(common, "word", "left_anti"), "revealing-words")
    return _distinct_surroundings(lines, together).where(F.col("alone") <= F.col("most")).select("word")


def _distinct_surroundings(lines: DataFrame, words: DataFrame) -> DataFrame:
    """``words`` with ``alone``, the number of distinct surroundings that each has in ``lines``."""
    found = _surroundings(lines, F.col("line")).join(words, "word").distinct()
    return found.groupBy("word", "most").agg(F.count("*").alias("alone"))


def span_listing(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern spans, and all spans as ``kind:start:end`` text."""
    base = F.concat(*[_listed(k, F.col(k)) for k in PATTERNS])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _listed("term", F.col("term"))), ",").alias("spans"),
    )
