"""Personal data in texts: fixed patterns first, then identifiers found by the company they keep.

E-mail addresses, IP addresses, card numbers and phone numbers that fixed patterns find are the
seeds. The words before a seed form a lexical pattern for its kind. Patterns and identifiers
(words with digits or an @, and runs of numbers with spaces between them) make up a graph: a pattern
is trusted by how many of its identifiers are known to be of the kind, against those known to be of
another kind or harmless, and an identifier by the patterns it stands in. Identifiers that nothing is
known about count neither way. A few rounds over this graph find identifiers that no fixed pattern
matches. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.shared_tables import SharedTables

# Each pattern matches what its plain form (in the comment) does, but never goes back over a long run.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[ -]?+[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Numbers with single spaces between them, or else a word with a digit or an @ in it. A + begins a new number.
_NUMBER = r"[(]*+[0-9][0-9().+/-]*+(?=[,;:!?\]}>\"']*+(?:[\x20\x09-\x0D]|\z))"
IDENTIFIER = (rf"(?<![^\x20\x09-\x0D])(?:[+]?+{_NUMBER}(?:\x20{_NUMBER})*+"
              r"|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)")
# Dates, times, years, amounts and web addresses.
HARMLESS = (r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?:[Tt][0-9:.]+[Zz]?)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?"
            r"|(?:1[0-9]|20)[0-9]{2}(?:[-/](?:1[0-9]|20)?[0-9]{2})?|\p{Sc}?[0-9]{1,3}(?:,[0-9]{3})+(?:[.][0-9]+)?[%\p{Sc}]?|\p{Sc}[0-9.,]+|[0-9.,]+[%\p{Sc}]|(?i:[a-z]+://|www[.]).*)$")
NO_KIND = "harmless"
CONTEXT_CHARS = 80
ROUNDS = 3
MIN_SUPPORT = 5  # different known identifiers that a pattern needs
MIN_CONFIDENCE = 0.9
DOUBT = 0.5  # counts against every pattern's score, so that scores grow with support
SPAN = "struct<start: bigint, end: bigint, value: string>"


def _spans(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in code points; the end is exclusive."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, item: Column) -> Column:
        begin = done["at"] + F.length(item["gap"])
        end = begin + F.length(item["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(lengths, start, add, lambda done: done["spans"])


def _luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # At most 255: no more than three digits after leading zeros, and those compare as text.
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                        & (F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_spans(text: Column) -> dict[str, Column]:
    """For each kind the spans that its fixed pattern finds and its check accepts."""
    hint = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(f"array<{SPAN}>")
    return {kind: F.when(hint.get(kind, text.rlike("[0-9]")), F.filter(_spans(text, pattern), lambda s: _valid(kind, s["value"])))
            .otherwise(none) for kind, pattern in PATTERNS.items()}


def _span_list(spans: Column, kind: Column | None = None) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"].cast("string"), s["end"].cast("string"))), ",")


def _before(text: Column, start: Column) -> Column:
    """The two words before a place in a text; opening marks that touch the place are no word."""
    ahead = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.least(start, F.lit(CONTEXT_CHARS)).cast("int")))
    words = F.split(F.regexp_replace(F.concat(F.lit("^ ^ "), ahead), r"(?<=[\x20\x09-\x0D])\p{Punct}++$", ""), r"[\x20\x09-\x0D]+")
    return F.array_join(F.slice(F.filter(words, lambda w: w != ""), -2, 2), " ")


def _identifiers(rows: DataFrame) -> DataFrame:
    """(row, start, end, value, before, kind): what could identify someone, with the two words before it.

    What the fixed patterns found stands as they found it; other identifiers have no kind, or are harmless.
    """
    text = F.col("text")
    seeds = F.transform("base", lambda b: F.struct(
        b["start"].alias("start"), b["end"].alias("end"), F.substring(text, b["start"].cast("int") + 1, (b["end"] - b["start"]).cast("int")).alias("value"),
        b["kind"].alias("kind")))

    def trim(span: Column) -> Column:
        lead = F.length(F.regexp_extract(span["value"], r"^(?:(?![(][0-9]+[)])[\p{Punct}&&[^+]])*+", 0))
        value = F.rtrim(F.substring(span["value"], lead + 1, F.length(span["value"])), F.lit(".,;:!?)]}>\"'"))
        start = span["start"] + lead
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                        F.when(value.rlike(HARMLESS), NO_KIND).alias("kind"))

    others = F.transform(F.filter(_spans(text, IDENTIFIER), lambda s: s["value"].rlike("[0-9].*[0-9].*[0-9].*[0-9]|@")), trim)
    others = F.filter(others, lambda s: (s["end"] > s["start"]) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])))
    found = F.transform(F.concat(seeds, others), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), _before(text, s["start"]).alias("before"), s["kind"].alias("kind")))
    return rows.select("row", F.explode(found).alias("s")).select("row", "s.*")


def _discover(mentions: DataFrame) -> DataFrame:
    """(value, kind) of identifiers that trusted patterns point to and of which nothing else is known."""
    edges = mentions.groupBy("before", "value").agg(F.max("kind").alias("seed")).checkpoint()
    seeds = edges.where("seed is not null").groupBy("value").agg(F.min("seed").alias("kind"), F.lit(1.0).alias("weight"))
    known = seeds
    for _ in range(ROUNDS):
        votes = edges.select("before", "value").join(known, "value").groupBy("before", "kind").agg(F.sum("weight").alias("support"))
        totals = votes.groupBy("before").agg(F.sum("support").alias("all"))
        trusted = (votes.where(F.col("kind") != NO_KIND).join(totals, "before").withColumn("score", F.col("support") / (F.col("all") + DOUBT))
                   .where((F.col("support") >= MIN_SUPPORT) & (F.col("support") >= MIN_CONFIDENCE * F.col("all"))))
        found = (edges.where("seed is null").select("before", "value").join(trusted, "before").join(seeds.select("value"), "value", "left_anti")
                 .groupBy("value").agg(F.max_by("kind", F.struct("score", "support", "kind")).alias("kind"), F.max("score").alias("weight")))
        known = seeds.unionByName(found).checkpoint()
    return known.join(seeds.select("value"), "value", "left_anti").select("value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: doc_id, the numbers n_email, n_ip, n_card and n_phone and the list
    ``base`` of what the fixed patterns find, and ``spans`` with the discovered identifiers added.
    Lists are kind:start:end, comma-joined, by kind in that order and then by start. Null texts count
    as empty and have nothing.
    """
    tables = SharedTables(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = list(PATTERNS)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = rows.select("row", "doc_id", F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"))
    found = found.select("row", "doc_id", "text", *(F.coalesce(c, F.array().cast(f"array<{SPAN}>")).alias(k) for k, c in find_spans(F.col("text")).items()))
    base = F.concat(*(F.transform(k, lambda s: F.struct(F.lit(i).alias("no"), s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind")))
                      for i, k in enumerate(kinds)))
    found, _ = tables.write(found.select("row", "doc_id", "text", base.alias("base")))
    mentions, _ = tables.write(_identifiers(found.where("text is not null")))
    number = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int") - 1
    added = (mentions.where("kind is null").drop("kind").join(_discover(mentions), "value")
             .groupBy("row").agg(F.collect_set(F.struct(number.alias("no"), "start", "end", "kind")).alias("added")))
    return (found.select("row", "doc_id", "base").join(added, "row", "left")
            .select("doc_id", *(F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds),
                    _span_list(F.col("base")).alias("base"),
                    _span_list(F.array_sort(F.concat("base", F.coalesce("added", F.slice("base", 1, 0))))).alias("spans")))
