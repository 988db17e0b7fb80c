"""Personal data in texts: known formats, then identifiers that stand in the same contexts.

E-mail and IP addresses, payment cards and phone numbers are found by format.
They are seeds: the words before them are patterns, and other identifiers after
the same words are instances. Scores pass between patterns and instances a few
times; what then stands after trusted patterns is personal data too, although no
format covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.tables import broadcast_if_small
from changeflow.session import cut_lineage, prepare, read_table

KINDS = ("email", "ip", "card", "phone")

# Formats. Possessive repeats and checks of the character before keep long runs of digits or letters cheap.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
LUHN = """aggregate(sequence(1, length({d})), 0, (sum, i) -> sum + CASE
    WHEN i % 2 = 1 THEN CAST(substr({d}, -i, 1) AS int)
    ELSE CAST(substr('0246813579', CAST(substr({d}, -i, 1) AS int) + 1, 1) AS int) END) % 10 = 0"""

# A word that holds a digit, from its first character on.
WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

# What stands between a word and a next one with an @.
AFTER_WORD = r"(?<=\p{L})[^\p{L}\s]*+\s++(?=[^\s@]*+@)"

# A text that begins with a word other than an address.
NO_ADDRESS = r"^[^\s@]++(?!\S)"

SPANS = "array<struct<start: long, end: long, kind: string, value: string, before: string>>"

# Matches numbered together, since appending to a long array copies it.
BLOCK = 200

# Digits that make a word an identifier; characters before it that its context is taken from.
ID_DIGITS, CONTEXT_CHARS = 5, 80

# Rounds of scoring; score of a trusted pattern; different seeds it needs.
ROUNDS, TRUSTED, SEEDS = 3, 0.8, 3


# Names a document by its id and text, the same each time it is read.
ROW = "md5(concat_ws(' ', CAST(id AS string), text))"


def spans_of(pattern: str, kind: str, needed: str) -> Column:
    """Matches in ``text`` with their places and the text before; only texts with a match of ``needed`` are searched.

    Takes time in proportion to the text, however many matches it has.
    """
    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        before = F.right(F.concat(done["tail"], F.right(part["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("value"), before.alias("before"))
        tail = F.right(F.concat(before, F.coalesce(part["match"], F.lit(""))), F.lit(CONTEXT_CHARS))
        return F.struct(F.coalesce(end, start).alias("at"), tail.alias("tail"), F.when(part["match"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(span))).alias("found"))

    def add_block(blocks: Column, block: Column) -> Column:
        last = F.element_at(blocks, -1)
        begin = F.struct(last["at"].alias("at"), last["tail"].alias("tail"), none.alias("found"))
        return F.concat(blocks, F.array(F.aggregate(block, begin, add)))

    none = F.array().cast(SPANS)
    parts = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.split("text", pattern, -1).alias("gap"))
    numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
    blocks = F.transform(F.array(parts), lambda all: F.transform(numbers, lambda n: F.slice(all, n * BLOCK + 1, BLOCK)))[0]
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), none.alias("found"))
    places = F.aggregate(blocks, F.array(begin), add_block, lambda done: F.flatten(F.transform(done, lambda b: b["found"])))
    return F.when(F.col("text").rlike(needed), places).otherwise(none)


def last_words(before: str) -> str:
    """SQL for the last two words of a text, or its only one."""
    return rf"""transform(array(filter(split(lower({before}), r'[^\p{{L}}]+'), w -> w != '')),
        words -> array_join(slice(words, greatest(1, size(words) - 1), 2), ' '))[0]"""


def document_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document with its base ``spans`` and ``others``, further words that look like identifiers, with contexts."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind, pattern, needed in (("email", EMAIL, "@"), ("ip", IP, r"[0-9]\.[0-9]"), ("card", CARD, "[0-9]"),
                                  ("phone", PHONE, r"\+[0-9]"), ("other", WITH_DIGIT, "[0-9]")):
        rows = rows.withColumn(kind, spans_of(pattern, kind, needed))
    digits = "regexp_replace(s.value, '[^0-9]', '')"
    rows = rows.withColumn("spans", F.expr(rf"""concat(email,
        filter(ip, s -> s.value RLIKE r'^{BYTE}(?:\.{BYTE}){{3}}$'),
        filter(card, s -> {LUHN.format(d=digits)}),
        filter(phone, s -> length({digits}) BETWEEN 10 AND 15))"""))
    rows = rows.withColumn("others", F.expr(f"""filter(other, s -> length({digits}) >= {ID_DIGITS}
        AND NOT exists(spans, b -> b.start < s.end AND s.start < b.end))"""))
    with_context = "transform({}, s -> struct(s.start AS start, s.end AS end, s.kind AS kind, s.value AS value, {} AS context))"
    return rows.select("id", F.expr(ROW).alias("row"), F.expr(with_context.format("spans", last_words("s.before"))).alias("spans"),
                       F.expr(with_context.format("others", last_words("s.before"))).alias("others"))


def learn_instances(found: DataFrame) -> DataFrame:
    """Spans from ``others`` that trusted patterns introduce, with the kind of their seeds: ``row`` and ``learned``."""
    seen = found.select("row", F.explode(F.concat("spans", "others")).alias("s")).select("row", "s.*").where("context != ''")
    seeds = seen.where("kind != 'other'").groupBy("context", "kind").agg(
        F.count("*").alias("seeds"), F.approx_count_distinct("value").alias("values")).where(f"values >= {SEEDS}")
    others = seen.where("kind = 'other'").select("row", "start", "end", "value", "context")
    uses = seen.groupBy("context").agg(F.count("*").alias("uses"))
    patterns = cut_lineage(seeds.join(uses, "context"))
    edges = cut_lineage(others.groupBy("context", "value").count().join(patterns.select("context", "kind"), "context"))
    scores = patterns.select("context", "kind", (F.col("seeds") / F.col("uses")).alias("score"))
    for _ in range(ROUNDS):
        # An instance is as sure as the patterns around it; a pattern as sure as what it introduces.
        values = edges.join(scores, ["context", "kind"]).groupBy("kind", "value").agg(
            (F.sum(F.col("score") * F.col("count")) / F.sum("count")).alias("sure"))
        gained = edges.join(values, ["kind", "value"]).groupBy("context", "kind").agg(
            F.sum(F.col("sure") * F.col("count")).alias("gained"))
        scores = cut_lineage(patterns.join(gained, ["context", "kind"], "left").select(
            "context", "kind", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("uses")).alias("score")))
    trusted = scores.where(f"score >= {TRUSTED}").groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return others.join(trusted, "context").groupBy("row").agg(F.collect_set(
        F.struct("start", "end", F.concat(F.lit("like_"), "kind").alias("kind"))).alias("learned"))


def next_words(rows: DataFrame, before: str) -> DataFrame:
    """Words of any form after matches of ``before`` in ``text``: ``row``, ``start``, ``value`` and ``context``."""
    rows = rows.withColumn("places", spans_of(before, "email", before)).where("size(places) > 0")
    return rows.select(F.expr(ROW).alias("row"), F.explode(F.expr(rf"""transform(places, s -> struct(s.end AS start,
        regexp_extract(substring(text, CAST(s.end AS int) + 1), r'^\S+', 0) AS value, {last_words(f"right(concat(s.before, s.value), {CONTEXT_CHARS})")} AS context))""")).alias("s")).select("row", "s.*")


def may_be_trusted(rows: DataFrame, contexts: DataFrame) -> list[str]:
    """Those of ``contexts`` that do not stand before too many other words for trust in them.

    By chance addresses follow common words too, more of them the larger the
    corpus is. Such words are only counted here, where single spaces part them,
    and not listed with their places.
    """
    emails = next_words(rows.where(F.col("text").contains("@")), AFTER_WORD).groupBy("context").agg(F.count("*").alias("emails"))
    known = cut_lineage(contexts.join(emails, "context"))
    pairs = known.where(f"length(context) < {CONTEXT_CHARS - 2}").selectExpr(
        "context", "split_part(context, ' ', 1) AS first", "split_part(context, ' ', 2) AS second").where("second != ''")
    words = rows.select(F.split(F.lower("text"), " ").alias("w")).where("size(w) > 2")
    words = words.select(F.inline(F.arrays_zip(
        F.col("w").alias("first"), F.expr("slice(w, 2, size(w))").alias("second"), F.expr("slice(w, 3, size(w))").alias("next"))))
    others = words.join(broadcast_if_small(pairs), ["first", "second"]).where(F.col("next").rlike(NO_ADDRESS)).groupBy(
        "context").agg(F.count("*").alias("others"))
    likely = known.join(others, "context", "left").where(f"emails / (emails + coalesce(others, 0)) >= {TRUSTED}")
    return [r[0] for r in likely.select("context").collect()]


def words_after_email_contexts(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame | None:
    """Words of any form where nearly always an e-mail address stands: ``row`` and ``words``; None without such contexts.

    The contexts, short texts that introduce several addresses and few other words, come to the driver.
    """
    seen = found.select(F.explode(F.concat("spans", "others")).alias("s")).select("s.*").where("context != ''")
    is_email = F.col("kind") == "email"
    usual = cut_lineage(seen.groupBy("context").agg(
        F.avg(is_email.cast("int")).alias("share"), F.approx_count_distinct(F.when(is_email, F.col("value"))).alias("values")
    ).where(f"values >= {SEEDS} AND share >= {TRUSTED}").select("context"))
    if usual.isEmpty():
        return None
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    contexts = may_be_trusted(rows, usual)
    if not contexts:
        return None
    last = "|".join(sorted({c.split(" ")[-1] for c in contexts}))
    before = rf"(?iu)(?<!\p{{L}})(?:{last})(?!\p{{L}})[^\p{{L}}\s]*+\s++(?=\S)"
    nexts = cut_lineage(next_words(rows, before).where(F.col("context").isin(contexts)))
    trusted = nexts.groupBy("context").agg(F.avg(F.col("value").rlike(EMAIL).cast("int")).alias("score")).where(f"score >= {TRUSTED}")
    return nexts.join(trusted, "context").groupBy("row").agg(F.collect_set(F.struct(
        "start", (F.col("start") + F.length("value")).alias("end"), F.lit("like_email").alias("kind"))).alias("words"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans`` with ``start``, ``end`` and ``kind``.

    Places are characters from 0, the end exclusive; spans are in order of start,
    then of the kinds. What contexts add has kind ``like_email`` and so on. A null
    or empty text has no spans. Rows that repeat an id are searched each. Further
    columns are ignored; an empty table gives an empty result.
    """
    found = cut_lineage(document_spans(docs, id_col, text_col))
    order = f"array_position(array({', '.join(repr(k) for k in KINDS)}), {{}}.kind)"
    every = F.expr("""concat(transform(spans, s -> struct(s.start AS start, s.end AS end, s.kind AS kind)),
        coalesce(learned, array()))""")
    rows = found.join(learn_instances(found), "row", "left").select("id", "row", every.alias("spans"))
    words = words_after_email_contexts(docs, found, id_col, text_col)
    if words is not None:
        rows = rows.join(words, "row", "left").withColumn("spans", F.expr("""concat(spans, filter(coalesce(words, array()),
            w -> NOT exists(spans, s -> s.start < w.end AND w.start < s.end)))"""))
    ordered = F.expr(f"""array_sort(spans, (a, b) -> CASE WHEN a.start != b.start THEN if(a.start < b.start, -1, 1)
        ELSE CAST({order.format('a')} - {order.format('b')} AS int) END)""")
    return rows.select(F.col("id").alias(id_col), ordered.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known kinds, a digest of their places, and all places as text."""
    found = find_personal_data(read_table(prepare(spark), data_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed.format("filter(spans, s -> NOT startswith(s.kind, 'like_'))")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))
