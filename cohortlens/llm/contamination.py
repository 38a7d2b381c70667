"""Benchmark questions inside documents, also with other numbers, names and units.

Text becomes a template: numbers, capitalised words and units of measure turn
into typed placeholders, all other words lose case and punctuation. Windows of
template words are hash-joined with those of the benchmark. A match counts only
if the placeholders agree: one value of the question must always stand for the
same value of the document, and the other way round. Windows with too few other
words are joined with their values, so they match exact copies alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage
from cohortlens.sources.tables import read_table

#: Template words of a window. Questions with fewer are matched whole, below ``SHORTEST`` only with their values.
WINDOW, SHORTEST = 8, 5
#: Words of a window that must not be placeholders, or its values count; in short questions all but two.
LITERALS = 4
#: Share of a question's windows that a document must hold.
COVERAGE = 0.5
#: Benchmark windows up to this many bytes are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20
#: Bytes of a window besides the text of its slots.
WINDOW_BYTES = 160

BLANK = r"[\x20\x09-\x0D]+"
UNITS = ("mm cm m km mg g kg ml l inch inches foot feet yard yards mile miles ounce ounces pound pounds "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "metre metres meter meters litre litres liter liters gram grams kilogram kilograms "
         "kilometre kilometres kilometer kilometers degree degrees percent "
         "cent cents dollar dollars euro euros usd eur gbp").split()
#: Pattern and replacement, in order. ``@`` marks a capitalised word, ``#`` a number and ``~`` a unit
#: after a number; the value stays behind the mark.
OTHER_MARKS = (r"[#@~^=]+", "-")
CAPITAL = r"(?<![^\x20\x09-\x0D])(?=[^\p{L}\p{Nd}@\x20\x09-\x0D]*\p{Lu})"
MARKS = (
    (r"(?<![^\x20\x09-\x0D])(?=[^\p{L}@\x20\x09-\x0D]*\p{Nd})", "#"),
    (r"[^\p{L}\p{M}\p{Nd}#@~^\x20\x09-\x0D]+", ""),
)
#: Start of a word that turns into ``@`` in a text of capitals.
ANY_CASE = r"(?<![^\x20\x09-\x0D])[~@^]?(?=[\p{L}\p{M}])"
#: In questions, ``^`` marks capitalised words that may owe their capital to the start of a sentence.
INSIDE = (r"\x20(?<=[\p{Ll}\p{Nd}][,;]?\x20)(?=\p{Lu})", " @")
UNIT = (r"(#[\p{L}\p{Nd}]+\x20)(?=(?:" + "|".join(UNITS) + r")(?![\p{L}\p{Nd}]))", "$1~")


def marked(text: Column, openings: bool = False) -> Column:
    """The text in lower case without punctuation, each number, capitalised word and unit behind its mark."""
    capitals = [INSIDE, (CAPITAL, "^")] if openings else [(CAPITAL, "@")]
    plain = reduce(lambda t, mark: F.regexp_replace(t, *mark), [OTHER_MARKS, *capitals, *MARKS], text)
    return F.regexp_replace(F.lower(plain), *UNIT)


def words_of(marked_text: Column) -> Column:
    return F.array_remove(F.split(marked_text, BLANK), "")


def template(marked_text: Column) -> Column:
    """Leave only the marks of numbers, names and units."""
    return F.regexp_replace(marked_text, r"([#@~])[\p{L}\p{M}\p{Nd}]+", "$1")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def hashed(marked_text: Column) -> Column:
    """Hashes of the template words and of the words with their values."""
    return F.struct(word_hashes(words_of(template(marked_text))).alias("template"),
                    word_hashes(words_of(F.translate(marked_text, "#@~", ""))).alias("exact"))


def slot_flags(hashes: Column) -> Column:
    """Which template words are placeholders."""
    return F.transform(hashes["template"], lambda h: reduce(
        lambda a, b: a | b, [h == F.xxhash64(F.lit(mark)) for mark in "#@~"]))


def _starts(words: Column, length: Column) -> Column:
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))


def template_key(hashes: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(hashes, start, length))


def exact_key(hashes: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(hashes["exact"], start, length), F.lit("exact"))


def has_template(flags: Column, start: Column, length: Column) -> Column:
    """Whether a window has enough words besides its placeholders."""
    literals = F.size(F.array_remove(F.slice(flags, start, length), True))
    return (length >= SHORTEST) & (literals >= F.least(F.lit(LITERALS), length - 2))


def window_key(hashes: Column, flags: Column, start: Column, length: Column) -> Column:
    return F.when(has_template(flags, start, length), template_key(hashes["template"], start, length)).otherwise(
        exact_key(hashes, start, length))


def _windows(words: Column, lengths: list[int], window: Callable[[Column, Column], Column]) -> Column:
    """``window`` of start and length for every run of one of the ``lengths`` in ``words``."""
    of_length = lambda n: F.transform(_starts(words, n), lambda i: window(i, n))
    return F.flatten(F.array(*[F.coalesce(of_length(F.lit(n)), F.array()) for n in lengths]))


def _hashed_texts(texts: DataFrame) -> DataFrame:
    """``doc_id, marked, hashes, flags``."""
    return (texts.select("doc_id", marked(F.col("text")).alias("marked"))
            .select("doc_id", "marked", hashed(F.col("marked")).alias("hashes"))
            .select("doc_id", "marked", "hashes", slot_flags(F.col("hashes")).alias("flags")))


def _slots(words: Column, marks: str) -> Column:
    return F.filter(words, lambda w: F.substring(w, 1, 1).isin(*marks))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every question: ``item_id, length, at, key, exact, asked, templates, windows`` (their number).

    Capitalised words are looked for as placeholders and in lower case, there all
    of them or only those that open a sentence. ``asked`` has the placeholders' values; ``=`` marks an opening word that
    the benchmark also has in lower case, so it is no name and has to stay. A document that holds
    the window has one of its ``templates``.
    """
    items = benchmark.select("item_id", marked(F.col("text"), openings=True).alias("marked"))
    items = items.withColumn("words", words_of(F.col("marked"))).where(F.size("words") > 0)
    items = stage(items.withColumn("length", F.least(F.lit(WINDOW), F.size("words"))), "benchmark-words")
    every = items.select("item_id", F.explode("words").alias("word"))
    common = every.where(~F.substring("word", 1, 1).isin(*"#@~^")).select("word").distinct()
    fixed = (every.where("word like '^%'").select("item_id", F.expr("substring(word, 2)").alias("word"))
             .join(common, "word").groupBy("item_id").agg(F.collect_set("word").alias("fixed")))
    items = items.join(fixed, "item_id", "left").withColumn("fixed", F.coalesce("fixed", F.array().cast("array<string>")))

    for name, pattern, mark in (("as_name", r"\^", "@"), ("as_word", r"\^", ""), ("as_lower", r"[@^]", "")):
        items = items.withColumn(name, hashed(F.regexp_replace("marked", pattern, mark)))
        items = items.withColumn(f"{name}_flags", slot_flags(F.col(name)))
    items = items.withColumn("as_capitals", word_hashes(words_of(template(F.regexp_replace("marked", ANY_CASE, "@")))))
    length = F.col("length")
    found = items.withColumn("start", F.explode(_starts(F.col("words"), length)))
    start = F.col("start")
    own = F.slice("words", start, length)
    asked = F.transform(_slots(own, "#@~^"), lambda w: F.when(
        w.startswith("^"), F.concat(F.when(F.array_contains(F.col("fixed"), F.substring(w, 2, 1 << 30)), "=").otherwise("@"),
                                    F.substring(w, 2, 1 << 30))).otherwise(w))
    row = lambda key, exact, slots: F.struct(key.alias("key"), F.lit(exact).alias("exact"), slots.alias("asked"))
    exact = exact_key(F.col("as_name"), start, length)
    found = found.select(
        "item_id", "length", (start - 1).alias("at"), has_template(F.col("as_name_flags"), start, length).alias("open"),
        F.explode(F.array(
            row(exact, True, asked),
            row(window_key(F.col("as_name"), F.col("as_name_flags"), start, length), False, asked),
            row(window_key(F.col("as_word"), F.col("as_word_flags"), start, length), False, _slots(own, "#@~")),
            row(window_key(F.col("as_lower"), F.col("as_lower_flags"), start, length), False, _slots(own, "#~")))).alias("row"),
        F.array(*(template_key(F.col(c), start, length) for c in (
            "as_name.template", "as_word.template", "as_lower.template", "as_capitals"))).alias("templates"))
    found = found.select("item_id", "length", "at", "open", "templates", "row.*")
    # Windows without a template count only in questions that have no other.
    number = found.groupBy("item_id").agg(F.max("open").alias("any_open"), F.count_distinct("at").alias("closed"),
                                          F.count_distinct(F.when(F.col("open"), F.col("at"))).alias("opened"))
    found = found.join(number, "item_id").where("open = any_open").withColumn(
        "windows", F.when(F.col("any_open"), F.col("opened")).otherwise(F.col("closed")))
    first = F.row_number().over(Window.partitionBy("item_id", "at", "key").orderBy(F.desc("exact"), F.desc(F.size("asked"))))
    return stage(found.withColumn("first", first).where("first = 1").select(
        "item_id", "length", "at", "key", "exact", "asked", "templates", "windows"), "benchmark-windows")


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Questions found in documents: ``doc_id, item_id, coverage``, one row per pair.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Null
    texts and questions without a word match nothing; questions of fewer than five
    words match only word for word. Rows without an id are not reported. Rows that
    repeat an id count as one.
    """
    items = benchmark_windows(benchmark.where("item_id is not null"))
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    lengths = [r[0] for r in items.select("length").distinct().collect()]  # at most 8 values
    size = items.agg(F.sum(F.octet_length(F.array_join("asked", " ")) + WINDOW_BYTES)).first()[0] or 0
    fit = F.broadcast if size <= BROADCAST_BYTES else lambda df: df

    # Templates alone are cheap to compare; values are looked at only in the documents that share one.
    keys = items.select(F.explode("templates").alias("key")).distinct()
    if not lengths:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double")
    plain = docs.select("doc_id", word_hashes(words_of(template(marked(F.col("text"))))).alias("hashes"))
    hits = plain.select("doc_id", F.explode(_windows(
        F.col("hashes"), lengths, lambda i, n: template_key(F.col("hashes"), i, n))).alias("key"))
    suspects = stage(hits.join(fit(keys), "key", "left_semi").select("doc_id").distinct(), "suspects")

    texts = _hashed_texts(docs.join(suspects, "doc_id", "left_semi")).withColumn("words", words_of(F.col("marked")))
    window = lambda i, n: F.struct(n.alias("length"), (i - 1).alias("position"), window_key(
        F.col("hashes"), F.col("flags"), i, n).alias("key"))
    found = texts.select("doc_id", "words", F.explode(_windows(F.col("hashes.exact"), lengths, window)).alias("window"))
    found = found.select("doc_id", "words", "window.*").join(fit(items.drop("templates")), ["length", "key"])
    slots = _slots(F.slice("words", F.col("position") + 1, F.col("length")), "#@~")
    found = found.withColumn("slots", F.when(F.col("exact"), F.col("asked")).otherwise(slots)).withColumn(
        "pairs", F.arrays_zip("asked", "slots")).drop("words")
    value = lambda slot: F.substring(slot, 2, 1 << 30)
    found = found.where(F.forall("pairs", lambda p: ~p["asked"].startswith("=") | (value(p["asked"]) == value(p["slots"]))))
    aligned = found.groupBy("doc_id", "item_id", "windows", (F.col("position") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.filter("pairs", lambda p: ~p["asked"].startswith("="))))).alias("pairs"),
        F.collect_set("at").alias("at"))
    one_to_one = ((F.size("pairs") == F.size(F.array_distinct("pairs.asked")))
                  & (F.size("pairs") == F.size(F.array_distinct("pairs.slots"))))
    share = F.size(F.array_distinct(F.flatten(F.collect_set("at")))) / F.col("windows")
    return (aligned.where(one_to_one).groupBy("doc_id", "item_id", "windows").agg(share.alias("coverage"))
            .where(F.col("coverage") >= coverage).select("doc_id", "item_id", "coverage"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question; rows without an id stay."""
    found = stage(contaminated_pairs(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark question that a document holds, exact or with other values."""
    return contaminated_pairs(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
