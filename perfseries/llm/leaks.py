"""Benchmark questions inside documents, even with other numbers, names or units.

Texts are reduced to templates, in which numbers, names and units are typed
placeholders. Windows of template words are joined by hash. Where enough windows
of a question turn up in a document, the values behind the placeholders are
compared: a question with new parameters replaces each old value by one new
value. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import small_side, written
from perfseries.sources.tables import read_table

#: Units of measurement, as words after a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "t", "oz", "lb", "ml", "cl", "l", "s", "sec", "min", "h", "hr",
         "day", "days", "hour", "hours", "minute", "minutes", "second", "seconds", "week", "weeks", "year", "years", "meter", "meters",
         "metre", "metres", "mile", "miles", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees"]
#: Words that are no names, though a sentence may start with them.
COMMON = """A About After All Also And Another Any Are As At Because Before Both But By Calculate Can Compute Did Do Does During Each
    Every Explain Find First For From Give Given Had Has Have He Her Here His How However If In Into Is It Its Last Let Many More Most
    My Next No Not Now Of On Once One Only Or Other Our Out Over She Since So Some Such Suppose That The Their Then There These They This
    Those Three To Two Under Until Was We Well Were What When Where Which While Who Why With Without You Your
    Aber Alle Als Am Auch Auf Aus Bei Berechne Da Dann Das Dem Den Der Die Diese Dieser Doch Du Durch Ein Eine Einem Einen Einer Er
    Es Für Hat Ich Ihr Im Ist Jede Jeder Mit Nach Nun Nur Ob Sie Sind Um Und Unter Von Vor Wann Warum Was Welche Wenn Wer Wie Wieviel
    Wir Wo Zu Zum Zur Zwei
    Alors Après Au Aux Avec Avant Ce Ces Cette Chaque Combien Comme Comment Dans De Deux Donc Du Elle Elles En Est Et Il Ils Je La Le
    Les Leur Lorsque Mais Nous On Ou Où Par Pour Pourquoi Quand Que Quel Quelle Qui Sa Sans Si Sur Tous Un Une Vous
    Antes Cada Como Cómo Con Cuando Cuántas Cuántos Cuánto Cuál Del Después Dos El Ella Ellos Entonces Entre Es Esta Este Hay Las
    Los Mientras No Para Pero Por Porque Qué Quién Se Según Sin Sobre Sus También Todos Una Unos Y""".split()
_NAME = rf"(?<![\p{{L}}#])(?!(?:{'|'.join(sorted(set(COMMON)))})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}\p{{L}}*"
_SPACE = r"[ \t\n\x0B\f\r]+"
#: German writes all nouns with a capital. A word behind an article, or behind "ein" and an adjective, is a noun and no name.
_NOUN = (rf"(?<!\p{{L}})(?:(?i:der|die|das|den|dem|des|im|ins|zum|zur|beim|vom){_SPACE}"
         rf"|(?i:[kmds]?ein(?:e[mnrs]?)?){_SPACE}(?:\p{{Ll}}+e[mnrs]?{_SPACE})?)(\p{{Lu}}\p{{L}}+)")


def template(text: Column) -> Column:
    """A text with names, numbers and units as `#name`, `#number` and `#unit`, in lower case; words keep their places.

    A name is a capitalised word, also at the start of a sentence, that is not a common one; a number is a word from its first digit on.
    """
    named = F.regexp_replace(text, _NAME, "#name")
    numbered = F.regexp_replace(named, r"[0-9]\S*", "#number")
    return F.lower(F.regexp_replace(numbered, rf"#number (?:{'|'.join(UNITS)})\b", "#number #unit"))


def words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, _SPACE, " ")), " ")


def nouns(text: Column) -> Column:
    """The capitalised words that a text itself shows to be nouns, in lower case."""
    return F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_NOUN), 1)), F.lower)


def windows(texts: DataFrame, key: str, at: str, size: int) -> DataFrame:
    """`key, at, hash`: one row per run of `size` template words; none for shorter texts.

    The words are a column of their own, so that they are made once per text and not once per window.
    """
    split = texts.select(key, words(template(F.col("text"))).alias("_words"))
    n = F.greatest(F.size("_words") - (size - 1), F.lit(0))
    run = F.arrays_zip(*[F.slice("_words", i + 1, n).alias(f"w{i}") for i in range(size)])
    return (split.select(key, F.posexplode(run).alias(at, "_run"))
            .select(key, at, F.xxhash64(*[F.col("_run").getField(f"w{i}") for i in range(size)]).alias("hash")))


def _slots(row: Column, size: int) -> Column:
    """Old and new value of each placeholder in a matched window, in lower case."""
    def pair(k: Column) -> Column:
        old, new = row["item_at"] + k, row["at"] + k
        return F.struct(F.lower(F.get(F.col("item_words"), old)).alias("old"), F.lower(F.get(F.col("doc_words"), new)).alias("new"),
                        F.get(F.col("item_template"), old).alias("kind"))
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), pair), lambda s: s["kind"].contains("#"))


def _found(places: Column) -> Column:
    """How many different windows of the item are among the places."""
    return F.size(F.array_distinct(F.transform(places, lambda p: p["item_at"])))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """`doc_id, item_id, found, changed`: which documents (`doc_id, text`) hold which items (`item_id, text`).

    An item is held when one passage has at least `share` of its distinct windows
    of `size` words, and every placeholder value stands for one value throughout.
    Each passage counts by itself; words put in or left out, up to half the item's
    length, do not end it. `changed` tells that some windows are only found with
    other values; of several passages, the fullest counts, and a verbatim one
    before a changed one. Only names, numbers and units may change: a capitalised
    word that either text uses as a noun (`der Hund`) must be the same. Items and documents with fewer than `size` words, null
    texts and null ids give no rows.
    """
    questions = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = written(windows(questions, "item_id", "item_at", size).groupBy("item_id", "hash").agg(F.min("item_at").alias("item_at")), "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.count("*").alias("total"), (F.max("item_at") + size).alias("length"))
    docs = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    hits = windows(docs, "doc_id", "at", size).join(small_side(items), "hash")
    enough = _found(F.col("places")) >= F.col("total") * share
    near = (hits.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("at", "item_at")).alias("places"))
            .join(F.broadcast(totals) if items.count() < 2_000_000 else totals, "item_id").where(enough))
    # Stretches as long as the item, each overlapping the next by half, so that one of them holds all starts of a passage.
    start, length = F.col("place.at") - F.col("place.item_at"), F.col("length")
    stretches = F.array(F.floor(start / length) * 2, F.floor(start / length + 0.5) * 2 + 1)
    held = (near.select("doc_id", "item_id", "total", "length", F.explode("places").alias("place"))
            .select("doc_id", "item_id", "total", "place", F.explode(stretches).alias("stretch"))
            .groupBy("doc_id", "item_id", "total", "stretch").agg(F.array_sort(F.collect_list("place")).alias("places")).where(enough)
            .groupBy("doc_id", "item_id", "total").agg(F.collect_set("places").alias("passages")))
    held = written(held, "held-items")
    ids = written(held.select("doc_id").distinct(), "leaky-documents")
    texts = docs.join(small_side(ids), "doc_id", "left_semi").select("doc_id", words(F.col("text")).alias("doc_words"), nouns(F.col("text")).alias("doc_nouns"))
    questions = questions.select("item_id", words(F.col("text")).alias("item_words"), words(template(F.col("text"))).alias("item_template"),
                                 nouns(F.col("text")).alias("item_nouns"))

    def place(p: Column) -> Column:
        return F.struct((p["at"] - p["item_at"]).alias("start"), p["item_at"].alias("item_at"), _slots(p, size).alias("slots"))

    passages = (held.join(texts, "doc_id").join(questions, "item_id")
                .select("doc_id", "item_id", "total", F.array_union("item_nouns", "doc_nouns").alias("nouns"), F.explode(F.transform("passages", lambda places: F.transform(places, place))).alias("places")))
    # Where one old value has two new ones, the windows with that start are another question.
    values = F.array_distinct(F.flatten(F.transform("places", lambda p: F.transform(
        p["slots"], lambda s: F.struct(p["start"].alias("start"), s["old"].alias("old"), s["new"].alias("new"))))))
    clashes = F.filter("values", lambda a: F.exists(
        "values", lambda b: (a["start"] == b["start"]) & (a["old"] == b["old"]) & (a["new"] != b["new"])))

    def other_noun(s: Column) -> Column:
        noun = lambda value: F.array_contains("nouns", F.regexp_extract(value, r"\p{L}+", 0))
        return s["kind"].contains("#name") & (s["old"] != s["new"]) & (noun(s["old"]) | noun(s["new"]))

    kept = F.filter("places", lambda p: ~F.array_contains(F.transform("clashes", lambda c: c["start"]), p["start"]) & ~F.exists(p["slots"], other_noun))
    same = F.filter("places", lambda p: ~F.exists(p["slots"], lambda s: s["old"] != s["new"]))
    return (passages.withColumn("values", values).withColumn("clashes", clashes).withColumn("places", kept).where(enough)
            .select("doc_id", "item_id", (_found(F.col("places")) / F.col("total")).alias("found"), (_found(same) == _found(F.col("places"))).alias("same"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("found", "same")).alias("best"))
            .select("doc_id", "item_id", "best.found", (~F.col("best.same")).alias("changed")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    ids = written(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "leaks")
    return documents.join(small_side(ids), "doc_id", "left_anti")


def document_leaks(spark, root: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
