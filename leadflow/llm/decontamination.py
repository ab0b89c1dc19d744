"""Benchmark decontamination with a distributed positional inverted index.

The index holds where every word of the test items occurs in the training texts, as one
row per occurrence.  To find a phrase, the occurrences of its rarest words are shifted by
the words' places in the phrase: where the shifted positions agree, the phrase may begin.
Only those places are compared with the text itself.  The same index answers proximity
searches, where the shifted positions may differ by some words.  Built-in functions only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import let, read_texts, sent_if_small, stored
from leadflow.session import new_work_dir

#: Words of a phrase that counts as copied from a test item; shorter items count whole.
PHRASE_WORDS = 13
#: Words of each phrase that are looked up in the index, rarest first.
RAREST = 3
#: Words are runs of digits, lower-case ASCII letters and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A document is contaminated if at least one in so many of its words is copied.
WORDS_PER_HIT = 20


def split_words(text: Column) -> Column:
    """Words of a text, ASCII letters in lower case; the first and last may be empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(lower, SEPARATORS)


def text_key() -> Column:
    """Names a row by its id and text, so that repeated ids stay apart."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Write and return the postings (term, text_key, position) of the given terms."""
    words = docs.select(text_key().alias("text_key"), F.posexplode(split_words(F.col("text"))).alias("position", "word"))
    postings = words.select(F.xxhash64("word").alias("term"), "text_key", "position")
    postings.join(terms, "term", "left_semi").write.parquet(folder)
    return docs.sparkSession.read.schema("term long, text_key long, position int").parquet(folder)


def item_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Every phrase of every test item: (item_id, item_key, at, phrase).

    Items without an id or without words have no phrases; repeated items count once.
    """
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    items = items.select("item_id", words.alias("words")).where(F.col("item_id").isNotNull() & (F.size("words") > 0))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - phrase_words, F.lit(0)))
    return items.distinct().select(
        "item_id", F.xxhash64("item_id", "words").alias("item_key"), "words", F.explode(starts).alias("at")
    ).withColumn("phrase", F.slice("words", F.col("at") + 1, phrase_words)).drop("words")


def rarest_words(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Each phrase with ``rarest``, its rarest words as (count, place in item, term).

    Phrases that hold a word which the index lacks cannot occur and are left out.
    """
    counts = stored(index.groupBy("term").count(), new_work_dir(index.sparkSession, "phrase-index") + "/counts")
    places = phrases.select("item_key", "at", F.posexplode("phrase").alias("place", "word")).select(
        "item_key", "at", (F.col("at") + F.col("place")).alias("place"), F.xxhash64("word").alias("term")
    )
    ranked = places.join(counts, "term", "left").groupBy("item_key", "at").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term"))).alias("ranked")
    )
    found = ranked.where(F.col("ranked")[0]["count"] > 0)
    return phrases.join(found.select("item_key", "at", F.slice("ranked", 1, RAREST).alias("rarest")), ["item_key", "at"])


def shifted_starts(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """(text_key, item_key, place, start): where an item would begin by each of its rare words."""
    lookups = phrases.select("item_key", F.explode("rarest").alias("r")).select("item_key", "r.place", "r.term").distinct()
    return index.join(lookups, "term").select(
        "text_key", "item_key", "place", (F.col("position") - F.col("place")).alias("start")
    )


def phrase_candidates(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Per text, the places where the shifted positions of a phrase's rarest words all agree.

    ``candidates`` holds (item_id, start of the item, phrases: (at, words, hash)).
    """
    by_item = phrases.groupBy("item_key", "item_id").agg(F.collect_list(F.struct(
        "at", F.size("phrase").alias("words"), F.xxhash64("phrase").alias("hash"), F.col("rarest.place").alias("places")
    )).alias("phrases"))
    agreeing = shifted_starts(phrases, index).groupBy("text_key", "item_key", "start").agg(F.collect_set("place").alias("found"))
    complete = F.filter("phrases", lambda p: (F.size(F.array_except(p["places"], "found")) == 0) & (F.col("start") + p["at"] >= 0))
    return (
        agreeing.join(by_item, "item_key")
        .select("text_key", "item_id", "start", complete.alias("phrases"))
        .where(F.size("phrases") > 0)
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "start", "phrases")).alias("candidates"))
    )


def near_matches(phrases: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """Proximity matches (text_key, item_id, at): the rarest words of a phrase occur in a text
    with shifted positions within ``slack`` words of that of the rarest one."""
    starts = shifted_starts(phrases, index)
    cell = F.floor(F.col("start") / (slack + 1))
    wanted = phrases.select("item_key", "item_id", "at", F.col("rarest.place").alias("places"))
    first = starts.join(wanted, "item_key").where(F.col("place") == F.col("places")[0]).select(
        "text_key", "item_key", "item_id", "at", "places", F.col("start").alias("first"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    )
    near = first.join(starts.withColumn("cell", cell), ["text_key", "item_key", "cell"]).where(
        (F.abs(F.col("start") - F.col("first")) <= slack) & F.array_contains("places", F.col("place"))
    )
    matched = near.groupBy("text_key", "item_key", "item_id", "at", "first").agg(
        F.count_distinct("place").alias("n"), F.first(F.size("places")).alias("needed")
    )
    return matched.where(F.col("n") == F.col("needed")).select("text_key", "item_id", "at").distinct()


def exact_matches(words: Column, candidates: Column) -> Column:
    """The candidates' phrases that the words really hold, as (item_id, start, words)."""

    def of_item(c: Column) -> Column:
        same = F.filter(
            c["phrases"], lambda p: F.xxhash64(F.slice(words, c["start"] + p["at"] + 1, p["words"])) == p["hash"]
        )
        return F.transform(same, lambda p: F.struct(
            c["item_id"].alias("item_id"), (c["start"] + p["at"]).alias("start"), p["words"].alias("words")))

    return F.flatten(F.transform(candidates, of_item))


def find_candidates(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """(found_key, candidates) of the texts that may hold a phrase of a test item; ``folder`` takes the index."""
    phrases = item_phrases(items)
    terms = phrases.select(F.explode("phrase").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    index = build_index(docs, terms, folder)
    return phrase_candidates(rarest_words(phrases, index), index).withColumnRenamed("text_key", "found_key")


def confirm_candidates(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the candidates that the texts really hold."""

    def look(words: Column) -> Column:
        empty = (words[0] == "").cast("int") + ((F.element_at(words, -1) == "") & (F.size(words) > 1)).cast("int")
        return F.struct(
            (F.size(words) - empty).cast("long").alias("n_words"),
            F.when(F.col("candidates").isNotNull(), exact_matches(words, F.col("candidates"))).alias("matches"),
        )

    joined = docs.join(found, text_key() == F.col("found_key"), "left")
    seen = let(split_words(F.col("text")), look)
    return joined.withColumn("seen", seen).select(*[docs[c] for c in docs.columns], "seen.n_words", "seen.matches")


def find_contamination(docs: DataFrame, items: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: every phrase of a test item in each text.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  A null text has no words.
    Rows, repeated ones too, are kept as they are.  ``folder`` takes the index.
    """
    folder = folder or new_work_dir(docs.sparkSession, "phrase-index") + "/postings"
    return confirm_candidates(docs, find_candidates(docs, items, folder))


def hit_words() -> Column:
    """How many words of a text lie in any match."""
    places = F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1))
    return F.coalesce(F.size(F.array_distinct(F.flatten(places))), F.lit(0)).cast("long")


def is_contaminated(hits: Column) -> Column:
    return (hits > 0) & (hits * WORDS_PER_HIT >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied words and test items of every document."""
    docs = read_texts(spark, tables_dir).select("doc_id", "text")
    found = find_contamination(docs, read_texts(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    items = F.coalesce(items, F.array().cast("array<string>"))
    return found.withColumns({"n_hit": hit_words(), "items": items}).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged.

    Only texts that may hold a phrase are moved to their candidates; the others stay in place.
    """
    folder = new_work_dir(docs.sparkSession, "clean-documents")
    texts = docs.select("doc_id", "text")
    found = stored(find_candidates(texts, items, f"{folder}/postings"), f"{folder}/candidates")
    suspects = texts.join(sent_if_small(found.select("found_key")), text_key() == F.col("found_key"), "left_semi")
    hit = confirm_candidates(suspects, found).where(is_contaminated(hit_words()))
    gone = sent_if_small(stored(hit.select(text_key().alias("gone")).distinct(), f"{folder}/gone"))
    rows = docs.select(text_key().alias("row_key"), F.struct(*docs.columns).alias("row"))
    return rows.join(gone, F.col("row_key") == F.col("gone"), "left_anti").select("row.*")
