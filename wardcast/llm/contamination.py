"""Find benchmark texts in training documents through a positional inverted index.

Only DataFrame operations are used:

1. Count how often each word occurs in the documents.
2. For every window of ten consecutive words of a benchmark item, take its two
   rarest words. A window with a word that no document has cannot occur.
3. Store the postings of these words: document, position, and the words around.
4. Shift the postings of a window's rarest word by the word's place in the item
   and intersect them with those of the second rarest. What is left are places
   where the item may occur, and the stored words around them decide.

A place counts as a phrase if all words of a window stand there in order, and as
a near match if the two rarest words are at most ``SLACK`` words off their
distance and four fifths of the window's words stand around them.

Words are runs of letters, digits and characters beyond ASCII; A-Z equal a-z. An
item of fewer than ten words is one window. Null and empty texts have no words.
Items with equal words are searched once. Each of several equal documents is
reported; documents of the same id and different texts are kept apart.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored

WINDOW = 10
SLACK = 5
NEAR_SHARE = 0.8
INDEX_TERMS = 200_000  # words whose postings one pass over the documents looks up

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, in their original case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _NOT_WORD), "")


def _lowered(words: Column) -> Column:
    """An array of words with A-Z in lower case."""
    return F.split(F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase), " ")


def _items(benchmark: DataFrame) -> DataFrame:
    """One row per distinct word sequence: ``item``, its words, and the ids that have it."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = words.groupBy(_lowered(F.col("words")).alias("words")).agg(F.collect_set("item_id").alias("item_ids"))
    return items.withColumn("item", F.sha2(F.array_join("words", " "), 256))


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window that can occur, and the item's words around the rarest."""
    tokens = items.select("item", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    tokens = tokens.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    span = W.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    windows = tokens.select("item", "at", F.collect_list(F.struct("count", "at", "term")).over(span).alias("rare"), F.collect_list("word").over(span).alias("window"))
    rare = F.array_sort("rare")
    windows = windows.where((F.size("rare") == window) | (F.col("at") == 0)).select("item", "window", rare[0].alias("first"), F.coalesce(F.get(rare, F.lit(1)), rare[0]).alias("second"))
    anchors = windows.where("first.count > 0").groupBy("item", "first", "second").agg(F.min("window").alias("window"))
    around = _around(F.col("words"), F.col("first.at"), window)
    return anchors.join(items.select("item", "words"), "item").select(
        "item",
        "window",
        F.col("first.term").alias("term"),
        F.col("second.term").alias("other"),
        (F.col("second.at") - F.col("first.at")).alias("distance"),
        F.least(F.size("words"), F.lit(window)).alias("needed"),
        *around,
    )


def _around(words: Column, at: Column, window: int) -> list[Column]:
    """The words up to ``at``, last one first, and those from ``at`` on, as far as a window can reach."""
    start = F.greatest(at - window + 2, F.lit(1))
    return [F.reverse(F.slice(words, start, at + 2 - start)).alias("back"), F.slice(words, at + 1, F.lit(window)).alias("ahead")]


def _postings(documents: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Where the given terms occur: ``doc_id``, ``text_key``, ``term``, ``at`` and the words on both sides."""
    passes = -(-terms.count() // INDEX_TERMS)
    tokens = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words")).select("*", F.posexplode("words").alias("at", "word"))
    tokens = tokens.withColumn("term", F.lower("word"))
    found = None
    for number in range(max(1, passes)):
        some = terms.where(F.pmod(F.xxhash64("term"), F.lit(max(1, passes))) == number)
        here = tokens.join(F.broadcast(some), "term").select("doc_id", "text_key", "term", "at", *_around(F.col("words"), F.col("at"), window))
        found = here if found is None else found.unionAll(here)
    return found


def _shared_run(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Places of ``documents`` where items of ``benchmark`` occur.

    Columns: ``doc_id`` and ``text_key`` (a hash of its text), ``item_ids`` (the
    items with this text), ``kind`` (``phrase`` or ``near``), and the positions
    ``first`` and ``last`` of the matched words, counted from 0.
    """
    items = stored(_items(benchmark), "benchmark-items")
    tokens = documents.select(F.explode(words_of(F.col("text"))).alias("word"))
    wanted = items.select(F.explode("words").alias("word")).select(F.lower("word").alias("term")).distinct()
    counts = tokens.groupBy(F.lower("word").alias("term")).count().join(wanted, "term", "left_semi")
    anchors = stored(_anchors(items, counts, window), "rare-words")
    terms = stored(anchors.select("term").unionAll(anchors.select("other")).distinct(), "indexed-words")
    postings = stored(_postings(documents, terms, window), "postings")

    # The second word may be some words off its place: positions are matched by
    # bands, of which the accepted places touch at most two.
    band = 2 * slack + 1
    place = F.col("at") + F.col("distance")
    bands = F.array_distinct(F.array(F.floor((place - slack) / band), F.floor((place + slack) / band)))
    starts = postings.withColumnsRenamed({"back": "doc_back", "ahead": "doc_ahead"}).join(anchors, "term")
    starts = starts.select("*", place.alias("place"), F.explode(bands).alias("band"))
    others = postings.select(F.struct("doc_id", "text_key", F.col("term").alias("other"), F.floor(F.col("at") / band).alias("band")).alias("key"), F.col("at").alias("other_at"))
    met = starts.withColumn("key", F.struct("doc_id", "text_key", "other", "band")).join(others.distinct(), "key").where(F.abs(F.col("other_at") - F.col("place")) <= slack)

    met = met.withColumns({c: _lowered(F.col(c)) for c in ("doc_back", "doc_ahead")})
    met = met.withColumns({"before": _shared_run("back", "doc_back") - 1, "after": _shared_run("ahead", "doc_ahead") - 1})
    phrase = F.col("before") + 1 + F.col("after") >= F.col("needed")
    near = F.size(F.array_intersect("window", F.concat("doc_back", "doc_ahead"))) >= NEAR_SHARE * F.size(F.array_distinct("window"))
    return (
        met.where(phrase | near)
        .select(
            "doc_id",
            "text_key",
            "item",
            F.when(phrase, "phrase").otherwise("near").alias("kind"),
            F.when(phrase, F.col("at") - F.col("before")).otherwise(F.least("at", "other_at")).alias("first"),
            F.when(phrase, F.col("at") + F.col("after")).otherwise(F.greatest("at", "other_at")).alias("last"),
        )
        .distinct()
        .join(items.select("item", "item_ids"), "item")
        .drop("item")
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words belong to benchmark phrases, and to which items."""
    documents = read_corpus_table(spark, folder, "documents")
    matches = benchmark_matches(documents, read_corpus_table(spark, folder, "benchmark"))
    phrases = stored(matches.where("kind = 'phrase'"), "benchmark-phrases")
    doc = F.struct("doc_id", "text_key").alias("doc")
    places = phrases.select(doc, "first", "last").distinct().select("doc", F.explode(F.sequence("first", "last")).alias("at"))
    hit = places.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    found = phrases.select(doc, F.explode(F.col("item_ids").cast("array<string>")).alias("item_id"))
    found = found.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    sizes = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (
        sizes.withColumn("doc", doc)
        .join(hit.join(found, "doc"), "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.greatest(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
