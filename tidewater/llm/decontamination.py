"""Benchmark passages in training documents, found by winnowing.

Both sides are reduced to fingerprints: of each ``WINDOW_GRAMS`` consecutive hashes of ``GRAM_WORDS`` words, the smallest. Any
passage of ``GRAM_WORDS + WINDOW_GRAMS - 1`` = 10 words that both share therefore has a common fingerprint. Texts whose
fingerprints meet the benchmark's are few; in them the hits are extended to every window of 10 words, or whole item of fewer words, that
an item has too. Such short items are found by one of their words instead. The work grows with the words of these texts,
not with how often a passage occurs in both.

A-Z are lower-cased; words are runs of a-z, 0-9 and characters outside ASCII. Null and empty texts have no words. Rows
repeated in ``documents`` stay repeated in the result; items that share an id count as one, and so do items without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir

GRAM_WORDS = 5
WINDOW_GRAMS = 6
PASSAGE_WORDS = GRAM_WORDS + WINDOW_GRAMS - 1
#: Fingerprints sent to every task at once; larger benchmarks are searched in several blocks.
BLOCK_FINGERPRINTS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    # lower() is much faster than translate(), but only right where no other letter has a lower case.
    others = F.regexp_like(text, F.lit(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]"))
    lowered = F.when(others, F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_grams(df: DataFrame) -> DataFrame:
    """Adds the words of ``text``, their hashes, the hashes of all word sequences, and of these the winnowed ones."""
    def following(array: str, i: Column, n: int) -> list[Column]:
        return [F.get(array, i + j) for j in range(1, n)]

    def each(array: str, n: int, combine) -> Column:
        starts = F.slice(array, F.lit(1), F.greatest(F.size(array) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: combine(x, *following(array, i, n)))

    return (df.withColumn("words", words_of(F.coalesce("text", F.lit(""))))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("grams", each("hashes", GRAM_WORDS, F.xxhash64))
            .withColumn("prints", F.array_distinct(each("grams", WINDOW_GRAMS, F.least))))


def _windows(size: Column) -> Column:
    """All runs of ``size`` words in ``words``, as texts."""
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return F.when(F.size("words") >= size, F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " ")))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its id, a hash of its text, ``n_words``, ``n_hit`` (words inside passages of the
    benchmark) and ``items`` (ids of the items they are from)."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "passages")
    # Ids may be null, so they are kept in a struct that never is.
    items = (_with_grams(benchmark.select(F.struct("item_id").alias("item"), "text")).where(F.size("words") > 0)
             .withColumn("size", F.least(F.size("words"), F.lit(PASSAGE_WORDS))))
    short = F.col("size") < PASSAGE_WORDS
    prints = items.select(F.explode(F.when(short, F.array(F.array_min("hashes"))).otherwise(F.col("prints"))).alias("print")).distinct()
    blocks = max(1, -(-prints.count() // BLOCK_FINGERPRINTS))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    docs = _with_grams(texts)
    own_prints = F.array_distinct(F.concat("prints", "hashes")) if min(sizes, default=PASSAGE_WORDS) < PASSAGE_WORDS else F.col("prints")
    for number in range(blocks):
        # The first block also gives each row of documents once, with a null print.
        row = [F.lit(None).cast("long")] if number == 0 else []
        own = docs.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                          F.explode(F.concat(own_prints, F.array(*row).cast("array<bigint>"))).alias("print"))
        known = prints.where(F.pmod("print", F.lit(blocks)) == number).withColumn("met", F.lit(True))
        (own.join(F.broadcast(known), "print", "left").where("print is null or met").drop("print")
         .write.mode("append").parquet(f"{folder}/met"))
    met = spark.read.parquet(f"{folder}/met")

    # Hits are extended in the texts that have any: to all windows that stand in an item.
    passages = (items.select("item", F.explode(_windows(F.col("size"))).alias("window")).groupBy("window")
                .agg(F.collect_set("item").alias("items")))
    found = texts.join(met.where("met").select("text_hash").distinct(), "text_hash", "left_semi").select("text_hash", "text").dropDuplicates(["text_hash"])
    windows = (found.select("text_hash", words_of(F.col("text")).alias("words"))
               .select("*", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
               .select("text_hash", "size", F.posexplode(_windows(F.col("size"))).alias("at", "window")))
    windows.join(passages, "window").write.parquet(f"{folder}/windows")
    hits = spark.read.parquet(f"{folder}/windows")
    covered = hits.select("text_hash", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word")).distinct()
    from_items = hits.dropDuplicates(["text_hash", "window"]).select("text_hash", F.explode("items").alias("item")).distinct()
    counts = (covered.groupBy("text_hash").agg(F.count("*").alias("n_hit"))
              .join(from_items.groupBy("text_hash").agg(F.collect_list("item").alias("items")), "text_hash"))
    return (met.where("met is null").drop("met").join(counts, "text_hash", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.array_distinct("items.item_id"), F.array().cast(_id_array(benchmark))).alias("items")))


def _id_array(benchmark: DataFrame) -> str:
    return f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark."""
    dirty = find_passages(documents, benchmark).where("n_hit > 0").select("text_hash").distinct()
    text_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    return documents.join(dirty, text_hash == dirty["text_hash"], "left_anti")
