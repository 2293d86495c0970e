"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers and units turn into typed placeholders, all other words are
lower-cased and lose their punctuation.  A second template also has a placeholder for each
name, that is, for each capitalised word that is no common one, wherever it stands.  Windows
of five template words are hash-joined with those of the benchmark, and either template may
match: the first finds copies in other letter case, the second those with other names.
Along each alignment of an item with a document, the slots must be consistent: one value in
the item stands for one value in the document, and the other way round.  A document that
holds at least 0.8 of an item's windows in consistent alignments is contaminated.  Items of
fewer than five words are one window.

Nearly all windows of a corpus match nothing.  They are dropped before the join by a
bitmap of the benchmark's window hashes, whose size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.tables import read_table

#: Template words per window, and the share of an item's windows that makes a leak.
WINDOW = 5
LEAST_SHARE = 0.8
#: The bitmap holds 64 bits in each of these words (4 million bits).
BITMAP_WORDS = 1 << 16

# Units that a number may come with.
UNITS = ("km", "m", "cm", "mm", "mi", "miles", "feet", "ft", "inches", "kg", "g", "mg", "lb", "pounds", "l", "ml", "liters",
         "gallons", "hours", "hour", "minutes", "minute", "seconds", "second", "days", "day", "weeks", "months", "years",
         "dollars", "euros", "cents", "percent", "mph", "kmh", "degrees")

# Words that are no names where they are capitalised.
COMMON = ("a", "an", "and", "are", "as", "at", "but", "by", "can", "did", "do", "does", "each", "find", "for", "from", "given", "he", "her", "his",
          "how", "i", "if", "in", "is", "it", "its", "let", "of", "on", "or", "she", "so", "the", "their", "then", "there", "they", "this", "to", "was",
          "we", "were", "what", "when", "where", "which", "while", "who", "why", "will", "with", "you")


def template_windows(table: DataFrame, key: str, sizes: list[int] | None = None) -> DataFrame:
    """The windows of the texts: the key column, ``at``, ``size`` in words, the hashes ``plain`` and ``named``
    of the two templates, and the values of the first and last word where they are placeholders.

    Without ``sizes``, a text shorter than a full window is one window itself.
    """
    text = F.trim(F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}\p{M}\p{N}\s]+", ""), r"\s+", " "))
    numbers = F.regexp_replace("text", r"\p{N}+", "#")
    split = table.select(key, text.alias("text")).select(
        key, F.split("text", " ").alias("values"), F.split(F.regexp_replace(numbers, rf"(# )(?i:{'|'.join(UNITS)})(?= |$)", "$1~"), " ").alias("words"))
    common = ", ".join(f"'{w}'" for w in COMMON)
    split = split.select(
        key, F.expr("transform(words, w -> xxhash64(lower(w)))").alias("plain"),
        F.expr(f"transform(words, w -> if(w = lower(w) or lower(w) in ({common}), xxhash64(lower(w)), 0L))").alias("named"),
        F.expr("transform(words, (w, i) -> if(w <> lower(w) or w = '~' or contains(w, '#'), lower(values[i]), null))").alias("slots"))
    windows = []
    for n in sizes or range(1, WINDOW + 1):
        # slice() would copy all words for each window
        plain, named = (", ".join(f"{column}[i + {k}]" for k in range(n)) for column in ("plain", "named"))
        whole = f"size(plain) >= {n}" if sizes or n == WINDOW else f"size(plain) = {n}"
        windows.append(f"""transform(if({whole}, sequence(0, size(plain) - {n}), array()), i -> struct(
            i as at, {n} as size, xxhash64({plain}) as plain, xxhash64({named}) as named, slots[i] as head, slots[i + {n - 1}] as tail))""")
    # explode() would have the optimizer test the size of the list first, and so compute it twice
    return split.select(key, F.explode_outer(F.expr(f"concat({', '.join(windows)})")).alias("w")).where("w is not null").select(key, "w.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document contains.

    Returns one row per ``doc_id`` and ``item_id``: ``windows`` (of the item found in the document),
    ``item_windows`` and ``share``.

    * NULL and empty texts contain nothing, and items without a letter or digit are never found.
    * Rows repeated under one id count as one text; so do equal items under different ids, each
      of which is reported.  Rows with a NULL id are ignored.
    * If either table is empty, so is the result.  Other columns are ignored.
    """
    both = F.explode(F.array_distinct(F.array("plain", "named")))
    items = template_windows(benchmark.where("item_id is not null").where(F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")), "item_id").withColumn("window", both).dropDuplicates(["item_id", "at", "window"])
    lengths = [r["size"] for r in items.select("size").distinct().collect()]  # five at most
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("item_windows"))

    place = F.pmod(F.col("window"), F.lit(BITMAP_WORDS * 64))
    words = items.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(window, 64) as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    every = docs.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word")).join(words, "word", "left")
    bitmap = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all")).select("all.bits")

    def listed(window: str) -> Column:
        word = (F.pmod(F.col(window), F.lit(BITMAP_WORDS * 64)) / 64).cast("int")
        return F.getbit(F.get(bitmap.scalar(), word), F.pmod(window, F.lit(64)).cast("int")) == 1

    found = template_windows(docs.where("doc_id is not null"), "doc_id", lengths or [WINDOW])
    found = found.where(listed("plain") | listed("named")).withColumn("window", both)

    hits = found.join(items.select("item_id", F.col("at").alias("item_at"), "window",
                                   F.col("head").alias("item_head"), F.col("tail").alias("item_tail")), "window")
    slots = F.array_compact(F.array(*[F.when(F.col(mine).isNotNull() & F.col(theirs).isNotNull(), F.struct(F.col(theirs).alias("item"), F.col(mine).alias("doc")))
                                      for mine, theirs in (("head", "item_head"), ("tail", "item_tail"))]))
    aligned = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    consistent = F.expr("""size(array_distinct(transform(slots, s -> s.item))) = size(slots)
                           and size(array_distinct(transform(slots, s -> s.doc))) = size(slots)""")
    covered = aligned.where(consistent).select("doc_id", "item_id", F.explode("places").alias("place")).distinct()
    return (covered.groupBy("doc_id", "item_id").agg(F.count("*").alias("windows")).join(sizes, "item_id")
            .where(F.col("windows") >= LEAST_SHARE * F.col("item_windows"))
            .select("doc_id", "item_id", "windows", "item_windows", (F.col("windows") / F.col("item_windows")).alias("share")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``find_leaks`` of the documents and benchmark tables."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
