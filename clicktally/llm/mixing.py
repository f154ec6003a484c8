"""Mix sources to target weights, in blocks of words drawn without bias.

All words of a source are packed into blocks of a fixed number of words. The
mix is a sequence of block-sized slots, cut into output shards. Its slots are
dealt to the sources by one pseudorandom permutation of all slots, so the
source counts of a shard are a multinomial draw, conditioned on the total that
each source is due. Each source maps its slots to its blocks through
pseudorandom permutations of its block numbers, one for each pass over the
source, and slots meet blocks by (source, block number).

Everything is built from DataFrame functions and repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1024
TASK_SLOTS = 1 << 17
MOST_PASSES = 3
#: Groups of documents of one source whose words are numbered apart, so that no task numbers a whole source.
GROUPS = 4096
ROUNDS = 24


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled(index: Column, size: Column, *key: Column, rounds: int = ROUNDS) -> Column:
    """A pseudorandom permutation of 0 .. ``size`` - 1 for each ``key``, applied to ``index``.

    A swap-or-not shuffle: each round pairs every index with a partner and
    swaps the pair or not, by a hash of its larger member. Every round is a
    permutation for any size, so no index is lost or met twice.
    """

    def step(at: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("partner"), i, *key), size) - at, size)
        swap = F.pmod(F.xxhash64(F.lit("swap"), i, F.greatest(at, partner), *key), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), step)


def source_targets(sizes: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Words that each source is due: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source. Sources in order of code points, null
    last, weigh 1, 2, 3, repeating, and share all words by weight. A target
    stops at ``passes`` times its source's size; the excess goes to the others
    by weight until no target is above.
    """
    ranked = sizes.withColumn(
        "weight", (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)) + 1).cast("double")
    ).withColumn("ratio", F.lit(passes) * F.col("source_size") / F.col("weight"))
    # Sources reach their cap in order of size / weight. Sharing what the capped ones leave among the others raises the
    # level (words for each unit of weight) up to the last capped source and lowers it after, so the level sought is the highest.
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.lit(passes) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
    return levels.select(
        "source", "source_size", F.least(F.col("level") * F.col("weight"), (F.lit(passes) * F.col("source_size")).cast("double")).alias("target")
    )


def copy_number(doc_id: str | Column, *order: str | Column) -> Column:
    """Tells rows with one ``doc_id`` apart; ``order`` is their source and size."""
    return F.row_number().over(Window.partitionBy(doc_id).orderBy(*order))


def number_words(docs: DataFrame) -> DataFrame:
    """Place documents one after another within their source: ``doc_id``, ``copy``, ``source``, ``size``, ``first_word``."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sized = sized.select("*", copy_number("doc_id", "source", "size").alias("copy"), F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("group"))
    groups = sized.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col("source").alias("s"), F.col("group").alias("g"), F.coalesce(F.sum("group_size").over(before), F.lit(0)).alias("group_first")
    )
    within = Window.partitionBy("source", "group").orderBy("doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(groups, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")))
        .select("doc_id", "copy", "source", "size", (F.col("group_first") + F.col("before")).alias("first_word"))
    )


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """The slots of the mix: ``source``, ``block``, ``pass``, ``shard``, ``position`` in the shard.

    ``targets`` has ``source``, ``source_size`` and ``target``, one row per source.
    """
    due = targets.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
    due = due.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).filter("slots > 0")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    due = due.withColumn("first_slot", F.coalesce(F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    due = due.withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
    # Slots unfold in two steps and are dealt out between them, so that one large source is no task of its own. The rows are
    # tiny until they unfold, so their number of tasks is set here: Spark would merge them into one.
    tasks = -(-(due.agg(F.sum("slots")).first()[0] or 1) // TASK_SLOTS)
    runs = due.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / shard_slots))))
    runs = runs.repartition(tasks, "source", "run")
    slots = runs.withColumn(
        "slot",
        F.explode(F.sequence(F.col("run") * shard_slots, F.least((F.col("run") + 1) * shard_slots, F.col("slots")) - 1)),
    )
    place = shuffled(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit(seed))
    turn = F.floor(F.col("slot") / F.col("blocks")).cast("int")
    return slots.select(
        "source",
        "blocks",
        turn.alias("pass"),
        shuffled(F.pmod(F.col("slot"), F.col("blocks")), F.col("blocks"), F.lit(seed), F.col("source"), turn).alias("block"),
        place.alias("place"),
    ).select("source", "block", "pass", F.floor(F.col("place") / shard_slots).alias("shard"), F.pmod(F.col("place"), F.lit(shard_slots)).alias("position"))


def document_blocks(numbered: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each document in each block: ``doc_id``, ``copy``, ``source``, ``block``, ``start``, ``words``; start counts the document's words before it."""
    first, last = F.floor(F.col("first_word") / block_words), F.floor((F.col("first_word") + F.col("size") - 1) / block_words)
    start = F.greatest(F.col("block") * block_words - F.col("first_word"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("first_word"), F.col("size"))
    return (
        numbered.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .select("doc_id", "copy", "source", "block", start.alias("start"), (end - start).alias("words"))
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents.

    Returns ``documents`` (``doc_id``, ``copy``, ``source``, ``size``,
    ``source_size``, ``target``) and ``pieces`` (``doc_id``, ``copy``,
    ``start``, ``words``, ``pass``, ``shard``, ``position``): the word ranges
    that the mix takes. ``copy`` tells rows with one ``doc_id`` apart.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A null text has no words, documents without words are never
    drawn, a null source is a source of its own, repeated rows are documents
    of their own, and an empty table gives two empty ones.
    """
    numbered = stored(number_words(docs), "mix-words")
    targets = stored(source_targets(numbered.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    # Stored, so that Spark knows their size when it plans the join.
    slots = stored(draw_slots(targets, block_words, shard_slots, seed), "mix-slots").withColumnsRenamed({"source": "s", "block": "b"})
    blocks = document_blocks(numbered, block_words)
    pieces = blocks.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b", "block", "source")
    due = targets.withColumnRenamed("source", "s")
    documents = numbered.drop("first_word").join(due, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return documents, pieces


def words_taken(docs: DataFrame, **draw: int) -> DataFrame:
    """How many words of each document the mix takes, repeats counted; one row for each row of ``docs`` (see ``mix_sources``)."""
    documents, pieces = mix_sources(docs, **draw)
    taken = pieces.groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("c")).agg(F.sum("words").alias("taken"))
    return documents.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("c")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame, **draw: int) -> DataFrame:
    """The mix as documents: whole texts and, where a pass takes only parts of a text, those parts.

    Neighbouring blocks of one document in one pass become one row, so a
    document taken once in full is unchanged and one taken twice is there
    twice. Other columns are kept, whatever their names; ``n_chars`` is the new
    length. For odd rows see ``mix_sources``.
    """
    _, pieces = mix_sources(docs, **draw)
    within = Window.partitionBy("doc_id", "copy", "pass").orderBy("start")
    opens = (F.col("start") != F.coalesce(F.lag(F.col("start") + F.col("words")).over(within), F.lit(-1))).cast("int")
    runs = (
        pieces.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(within))
        .groupBy("doc_id", "copy", "pass", "run")
        .agg(F.min("start").alias("start"), F.sum("words").alias("words"))
    )
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    runs = runs.groupBy(key.alias("key")).agg(F.collect_list(F.struct("copy", "start", "words")).alias("runs"))
    # The text is dealt out by key once, for the copies and the join alike.
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("copy", copy_number("key", "doc.source", "size")).join(runs, "key")
    rows = rows.withColumn("run", F.explode(F.filter("runs", lambda r: r["copy"] == F.col("copy"))))
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("run.start") + 1).cast("int"), F.col("run.words").cast("int")), "")
    rows = rows.withColumn("new_text", F.when(F.col("run.words") == F.col("size"), F.col("doc.text")).otherwise(part))
    new = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
