"""Mixing sources to target weights: how often to take each document.

Every source has a target, a number of words. Its documents start with equal shares of it, so
each is wanted a fractional number of times. Pivotal rounding turns the fractions into whole
copies and keeps the source's total: two documents trade words at random, with odds that leave
the expected number of copies of each as it was, until one of them is whole. That one is
settled, the other meets the next document.

The trades form a tree. Documents are dealt to groups of about ``GROUP``; a group settles all but
one of its documents, and the ones left over form the groups of the next level, until every
source has one. The last one is rounded to the nearer number of copies, so a source misses
its target by at most half of one document. Groups start with their largest documents, which
leaves small ones over. A source of any size is spread over as many groups as it needs.

Everything is a column expression. The random numbers are hashes of the documents' ids, so a
rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.storage import stored

GROUP = 64
#: White space that separates words.
_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: str) -> Column:
    """Number of words of a text, 0 for NULL; every run of other characters is a word."""
    # One letter for each word: a list of all words of a very long text would take far more memory.
    letters = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), _SPACE, "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in ascending order, NULL last, take the ``weights`` in turn and divide ``share`` times
    all words by them. No target exceeds ``most`` times its source; what it gives up is
    divided among the others by weight.
    """
    # Numbered by the partitions of a sort, so that no task sees all sources.
    in_order = stored(sizes.orderBy(F.asc_nulls_last("source")).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "sources")
    parts = in_order.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_from"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row per partition
    place = F.col("_at") - F.col("_from") + F.col("_before")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size").cast("double") * most
    weighed = in_order.join(parts.withColumn("_before", before), "_part").select(
        "source", "source_size", weight.alias("_weight"), cap.alias("_cap"))

    level = 0.0
    while True:
        # Words per unit of weight once the sources at their cap give up what is above it.
        full = F.col("_weight") * level >= F.col("_cap")
        free = weighed.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("_cap"))).alias("fixed"),
                           F.sum(F.when(~full, F.col("_weight"))).alias("weight")).first()
        if not free.weight:
            break
        higher = (share * free.words - (free.fixed or 0)) / free.weight
        if higher <= level:
            break
        level = higher
    return weighed.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _settle(documents: Column, seed: int) -> Column:
    """Trade words along a list of documents: {rest, done}; all but the one in ``rest`` are whole.

    A document is {id, copy, size, words}: ``words`` of its ``size`` are wanted so far. In ``done``,
    they are either all or none.
    """
    def meet(state: Column, other: Column) -> Column:
        rest = state.rest
        rise = F.least(rest.size - rest.words, other.words)
        fall = F.least(rest.words, other.size - other.words)
        luck = F.pmod(F.xxhash64(rest.id, rest.copy, other.id, other.copy, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        trade = F.struct(rise.alias("rise"), fall.alias("fall"), (luck * (rise + fall) < fall).alias("up"))
        return _let(trade, lambda t: _after(state, other, t))

    def _after(state: Column, other: Column, t: Column) -> Column:
        rest = state.rest
        whole = F.when(t.up, rest.size - rest.words <= other.words).otherwise(rest.words <= other.size - other.words)
        change = F.when(t.up, t.rise).otherwise(-t.fall)

        def now(document: Column, words: Column) -> Column:
            return F.struct(document.id.alias("id"), document.copy.alias("copy"), document.size.alias("size"),
                            words.alias("words"))

        def all_or_none(document: Column, taken: Column) -> Column:
            return now(document, F.when(taken, document.size.cast("double")).otherwise(0.0))

        settled = F.when(whole, all_or_none(rest, t.up)).otherwise(all_or_none(other, ~t.up))
        left = F.when(whole, now(other, other.words - change)).otherwise(now(rest, rest.words + change))
        return F.struct(left.alias("rest"), F.concat(state.done, F.array(settled)).alias("done"))

    first = F.element_at(documents, 1)
    start = F.struct(first.alias("rest"), F.slice(documents, 1, 0).alias("done"))
    return F.aggregate(F.slice(documents, 2, F.size(documents)), start, meet)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2, group: int = GROUP) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``: the words the mix takes of each.

    ``taken`` is a whole multiple of ``size``, at most ``most`` times. A NULL text has no words, a
    NULL source is a source of its own, and rows that repeat, or lack an id, are documents of their own.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    targets = stored(source_targets(totals, weights, share, most), "source-targets")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target",
                                F.floor(copies).alias("_whole"), (copies - F.floor(copies)).alias("_part"))
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    # Equal rows are numbered, so that each has random numbers of its own.
    rows = sized.groupBy("source", "id", "size").agg(F.count("*").alias("_n")).select(
        "source", "id", "size", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("copy"))
    left = rows.join(per_source, of_source).select("source", F.struct(
        "id", "copy", "size", (F.col("size") * F.col("_part")).alias("words")).alias("document"))
    groups = totals.agg(F.coalesce(F.max("_documents"), F.lit(1))).first()[0]
    done = []
    while groups > 1 or not done:
        groups = -(-groups // group)
        level = len(done) + 1
        number = F.pmod(F.xxhash64("document.id", "document.copy", F.lit(level)), F.lit(groups))
        by_size = F.struct((-F.col("document.size")).alias("minus"), "document")
        settled = stored(left.groupBy("source", number.alias("_group"))
                         .agg(F.array_sort(F.collect_list(by_size))["document"].alias("_largest_first"))
                         .select("source", _settle(F.col("_largest_first"), level).alias("_s"))
                         .select("source", "_s.*"), "mixed-documents")
        done.append(settled.select("source", F.explode("done").alias("document")))
        left = settled.select("source", F.col("rest").alias("document"))
    for part in done:
        left = left.unionByName(part)
    extra = F.round(F.coalesce(F.try_divide("document.words", "document.size"), F.lit(0.0))).cast("long")
    return left.join(per_source, of_source).select(
        F.col("document.id").alias(id_col), F.col("document.size").alias("size"), "source_size", "target",
        (F.col("document.size") * (F.col("_whole") + extra)).alias("taken"))
