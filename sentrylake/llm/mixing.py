"""Mix sources to target weights in equal-token blocks, by Sainte-Laguë apportionment.

Each source's documents, in a seeded order, form one stream of words that is
read at most ``max_passes`` times.  Blocks of equal length are awarded one by
one to the source with the highest quotient ``target / (2 * blocks + 1)``.
Output shards take consecutive runs of that award sequence, so every shard has
integer quotas that follow the mixture, and a source hands out its blocks in
stream order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import draw_range, with_start
from .storage import SPACE, WORD, stored

WEIGHTS = (5, 2, 1)
SLICES = "array<struct<shard:int,first_word:bigint,n_words:bigint>>"


def word_count(column: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], share: float = 1.5, max_passes: int = 2) -> list[float]:
    """Words wanted per source: ``share`` of all words split by weight.

    A source stops at ``max_passes`` times its size; its excess is shared again
    by weight among the others until none is above.
    """
    result = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > max_passes * sizes[i]]
        for i in full or open_:
            result[i] = float(max_passes * sizes[i]) if full else each * weights[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return result


def apportion(wanted: list[float], blocks: int) -> list[int]:
    """Sainte-Laguë seats: the ``blocks`` highest quotients, ties to the earlier source."""
    total = sum(wanted)
    if not total or not blocks:
        return [0] * len(wanted)

    def count(bar: float) -> list[int]:
        return [int((w / bar + 1) // 2) for w in wanted]

    low, high = 0.0, 2 * total  # quotient bars: too many seats above low, not too many above high
    for _ in range(200):
        bar = (low + high) / 2
        if bar in (low, high):
            break
        low, high = (bar, high) if sum(count(bar)) > blocks else (low, bar)
    seats = count(high * (1 + 1e-9))  # quotients that equal the bar are left to the queue, which knows the order of ties
    queue = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(wanted, seats)) if w]
    heapq.heapify(queue)
    for _ in range(blocks - sum(seats)):
        _, i = heapq.heappop(queue)
        seats[i] += 1
        heapq.heappush(queue, (-wanted[i] / (2 * seats[i] + 1), i))
    return seats


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_passes: int = 2,
            shards: int = 16, block_words: int = 32, seed: int = 0, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns (id, text_crc32, source, size, source_size, target, taken, slices):
    ``slices`` lists the parts of the document that go to each shard, as first
    word and number of words; ``taken`` is their sum, repeats counted.  Sources
    in code-point order, null last, weigh ``weights``, repeating.  Null texts
    have size 0 and are never taken; repeated rows count each time.

    Only per-source totals reach the driver: one row per source.
    """
    spark = docs.sparkSession
    size = word_count(text_col)
    rows = stored(
        docs.select(F.col(id_col).alias("id"), F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
                    .alias("text_crc32"), F.col(source_col).alias("source"), size.alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32")), "mixture-rows")
    totals = [(r.source, r.words) for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [words for _, words in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, max_passes)
    blocks = round(sum(wanted) / block_words)
    ends = [[min(seats * block_words, max_passes * n) for seats, n in zip(apportion(wanted, blocks * s // shards), sizes)]
            for s in range(1, shards + 1)]
    plan = spark.createDataFrame(
        [(name, n, goal, [end[i] for end in ends]) for i, ((name, n), goal) in enumerate(zip(totals, wanted))],
        "_source string, source_size bigint, target double, _ends array<bigint>")

    placed = with_start(rows.withColumn("range", draw_range("draw")), ["source"], "range",
                        ["draw", "id", "text_crc32", "size"], "size", "start")

    def part(turn: Column) -> Column:
        shard = turn % F.lit(shards)
        begin = F.col("start") + F.floor(turn / F.lit(shards)) * F.col("source_size")
        opens = F.coalesce(F.get("_ends", shard - 1), F.lit(0))
        first = F.greatest(begin, opens)
        last = F.least(begin + F.col("size"), F.get("_ends", shard))
        return F.struct(shard.cast("int").alias("shard"), (first - begin).alias("first_word"),
                        (last - first).alias("n_words"))

    slices = F.filter(F.transform(F.sequence(F.lit(0), F.lit(shards * max_passes - 1)), part),
                      lambda x: x.n_words > 0)
    # The slices of one pass join up, so their sum needs only where the source's reading ends.
    stop = F.coalesce(F.element_at("_ends", -1), F.lit(0))
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), stop - F.col("start") - turn * F.col("source_size")))
                for turn in range(max_passes))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("slices", slices.cast(SLICES))
            .select(F.col("id").alias(id_col), "text_crc32", F.col("source").alias(source_col), "size",
                    "source_size", "target", taken.cast("bigint").alias("taken"), "slices"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row once per pass that reads it.

    A document that a pass ends in keeps its first words, joined by single
    spaces; all others keep their text as it is.  Columns stay the same.
    """
    plan = mixture(docs, id_col=id_col, text_col=text_col, **options)
    takes = (plan.where("taken > 0").groupBy(id_col, "text_crc32", "size").agg(F.max("taken").alias("taken"))
             .select(F.col(id_col).alias("_id"), F.col("text_crc32").alias("_crc"), F.col("size").alias("_size"),
                     F.explode(F.filter(F.array(F.least("taken", "size"), F.col("taken") - F.col("size")),
                                        lambda n: n > 0)).alias("_take")))
    body = F.coalesce(F.col(text_col), F.lit(""))
    first_words = F.array_join(F.slice(F.split(F.regexp_replace(body, f"^{SPACE}", ""), SPACE), 1,
                                       F.col("_take").cast("int")), " ")
    whole = F.col("_take") == F.col("_size")
    return (docs.join(takes, F.col(id_col).eqNullSafe(F.col("_id"))
                      & (F.crc32(body.cast("binary")) == F.col("_crc")))
            .withColumn(text_col, F.when(whole, F.col(text_col)).otherwise(first_words))
            .select(docs.columns))
