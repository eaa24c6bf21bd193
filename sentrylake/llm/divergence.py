"""How the word use of each source differs from its language's other sources.

Words are counted once, in tasks that add up many texts before anything is
shuffled.  From then on terms are only handled as cells: all terms with the same
pair of counts (in the group, in the language; or in one source, in another)
have the same probabilities, so the divergence is worked out once per cell and
weighed by the number of terms in it.  Terms by name come back only for the
cells that hold a place in the ranking.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored, text_bytes
from .worker_memory import tidy

# Lower-cases A-Z and turns every other ASCII character but a-z into white space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# A task sends on its sums when it holds so many, and looks after each so many texts.
ENTRIES_AT_ONCE = 400_000
TEXTS_AT_ONCE = 256
SCALE = 1_000_000_000


def _counted(batches):
    """Rows (lang, source, term, n, docs) of sums over many texts, and one without a term per group."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def emptied():
        for (lang, source), words in uses.items():
            seen = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(words) + 1), pa.string()), pa.array([source] * (len(words) + 1), pa.string()),
                 pa.array([None, *words], pa.binary()), pa.array([0, *words.values()], pa.int64()),
                 pa.array([0, *(seen[word] for word in words)], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        uses.clear()
        docs.clear()

    for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, len(whole), TEXTS_AT_ONCE)):
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.translate(WORD_BYTES).split()
            uses[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, uses.values())) > ENTRIES_AT_ONCE:
            yield from emptied()
    yield from emptied()


def word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs) over all texts; each group also has a row whose term is null."""
    rows = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"),
                       text_bytes(text_col).alias("text"))
    parts = rows.mapInArrow(tidy(_counted), "lang string, source string, term binary, n bigint, docs bigint")
    return (parts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, total, uses) of the terms in at least ``least_docs`` documents of the language.

    ``uses`` lists (source, n) for the sources that use the term.
    """
    return (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                 F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def probability(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for any 64-bit counts."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 1 as decimal(19,0)) "
                  f"div cast({total} + {terms} as decimal(19,0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _pair_cells(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, a, b, m): m terms have count a in ``source`` and b in ``other``, zeros included.

    Only terms that both sources use are paired.  The cells with a zero follow
    by subtraction from what each source has on its own.
    """
    both = (terms.select("lang", "uses", F.explode("uses").alias("one"))
            .select("lang", "one", F.explode("uses").alias("two")).where("one.source < two.source")
            .groupBy("lang", F.col("one.source").alias("source"), F.col("two.source").alias("other"),
                     F.col("one.n").alias("a"), F.col("two.n").alias("b")).agg(F.count(F.lit(1)).alias("m")))
    pairs = (groups.select("lang", "source", "terms")
             .join(groups.select("lang", F.col("source").alias("other")), "lang").where("source < other"))
    single = cells.groupBy("lang", F.col("source").alias("user"), "n").agg(F.sum("m").alias("m"))
    alone = (pairs.select("lang", "source", "other", F.explode(F.array("source", "other")).alias("user"))
             .join(single, ["lang", "user"]))
    first = F.col("user") == F.col("source")
    none = F.lit(0).cast("bigint")

    def cell(a: Column, b: Column, m: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), m.alias("m"))

    signed = [
        both.select("lang", "source", "other", F.inline(F.array(
            cell(F.col("a"), F.col("b"), F.col("m")), cell(F.col("a"), none, -F.col("m")),
            cell(none, F.col("b"), -F.col("m")), cell(none, none, F.col("m"))))),
        alone.select("lang", "source", "other", F.inline(F.array(
            cell(F.when(first, F.col("n")).otherwise(none), F.when(first, none).otherwise(F.col("n")), F.col("m")),
            cell(none, none, -F.col("m"))))),
        pairs.select("lang", "source", "other", none.alias("a"), none.alias("b"), F.col("terms").alias("m"))]
    return (signed[0].unionByName(signed[1]).unionByName(signed[2])
            .groupBy("lang", "source", "other", "a", "b").agg(F.sum("m").alias("m")).where("m > 0"))


def _pair_part(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    sizes = groups.select("lang", "source", "total", "terms")
    valued = (_pair_cells(terms, cells, groups).join(sizes, ["lang", "source"])
              .join(sizes.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total")),
                    ["lang", "other"])
              .withColumns({"p": probability("a", "total", "terms"), "q": probability("b", "other_total", "terms")})
              .groupBy("lang", "source", "other")
              .agg(F.sum(F.col("m") * divergence("p", "q")).alias("forth"),
                   F.sum(F.col("m") * divergence("q", "p")).alias("back")))
    one, two = (groups.select("lang", F.col("source").alias(name)) for name in ("source", "other"))
    return (one.join(two, "lang").where("source < other").join(valued, ["lang", "source", "other"], "left")
            .select("lang", F.inline(F.array(
                F.struct("source", F.col("other").alias("item"), F.coalesce("forth", F.lit(0)).alias("value")),
                F.struct(F.col("other").alias("source"), F.col("source").alias("item"),
                         F.coalesce("back", F.lit(0)).alias("value"))))))


def _term_part(terms: DataFrame, cells: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    valued = (cells.join(groups, ["lang", "source"])
              .withColumns({"p": probability("n", "total", "terms"), "q": probability("in_lang", "lang_total", "terms")})
              .where("p > q").select("lang", "source", "n", "in_lang", "m", divergence("p", "q").alias("value")))
    # Equal values share their places; no value after the first ``ranks`` ones can hold a place.
    group = Window.partitionBy("lang", "source")
    best = (valued.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
            .withColumn("_place", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("_place") <= ranks)
            .withColumn("_before", F.sum("m").over(group.orderBy(F.desc("value"))) - F.col("m"))
            .where(F.col("_before") < ranks).select("lang", "source", "value"))
    chosen = valued.join(best, ["lang", "source", "value"]).drop("m")
    return (terms.select("lang", "term", F.col("total").alias("in_lang"), F.inline("uses"))
            .join(chosen, ["lang", "source", "n", "in_lang"])
            .select("lang", "source", F.col("term").alias("item"), "value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, ranks: int = 200, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source that occur.

    A term is a run of letters, where all characters beyond ASCII count as
    letters and only A-Z are lower-cased.  A language keeps the terms that at
    least ``least_docs`` of its documents use.  With n uses of a term, N uses of
    kept terms and V kept terms, a group gives it p = 1 + floor(10^9 (n + 1) / (N + V)).

    ``part`` pair: how far the source is from each other source of the language,
    the sum over all kept terms of floor((p - q)^2 / q); 0 without kept terms.
    ``part`` term: the ``ranks`` terms that the source uses more than its language
    does and that add most.  Ranks go by value, then by item in UTF-8 order.

    Null texts, languages and sources count as empty, repeated rows count each
    time, and an empty table gives no rows.  Only the three named columns are read.
    """
    counts = stored(word_counts(docs, text_col, lang_col, source_col), "word-counts")
    terms = stored(kept_terms(counts, least_docs), "kept-terms")
    cells = stored(terms.select("lang", F.col("total").alias("in_lang"), F.inline("uses"))
                   .groupBy("lang", "source", "n", "in_lang").agg(F.count(F.lit(1)).alias("m")), "count-cells")
    totals = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("m")).alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = stored(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "word-groups")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = _pair_part(terms, cells, groups).withColumn("rank", rank)
    top = _term_part(terms, cells, groups, ranks).withColumn("rank", rank).where(F.col("rank") <= ranks)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(top.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
