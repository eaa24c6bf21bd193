"""Fill-in-the-middle training texts, cut by one counted regular expression per row.

The number of tokens of a text is a count of matches.  Two draws choose how many
tokens the prefix and the middle take, and a pattern written for that row,
``(unit{a}+)(unit{b-a}+)(rest)``, captures the three parts in a single match.
The quantifiers are possessive, so the match never backtracks over a long text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word with the white space before it, or the white space that ends a text.
TOKEN = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"


def _draw(digest: Column, k: int) -> Column:
    """The k-th group of 8 hex digits as an unsigned number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def with_middle_moved(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``form`` and ``output``, the training text.

    ``percent`` of the texts are cut; of these ``spm_percent`` give
    ``<S>suffix<P>prefix<M>middle`` (form ``spm``) and the others
    ``<P>prefix<S>suffix<M>middle`` (form ``psm``).  All others, empty texts and
    texts that already hold a mark stay as they are (form ``plain``).  The draws
    depend on the seed and the id alone, so repeated rows are cut alike.  Null
    texts and null ids count as empty; input columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = docs.withColumns({
        "_text": text, "_draws": F.array(*[_draw(digest, k) for k in range(4)]),
        "n_tokens": F.regexp_count(text, F.lit(TOKEN)).cast("bigint")})
    cuts = F.array_sort(F.array(*[F.col("_draws")[k] % (F.col("n_tokens") + 1) for k in (0, 1)]))
    chosen = drawn.withColumns({"_cuts": cuts, "form": (
        F.when((F.col("_text") == "") | F.col("_text").rlike(ANY_MARK) | (F.col("_draws")[2] % 100 >= percent), "plain")
        .when(F.col("_draws")[3] % 100 < spm_percent, "spm").otherwise("psm"))})
    pattern = F.format_string(rf"(?s)\A({TOKEN}{{%d}}+)({TOKEN}{{%d}}+)(.*+)", F.col("_cuts")[0],
                              F.col("_cuts")[1] - F.col("_cuts")[0])
    order = (F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
             .otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
    return (chosen.withColumn("output", F.when(F.col("form") == "plain", F.col("_text"))
                              .otherwise(F.regexp_replace("_text", pattern, order)))
            .drop("_text", "_draws", "_cuts"))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a cut text as a struct; null for plain texts."""
    cut = F.when(form != "plain", F.split(output, ANY_MARK, -1))
    spm = form == "spm"
    return F.when(form != "plain", F.struct(
        F.when(spm, cut[2]).otherwise(cut[1]).alias("prefix"), cut[3].alias("middle"),
        F.when(spm, cut[1]).otherwise(cut[2]).alias("suffix")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    cut = parts(output, form)
    return F.coalesce(F.concat(cut.prefix, cut.middle, cut.suffix), output)
