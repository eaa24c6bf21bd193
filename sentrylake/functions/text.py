"""Text rendering helpers used by the response tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from generated responses: space, tab, CR, LF, VT, FF.
STRIP_CLASS = "[ \\t\\r\\n\\x0B\\f]"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")


def none_text(value: Column) -> Column:
    """Text of a value, with null printed as 'None'."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def float_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double ('100.0', '1e-05'); null as 'None'.

    Spark prints doubles below 1e-3 or from 1e7 on as ``1.5E-4``; such text is
    rewritten to the common form that switches to an exponent only below 1e-4
    or from 1e16 on, with a signed two-digit exponent.  (From 1e7 on, the JVM
    may print one digit more than the shortest form; risk scores never get there.)
    """
    text = value.cast("double").cast("string")
    mant = F.substring_index(text, "E", 1)
    exp = F.substring_index(text, "E", -1).try_cast("int")
    neg = mant.startswith("-")
    digits_all = F.regexp_replace(F.regexp_replace(mant, "[-.]", ""), "0+$", "")
    digits = F.when(digits_all == "", F.lit("0")).otherwise(digits_all)
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_part = F.rpad(digits, exp + 1, "0")
    frac = F.when(n > exp + 1, F.substring(digits, exp + 2, 400))
    large = F.concat(sign, F.substring(int_part, 1, exp + 1), F.lit("."), F.coalesce(frac, F.lit("0")))
    sci = F.concat(sign, F.substring(digits, 1, 1),
                   F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 400))).otherwise(F.lit("")),
                   F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
                    .otherwise(F.abs(exp).cast("string")))
    rewritten = (F.when(~text.contains("E"), text)
                  .when((exp >= -4) & (exp < 0), small)
                  .when((exp >= 0) & (exp < 16), large)
                  .otherwise(sci))
    return F.coalesce(rewritten, F.lit("None"))


def utc_timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00'; fraction only when non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1000000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(),
                  F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00")))
