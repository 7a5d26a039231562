"""Reading unit prices with the JVM's double-literal grammar.

The export jobs read a price with ``Double.parseDouble`` on the trimmed
field, so the accepted forms are exactly those of a Java floating-point
literal: an optional sign, then ``NaN``, ``Infinity``, a decimal number with
an optional exponent and an optional ``f``/``F``/``d``/``D`` suffix, or a
hexadecimal number with a binary exponent (``0x1p3``).  Spark's string to
double cast uses the same parser underneath but is more lenient: it also takes
``inf``, ``nan`` and ``infinity`` in any case.  A regular expression over the
Java grammar therefore decides *whether* a price parses, and ``try_cast``
supplies its value.  Both are JVM-side built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_controls, strip_controls_checked

# Java's floating-point literal grammar (Double.valueOf), digits ASCII only.
# Possessive repeats keep long runs of digits from being tried again and again,
# and \z, unlike $, does not match before a final line separator.
JAVA_DOUBLE_PATTERN = (
    "^[+-]?(?:"
    "NaN"
    "|Infinity"
    "|(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?+[fFdD]?"
    "|0[xX](?:[0-9a-fA-F]++[.]?+|[0-9a-fA-F]*+[.][0-9a-fA-F]++)[pP][+-]?[0-9]++[fFdD]?"
    ")\\z"
)


def java_double(text: Column) -> Column:
    """The double value of already stripped text, or null if it does not parse.

    The anchored pattern either matches the whole text or gives the empty
    string, which ``try_cast`` turns into null; the text is read once.
    """
    return F.regexp_extract(text, JAVA_DOUBLE_PATTERN, 0).try_cast("double")


def parse_price(raw: Column) -> Column:
    """Strip U+0000..U+0020 from a raw price field and read it as a Java double.

    Reads ``raw`` once (for filter conditions and unshared expressions).
    """
    return java_double(strip_controls(raw))


def parse_price_checked(raw: Column) -> Column:
    """``parse_price`` for a column computed by an earlier projection (trims only if needed)."""
    return java_double(strip_controls_checked(raw))


def is_valid_price(price: Column) -> Column:
    """A usable price: parsed, not negative and not NaN (zero and +Infinity stay).

    NaN compares above every number in Spark, so it is first mapped to -1;
    ``-0.0 >= 0`` holds, so a negative zero is valid; a null price gives false.
    ``price`` appears once, so a filter on this test evaluates it once.
    """
    return F.coalesce(F.nanvl(price, F.lit(-1.0)) >= F.lit(0.0), F.lit(False))
