"""Column expressions for cleaning text fields.

Keys and prices are trimmed the way a JVM ``String.trim()`` does it: every
character from U+0000 to U+0020 (controls, tab, newline, space) is removed at
both ends, while other blanks such as the no-break space U+00A0 stay.  Spark's
own ``trim`` removes only the space, so the character set is passed to
``btrim`` explicitly.  Everything here is a built-in expression and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 inclusive, in code point order.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def strip_controls(col: Column | str) -> Column:
    """Remove U+0000..U+0020 from both ends of a string column or expression.

    Reads its input once, so it suits filter conditions, where Spark does not
    share repeated sub-expressions.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def strip_controls_checked(col: Column | str) -> Column:
    """``strip_controls`` that trims only fields starting or ending with such a character.

    ``btrim`` with a character set walks and indexes the whole string on every
    call; checking the first and last character first lets most fields pass
    untouched.  The input is read up to four times, so pass a column computed
    by an earlier projection, not an expensive expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    edge = F.lit(" ")
    padded = (F.substring(c, 1, 1) <= edge) | (F.substring(c, -1, 1) <= edge)
    return F.when(padded, F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)
