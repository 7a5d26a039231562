"""Splitting comma-separated export lines into fields.

Two splitters are offered, both built only from Spark SQL expressions:

``split_fields``
    Splits at *every* comma, ignoring quotes, and then drops trailing empty
    fields.  This is the established reading of these export lines, and
    existing figures depend on it: a comma inside a quoted Description moves
    every later field one place to the right.  An empty line, or one made only of
    commas, has no fields at all.

``split_fields_quoted``
    Reads the line as quoted CSV: a field that starts with a double quote runs
    to the next lone double quote and may hold commas; a doubled quote inside
    it stands for one quote; the enclosing quotes are removed.  Characters
    between a closing quote and the next comma are kept, appended to the
    field.  Trailing empty fields are then dropped.  A line with a quote that
    never closes is not a valid record; its field array is null.  Lines that
    hold no double quote at all take the cheap plain path, so both splitters
    agree on them exactly.

Field positions are 1-based in the helpers below, as in the column layout
``InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight columns of an export line, in file order, and their header names.
FIELD_NAMES = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
HEADER_NAMES = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
RECORD_WIDTH = len(FIELD_NAMES)

# Positions (1-based) of the fields the reports use.
INVOICE_NO = 1
STOCK_CODE = 2
UNIT_PRICE = 6
CUSTOMER_ID = 7
COUNTRY = 8

# One field of quoted CSV: either a quoted part (with "" standing for a quote)
# followed by any characters up to the next comma, or an unquoted run that does
# not start with a quote.  The quoted part is written as an unrolled loop with
# possessive quantifiers: runs of ordinary characters are matched iteratively,
# the only repetition of a group is per escaped quote, and a closing quote is
# never taken back to form half of an escaped pair.  This keeps the regex
# engine's recursion shallow on very long lines.
_QUOTED_BODY = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'"{_QUOTED_BODY}"(?!")[^,]*+'
_PLAIN_FIELD = '(?!")[^,]*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
# Each match takes one field and the comma after it; the empty match at the end
# of the line adds an empty last field, removed with the other trailing ones.
# A line is well formed when these matches cover it completely, that is when
# removing them all leaves nothing; a quote that never closes is left over.
_EACH_FIELD = f"({_FIELD})(?:,|\\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def trim_trailing_commas(line: Column | str) -> Column:
    """The line without trailing commas, i.e. without its trailing empty fields.

    ``rtrim`` with a character set indexes the whole string, so it only runs
    on lines that end with a comma.
    """
    c = _col(line)
    return F.when(c.endswith(","), F.rtrim(c, F.lit(","))).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """Array of fields: split at every comma, trailing empty fields removed."""
    stripped = trim_trailing_commas(line)
    return F.when(stripped == F.lit(""), _empty_string_array()).otherwise(
        F.split(stripped, ",", -1)
    )


def _drop_trailing_empty(fields: Column) -> Column:
    """Remove the run of empty strings at the end of an array of strings."""
    from_end = F.array_position(F.reverse(F.transform(fields, lambda x: x != F.lit(""))), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(fields) - from_end + 1)
    return F.slice(fields, F.lit(1), keep.cast("int"))


def _unquote(token: Column) -> Column:
    quoted = F.regexp_extract(token, f'^"({_QUOTED_BODY})"', 1)
    after = F.regexp_extract(token, f'(?s)^"{_QUOTED_BODY}"(.*)\\z', 1)
    return F.when(
        token.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), after)
    ).otherwise(token)


def split_fields_quoted(line: Column | str) -> Column:
    """Array of fields read as quoted CSV; null when a quote is left open."""
    c = _col(line)
    tokens = F.regexp_extract_all(c, F.lit(_EACH_FIELD), 1)
    well_formed = F.regexp_replace(c, _EACH_FIELD, "") == F.lit("")
    quoted = F.when(well_formed, _drop_trailing_empty(F.transform(tokens, _unquote)))
    return F.when(c.contains('"'), quoted).otherwise(split_fields(c))


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, or null when the array is shorter."""
    return F.get(fields, position - 1)


def field_count(fields: Column) -> Column:
    """Number of fields; 0 when the array is null (an unreadable line)."""
    return F.when(fields.isNull(), F.lit(0)).otherwise(F.size(fields))


def _plain_field(trimmed: Column, position: int) -> Column:
    """Field at a 1-based position of a comma-trimmed line known to be wide enough."""
    head = F.substring_index(trimmed, ",", position)
    return head if position == 1 else F.substring_index(head, ",", -1)


def _has_fields(trimmed: Column, width: int) -> Column:
    """True when a comma-trimmed line has at least ``width`` fields."""
    return F.substring_index(trimmed, ",", width - 1) != trimmed


@dataclass(frozen=True)
class RecordView:
    """Column expressions that read one export line as a record.

    ``is_wide`` is true for lines with at least eight fields, ``is_record``
    for those whose first field is also not exactly ``InvoiceNo``;
    ``field(i)`` is the raw text of field
    ``i`` (1-based) and is meaningful only where ``is_record`` holds.  The
    plain view uses substring searches on the comma-trimmed line, so no field
    array is built; the quoted view indexes the quoted-CSV field array.
    """

    is_record: Column
    is_wide: Column
    fields: Column | None
    trimmed: Column | None

    def field(self, position: int) -> Column:
        if self.fields is not None:
            return F.get(self.fields, position - 1)
        return _plain_field(self.trimmed, position)


def record_view(line: Column | str, quoted: bool = False, shared: bool = False) -> RecordView:
    """A ``RecordView`` over a line column, plain or quote-aware.

    The plain view has two forms with the same results.  By default every
    field is found by ``substring_index`` searches, each reading only what it
    needs: right for filter conditions, where Spark evaluates every reference
    anew.  With ``shared=True`` the comma-trimmed line is split once into at
    most nine parts and the fields index that array: cheaper when all of the
    view's expressions sit in one projection, where Spark computes the array
    once per line.
    """
    c = _col(line)
    if quoted:
        fields = split_fields_quoted(c)
        is_wide = field_count(fields) >= RECORD_WIDTH
        is_record = is_wide & (F.get(fields, 0) != F.lit(HEADER_NAMES[0]))
        return RecordView(F.coalesce(is_record, F.lit(False)), is_wide, fields, None)
    trimmed = trim_trailing_commas(c)
    if shared:
        # Limit 9: fields 1 to 8 are exact, the ninth part holds the rest.
        parts = F.split(trimmed, ",", RECORD_WIDTH + 1)
        is_wide = F.size(parts) >= RECORD_WIDTH
        is_record = is_wide & (F.get(parts, 0) != F.lit(HEADER_NAMES[0]))
        return RecordView(is_record, is_wide, parts, None)
    first = F.substring_index(c, ",", 1)
    is_wide = _has_fields(trimmed, RECORD_WIDTH)
    is_record = is_wide & (first != F.lit(HEADER_NAMES[0]))
    return RecordView(is_record, is_wide, None, trimmed)
