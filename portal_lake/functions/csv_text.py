"""Column expressions that parse and serialize the contents of a staged CSV file.

Spark's CSV source maps columns by position using one header for all files, and pads short rows. Each staged
file has its own header, and a row with the wrong field count must be reported with its row number, so files
are parsed here instead. The dialect uses commas, LF or CRLF line endings, and double quotes escaped by doubling.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
# A quote opens quoted text only at the start of a field. Anywhere else it is a literal character.
_AT_FIELD_START = r"(?<=[,\n]|\A|\A\uFEFF)"
_RECORD = rf'(?:[^"\r\n]++|(?="){_AT_FIELD_START}"{_QUOTED_TEXT}"?+|"|\r(?!\n))*+'
_NEXT_RECORD = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_RECORD})"
_QUOTED_FIELD = rf'(?s)"({_QUOTED_TEXT})"?(.*)'
_CHARS_REQUIRING_QUOTES = ',"\n\r\ufeff'


def csv_header(text: Column) -> Column:
    """Return the header fields, skipping any byte-order mark and leading empty lines."""
    return _split_fields(F.regexp_extract(text, _NEXT_RECORD, 1))


def parse_csv_records(text: Column) -> Column:
    """Parse each record after the header into fields. An unclosed quote consumes the rest of the text."""
    records = F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)
    return F.transform(
        F.filter(records, lambda record, index: (index > 0) & (record != "")),
        _split_fields,
    )


def csv_document(records: Column) -> Column:
    """Serialize an array of records as CSV. Nulls become empty fields, but a record is never an empty line."""
    return F.concat(F.array_join(F.transform(records, _format_line), "\n"), F.lit("\n"))


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        field
    )


def _format_line(fields: Column) -> Column:
    line = F.array_join(F.transform(fields, _quote_field), ",", "")
    has_text = (F.size(fields) > 1) | (F.get(fields, 0) != "")
    return F.when(has_text, line).otherwise('""')


def _quote_field(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(
        reduce(or_, map(field.contains, _CHARS_REQUIRING_QUOTES)), quoted
    ).otherwise(field)
