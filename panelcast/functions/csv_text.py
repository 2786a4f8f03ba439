"""Column expressions for parsing CSV lines whose column count varies by file.

`from_csv` requires a single schema for all rows, so lines from files with different headers are
split into arrays instead. Only the fields that a job uses are unquoted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in pandas and spreadsheet exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A\x{FEFF}?+(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_QUOTED_PREFIX_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def split_csv_line(line: Column) -> Column:
    """Split a line on unquoted commas, preserving each field's quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field.

    Only a quote at the start of a field opens a quoted field; the quote in `5" pipe` is literal.
    """
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).otherwise(field)


def is_present(text: Column) -> Column:
    """Return false for empty strings and missing-value tokens, null for null, otherwise true."""
    return ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    return F.when(is_present(text), text)


def get_field(fields: Column, index: Column) -> Column:
    """Return the unquoted `split_csv_line` field at a zero-based index, or null if out of range."""
    return unquote(F.get(fields, index))


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping any leading byte-order mark."""
    return F.transform(
        split_csv_line(F.regexp_replace(line, r"\A\x{FEFF}", "")), unquote
    )


def make_unique_column_names(names: Column) -> Column:
    """Make column names unique, following pandas conventions.

    An empty name at zero-based index K becomes 'Unnamed: K'. A duplicate of 'a' becomes the first
    of 'a.1', 'a.2', etc. that no other column uses.
    """
    filled_names = F.transform(
        names,
        lambda name, k: F.when(name == "", F.format_string("Unnamed: %d", k)).otherwise(
            name
        ),
    )

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = F.transform(names, lambda _, k: F.concat_ws(".", name, k + 1))
        unused_name = F.array_except(candidates, F.concat(acc, filled_names))[0]
        return F.array_append(
            acc, F.when(F.array_contains(acc, name), unused_name).otherwise(name)
        )

    return F.aggregate(
        filled_names, F.array().cast("array<string>"), append_unique_name
    )


def find_column_index(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of a name's first occurrence in a header, or null if absent."""
    position = F.array_position(names, name).cast("int")
    return F.when(position > 0, position - 1)
