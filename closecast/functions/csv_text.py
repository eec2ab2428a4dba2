"""Column expressions for parsing fields and numbers from raw CSV lines.

`from_csv` applies a single schema by position and does not expose a line's field count, so it can't parse a
column of lines from files with different layouts.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

from closecast.functions.cleaning import finite_or_null

# Cell values that represent null and infinity.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")
INFINITY_MARKERS = ("inf", "-inf")

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a cheaper plain split."""
    sep = re.escape(delimiter)
    field_pattern = rf'\G("{_QUOTED_TEXT_PATTERN}"|[^{sep}]*+){sep}'
    quoted_fields = regexp_extract_all(concat(line, lit(delimiter)), lit(field_pattern))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, sep))


def ends_inside_quotes(
    line: Column, starts_in_quotes: bool, delimiter: str = ","
) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    sep = re.escape(delimiter)
    unclosed_pattern = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{sep}]*+{sep})*+"{_QUOTED_TEXT_PATTERN}\z'
    pattern = (
        rf'{_QUOTED_TEXT_PATTERN}(?:\z|"[^{sep}]*+{sep}{unclosed_pattern})'
        if starts_in_quotes
        else unclosed_pattern
    )
    return when(line.contains('"'), line.rlike(rf"\A{pattern}")).otherwise(
        starts_in_quotes
    )


def valid_field_pattern(delimiter: str = ",") -> str:
    """Return a regex matching a field that is either unquoted or ends with its closing quote."""
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^{re.escape(delimiter)}]*+)'


def is_well_quoted(record: Column, delimiter: str = ",") -> Column:
    """Check that every field that starts with a quote ends with its closing quote."""
    sep = re.escape(delimiter)
    field = valid_field_pattern(delimiter)
    return ~record.contains('"') | record.rlike(rf"\A{field}(?:{sep}{field})*+\z")


def has_valid_fields(record: Column, num_fields: int, delimiter: str = ",") -> Column:
    """Check that a record is correctly quoted and has `num_fields` fields. Cheaper than splitting it."""
    sep = re.escape(delimiter)
    field = valid_field_pattern(delimiter)
    return (
        record.rlike(rf"\A{field}(?:{sep}{field}){{{num_fields - 1}}}+\z")
        if num_fields
        else lit(False)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    length = F.length(field)
    unescaped = replace(substring(field, 2, length - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (length > 1), unescaped
    ).otherwise(field)


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def is_missing(text: Column) -> Column:
    """Check whether trimmed text is a null marker."""
    return text.isin(*NULL_MARKERS)


def is_long(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_price(text: Column) -> Column:
    """Parse trimmed text as a double, returning null unless it is a finite decimal number."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse trimmed text as a bigint, returning null unless it is a whole number that fits in 64 bits.

    The whole-number check inspects the digits, so `1200.0` and `1.2e3` are accepted and no value is rounded.
    """
    mantissa = regexp_extract(text, r"[\d.]++", 0)
    exponent = coalesce(regexp_substr(text, lit(r"(?<=[eE]).++")), lit("0")).try_cast(
        "double"
    )
    num_digits = F.length(rtrim(replace(mantissa, lit(".")), lit("0")))
    num_integer_digits = F.length(substring_index(mantissa, ".", 1)) + exponent
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(num_digits == 0, 0)
        .when(
            num_digits <= num_integer_digits,
            text.try_cast("decimal(19,0)").try_cast("bigint"),
        )
    )


CELL_TYPES = ("empty", "long", "double", "string")


def infer_cell_type_index(text: Column) -> Column:
    """Return the index in `CELL_TYPES` of the narrowest type that can represent the trimmed text."""
    return (
        when(is_missing(text), CELL_TYPES.index("empty"))
        .when(is_long(text), CELL_TYPES.index("long"))
        .when(
            is_decimal(text) | text.isin(*INFINITY_MARKERS), CELL_TYPES.index("double")
        )
        .otherwise(CELL_TYPES.index("string"))
    )
