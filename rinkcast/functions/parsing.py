"""Lenient parsing of exported strings. Values that are invalid for the target type become null.

The rules are built as SQL strings because they apply to about a hundred columns at once, and Spark
handles one long SQL string much faster than thousands of Column API calls.
"""

_DIGITS_PATTERN = r"r'^[0-9]+\z'"
_NUMERIC_PATTERN = r"r'^[0-9eE+. -]+\z'"
_BOOLEAN_PATTERN = r"r'(?i)^ *+(?:true|false) *+\z'"


def _parse_string_sql(text: str) -> str:
    return f"if({text} = '', NULL, {text})"


def _parse_double_sql(text: str) -> str:
    # Spark's cast validates the syntax but also accepts 'NaN', '1d' and '0x1p1', hence the regex.
    # Modulo infinity preserves finite numbers and turns an overflow ('1e999') into NaN.
    finite_sql = f"nanvl(try_cast({text} AS double) % double('inf'), NULL)"
    return f"if({text} RLIKE {_NUMERIC_PATTERN}, {finite_sql}, NULL)"


def _parse_int_sql(text: str) -> str:
    return f"""CASE
        WHEN {text} RLIKE {_DIGITS_PATTERN} THEN try_cast({text} AS int)
        WHEN {_parse_double_sql(text)} % 1 = 0 THEN try_cast(double({text}) AS int)
    END"""


def _parse_bigint_sql(text: str) -> str:
    # Doubles lose precision on large ids, so parse values such as '5.0' as decimals.
    decimal_sql = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE
        WHEN {text} RLIKE {_DIGITS_PATTERN} THEN try_cast({text} AS bigint)
        WHEN {_parse_double_sql(text)} % 1 = 0 THEN CASE
            WHEN double({text}) = 0 THEN 0L
            WHEN {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS bigint)
        END
    END"""


def _parse_boolean_sql(text: str) -> str:
    return f"""CASE
        WHEN {text} = '0' THEN false
        WHEN {text} = '1' THEN true
        WHEN {text} RLIKE {_BOOLEAN_PATTERN} THEN boolean({text})
        ELSE {_parse_double_sql(text)} <> 0
    END"""


_SQL_PARSERS = {
    "string": _parse_string_sql,
    "double": _parse_double_sql,
    "int": _parse_int_sql,
    "bigint": _parse_bigint_sql,
    "boolean": _parse_boolean_sql,
}


def build_parse_sql(column: str, data_type: str) -> str:
    """Build a SQL expression that parses the string in `column` as `data_type`.

    Empty strings become null and other strings are unchanged. Non-string types ignore surrounding
    spaces. A double must be a finite number in ASCII digits; an int or bigint must also be integral
    and in range. A boolean is true or false (case-insensitive), or a number, where only 0 is false.
    """
    return _SQL_PARSERS[data_type](f"`{column}`")
