"""Expressions for parsing numbers, lines and delimited fields from raw text."""

_NUMBER_PATTERN = r"^\s*[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?\s*\z"
_DOT_DECIMAL_PATTERN = _NUMBER_PATTERN.replace("[.,]", "[.]")


def _finite_or_null(expr: str) -> str:
    """Replace infinities with null (``inf % inf`` is NaN). Unlike a comparison, this evaluates `expr` only once."""
    return f"nanvl({expr} % double('inf'), NULL)"


def parse_number(text: str) -> str:
    """Parse a number with a comma or dot decimal separator. Other input, such as ``1.234,5`` or ``2d``, yields null."""
    return _finite_or_null(
        f"double(CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN replace({text}, ',', '.') END)"
    )


def parse_dot_decimal(text: str) -> str:
    """Parse a number like `parse_number`, but accept only a dot as the decimal separator."""
    return _finite_or_null(
        f"double(CASE WHEN {text} RLIKE r'{_DOT_DECIMAL_PATTERN}' THEN {text} END)"
    )


def decode_text(content: str) -> str:
    """Decode bytes as UTF-8, falling back to ISO-8859-1 if they are not valid UTF-8."""
    return f"if(is_valid_utf8(string({content})), string({content}), decode({content}, 'ISO-8859-1'))"


def split_lines(text: str, limit: int = -1) -> str:
    """Split text on LF or CRLF line endings. With a limit, the last element holds the unsplit remainder."""
    return rf"split({text}, r'\r?\n|\r\z', {limit})"


def cells(line: str, separator: str) -> str:
    """Split a delimited line into fields, unquoting any double-quoted ones."""
    # Match each field with its leading separator so that an empty field is not a zero-length match.
    field_pattern = f'{separator}("(?:[^"]++|"")*+"(?![^{separator}])|[^{separator}]*)'
    unquoted = """if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    parsed_fields = f"transform(regexp_extract_all('{separator}' || {line}, r'{field_pattern}'), cell -> {unquoted})"
    return (
        f"""if(contains({line}, '"'), {parsed_fields}, split({line}, '{separator}'))"""
    )
