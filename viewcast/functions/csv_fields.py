"""SQL expressions for strict CSV parsing and validation that Spark's permissive CSV reader does not support.

Quotes inside a quoted field are escaped by doubling, backslashes are literal and empty fields are null. Regex
quantifiers are possessive, so a line of any length is matched in one pass without recursion.
"""

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# Tokenises any input: an unclosed quote extends to the end of the line, and text may follow a closing quote.
LENIENT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+)?+[^,]*+'
NUMBER_PATTERN = r"-?+[0-9]++(?:[.][0-9]++)?+"
# Column types from the narrowest to the widest.
FIELD_TYPES = ("int", "bigint", "double", "string")


def has_valid_quoting(line: str) -> str:
    """Check that every quoted field is closed and followed by a comma or the end of the line."""
    return _full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")


def has_numeric_fields(line: str, count: int) -> str:
    """Check that a well-formed first field is followed by exactly ``count`` empty or numeric fields."""
    return _full_match(
        line,
        f'{FIELD_PATTERN}(?:,(?:{NUMBER_PATTERN}|"(?:{NUMBER_PATTERN})?+")?+){{{count}}}+',
    )


def is_number_or_empty(field: str) -> str:
    return _full_match(field, f"(?:{NUMBER_PATTERN})?+")


def split_fields(line: str) -> str:
    """Split a line with valid quoting into unquoted fields. Empty fields become empty strings."""
    return f"transform(regexp_extract_all(',' || {line}, r',({FIELD_PATTERN})'), field -> {_unquote('field')})"


def split_fields_lenient(line: str, count: int) -> str:
    """Return up to the first ``count`` fields of a possibly malformed line. Empty fields become empty strings."""
    first = rf"regexp_extract({line}, r'\A{LENIENT_FIELD_PATTERN}', 0)"
    rest = rf"regexp_replace({line}, r'\A{LENIENT_FIELD_PATTERN}', '')"
    slow_path = f"transform(regexp_extract_all(rest, r',({LENIENT_FIELD_PATTERN})'), field -> {_unquote_lenient('field')})"
    rest_fields = f"""IF(contains(rest, '"'), {slow_path}, slice(split(rest, ',', {count + 1}), 2, {count}))"""
    return f"slice(array({_unquote_lenient(first)}) || transform(array({rest}), rest -> {rest_fields})[0], 1, {count})"


def infer_field_types(line: str, count: int) -> str:
    """Encode each field from ``split_fields_lenient`` as one character: its ``infer_field_type``, or a space if empty.

    As a fast path, a line with only short numbers after its key is rewritten as a whole instead of being split.
    """

    def get_type_code(field: str) -> str:
        return f"IF({field} = '', ' ', string({infer_field_type(field)}))"

    use_fast_path = _full_match(
        line, f"{FIELD_PATTERN}(?:,(?:[0-9]{{1,9}}+(?:[.][0-9]++)?+)?+){{{count - 1}}}+"
    )
    rest = rf"regexp_replace({line}, r'\A{FIELD_PATTERN}', '') || ','"
    without_digits = f"regexp_replace(replace(replace({rest}, ',,', ', ,'), ',,', ', ,'), '[0-9]++', '')"
    value_types = f"replace(replace(replace(substr({without_digits}, 2), '.,', '2'), ' ,', ' '), ',', '0')"
    key_type = (
        f"transform(array({first_field(line)}), field -> {get_type_code('field')})[0]"
    )
    slow_path = f"array_join(transform({split_fields_lenient(line, count)}, field -> {get_type_code('field')}), '')"
    return f"IF({use_fast_path}, {key_type} || {value_types}, {slow_path})"


def fill_missing_fields(line: str, count: int) -> str:
    """Normalise any line to ``count`` well-formed fields, filling empty or missing fields after the first with 0."""

    def quote_or_default(field: str, default: str) -> str:
        return f"""IF({field} != '', '"' || replace({field}, '"', '""') || '"', {default})"""

    rest = rf"regexp_replace({line}, r'\A{FIELD_PATTERN}', '') || ','"
    filled = (
        f"trim(TRAILING ',' FROM replace(replace({rest}, ',,', ',0,'), ',,', ',0,'))"
    )
    field = quote_or_default("field", "IF(position > 1, '0', '')")
    fields = f"zip_with({split_fields_lenient(line, count)}, sequence(1, {count}), (field, position) -> {field})"
    use_fast_path = _full_match(line, f'{FIELD_PATTERN}(?:,[^,"]*+){{{count - 1}}}+')
    return f"""IF({use_fast_path}, {quote_or_default(first_field(line), "''")} || {filled}, array_join({fields}, ','))"""


def first_field(line: str) -> str:
    return _unquote(rf"regexp_extract({line}, r'\A{FIELD_PATTERN}', 0)")


def parse_numeric_fields(line: str) -> str:
    """Parse the fields after the first into an array of doubles. The line must satisfy ``has_numeric_fields``.

    The fields are rewritten as a JSON array, which Spark parses several times faster than casting each field.
    """
    rest = rf"""replace(regexp_extract({line}, r'(?s)\A{FIELD_PATTERN}(.*+)'), '"') || ','"""
    with_nulls = f"btrim(replace(replace({rest}, ',,', ',null,'), ',,', ',null,'), ',')"
    return f"from_json('[' || {with_nulls} || ']', 'array<double>', map('allowNumericLeadingZeros', 'true'))"


def quote_if_needed(text: str) -> str:
    return rf"""IF({text} RLIKE r'[,"\r\n]', '"' || replace({text}, '"', '""') || '"', {text})"""


def infer_field_type(field: str) -> str:
    """Return the ``FIELD_TYPES`` index of the narrowest type that can hold the field, or null for a null field."""
    float_pattern = (
        "[+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|-?Inf|NaN"
    )
    integer_type = (
        f"nvl2(try_cast({field} AS int), 0, nvl2(try_cast({field} AS bigint), 1, 2))"
    )
    return f"""CASE
        WHEN {_full_match(field, "[+-]?[0-9]++")} THEN {integer_type}
        WHEN {_full_match(field, float_pattern)} THEN 2
        WHEN {field} IS NOT NULL THEN 3
    END"""


def _full_match(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def _unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _unquote_lenient(field: str) -> str:
    unquoted = rf"""regexp_replace({field}, r'\A"((?:[^"]++|"")*+)"?+', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""
