"""Parse semi-structured JSON using Spark's VARIANT type."""

from cashloom.functions.money import AMOUNT_TYPE, parse_amount

EMPTY_STRUCT_TYPE = "STRUCT<>"
VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"

END_SENTINEL = "end of document"

# Python literals found in stringified lists, mapped to their JSON equivalents.
PYTHON_TO_JSON_LITERALS = {"None": "null", "True": "true", "False": "false"}
# Matches one such literal outside quotes, capturing all text since the previous match.
UNQUOTED_LITERAL_PATTERN = (
    r"\G((?:(?!{0})[^\x27\x22]|([\x27\x22])(?:\\.|(?!\2)[^\\])*+\2)*+){0}"
)


def parse_strict(text: str) -> str:
    """Parse a JSON document, returning null if it is invalid.

    Spark's parser stops after the first value, so it would read '502 Bad Gateway' as a number.
    To reject trailing content, the text is wrapped in an array whose second element must be a
    sentinel.
    """
    return _strip_sentinel(f"try_parse_json({_append_sentinel(text)})")


def parse_lenient(text: str) -> str:
    """Parse like ``parse_strict``, but also accept single quotes, None, True and False."""
    normalised = text
    for python_literal, json_literal in PYTHON_TO_JSON_LITERALS.items():
        normalised = f"regexp_replace({normalised}, r'{UNQUOTED_LITERAL_PATTERN.format(python_literal)}', '$1{json_literal}')"
    return _strip_sentinel(f"from_json({_append_sentinel(normalised)}, 'VARIANT')")


def _append_sentinel(text: str) -> str:
    return f"""concat('[', {text}, ',"{END_SENTINEL}"]')"""


def _strip_sentinel(parsed: str) -> str:
    has_sentinel = f"try_variant_get(pair, '$[1]', 'STRING') = '{END_SENTINEL}'"
    payload = f"if({has_sentinel}, variant_get(pair, '$[0]'), NULL)"
    return f"transform(array({parsed}), pair -> {payload})[0]"


def get_field(value: str, path: str, data_type: str = "VARIANT") -> str:
    """Extract the field at a dotted path, returning null if it is missing or cannot be cast."""
    return f"try_variant_get({value}, '$.{path}', '{data_type}')"


def try_cast(value: str, data_type: str) -> str:
    """Cast a variant to a Spark type. Only the fields or elements that fail to cast become null."""
    return f"try_variant_get({value}, '$', '{data_type}')"


def is_string(value: str) -> str:
    """Check whether a value is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_object(value: str) -> str:
    """Check whether a value is a JSON object. Never returns null."""
    return f"({try_cast(value, EMPTY_STRUCT_TYPE)} IS NOT NULL)"


def is_list(value: str) -> str:
    """Check whether a value is a JSON array. Never returns null.

    Casting to a scalar element type avoids deserializing nested objects.
    """
    return f"({try_cast(value, 'ARRAY<BOOLEAN>')} IS NOT NULL)"


def object_to_map(value: str) -> str:
    """Convert a JSON object to a map, returning null for other values."""
    return try_cast(value, VARIANT_MAP_TYPE)


def extract_objects(value: str, data_type: str = EMPTY_STRUCT_TYPE) -> str:
    """Return a JSON array's objects, or a single object, as an array of structs or maps.

    Any other value yields an empty array.
    """
    array_expr = try_cast(value, f"ARRAY<{data_type}>")
    return f"array_compact(coalesce({array_expr}, array({try_cast(value, data_type)})))"


def extract_strings(value: str) -> str:
    """Return only the string elements of a JSON array."""
    strings = f"filter({try_cast(value, 'ARRAY<VARIANT>')}, element -> {is_string('element')})"
    return f"CAST({strings} AS ARRAY<STRING>)"


def amount(value: str) -> str:
    """Parse a JSON number or decimal string, rounding to cents and returning null if invalid."""
    return _cast_by_json_type(value, if_text=parse_amount(try_cast(value, "STRING")))


def amount_text(value: str) -> str:
    """Format a JSON number as an amount string. Other values are cast to string unvalidated."""
    number = _cast_by_json_type(value, if_text="NULL")
    return f"coalesce(CAST({number} AS STRING), {try_cast(value, 'STRING')})"


def _cast_by_json_type(value: str, if_text: str) -> str:
    """Cast a value to an amount based on its JSON type, since a plain cast would read true as 1."""
    return (
        f"CASE schema_of_variant({value}) WHEN 'STRING' THEN {if_text} WHEN 'BOOLEAN' THEN NULL "
        f"ELSE {try_cast(value, AMOUNT_TYPE)} END"
    )


def parse_integer(value: str) -> str:
    """Parse a JSON integer or digit string, returning null for anything else."""
    is_digit_string = (
        rf"{is_string(value)} AND {try_cast(value, 'STRING')} RLIKE r'^\d+\z'"
    )
    return (
        f"CASE WHEN schema_of_variant({value}) = 'BIGINT' OR {is_digit_string} "
        f"THEN {try_cast(value, 'BIGINT')} END"
    )
