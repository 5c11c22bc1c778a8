"""Parse a resource's JSON items into flat, typed columns."""

from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from cashloom.functions import variants
from cashloom.functions.dates import read_date, read_timestamp
from cashloom.functions.expressions import sql_literals
from cashloom.operators.frames import with_pushdown_barrier
from cashloom.sources.schemas import (
    COLUMN_TYPES,
    OTHER_FIELDS,
    RESOURCE_FIELDS,
    FieldType,
    column_name,
)

CATEGORY_ID_TYPE = "STRUCT<id: STRING>"
SUBGROUP_TYPE = "STRUCT<descricao: STRING, categorias_financeiras: VARIANT>"


def _parse_nested_list(value: str) -> str:
    """Build SQL to parse a nested list in the income statement tree, which may arrive as a string."""
    parsed = variants.parse_lenient(variants.try_cast(value, "STRING"))
    return f"if({variants.is_string(value)}, {parsed}, {value})"


def _is_malformed(value: str) -> str:
    return f"({value} IS NOT NULL AND {_parse_nested_list(value)} IS NULL)"


def _extract_category_ids(value: str) -> str:
    return variants.extract_objects(_parse_nested_list(value), CATEGORY_ID_TYPE)


def _extract_subgroups(value: str) -> str:
    return f"""transform({variants.extract_objects(_parse_nested_list(value), SUBGROUP_TYPE)}, subgroup -> struct(
        subgroup.descricao AS descricao,
        {_extract_category_ids("subgroup.categorias_financeiras")} AS categorias_financeiras))"""


def _has_malformed_lists(group: str) -> str:
    subgroups = variants.extract_objects(
        _parse_nested_list(f"{group}.subitens"), SUBGROUP_TYPE
    )
    child_check = f"exists({subgroups}, subgroup -> {_is_malformed('subgroup.categorias_financeiras')})"
    return f"{_is_malformed(f'{group}.subitens')} OR {child_check}"


# Field types that need more than a plain cast, mapped to their input SQL type and parser.
FIELD_PARSERS: dict[FieldType, tuple[str, Callable[[str], str]]] = {
    FieldType.DATE: ("STRING", read_date),
    FieldType.TIME: ("STRING", read_timestamp),
    FieldType.MONEY: ("VARIANT", variants.amount),
    FieldType.MONEY_TEXT: ("VARIANT", variants.amount_text),
    FieldType.ID_LIST: ("VARIANT", _extract_category_ids),
    FieldType.SUBGROUP_LIST: ("VARIANT", _extract_subgroups),
}


def _get_field_parser(field_type: FieldType) -> tuple[str, Callable[[str], str]]:
    return FIELD_PARSERS.get(field_type, (COLUMN_TYPES[field_type], str))


def build_nested_struct_type(types: Mapping[str, str]) -> str:
    """Build a nested struct DDL string from a mapping of dotted paths to SQL types."""
    members = []
    for name, paths in groupby(sorted(types), key=lambda path: path.partition(".")[0]):
        child_types = {path.partition(".")[2]: types[path] for path in paths}
        members.append(
            f"{name}: {child_types.get('') or build_nested_struct_type(child_types)}"
        )
    return f"STRUCT<{', '.join(members)}>"


def _drop_declared_fields(map_expr: str, paths: Collection[str], level: int = 0) -> str:
    """Build SQL to drop nulls and the given dotted paths from an object represented as a map."""
    name, value = f"name{level}", f"value{level}"
    cases = [f"WHEN is_variant_null({value}) THEN NULL"]
    if leaves := [path for path in paths if "." not in path]:
        cases.append(f"WHEN {name} IN ({sql_literals(leaves)}) THEN NULL")
    for parent in sorted({path.partition(".")[0] for path in paths} - set(leaves)):
        child_paths = [
            path.partition(".")[2] for path in paths if path.startswith(f"{parent}.")
        ]
        child_map = _drop_declared_fields(
            variants.object_to_map(value), child_paths, level + 1
        )
        remaining = _apply_if_non_empty(child_map, "to_variant_object")
        cases.append(
            f"WHEN {name} = '{parent}' AND {variants.is_object(value)} THEN {remaining}"
        )
    value_expr = f"CASE {' '.join(cases)} ELSE {value} END"
    masked_map = f"transform_values({map_expr}, ({name}, {value}) -> {value_expr})"
    return f"map_filter({masked_map}, ({name}, {value}) -> {value} IS NOT NULL)"


def _apply_if_non_empty(map_expr: str, function: str) -> str:
    return f"transform(array({map_expr}), rest -> if(size(rest) > 0, {function}(rest), NULL))[0]"


def parse_items(
    pages: DataFrame,
    resource: str,
    passthrough_columns: Sequence[str],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Explode ``listing`` into one row per item, with its position in the page as ``posicao``.

    Nested objects are flattened and lists remain arrays. An unparseable value becomes null without
    invalidating its item or page. Undeclared fields are preserved as a JSON object in
    ``outros_campos``, which is null if there are none. If ``fields`` is given, only those fields
    are parsed.

    Items are cast before they are exploded. Casting in a later projection would, for the widest
    resources, generate a single method too large for the JVM to JIT-compile.
    """
    field_types = RESOURCE_FIELDS[resource]
    parsers = {
        path: _get_field_parser(field_types[path]) for path in fields or field_types
    }
    item_schema = build_nested_struct_type(
        {path: sql_type for path, (sql_type, _) in parsers.items()}
    )
    exprs = [
        f"{parse(f'item.{path}')} AS {column_name(path)}"
        for path, (_, parse) in parsers.items()
    ]
    if "subitens" in parsers:
        exprs.append(f"{_has_malformed_lists('item')} AS unreadable_lists")
    if not fields:
        undeclared_json = _apply_if_non_empty(
            _drop_declared_fields("sent", field_types), "to_json"
        )
        raw_items = variants.extract_objects("listing", variants.VARIANT_MAP_TYPE)
        pages = with_pushdown_barrier(
            pages, others=f"transform({raw_items}, sent -> {undeclared_json})"
        )
        exprs.append(f"others[index] AS {OTHER_FIELDS}")
    to_row = f"(item, index) -> struct(index + 1 AS posicao, {', '.join(exprs)})"
    items = variants.extract_objects("listing", item_schema)
    return pages.selectExpr(
        *passthrough_columns, f"inline(transform({items}, {to_row}))"
    )
