"""Profile the fields present in source data without relying on a schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashloom.functions import variants
from cashloom.functions.expressions import literal, sql_literals, named
from cashloom.ingest.extraction import OTHER_RESOURCES
from cashloom.ingest.responses import CALL_KEY
from cashloom.operators.frames import union_by_name
from cashloom.operators.ranking import first_per_key
from cashloom.settings import RUN_KEYS
from cashloom.sources.schemas import OTHER_FIELDS, RESOURCE_FIELDS

NODE_TYPE = f"STRUCT<path: STRING, fields: {variants.VARIANT_MAP_TYPE}, value: VARIANT>"

# Known fields that are not parsed because the column of that name is populated from the request.
REQUEST_FIELDS = {"baixas": ("id_parcela",)}


def _flatten_values(map_expr: str) -> str:
    """Build SQL to flatten an object, given as a map, into each leaf ``value`` and dotted ``path``.

    A node holds a path and the ``fields`` of the object at that path, or null for non-objects. Each
    step expands objects by one level. Three nested loops of ten iterations cover the JSON parser's
    1,000-level depth limit, and each loop short-circuits once no objects remain.
    """
    children = f"""transform(
        filter(map_entries(node.fields), child -> NOT is_variant_null(child.value)),
        child -> struct(
            concat_ws('.', node.path, child.key) AS path,
            {variants.object_to_map("child.value")} AS fields,
            child.value AS value))"""
    expanded = (
        f"flatten(transform(walk.nodes, node -> coalesce({children}, array(node))))"
    )
    step = f"""if(exists(walk.nodes, node -> node.fields IS NOT NULL),
        struct(false AS done, {expanded} AS nodes), struct(true AS done, walk.nodes AS nodes))"""

    root = f"CAST(array(struct(NULL, {map_expr}, NULL)) AS ARRAY<{NODE_TYPE}>)"
    root_state = f"struct(false AS done, {root} AS nodes)"
    for initial_state in ("walk", "walk", root_state):
        step = f"aggregate(sequence(1, 10), {initial_state}, (walk, _) -> if(walk.done, walk, {step}))"
    return f"{step}.nodes"


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count the items and runs with a value at each resource field, with first and last seen dates.

    Items with the same field paths are pre-aggregated before the paths are exploded.
    """
    group_keys = [*RUN_KEYS, "recurso"]
    items = variants.extract_objects("listing", variants.VARIANT_MAP_TYPE)
    return (
        pages.selectExpr(*group_keys, f"explode({items}) AS item")
        .groupBy(
            *group_keys, *named(paths=f"array_distinct({_flatten_values('item')}.path)")
        )
        .agg(*named(items="count(*)"))
        .selectExpr(*group_keys, "items", "explode_outer(paths) AS column_path")
        .where("column_path IS NOT NULL")
        .groupBy("recurso", "column_path")
        .agg(
            *named(
                item_count="sum(items)",
                run_count=f"count(DISTINCT {', '.join(RUN_KEYS)})",
                first_seen="min(data_execucao)",
                last_seen="max(data_execucao)",
            )
        )
    )


def find_undeclared_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values in raw item tables whose paths are not declared in the resource's schema.

    ``value_json`` is the source value as JSON, and ``kind`` is text, number, boolean or list.
    """

    def select_extra_fields(table: str) -> DataFrame:
        is_unknown = table == OTHER_RESOURCES
        resource, fields = (
            ("recurso", "item") if is_unknown else (literal(table), OTHER_FIELDS)
        )
        known_paths = sql_literals(
            [*RESOURCE_FIELDS.get(table, ()), *REQUEST_FIELDS.get(table, ())]
        )
        exprs = named(
            recurso=resource,
            kept=fields,
            known=f"CAST(array({known_paths}) AS ARRAY<STRING>)",
        )
        return raw_tables[table].select(
            *RUN_KEYS, "parametro", "pagina", "posicao", *exprs
        )

    kind = """CASE left(value_json, 1) WHEN '"' THEN 'text' WHEN '[' THEN 'list'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    values = (
        union_by_name(*map(select_extra_fields, raw_tables))
        .where("kept IS NOT NULL")
        .selectExpr(
            "*",
            f"inline_outer({_flatten_values(variants.object_to_map('try_parse_json(kept)'))})",
        )
        .where("path IS NOT NULL")
        .where("NOT exists(known, name -> startswith(path || '.', name || '.'))")
        .select(
            *CALL_KEY,
            *named(place="posicao", column_path="path", value_json="to_json(value)"),
        )
    )
    key = [*CALL_KEY, "place", "column_path"]
    return first_per_key(values, key, ["value_json"]).select(
        *key, *named(kind=kind), "value_json"
    )
