"""Deduplicate, validate and parse landed API responses.

A *run* is one company's extraction for one day. A *request* fetches one resource with one parameter
within a run, a *call* fetches one page of a request, and each call attempt produces a response.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cashloom.functions import variants
from cashloom.functions.expressions import columns, coalesce_fields, sql_literals
from cashloom.operators.frames import with_pushdown_barrier, union_by_name
from cashloom.operators.ranking import first_per_key
from cashloom.settings import RUN_KEYS

REQUEST_KEY = (*RUN_KEYS, "recurso", "parametro")
CALL_KEY = (*REQUEST_KEY, "pagina")

BALANCES_RESOURCE = "saldos_contas_financeiras"

# Unpaginated resources whose response shape varies, and the keys that may hold their item list.
LIST_KEYS = {
    "categorias_dre": ("itens", "categorias"),
    "baixas": ("itens", "baixas", "items"),
}
UNPAGINATED_RESOURCES = (*LIST_KEYS, BALANCES_RESOURCE)

# A run continues after a failed request for one of these; any other failure aborts it.
NON_ESSENTIAL_RESOURCES = (
    BALANCES_RESOURCE,
    "transferencias",
    "notas_fiscais",
    "baixas",
)
IS_ESSENTIAL = f"recurso NOT IN ({sql_literals(NON_ESSENTIAL_RESOURCES)})"

# Page fields that may hold the request's total item count, in order of precedence.
TOTAL_COUNT_FIELDS = ("itens_totais", "total_itens", "paginacao.total_itens")

CALL_HASH_BUCKETS = 1 << 22


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Deduplicate responses, keeping the latest attempt for each call."""
    return first_per_key(responses, CALL_KEY, ["resposta_id DESC"])


def deduplicate_stored_attempts(responses: DataFrame) -> DataFrame:
    """Deduplicate a stored table like ``latest_attempts``, without shuffling most response bodies.

    Few calls have duplicates, and the key columns alone identify them. Call keys are hashed into
    ``CALL_HASH_BUCKETS`` buckets (``mark``), so the bucket ids with duplicates are safe to broadcast.
    Only rows in those buckets are deduplicated; hash collisions do not affect the result.
    """
    hashed = responses.selectExpr(
        "*", f"pmod(xxhash64({', '.join(CALL_KEY)}), {CALL_HASH_BUCKETS}) AS mark"
    )
    duplicate_calls = hashed.groupBy(*CALL_KEY, "mark").count().where("count > 1")
    duplicate_buckets = broadcast(duplicate_calls.select("mark").distinct())
    deduplicated = latest_attempts(hashed.join(duplicate_buckets, "mark", "left_semi"))
    return union_by_name(
        hashed.join(duplicate_buckets, "mark", "left_anti"), deduplicated
    ).drop("mark")


def _first_list_expr(candidates: list[str], default: str = "NULL") -> str:
    cases = " ".join(
        f"WHEN {variants.is_list(value)} THEN {value}" for value in candidates
    )
    return f"CASE {cases} ELSE {default} END"


def _listing_expr() -> str:
    single_object = f"if(size({variants.object_to_map('body')}) > 0, body, NULL)"
    listing_exprs = {
        resource: _first_list_expr(
            ["body", *(variants.get_field("body", key) for key in keys)], single_object
        )
        for resource, keys in LIST_KEYS.items()
    }
    listing_exprs[BALANCES_RESOURCE] = f"if({variants.is_object('body')}, body, NULL)"
    cases = " ".join(
        f"WHEN '{resource}' THEN {expr}" for resource, expr in listing_exprs.items()
    )
    return f"CASE recurso {cases} ELSE {_first_list_expr([variants.get_field('body', 'itens')])} END"


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response once.

    Adds ``body``, the parsed JSON; ``good``, true for status 204, or 200 with valid JSON;
    ``listing``, the array or single object holding the items; ``item_count``, the number of objects
    in ``listing``; and ``declared``, the total item count the page reports for its request.
    """
    totals = (
        variants.parse_integer(variants.get_field("body", path))
        for path in TOTAL_COUNT_FIELDS
    )
    body = variants.parse_strict("if(status_http = 200, corpo, NULL)")
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(responses, body=body), listing=_listing_expr()
    )
    return parsed.withColumns(
        columns(
            good="status_http <=> 204 OR body IS NOT NULL",
            item_count=f"CAST(array_size({variants.extract_objects('listing')}) AS BIGINT)",
            declared=coalesce_fields(totals),
        )
    )


def items_to_json(listing: str) -> str:
    """Build SQL to serialize a listing's objects as JSON strings, preserving all fields."""
    elements = (
        f"coalesce({variants.try_cast(listing, 'ARRAY<VARIANT>')}, array({listing}))"
    )
    objects = f"filter({elements}, element -> {variants.is_object('element')})"
    return f"CAST({objects} AS ARRAY<STRING>)"
