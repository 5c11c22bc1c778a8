"""Extraction completeness checks and change detection between runs."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, sql_literals, named
from cashloom.functions.money import cast_to_total, zero_if_null
from cashloom.ingest import raw_layer
from cashloom.ingest.extraction import Extraction, get_request_outcomes
from cashloom.ingest.responses import (
    CALL_KEY,
    IS_ESSENTIAL,
    REQUEST_KEY,
    UNPAGINATED_RESOURCES,
    parse_pages,
    deduplicate_stored_attempts,
)
from cashloom.operators.frames import join_lookup
from cashloom.settings import RUN_KEYS, ExtractionSettings
from cashloom.star.installments import FOLLOW_UP_COLUMNS, union_receivables_and_payables
from cashloom.star.scope import DOCUMENT_ORDER

INSTALLMENT_TABLES = ("contas_receber", "contas_pagar")
TRACKED_FIELDS = ("status", "data_vencimento", "total", "nao_pago")


def check_page_completeness(
    responses_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Validate each paginated request against the total declared by its last successful page."""
    pages_df = parse_pages(deduplicate_stored_attempts(responses_df))
    return check_parsed_page_completeness(pages_df, settings, calls=responses_df)


def check_parsed_page_completeness(
    pages_df: DataFrame, settings: ExtractionSettings, calls: DataFrame | None = None
) -> DataFrame:
    """Validate already parsed pages as in ``check_page_completeness``.

    ``calls`` is an optional, cheaper source for the page keys.
    """
    is_paginated = f"recurso NOT IN ({sql_literals(UNPAGINATED_RESOURCES)})"
    paginated_df = (pages_df if calls is None else calls).where(is_paginated)
    expected_pages_expr = (
        f"coalesce((greatest(declared_total, 1) - 1) DIV {settings.page_size} + 1, 1)"
    )
    requests_df = (
        pages_df.where(is_paginated)
        .groupBy(*REQUEST_KEY)
        .agg(
            *named(
                failed="NOT bool_and(good)",
                good_pages="count_if(good)",
                item_count="sum(item_count)",
                declared_total="max_by(declared, if(declared IS NULL, NULL, pagina))",
            )
        )
        .withColumns(columns(expected_pages=expected_pages_expr))
    )
    verdict_expr = f"""CASE WHEN failed THEN 'failed'
        WHEN declared_total IS NULL THEN 'no_total'
        WHEN {zero_if_null('unbroken_through')} < expected_pages THEN 'missing_pages'
        WHEN item_count <> declared_total THEN 'count_mismatch'
        ELSE 'complete' END"""
    return requests_df.join(
        _get_last_contiguous_page(paginated_df), list(REQUEST_KEY), "left"
    ).selectExpr(
        *REQUEST_KEY,
        "good_pages",
        "item_count",
        "declared_total",
        "expected_pages",
        f"{verdict_expr} AS verdict",
    )


def _get_last_contiguous_page(responses_df: DataFrame) -> DataFrame:
    """Return the last page of each request's contiguous sequence starting at page 1.

    Each page emits a marker for the next page number. The lowest marker with no landed page is
    the first gap.
    """
    markers_expr = (
        "stack(2, CAST(pagina AS BIGINT), true, pagina + 1L, false) AS (pagina, landed)"
    )
    return (
        responses_df.where("pagina >= 1")
        .selectExpr(*REQUEST_KEY, markers_expr)
        .groupBy(*CALL_KEY)
        .agg(*named(landed="bool_or(landed)"))
        .groupBy(*REQUEST_KEY)
        .agg(
            *named(
                unbroken_through="if(min(pagina) = 1, min(if(landed, NULL, pagina)) - 1, 0)"
            )
        )
    )


def build_transfer_windows(
    runs_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Build the date windows for each run's transfer requests, which the API limits to one year.

    Each window ends one year after it starts, and the next begins the following day.
    """
    start_date, end_date = raw_layer.get_window_bounds(settings)
    window_starts_expr = f"""aggregate(
        array_repeat(0, {settings.lookback_years + settings.lookahead_years}),
        array({start_date}),
        (so_far, _) -> so_far || array(date_add(add_months(element_at(so_far, -1), 12), 1)))"""
    return (
        runs_df.selectExpr(*RUN_KEYS, f"explode({window_starts_expr}) AS window_start")
        .where(f"window_start <= {end_date}")
        .withColumns(
            columns(window_end=f"least(add_months(window_start, 12), {end_date})")
        )
    )


def get_transfer_window_outcomes(
    responses_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return the request outcome and item count for each transfer window of each run."""
    windows_df = build_transfer_windows(
        responses_df.select(*RUN_KEYS).distinct(), settings
    )
    pages_df = parse_pages(
        deduplicate_stored_attempts(responses_df.where("recurso = 'transferencias'"))
    )
    return (
        windows_df.withColumns(
            columns(parametro="concat_ws('/', window_start, window_end)")
        )
        .join(get_request_outcomes(pages_df), [*RUN_KEYS, "parametro"], "left")
        .select(
            *RUN_KEYS,
            "window_start",
            "window_end",
            *named(
                outcome="if(failed IS NULL, 'missing', if(failed, 'failed', 'ok'))",
                item_count="if(NOT failed, item_count, 0)",
            ),
        )
    )


def _get_installments(extraction: Extraction, *fields: str) -> dict[str, DataFrame]:
    return {
        table: raw_layer.get_items_in_window(extraction, table, ["id", *fields])
        for table in INSTALLMENT_TABLES
    }


def get_payment_fetch_outcomes(
    responses_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Count the payment request outcomes for each run's paid installments."""
    extraction = Extraction(
        responses_df, settings, only=(*INSTALLMENT_TABLES, "baixas")
    )
    installment_dfs = _get_installments(extraction, *FOLLOW_UP_COLUMNS)
    follow_up_df = raw_layer.raw_table(
        raw_layer.FOLLOW_UP_TABLE, extraction, installment_dfs
    )
    count_exprs = {
        "candidates": "count(*)",
        "answered_ids": "count_if(outcome = 'ok')",
        "empty_ids": "count_if(outcome = 'empty')",
        "failed_ids": "count_if(outcome = 'failed')",
        "unrequested_ids": "count_if(outcome = 'missing')",
        "payment_rows": "sum(if(outcome = 'ok', item_count, 0))",
    }
    counts_df = (
        raw_layer.get_payment_requests(extraction, follow_up_df)
        .groupBy(*RUN_KEYS)
        .agg(*named(**count_exprs))
    )
    return (
        responses_df.select(*RUN_KEYS)
        .distinct()
        .join(counts_df, list(RUN_KEYS), "left")
        .fillna(0, [*count_exprs])
    )


def detect_installment_changes(
    responses_df: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Return installments added, removed or changed between a company's consecutive completed runs.

    Each row is emitted twice, once for comparison with the previous run and once with the next,
    so a single aggregation replaces a full outer self-join.
    """
    extraction = Extraction(responses_df.where(IS_ESSENTIAL), settings)
    completed_runs_df = extraction.without_aborted(
        responses_df.select(*RUN_KEYS).distinct()
    )
    window_spec = "OVER (PARTITION BY empresa_id ORDER BY data_execucao)"
    adjacent_runs_df = completed_runs_df.selectExpr(
        *RUN_KEYS,
        f"lag(data_execucao) {window_spec} AS before",
        f"lead(data_execucao) {window_spec} AS after",
    )
    installments_df = union_receivables_and_payables(
        *_get_installments(extraction, *TRACKED_FIELDS).values()
    ).where("id IS NOT NULL")
    state_expr = f"struct({', '.join(TRACKED_FIELDS)})"
    comparison_df = join_lookup(
        installments_df, adjacent_runs_df, RUN_KEYS, "inner"
    ).selectExpr(
        "empresa_id",
        "tipo_evento",
        "id",
        f"struct({', '.join(DOCUMENT_ORDER)}, {state_expr} AS state) AS version",
        "stack(2, before, data_execucao, true, data_execucao, after, false) "
        "AS (previous_run, data_execucao, is_later)",
    )
    key_cols = [*RUN_KEYS, "tipo_evento", "id", "previous_run"]
    return (
        comparison_df.where("previous_run IS NOT NULL AND data_execucao IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            *named(
                earlier="min(if(is_later, NULL, version)).state",
                later="min(if(is_later, version, NULL)).state",
            )
        )
        .where("earlier IS DISTINCT FROM later")
        .select(
            *key_cols,
            *named(
                change_kind="""CASE WHEN earlier IS NULL THEN 'added'
                    WHEN later IS NULL THEN 'removed' ELSE 'changed' END""",
                nao_pago_delta=f"{cast_to_total('later.nao_pago')} - {cast_to_total('earlier.nao_pago')}",
            ),
        )
    )
