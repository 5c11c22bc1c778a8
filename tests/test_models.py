"""Validate estimates against exact counts, and models against held-out labels and baselines."""

import pandas as pd
import pytest

from cashloom.definitions import build_sql_definition
from cashloom.insights import queries
from cashloom.insights.categorisation import suggest_categories
from cashloom.insights.clients import estimate_active_clients
from cashloom.insights.lapse import score_lapse_risk
from cashloom.insights.punctuality import score_late_payment_risk
from cashloom.settings import DEFAULT_TODAY
from cashloom.sources.tables import RawTables
from cashloom.star.payments import payment_fact
from tests.comparison import assert_same_rows, connect
from tests.tables import make_entries

LATEST_RECORDS_SQL = (
    "SELECT DISTINCT ON (empresa_id, id) * FROM {} ORDER BY atualizado_em DESC"
)

LATE_PAYMENT_LABELS_SQL = f"""
WITH paid AS ({build_sql_definition("payment_fact")}), labelled AS (
    SELECT *, NOT EXISTS (
        FROM paid p WHERE p.empresa_id = r.empresa_id AND p.id_parcela = r.id
            AND p.data_pagamento <= r.data_vencimento
    ) AS missed
    FROM ({LATEST_RECORDS_SQL.format("contas_receber")}) r
), training AS (FROM labelled WHERE data_vencimento BETWEEN '2025-06-20' AND '2026-02-28')
SELECT empresa_id, id, if(data_vencimento <= '2026-05-31', missed, NULL) AS truth,
    coalesce(client_share, (SELECT avg(missed::INT) FROM training)) AS baseline
FROM labelled
LEFT JOIN (
    SELECT empresa_id, cliente_id, avg(missed::INT) AS client_share FROM training GROUP BY ALL
) USING (empresa_id, cliente_id)
WHERE data_vencimento >= '2026-03-01'
"""
CHURN_LABELS_SQL = """
SELECT empresa_id, id_contrato, NOT bool_or(data BETWEEN '2026-03-01' AND '2026-05-31') AS truth
FROM vendas WHERE id_contrato IS NOT NULL GROUP BY ALL
HAVING bool_or(data BETWEEN '2025-09-01' AND '2025-11-30')
"""
CATEGORY_LABELS_SQL = f"""
WITH payables AS (
    SELECT *, list_distinct([e.nome FOR e IN categorias IF e.nome <> '']) AS names,
        names[1] AS truth,
        coalesce(truth IS NOT NULL AND data_competencia < '2026-01-01', false) AS trains
    FROM ({LATEST_RECORDS_SQL.format("contas_pagar")}) WHERE names[2] IS NULL
), counts AS (
    SELECT empresa_id, fornecedor_id, truth, count(*) AS n FROM payables WHERE trains GROUP BY ALL
)
SELECT empresa_id, id, truth,
    coalesce(usual, (SELECT truth FROM counts GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1))
        AS baseline
FROM payables
LEFT JOIN (
    SELECT empresa_id, fornecedor_id, first(truth ORDER BY n DESC, truth) AS usual
    FROM counts GROUP BY ALL
) USING (empresa_id, fornecedor_id)
WHERE NOT trains
"""
ACTIVE_CLIENTS_SQL = """
SELECT scope, period, count(DISTINCT (empresa_id, cliente_nome)) AS truth
FROM (
    SELECT *, unnest([strftime(data, '%Y-%m'), strftime(data, '%Y'), 'all']) AS period
    FROM (SELECT *, unnest([empresa_id::VARCHAR, 'all']) AS scope FROM vendas)
)
WHERE data IS NOT NULL AND cliente_nome IS NOT NULL GROUP BY ALL
"""


def join_ground_truth(result_df, truth_sql: str, folder) -> pd.DataFrame:
    """Join the result to the ground truth on its first two columns, asserting a one-to-one match."""
    with connect(folder) as connection:
        ground_truth = connection.sql(truth_sql)
        ground_truth = pd.DataFrame(
            ground_truth.fetchall(), columns=ground_truth.columns
        )
    result_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)
    joined_pdf = result_pdf.merge(
        ground_truth, on=result_df.columns[:2], validate="one_to_one"
    )
    assert len(joined_pdf) == len(result_pdf) == len(ground_truth) > 0
    return joined_pdf


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(params=["awkward", "sf0.01", "sf0.1"])
def folder(request, sample_books, awkward_books) -> str:
    return (
        awkward_books
        if request.param == "awkward"
        else str(sample_books / request.param)
    )


def test_active_client_estimates_are_within_tolerance(spark, folder):
    eval_pdf = join_ground_truth(
        queries.approx_active_clients(spark, folder), ACTIVE_CLIENTS_SQL, folder
    )
    assert (
        (eval_pdf.active_clients - eval_pdf.truth).abs() <= 0.02 * eval_pdf.truth
    ).all()


def test_estimates_are_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(400_000).selectExpr(
        "id % 2 AS empresa_id",
        "string(id DIV 2) AS cliente_nome",
        "DATE '2026-01-01' AS data",
    )
    for scope, _, estimate in estimate_active_clients(sales_df).collect():
        assert estimate == pytest.approx(
            400_000 if scope == "all" else 200_000, rel=0.02
        )


def test_late_payment_risk_auc_is_comparable_to_client_baseline(
    spark, folder, awkward_books
):
    eval_pdf = join_ground_truth(
        queries.late_payment_risk(spark, folder), LATE_PAYMENT_LABELS_SQL, folder
    )
    assert list(eval_pdf.late) == list(eval_pdf.truth)
    assert eval_pdf.risk.between(0, 1).all()
    if folder != awkward_books:
        labelled_pdf = eval_pdf.dropna(subset="truth")
        assert (
            roc_auc(labelled_pdf.risk, labelled_pdf.truth)
            >= roc_auc(labelled_pdf.baseline, labelled_pdf.truth) - 0.01
        )


def test_lapse_risk_ranks_lapsing_contracts_higher(spark, folder, awkward_books):
    eval_pdf = join_ground_truth(
        queries.contract_lapse_risk(spark, folder), CHURN_LABELS_SQL, folder
    )
    assert list(eval_pdf.lapsed) == list(eval_pdf.truth)
    assert eval_pdf.risk.between(0, 1).all()
    if folder != awkward_books:
        assert roc_auc(eval_pdf.risk, eval_pdf.truth) >= 0.65


def test_category_suggestions_outperform_supplier_mode_baseline(
    spark, folder, awkward_books
):
    eval_pdf = join_ground_truth(
        queries.category_suggestion(spark, folder), CATEGORY_LABELS_SQL, folder
    )
    assert list(eval_pdf.categoria) == list(eval_pdf.truth)
    assert eval_pdf.suggested.notna().all()
    if folder != awkward_books:
        assert (eval_pdf.suggested == eval_pdf.truth).sum() > (
            eval_pdf.baseline == eval_pdf.truth
        ).sum()


def test_models_have_no_label_leakage(spark, sample_books):
    raw_tables = RawTables(spark, str(sample_books / "sf0.01"))

    def predict_late_payments(payments_df):
        return score_late_payment_risk(
            raw_tables["contas_receber"], payments_df, DEFAULT_TODAY, 360
        ).drop("late")

    payments_df = payment_fact(raw_tables["baixas"])
    assert_same_rows(
        predict_late_payments(payments_df),
        predict_late_payments(payments_df.where("data_pagamento < '2026-03-01'")),
    )

    def predict_lapses(sales_df):
        return score_lapse_risk(sales_df, DEFAULT_TODAY).drop("lapsed")

    assert_same_rows(
        predict_lapses(raw_tables["vendas"]),
        predict_lapses(raw_tables["vendas"].where("data < '2025-12-01'")),
    )

    def predict_categories(payables_df):
        return suggest_categories(payables_df, DEFAULT_TODAY).drop("categoria")

    payables_df = raw_tables["contas_pagar"].where("size(categorias) = 1")
    masked_df = payables_df.selectExpr(
        "* EXCEPT (categorias)",
        "if(year(data_competencia) < 2026, categorias, NULL) AS categorias",
    )
    assert_same_rows(predict_categories(payables_df), predict_categories(masked_df))


def test_category_suggestion_uses_last_token_of_long_description(spark, books):
    training_examples = [("Aluguel", "sala")] * 3 + [("Água", "hidrômetro")] * 2
    payables = [
        {"id": str(payable_id), "descricao": text, "categorias": make_entries(category)}
        | {"data_competencia": "2025-01-01"}
        for payable_id, (category, text) in enumerate(training_examples)
    ]
    payables += [
        {"id": "long", "descricao": "texto " * 5000 + "HIDRÔMETRO"},
        {"id": "blank"},
    ]

    suggestions_df = queries.category_suggestion(spark, books(contas_pagar=payables))
    assert_same_rows(
        suggestions_df, [(1, "long", None, "Água"), (1, "blank", None, "Aluguel")]
    )


def test_models_return_defaults_without_training_data(spark, books):
    folder = books(
        contas_receber=[{"id": "r", "data_vencimento": "2026-07-01"}],
        contas_pagar=[{"id": "p"}],
        vendas=[{"id": "v", "id_contrato": "k", "data": "2025-11-30"}],
    )
    assert_same_rows(queries.late_payment_risk(spark, folder), [(1, "r", None, 0.5)])
    assert_same_rows(queries.contract_lapse_risk(spark, folder), [(1, "k", True, 0.5)])
    assert_same_rows(queries.category_suggestion(spark, folder), [(1, "p", None, None)])
