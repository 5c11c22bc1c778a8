"""Generate small random accounting datasets with nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed text and JSON. Ids and names are drawn from small
pools, so they collide both within and across companies.
"""

import json
import random
from datetime import date, timedelta

from cashloom.sources.schemas import RESOURCE_FIELDS, FieldType, column_name
from tests.tables import make_response

BOUNDARY_DATES = (
    "2022-12-31 2023-01-01 2023-05-31 2023-06-01 2024-02-29 2025-06-19 2025-06-20 2025-12-31 "
    "2026-01-01 2026-03-16 2026-03-17 2026-04-15 2026-04-16 2026-05-15 2026-05-16 2026-06-01 "
    "2026-06-14 2026-06-15 2026-06-16 2026-06-30 2026-07-01 2026-09-30 2026-10-01 2026-12-31 "
    "2027-01-01 2029-06-01 2029-06-02 2029-12-31 2030-01-01"
).split()
STATUSES = (
    *("PENDING", "PENDING", "PENDING", "pending", "PENDING ", "ACQUITTED", "acquitted"),
    *("PAGO", "Quitado", "RECEBIDO", "PARTIAL", "", None),
)
AMOUNTS = (
    "100.00",
    "100.00",
    "-100.00",
    "0.00",
    "0.01",
    "33.33",
    "1234.50",
    "999999.00",
    None,
)
AMOUNT_STRINGS = (
    "10",
    " 2.675 ",
    "-0.005",
    "1.250,00",
    "R$ 90",
    "",
    "1e3",
    "+5",
    ".5",
    "1" * 17,
)
MALFORMED_DATES = ("31/03/2026", "2026-02-30", "", "2026-6-1", " 2026-06-01")
CATEGORY_NAMES = (
    "Mensalidades",
    "Salários",
    "Aluguel",
    "SERVIÇOS",
    "Serviços ",
    "Água",
    "",
    None,
)
COST_CENTRE_NAMES = (
    "Comercial",
    "Comercial",
    "comercial",
    "Obras",
    "🧾",
    "ｚ",
    "",
    None,
)
CLIENT_NAMES = ("Ana", "ANA ", "Ána", "Bia", "Caio", "Davi", "Eva", "p1", " ", "", None)
GROUPS = (
    "Receitas Operacionais",
    "Deduções da Receita Bruta",
    "Custos Operacionais",
    "Despesas Operacionais",
    "Receitas e Despesas Financeiras",
    "Outras Receitas e Despesas Não Operacionais",
    "RECEITAS OPERACIONAIS",
    None,
)
SUBGROUPS = ("Despesas Financeiras", "Impostos Sobre Vendas", "Geral", "", None)
MALFORMED_BODIES = (
    '{"itens":[{"id":',
    "<html>",
    "502 Bad Gateway",
    "{} {}",
    "{'itens':[]}",
    "",
    None,
)
UNEXPECTED_JSON_BODIES = (
    "null",
    "7",
    "[]",
    "{}",
    '{"itens":null}',
    '{"itens":{"id":"x"}}',
    '[{"id":"x"}]',
)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.random.randrange(cardinality)}"

    def loose_key(self, prefix: str, cardinality: int):
        return (
            self.key(prefix, cardinality)
            if self.random.random() < 0.85
            else self.pick(None, "")
        )

    def day(self):
        random_date = date(2026, 6, 15) + timedelta(days=self.random.randint(-300, 300))
        return self.pick(
            None, *[str(random_date)] * 6, *self.random.sample(BOUNDARY_DATES, 6)
        )

    def day_text(self):
        day = self.day()
        return self.pick(
            day, day, day, day and f"{day}T10:00:00", self.pick(*MALFORMED_DATES)
        )

    def instant(self) -> str:
        return f"2026-05-01T00:00:00.{self.random.randrange(10**6):06d}"

    def named_list(self, prefix: str, names: tuple):
        def make_entry():
            entry = {"id": self.loose_key(prefix, 16), "nome": self.pick(*names)}
            return self.pick(None, *[entry] * 7)

        return self.pick(None, *[self.some(make_entry, 4)] * 7)

    def client(self, role: str = "cliente") -> dict:
        return {
            f"{role}_id": self.loose_key("p", 5),
            f"{role}_nome": self.pick(*CLIENT_NAMES),
        }

    def amount_texts(self, resource: str) -> dict:
        return {
            column_name(path): self.pick(None, None, "50", self.pick(*AMOUNT_STRINGS))
            for path, field_type in RESOURCE_FIELDS[resource].items()
            if field_type is FieldType.MONEY_TEXT
        }

    def installment(self, role: str) -> dict:
        return {
            "id": self.key("i", 90),
            "descricao": self.pick(
                'aspas " e \\ barra', "Conta de água nº 7", "", None
            ),
            "status": self.pick(*STATUSES),
            "data_vencimento": self.day(),
            "data_competencia": self.day(),
            "data_pagamento": self.pick(None, None, self.day()),
            **{name: self.pick(*AMOUNTS) for name in ("total", "pago", "nao_pago")},
            "categorias": self.named_list("c", CATEGORY_NAMES),
            "centros_de_custo": self.named_list("k", COST_CENTRE_NAMES),
            "atualizado_em": self.instant(),
            **self.client(role),
            **self.amount_texts("contas_receber"),
        }

    def contas_receber(self) -> dict:
        return self.installment("cliente")

    def contas_pagar(self) -> dict:
        return self.installment("fornecedor")

    def baixas(self) -> dict:
        return {
            "id": self.loose_key("b", 60),
            "id_parcela": self.key("i", 100),
            "tipo_evento_financeiro": self.pick(
                "RECEITA", "DESPESA", "despesa", "DESPESA ", None
            ),
            "data_pagamento": self.pick(None, self.day_text()),
            "data_liquidacao": self.pick(None, self.day_text()),
            "baixa_data_baixa": self.day_text(),
            "valor_composicao_valor_liquido": self.pick(*AMOUNTS),
            "atualizado_em": self.pick(None, self.instant()),
            **self.amount_texts("baixas"),
        }

    def vendas(self) -> dict:
        return {
            "id": self.key("v", 40),
            "id_contrato": self.loose_key("t", 9),
            "data": self.pick(
                self.day(), f"2026-0{self.random.randint(1, 6)}-10", "2025-10-10"
            ),
            "total": self.pick(*AMOUNTS),
            **self.client(),
        }

    def contratos(self) -> dict:
        return {
            "id": self.key("t", 12),
            "status": self.pick("ATIVO", "ATIVO", "ativo", "ATIVO ", "SUSPENSO", None),
            "numero": self.pick(1, 2, None),
            "data_inicio": self.day(),
            "proximo_vencimento": self.day(),
            **self.client(),
        }

    def categorias(self) -> dict:
        return {
            "id": self.key("c", 14),
            "nome": self.pick(*CATEGORY_NAMES),
            "categoria_pai": self.loose_key("c", 15),
            "entrada_dre": self.pick(None, None, None, None, "B", "a", ""),
        }

    def categorias_dre(self) -> dict:
        def make_category_refs():
            return self.some(
                lambda: self.pick(None, *[{"id": self.loose_key("c", 16)}] * 7), 4
            )

        def make_subgroup():
            subgroup = {
                "descricao": self.pick(*SUBGROUPS),
                "categorias_financeiras": make_category_refs(),
            }
            return self.pick(None, {"descricao": "Vazio"}, *[subgroup] * 6)

        return {
            "posicao": self.random.randrange(10**9),
            "descricao": self.pick(*GROUPS, GROUPS[0]),
            "subitens": self.pick(None, *[self.some(make_subgroup, 3)] * 7),
            "categorias_financeiras": make_category_refs(),
        }

    def centros_custo(self) -> dict:
        return {
            "id": self.key("k", 12),
            "nome": self.pick(*COST_CENTRE_NAMES),
            "ativo": True,
        }

    def saldos_contas_financeiras(self) -> dict:
        return {
            "id_conta_financeira": self.key("a", 10**9),
            "saldo_atual": self.pick(*AMOUNTS),
        }

    def form(self) -> dict:
        return {
            "nome": self.pick("Obra", "Obra", "Obra", " ", "", None),
            "tipo": self.pick("entrada", "entrada", "saida", "saida", "Entrada", None),
            "data_ini": self.day(),
            "data_fim": self.pick(self.day(), "2027-03-15"),
            "valor_mensal": self.pick(*AMOUNTS),
        }

    def cenarios(self) -> dict:
        def make_projection():
            overrides = {
                "id": self.loose_key("j", 6),
                "data_fim": self.pick(self.day_text(), "2027-03-15"),
                "valor_mensal": self.pick(
                    70, 1.005, -20, 0, None, self.pick(*AMOUNT_STRINGS)
                ),
            }
            return self.pick(None, "{}", {}, *[self.form() | overrides] * 9)

        def serialize_or_corrupt(elements: list) -> str:
            return self.pick(
                *[json.dumps(elements)] * 20, "", "{}", "null", '["t1', "[] []"
            )

        return {
            "versao_id": self.random.randrange(10**9),
            "projecoes": serialize_or_corrupt(self.some(make_projection, 14)),
            "renovacao_ativa": self.pick(True, True, False),
            "contratos_excluidos": serialize_or_corrupt(
                self.some(lambda: self.loose_key("t", 12), 4) + [7]
            ),
            "atualizado_em": self.pick("2026-05-01", "2026-05-02"),
        }

    def cenario_edicoes(self) -> dict:
        action = self.pick(
            *["salvar"] * 4, "remover", "excluir_contrato", "incluir_contrato", "x"
        )
        return self.form() | {
            "edicao_id": self.random.randrange(10**9),
            "acao": action,
            "alvo_id": self.key("t" if "contrato" in action else "j", 8),
            "editado_em": self.pick("2026-04-01", "2026-06-01"),
        }

    def contas_financeiras(self) -> dict:
        return {"id": self.loose_key("a", 5), "ativo": self.pick(True, False)}

    def transferencias(self) -> dict:
        return {
            "id": self.loose_key("x", 2),
            "valor": self.pick("5.00", None),
            "origem_id": "a1",
        }

    def pessoas(self) -> dict:
        return {
            "id": self.loose_key("p", 5),
            "nome": self.pick(*CLIENT_NAMES),
            "ativo": self.pick(True, False, None),
            "perfis": self.pick(None, [], ["CLIENTE", None]),
            "endereco_numero": self.pick(1200, "s/n", None),
            "endereco_cidade_nome": self.pick("São João", None),
        }

    def notas_fiscais(self) -> dict:
        return {
            "numero": 2**40,
            "data_emissao": self.day(),
            "valor_total": self.pick(*AMOUNTS),
        }

    def item(self, resource: str):
        """Generate a resource record in the API's nested, loosely typed format."""
        row, item = getattr(self, resource)(), {}
        for path, field_type in RESOURCE_FIELDS[resource].items():
            value = row.get(column_name(path))
            if value is None or self.random.random() < 0.05:
                continue
            if field_type is FieldType.MONEY:
                value = self.pick(
                    float(value), float(value), value, self.pick(*AMOUNT_STRINGS)
                )
            elif field_type is FieldType.DATE:
                value = self.day_text()
            elif field_type is FieldType.SUBGROUP_LIST:
                subgroup = {
                    "descricao": "Só",
                    "categorias_financeiras": {"id": self.key("c", 30)},
                }
                value = self.pick(
                    value, value, json.dumps(value), subgroup, str([subgroup]), "[{", 3
                )
            *parents, leaf = path.split(".")
            node = item
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = value
        unknown_fields = {
            "novo": {"a": {"b": {"c": {"d": {"e": [1], "f": None, "g": {}}}}}},
            "ID": "x",
        }
        return self.pick(None, "{}", {}, item | unknown_fields, *[item] * 16)

    def body(self, resource: str):
        if resource == "saldos_contas_financeiras":
            return json.dumps(self.item(resource))
        items = self.some(
            lambda: self.item(resource), 25 if resource.startswith("contas_") else 6
        )
        if resource in ("baixas", "categorias_dre"):
            envelope = {self.pick("itens", "baixas", "items", "categorias"): items}
            return json.dumps(self.pick(items, envelope, envelope, self.item(resource)))
        declared_total = self.pick(
            len(items), len(items), str(len(items)), 101, 250, 0, -1, "x", None
        )
        pagination = self.pick(
            {"itens_totais": declared_total},
            {"itens_totais": "n/d", "total_itens": declared_total},
            {"paginacao": {"total_itens": declared_total}},
        )
        return json.dumps({"itens": items} | pagination)

    def run(self, company_id: int, run_date: str, aborts: bool) -> list[dict]:
        parameters = {resource: [""] for resource in RESOURCE_FIELDS} | {
            "baixas": [f"i{number}" for number in self.random.sample(range(90), 60)],
            "saldos_contas_financeiras": ["a0", "a1", "a2", "a3", "a9"],
            "transferencias": [
                "2023-06-01/2024-06-01",
                "2022-03-01/2023-03-01",
                "outra",
            ],
        }
        run_fields = {"empresa_id": company_id, "data_execucao": run_date}
        responses = [make_response("estoque", {"itens": [{"sku": 1}, 2]}, **run_fields)]
        if aborts:
            responses.append(make_response("vendas", "<html>", pagina=9, **run_fields))
        for resource in self.random.sample(list(parameters), 11):
            allows_failure = (
                len(parameters[resource]) > 1 or resource == "notas_fiscais"
            )
            for parameter in parameters[resource]:
                for page in self.pick([1], [1], [1], [1, 2], [1, 3], [2]):
                    call_fields = run_fields | {"parametro": parameter, "pagina": page}
                    valid = {"body": self.body(resource)}
                    malformed = {"body": self.pick(*MALFORMED_BODIES)}
                    bad_status = valid | {"status_http": self.pick(500, 201, None)}
                    unexpected = self.pick(
                        {"body": self.pick(*UNEXPECTED_JSON_BODIES)},
                        valid | {"status_http": 204},
                    )
                    prior_attempts = self.some(
                        lambda: self.pick(malformed, bad_status, unexpected), 1
                    )
                    last_attempt = self.pick(
                        unexpected,
                        *[valid] * 7,
                        *([malformed, bad_status] if allows_failure else []),
                    )
                    responses += [
                        make_response(resource, **attempt, **call_fields)
                        for attempt in (*prior_attempts, last_attempt)
                    ]
        return responses


ROWS_PER_COMPANY = {
    "contas_receber": 90,
    "contas_pagar": 70,
    "baixas": 70,
    "vendas": 70,
    "contratos": 10,
    "categorias": 24,
    "categorias_dre": 9,
    "centros_custo": 7,
    "saldos_contas_financeiras": 2,
    "cenarios": 3,
    "cenario_edicoes": 16,
}


def _is_paid_as_of(payment: dict, cutoff_date: str) -> bool:
    return all(
        (value or "") <= cutoff_date
        for name, value in payment.items()
        if "data_" in name
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows keyed by table name.

    Four companies have rows in every ``ROWS_PER_COMPANY`` table; each of the others is missing
    from one of those tables.
    """
    generator = _RowGenerator(seed)
    company_ids = range(len(ROWS_PER_COMPANY) + 4)
    tables = {
        table: [
            getattr(generator, table)() | {"empresa_id": company_id}
            for company_id in company_ids
            if company_id != excluded_company_id
            for _ in range(row_count)
        ]
        for excluded_company_id, (table, row_count) in enumerate(
            ROWS_PER_COMPANY.items()
        )
    }
    cutoff_dates = ("2025-12-20", "2026-06-10", "2026-06-25", "9999")
    tables["baixas"] = [
        row
        for row in tables["baixas"]
        if _is_paid_as_of(row, cutoff_dates[row["empresa_id"] % 4])
    ]
    tables["respostas_api"] = [
        row
        for company_id in range(4)
        for run_index, run_date in enumerate(("2024-02-29", "2026-06-01", "2026-06-14"))
        for row in generator.run(company_id, run_date, aborts=run_index == company_id)
    ]
    for table, rows in tables.items():
        if table not in ("categorias_dre", "saldos_contas_financeiras"):
            rows += generator.random.sample(rows, len(rows) // 10)
        generator.random.shuffle(rows)
    return tables
