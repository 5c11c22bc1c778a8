"""Schemas for the source system's resources and the raw tables.

Each resource is defined once, by the dotted paths of its JSON fields. Its raw table has one
column per field, named after the path with dots replaced by underscores.
"""

from enum import Enum, auto

from cashloom.functions.money import AMOUNT_TYPE


class FieldType(Enum):
    """The logical type of a source field."""

    TEXT = auto()
    TEXT_LIST = auto()
    FLAG = auto()
    INT = auto()
    BIGINT = auto()
    DATE = auto()
    TIME = auto()
    MONEY = auto()
    # Fallback amount fields stay strings, because an unparseable value must block later fallbacks.
    MONEY_TEXT = auto()
    NAMED_LIST = auto()
    ID_LIST = auto()
    SUBGROUP_LIST = auto()


COLUMN_TYPES = {
    FieldType.TEXT: "STRING",
    FieldType.TEXT_LIST: "ARRAY<STRING>",
    FieldType.FLAG: "BOOLEAN",
    FieldType.INT: "INT",
    FieldType.BIGINT: "BIGINT",
    FieldType.DATE: "DATE",
    FieldType.TIME: "TIMESTAMP_NTZ",
    FieldType.MONEY: AMOUNT_TYPE,
    FieldType.MONEY_TEXT: "STRING",
    FieldType.NAMED_LIST: "ARRAY<STRUCT<id: STRING, nome: STRING>>",
    FieldType.ID_LIST: "ARRAY<STRUCT<id: STRING>>",
    FieldType.SUBGROUP_LIST: (
        "ARRAY<STRUCT<descricao: STRING, categorias_financeiras: ARRAY<STRUCT<id: STRING>>>>"
    ),
}

_CLIENT = {"cliente.id": FieldType.TEXT, "cliente.nome": FieldType.TEXT}
_SUPPLIER = {"fornecedor.id": FieldType.TEXT, "fornecedor.nome": FieldType.TEXT}
_INSTALLMENT = {
    "id": FieldType.TEXT,
    "descricao": FieldType.TEXT,
    "status": FieldType.TEXT,
    "data_vencimento": FieldType.DATE,
    "data_competencia": FieldType.DATE,
    "data_pagamento": FieldType.DATE,
    "total": FieldType.MONEY,
    "pago": FieldType.MONEY,
    "nao_pago": FieldType.MONEY,
    "categorias": FieldType.NAMED_LIST,
    "centros_de_custo": FieldType.NAMED_LIST,
    "valor_composicao.valor_bruto": FieldType.MONEY_TEXT,
    "valor_bruto": FieldType.MONEY_TEXT,
    "valor": FieldType.MONEY_TEXT,
    "valor_original": FieldType.MONEY_TEXT,
    "valor_previsto": FieldType.MONEY_TEXT,
    "valor_composicao.desconto": FieldType.MONEY_TEXT,
    "desconto": FieldType.MONEY_TEXT,
    "valor_composicao.juros": FieldType.MONEY_TEXT,
    "juros": FieldType.MONEY_TEXT,
    "valor_composicao.multa": FieldType.MONEY_TEXT,
    "multa": FieldType.MONEY_TEXT,
    "valor_pago": FieldType.MONEY_TEXT,
    "baixas.valor_composicao.valor_bruto": FieldType.MONEY_TEXT,
    "criado_em": FieldType.TIME,
    "atualizado_em": FieldType.TIME,
}

RESOURCE_FIELDS = {
    "categorias": {
        "id": FieldType.TEXT,
        "nome": FieldType.TEXT,
        "tipo": FieldType.TEXT,
        "categoria_pai": FieldType.TEXT,
        "entrada_dre": FieldType.TEXT,
    },
    "categorias_dre": {
        "descricao": FieldType.TEXT,
        "subitens": FieldType.SUBGROUP_LIST,
        "categorias_financeiras": FieldType.ID_LIST,
    },
    "centros_custo": {
        "id": FieldType.TEXT,
        "nome": FieldType.TEXT,
        "ativo": FieldType.FLAG,
    },
    "contas_financeiras": {
        "id": FieldType.TEXT,
        "nome": FieldType.TEXT,
        "ativo": FieldType.FLAG,
    },
    "saldos_contas_financeiras": {"saldo_atual": FieldType.MONEY},
    "contas_receber": _INSTALLMENT | _CLIENT,
    "contas_pagar": _INSTALLMENT | _SUPPLIER,
    "transferencias": {
        "id": FieldType.TEXT,
        "data": FieldType.DATE,
        "valor": FieldType.MONEY,
        "descricao": FieldType.TEXT,
        "origem.id": FieldType.TEXT,
        "destino.id": FieldType.TEXT,
    },
    "pessoas": {
        "id": FieldType.TEXT,
        "nome": FieldType.TEXT,
        "ativo": FieldType.FLAG,
        "perfis": FieldType.TEXT_LIST,
        "endereco.logradouro": FieldType.TEXT,
        "endereco.numero": FieldType.TEXT,
        "endereco.cidade.nome": FieldType.TEXT,
    },
    "vendas": {
        "id": FieldType.TEXT,
        "id_contrato": FieldType.TEXT,
        "data": FieldType.DATE,
        "total": FieldType.MONEY,
        **_CLIENT,
        "criado_em": FieldType.TIME,
    },
    "contratos": {
        "id": FieldType.TEXT,
        "status": FieldType.TEXT,
        "numero": FieldType.INT,
        "data_inicio": FieldType.DATE,
        "proximo_vencimento": FieldType.DATE,
        **_CLIENT,
    },
    "notas_fiscais": {
        "id": FieldType.TEXT,
        "numero": FieldType.BIGINT,
        "id_venda": FieldType.TEXT,
        "data_emissao": FieldType.DATE,
        "valor_total": FieldType.MONEY,
        "status": FieldType.TEXT,
    },
    "baixas": {
        "id": FieldType.TEXT,
        "tipo_evento_financeiro": FieldType.TEXT,
        "data_pagamento": FieldType.TEXT,
        "data_baixa": FieldType.TEXT,
        "data_recebimento": FieldType.TEXT,
        "data_liquidacao": FieldType.TEXT,
        "baixa.data_pagamento": FieldType.TEXT,
        "baixa.data_baixa": FieldType.TEXT,
        "valor_composicao.valor_bruto": FieldType.MONEY_TEXT,
        "valor_bruto": FieldType.MONEY_TEXT,
        "valor": FieldType.MONEY_TEXT,
        "valor_composicao.valor_liquido": FieldType.MONEY,
        "criado_em": FieldType.TIME,
        "atualizado_em": FieldType.TIME,
    },
}

# The raw table column that stores an item's unmapped fields as a JSON object.
OTHER_FIELDS = "outros_campos"

# Columns derived from the request or the item's position in the response, not from its fields.
_CONTEXT_COLUMNS = {
    "categorias_dre": {"posicao": "INT"},
    "saldos_contas_financeiras": {"id_conta_financeira": "STRING"},
    "baixas": {"id_parcela": "STRING"},
}


def column_name(path: str) -> str:
    """Flatten a nested field path into a column name: ``cliente.id`` becomes ``cliente_id``."""
    return path.replace(".", "_")


def item_columns(resource: str) -> dict[str, str]:
    """Return the column names and SQL types for a resource's item fields."""
    fields = RESOURCE_FIELDS[resource]
    return {
        column_name(path): COLUMN_TYPES[field_type]
        for path, field_type in fields.items()
    }


TABLE_COLUMNS = {
    **{
        name: {
            "empresa_id": "BIGINT",
            **_CONTEXT_COLUMNS.get(name, {}),
            **item_columns(name),
        }
        for name in RESOURCE_FIELDS
    },
    "cenarios": {
        "versao_id": "BIGINT",
        "empresa_id": "BIGINT",
        "projecoes": "STRING",
        "renovacao_ativa": "BOOLEAN",
        "contratos_excluidos": "STRING",
        "atualizado_em": "TIMESTAMP_NTZ",
    },
    "cenario_edicoes": {
        "edicao_id": "BIGINT",
        "empresa_id": "BIGINT",
        "acao": "STRING",
        "alvo_id": "STRING",
        "nome": "STRING",
        "tipo": "STRING",
        "data_ini": "DATE",
        "data_fim": "DATE",
        "valor_mensal": AMOUNT_TYPE,
        "editado_em": "TIMESTAMP_NTZ",
    },
    "respostas_api": {
        "resposta_id": "BIGINT",
        "empresa_id": "BIGINT",
        "data_execucao": "DATE",
        "recurso": "STRING",
        "parametro": "STRING",
        "pagina": "INT",
        "status_http": "INT",
        "corpo": "STRING",
        "recebido_em": "TIMESTAMP_NTZ",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )
