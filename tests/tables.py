"""Helpers for writing test rows as raw Parquet tables."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cashloom.sources.schemas import COLUMN_TYPES, TABLE_COLUMNS, FieldType

INPUT_TABLES = (
    "contas_receber",
    "contas_pagar",
    "baixas",
    "vendas",
    "contratos",
    "categorias",
    "categorias_dre",
    "centros_custo",
    "saldos_contas_financeiras",
    "cenarios",
    "cenario_edicoes",
    "respostas_api",
)

_ID_LIST_TYPE = pa.list_(pa.struct({"id": pa.string()}))
ARROW_TYPES = {
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    COLUMN_TYPES[FieldType.NAMED_LIST]: pa.list_(
        pa.struct({"id": pa.string(), "nome": pa.string()})
    ),
    COLUMN_TYPES[FieldType.ID_LIST]: _ID_LIST_TYPE,
    COLUMN_TYPES[FieldType.SUBGROUP_LIST]: pa.list_(
        pa.struct({"descricao": pa.string(), "categorias_financeiras": _ID_LIST_TYPE})
    ),
}
PARSERS = {
    "DATE": date.fromisoformat,
    "TIMESTAMP_NTZ": datetime.fromisoformat,
    "DECIMAL(18,2)": Decimal,
}
DEFAULTS = {"empresa_id": 1, "atualizado_em": "2026-01-01", "editado_em": "2026-01-01"}

_sequence_counter = count(1)


def append_rows(folder, table: str, rows: list[dict]) -> None:
    """Append rows as one Parquet file. Dates and amounts may be strings; most columns are optional."""

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name, DEFAULTS.get(name)) for row in rows]
        if sql_type in PARSERS:
            values = [
                None if value is None else PARSERS[sql_type](str(value))
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[sql_type])

    directory = Path(folder, f"{table}.parquet")
    directory.mkdir(parents=True, exist_ok=True)
    columns = {
        name: build_column(name, sql_type)
        for name, sql_type in TABLE_COLUMNS[table].items()
    }
    pq.write_table(
        pa.table(columns), directory / f"part-{next(_sequence_counter):05d}.parquet"
    )


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables and return the folder. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        append_rows(folder, table, tables.pop(table, []))
    assert not tables, f"unknown tables {sorted(tables)}"
    return str(folder)


def make_entries(*names: str) -> list[dict]:
    """Build a category or cost-centre list, using each name as its ID."""
    return [{"id": name, "nome": name} for name in names]


def make_response(resource: str, body, **columns) -> dict:
    """Build an API response row with an increasing ID. JSON-encode the body unless str or None."""
    return {
        "resposta_id": next(_sequence_counter),
        "data_execucao": "2026-06-01",
        "recurso": resource,
        "parametro": "",
        "pagina": 1,
        "status_http": 200,
        "corpo": body if body is None or isinstance(body, str) else json.dumps(body),
        "recebido_em": "2026-06-01",
        **columns,
    }


def save(version: int, projections=(), excluded=(), **columns) -> dict:
    """Build a row for a saved scenario version."""
    return {
        "versao_id": version,
        "projecoes": json.dumps(list(projections)),
        "renovacao_ativa": True,
        "contratos_excluidos": json.dumps(list(excluded)),
        **columns,
    }
