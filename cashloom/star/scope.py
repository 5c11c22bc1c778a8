"""Scopes that separate each company's or run's records within shared tables."""

from dataclasses import dataclass
from datetime import date

from cashloom.functions.expressions import literal
from cashloom.settings import COMPANY_KEYS, RUN_KEYS


@dataclass(frozen=True)
class Scope:
    """The key columns that qualify ids in joins, with the as-of date and source row ordering."""

    keys: tuple[str, ...]
    today: str
    calendar_keys: tuple[str, ...]
    tree_order: tuple[str, ...]
    installment_order: tuple[str, ...]


def build_company_scope(today: date) -> Scope:
    """Build the scope for one extract per company, with a shared as-of date and calendar."""
    return Scope(
        keys=COMPANY_KEYS,
        today=literal(today),
        calendar_keys=(),
        tree_order=("posicao",),
        installment_order=("atualizado_em",),
    )


DOCUMENT_ORDER = ("pagina", "posicao", "parametro")

# For tables built from landed responses: each run is independent, as of its own execution date.
RUN_SCOPE = Scope(
    keys=RUN_KEYS,
    today="data_execucao",
    calendar_keys=RUN_KEYS,
    tree_order=DOCUMENT_ORDER,
    installment_order=DOCUMENT_ORDER,
)
