"""Installment event types (revenue or expense) and statuses.

There are four definitions of "paid", and each report depends on a specific one. They are
intentionally separate: merging any two would change published figures.
"""

from cashloom.functions.expressions import sql_literals

REVENUE = "RECEITA"
EXPENSE = "DESPESA"

# Statuses that clear the overdue flag in the fact tables, and those that trigger a payment fetch.
NEVER_OVERDUE_STATUSES = ("PAGO", "RECEBIDO", "QUITADO")
PAID_STATUSES = ("ACQUITTED", "PAGO", "RECEBIDO", "QUITADO")

# Open installments feed the KPI cards and cash runway; pending installments feed the projections.
IS_OPEN = "status_normalizado <> 'ACQUITTED'"
IS_PENDING = "status_normalizado = 'PENDING'"

IS_REVENUE = f"tipo_evento = '{REVENUE}'"
IS_EXPENSE = f"tipo_evento = '{EXPENSE}'"


def normalise_status(status: str) -> str:
    """Uppercase a status without trimming it. Null becomes 'NONE' so comparisons are null-safe."""
    return f"coalesce(upper({status}), 'NONE')"


def is_status_in(status: str, statuses: tuple[str, ...]) -> str:
    """Check whether a raw status, once normalised, is in ``statuses``. Never returns null."""
    return f"({normalise_status(status)} IN ({sql_literals(statuses)}))"


def signed_amount(amount: str, event_type: str) -> str:
    """Negate expense amounts. All other event types, including unknown ones, keep their sign."""
    return f"if({event_type} = '{EXPENSE}', -{amount}, {amount})"
