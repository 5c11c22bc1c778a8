"""Amount parsing, exact sums and allocations, and Brazilian display formats.

Amounts stay decimal until the final step, so totals do not depend on row order.
"""

AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_TYPE = "DECIMAL(38,2)"

AMOUNT_PATTERN = r"^ *-?\d{1,16}(\.\d+)? *\z"


def parse_amount(text: str) -> str:
    """Parse a plain decimal string, rounding to cents (half away from zero); null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{AMOUNT_PATTERN}' THEN try_cast({text} AS {AMOUNT_TYPE}) END"


def zero_if_null(amount: str) -> str:
    """Replace a null amount with 0."""
    return f"coalesce({amount}, 0)"


def cast_to_total(amount: str) -> str:
    """Cast an amount to the decimal type used for totals, replacing null with 0."""
    return f"CAST({zero_if_null(amount)} AS {TOTAL_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = (
        amount if where is None else f"CASE WHEN {where} THEN {amount} END"
    )
    return cast_to_total(f"sum({filtered_amount})")


def equal_share(amount: str, num_shares: str) -> str:
    """Divide an amount into equal shares. The operand types make Spark keep 18 decimal places."""
    dividend = f"CAST({zero_if_null(amount)} AS DECIMAL(22,2))"
    return f"CASE WHEN {num_shares} > 1 THEN {dividend} / CAST({num_shares} AS DECIMAL(20,0)) ELSE {dividend} END"


def shares_to_double(summed_shares: str) -> str:
    """Cast summed shares to double, rounding off division error so three thirds equal exactly 1."""
    return f"CAST(round({zero_if_null(summed_shares)}, 13) AS DOUBLE)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return ratio(f"100 * ({numerator})", denominator)


def percent_of_positive(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage if the denominator is positive, otherwise 0."""
    return f"if({denominator} > 0, {percent(numerator, denominator)}, 0)"


def format_brazilian_number(number: str, decimals: int) -> str:
    """Format an already rounded number with a decimal comma and dots as thousands separators."""
    return f"translate(format_number({number}, {decimals}), ',.', '.,')"


def format_compact_amount(amount: str) -> str:
    """Format an amount in millions ('1,23 Mi'), in thousands ('45,60 Mil') or unscaled ('7,80')."""
    abs_amount = f"abs({amount})"
    millions = format_brazilian_number(f"round({abs_amount}, -4) / 1000000", 2)
    thousands = format_brazilian_number(f"round({abs_amount}, -1) / 1000", 2)
    return f"""if({amount} < 0, '-', '') || CASE
        WHEN {abs_amount} >= 1000000 THEN {millions} || ' Mi'
        WHEN {abs_amount} >= 1000 THEN {thousands} || ' Mil'
        ELSE {format_brazilian_number(abs_amount, 2)} END"""


def format_percent(
    percentage: str, decimals: int, null_text: str, plus: str = ""
) -> str:
    """Format a percentage like '-12.5%', rounding half to even. Null becomes ``null_text``."""
    rounded_abs = f"bround(CAST(abs({percentage}) AS DECIMAL(38,9)), {decimals})"
    return f"coalesce(if({percentage} < 0, '-', '{plus}') || {rounded_abs} || '%', '{null_text}')"


def format_whole_reais(amount: str) -> str:
    """Format the absolute amount as whole reais ('R$ 1.234'), rounding half to even."""
    rounded_abs = f"bround(CAST(abs({amount}) AS DECIMAL(38,6)), 0)"
    return f"'R$ ' || {format_brazilian_number(rounded_abs, 0)}"
