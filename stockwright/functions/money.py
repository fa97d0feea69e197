"""Currency rounding and formatting. All rounding is HALF_UP (ties away from zero)."""


def format_money(value: str) -> str:
    """Format a decimal amount as $1.25M, $12.5K or $12.50, or as an em dash if null."""

    def format_scaled(divisor: int, decimals: int, suffix: str) -> str:
        return f"concat('$', format_number(round({value} / {divisor}, {decimals}), {decimals}), '{suffix}')"

    return f"""CASE
        WHEN {value} IS NULL THEN '—'
        WHEN abs({value}) >= 1000000 THEN {format_scaled(1_000_000, 2, "M")}
        WHEN abs({value}) >= 1000 THEN {format_scaled(1_000, 1, "K")}
        ELSE {format_scaled(1, 2, "")}
    END"""


def _digits_and_exponent(value: str) -> tuple[str, str]:
    """Recover the decimal a double was parsed from, as an unscaled digit string and a base-10 exponent."""
    # Before Java 19, some doubles are printed with more digits than are needed to round-trip.
    default_repr = f"string(abs({value}))"
    short_repr = f"format_string('%.14E', abs({value}))"
    text = f"if(length({default_repr}) > 17 AND double({short_repr}) = abs({value}), {short_repr}, {default_repr})"
    mantissa, exponent = (f"split_part({text}, 'E', {part})" for part in (1, 2))
    scale = f"length(split_part({mantissa}, '.', 2))"
    return (
        f"replace({mantissa}, '.', '')",
        f"(coalesce(try_cast({exponent} AS INT), 0) - {scale})",
    )


def prorate(amount: str, part: str, whole: str) -> str:
    """Return ``amount * part / whole`` rounded to cents, or the full amount if ``whole`` is 0.

    The operands are doubles parsed from decimal strings. Floating-point division narrows the share to
    two adjacent cents. The rounding direction is then decided in exact integer arithmetic by
    cross-multiplying the operands' digits; at 17 digits each, both sides fit in a decimal. A share of
    1e13 or more overflows the result type and returns null.
    """
    (a, a_exp), (p, p_exp), (w, w_exp) = map(
        _digits_and_exponent, (amount, part, whole)
    )
    share = f"{amount} * try_divide({part}, {whole})"
    cents = f"floor(abs({share}) * 100)"
    shift = f"({a_exp} + {p_exp} - {w_exp} + 2)"

    def to_scaled_integer(digits: str, trailing_zeros: str = "0") -> str:
        return f"CAST({digits} || repeat('0', {trailing_zeros}) AS DECIMAL(38, 0))"

    should_round_up = f"""2 * {to_scaled_integer(a, shift)} * {to_scaled_integer(p)}
        >= (2 * {cents} + 1) * {to_scaled_integer(w, f"-{shift}")}"""
    rounded = f"int(sign({share})) * ({cents} + int({should_round_up})) * 0.01"
    return f"""CASE
        WHEN {whole} IN (0, {part}) THEN try_cast({amount} AS DECIMAL(15, 2))
        WHEN abs({share}) < 0.004 THEN CAST(0 AS DECIMAL(15, 2))
        WHEN abs({share}) < 1e13 THEN try_cast({rounded} AS DECIMAL(15, 2))
    END"""
