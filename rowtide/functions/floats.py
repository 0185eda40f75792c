"""Exact IEEE 754 encoding and decimal formatting of doubles."""

from rowtide.functions.sql import Sql, bind

INFINITY = "double('Infinity')"
LONG_RANGE = f"{2**63}D"

_LIMB_BASE = 10**9
_BITS_PER_PASS = 29


def to_bytes(value: Sql) -> Sql:
    """Encode a double as eight little-endian IEEE 754 bytes."""
    magnitude = f"abs({value})"
    rounded_log2 = f"rint(log2({magnitude}))"
    exponent = f"greatest({rounded_log2} - if({magnitude} < pow(2, {rounded_log2}), 1, 0), -1022)"
    finite_bits = bind(
        "power",
        exponent,
        f"shiftleft(bigint(power) + 1022, 52) + bigint({magnitude} / pow(2, power - 52))",
    )
    bits = f"""CASE WHEN isnan({value}) THEN {0x7FF8 << 48}
        ELSE if({magnitude} = {INFINITY}, {0x7FF0 << 48}, {finite_bits}) | if({_has_sign_bit(value)}, shiftleft(1L, 63), 0L) END"""
    return f"unhex(regexp_replace(lpad(hex({bits}), 16, '0'), '{'(..)' * 8}', '$8$7$6$5$4$3$2$1'))"


def format_six_decimals(value: Sql) -> Sql:
    """Format a double's exact binary value to six decimal places, rounding half to even like C's ``%f``.

    Spark's formatters start from the shortest round-trip representation, which produces different digits
    near ties and beyond seventeen significant digits.
    """
    magnitude = f"abs({value})"
    in_range_text = bind(
        "millionths",
        _round_to_millionths(f"{magnitude} - bigint({magnitude})"),
        f"concat(bigint({magnitude}) + millionths DIV 1000000, '.', lpad(millionths % 1000000, 6, '0'))",
    )
    return f"""CASE
        WHEN {magnitude} < {LONG_RANGE} THEN concat(if({_has_sign_bit(value)}, '-', ''), {in_range_text})
        WHEN isnan({value}) THEN 'NaN'
        WHEN {magnitude} = {INFINITY} THEN if({value} > 0, '+Inf', '-Inf')
        ELSE concat(if({value} < 0, '-', ''), {_format_large_double(magnitude)}, '.000000') END"""


def _has_sign_bit(value: Sql) -> Sql:
    """Check whether the sign bit is set, including for negative zero."""
    return f"if({value} = 0, pow({value}, -1) < 0, {value} < 0)"


def _round_to_millionths(fraction: Sql) -> Sql:
    """Round ``fraction * 1e6`` to the nearest integer.

    Floating-point error matters only if the product is a tie. In that case the fraction is split into high and
    low parts, whose products are exact, to determine which side of the tie the true value is on.
    """
    high_part = "double(float(part))"
    rounding_error = f"({high_part} * 1e6 - part * 1e6) + (part - {high_part}) * 1e6"
    tie_correction = f"if(abs(part * 1e6 - rint(part * 1e6)) = 0.5D, signum({rounding_error}) / 4, 0D)"
    return bind("part", fraction, f"bigint(rint(part * 1e6 + {tie_correction}))")


def _format_large_double(magnitude: Sql) -> Sql:
    """Format a double beyond the BIGINT range by multiplying its mantissa by a power of two in nine-digit limbs."""
    exponent = f"(int(log2({magnitude})) - 55)"
    factor = f"shiftleft(1L, least(remaining, {_BITS_PER_PASS}))"
    limbs = f"""aggregate(
        sequence({exponent}, 1, -{_BITS_PER_PASS}),
        concat(array(mantissa % {_LIMB_BASE}, mantissa DIV {_LIMB_BASE}), array_repeat(0L, int(log10({magnitude}) / 9))),
        (limbs, remaining) -> transform(limbs, (limb, place) ->
            limb * {factor} % {_LIMB_BASE} + if(place = 0, 0L, limbs[place - 1] * {factor} DIV {_LIMB_BASE})))"""
    digits = f"""aggregate({limbs}, named_struct('carry', 0L, 'digits', ''), (low, limb) -> named_struct(
        'carry', (limb + low.carry) DIV {_LIMB_BASE},
        'digits', concat(lpad((limb + low.carry) % {_LIMB_BASE}, 9, '0'), low.digits))).digits"""
    return bind(
        "mantissa",
        f"bigint({magnitude} / pow(2, {exponent}))",
        f"trim(LEADING '0' FROM {digits})",
    )
