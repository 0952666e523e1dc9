"""SQL expressions for validating, parsing and formatting numbers and strings."""

from tillwise.functions.sql import literal

_SPACE = r"\p{IsWhite_Space}*+"
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Maximum number of fractional digits in a formatted double.
_FRACTION_DIGITS = 340


def is_finite(number: str) -> str:
    """Check that ``number`` is neither NaN nor infinite. Null input returns null."""
    return f"(abs({number}) < double('inf'))"


def zero_if_missing(number: str) -> str:
    """Cast ``number`` to double, replacing null and NaN with 0."""
    return f"coalesce(nanvl(double({number}), 0D), 0D)"


def normalize_id(text: str) -> str:
    """Replace an empty ID with null, leaving other values unchanged."""
    return f"nullif({text}, '')"


def is_not_blank(text: str) -> str:
    """Check whether ``text`` contains a non-whitespace character."""
    pattern = literal(r"\P{IsWhite_Space}")
    return f"({text} RLIKE {pattern})"


def parse_number(text: str, allow_infinity: bool = False) -> str:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if invalid.

    A plain cast is too permissive: it accepts '1d', '0x1p3' and 'NaN'.
    """
    number_regex = f"(?:{_DECIMAL}|Infinity)" if allow_infinity else _DECIMAL
    unpadded, padded = (
        literal(rf"\A{space}([+-]?{number_regex}){space}\z") for space in ("", _SPACE)
    )
    return f"""double(CASE
        WHEN {text} RLIKE {unpadded} THEN {text}
        WHEN {text} RLIKE {padded} THEN regexp_extract({text}, {padded}, 1) END)"""


def format_plain_decimal(number: str, keep_point: bool = False) -> str:
    """Format a double without scientific notation. ``keep_point`` adds '.0' to whole numbers."""
    suffix, pattern = (".0", "0.0") if keep_point else ("", "0.")
    return f"""IF(
        {number} = rint({number}) AND abs({number}) < 1e15D,
        concat(string(bigint({number})), '{suffix}'),
        format_number({number}, concat('{pattern}', repeat('#', {_FRACTION_DIGITS}))))"""


def unit_hash(*values: str) -> str:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {2**53}D)"
