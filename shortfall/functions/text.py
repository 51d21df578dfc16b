"""Parse strings from exports and ERP responses into normalized keys, numbers and dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.vocabulary import ORDER_KEY_WIDTHS, QUANTITY_TYPE

# Fast path: most quantities are plain digits, which can be parsed at half the cost.
_WHOLE_NUMBER = r"\A\d{1,15}+\z"
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = _DECIMAL + r"\s*+\z"
_SCIENTIFIC_NUMBER = _DECIMAL + r"[eE][+-]?+\d++\s*+\z"

_DAY_FIRST_DATE = r"\A\d\d?([./-])\d\d?\1(?!0000)\d{4}\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_locale_number(text: str) -> Column:
    """Parse a quantity formatted like ``1.234,5``. Return null on invalid input or overflow."""
    normalized = f"replace(replace({text}, '.'), ',', '.')"
    quantity_type = QUANTITY_TYPE.simpleString()
    parsed = f"try_cast({normalized} AS {quantity_type})"
    # Rescaling a value such as 1e-99999999 as a decimal would stall a task for minutes.
    underflows = f"abs(try_cast({normalized} AS DOUBLE)) < 1e-4"
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_WHOLE_NUMBER}' THEN CAST(bigint({text}) AS {quantity_type})
                 WHEN {normalized} RLIKE r'{_PLAIN_NUMBER}' THEN {parsed}
                 WHEN {normalized} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN if({underflows}, 0, {parsed}) END"""
    )


def parse_day_first_date(text: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``d.M.yyyy``, ``d/M/yyyy``, ``d-M-yyyy`` or ``yyyy-MM-dd``; return null if invalid.

    The parts are rearranged into ISO order and cast once, because trying each format in turn would
    throw a Java exception on every mismatch. ``fallback_formats`` are Spark date patterns, tried
    only when none of the default formats match.
    """
    separator = f"substr({text}, -5, 1)"
    day = f"substring_index({text}, {separator}, 1)"
    month = f"substring_index(substring_index({text}, {separator}, 2), {separator}, -1)"
    reordered = f"concat_ws('-', substr({text}, -4), {month}, {day})"
    parsed = F.expr(
        f"""try_cast(CASE WHEN {text} RLIKE r'{_DAY_FIRST_DATE}' THEN {reordered}
                          WHEN {text} RLIKE r'{_ISO_DATE}' THEN {text} END AS DATE)"""
    )
    fallbacks = [F.try_to_date(F.expr(text), pattern) for pattern in fallback_formats]
    return F.coalesce(parsed, *fallbacks) if fallbacks else parsed


def zero_pad(text: str, width: int) -> Column:
    """Left-pad with zeros, preserving nulls. Unlike ``lpad``, this never truncates."""
    return F.expr(f"lpad({text}, greatest(length({text}), {width}), '0')")


def padded_order_keys() -> dict[str, Column]:
    """Return expressions that zero-pad the order keys, for use with ``withColumns``."""
    return {key: zero_pad(key, width) for key, width in ORDER_KEY_WIDTHS.items()}


def default_if_blank(text: str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(F.expr(f"nullif({text}, '')"), F.lit(default))


def strip(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(F.expr(text), F.lit(WHITE_SPACE))
