"""Column rules shared by the loaders, the event intake, the stored-table checks and the feed parser.

Every rule is a plain Column expression, so it stays inside whole-stage code generation and can
also be used inside higher-order functions (``F.filter``, ``F.transform``) over arrays.
Predicates return a non-null boolean: a missing value fails a rule instead of yielding null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses accepted by the orders loader, in the order they are quoted in messages.
ORDER_STATUSES = ["pending", "paid", "cancelled", "shipped"]
# Behaviour event types accepted by the events loader and the intake, in message order.
EVENT_TYPES = ["page_view", "add_to_cart", "purchase"]

# ISO local date-time: a date, optionally followed by 'T' or one space and HH, HH:mm, HH:mm:ss or
# HH:mm:ss with 3 or 6 fraction digits.
_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d{3}|\.\d{6})?)?)?"
_LOCAL_PATTERN = rf"{_DATE}(?:{_TIME})?\z"
# What may follow a time: 'Z' or an offset +HH:mm / -HH:mm (hours 00-23, minutes 00-59).
_OFFSET_SUFFIX = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
_OFFSET_PATTERN = rf"{_DATE}{_TIME}{_OFFSET_SUFFIX}"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A short number of plain digits, as nearly all are. It needs no trimming, and is finite and not negative.
_PLAIN_NUMBER = r"^\d{1,7}(?:\.\d{1,9})?\z"
# Whitespace at either end of a text, as stripped before reading a number or a feed value.
_EDGE_SPACE = r"^\s+|\s+$"
# Largest value of decimal(10,2).
MAX_MONEY = "99999999.99"


def strip(c: Column) -> Column:
    """Removes white space (spaces, tabs, line ends) at both ends of a text."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def local_timestamp(c: Column) -> Column:
    """The local date-time written in ISO text, or null when the text breaks the timestamp rule.

    A 'Z' or numeric offset is dropped, not applied; a date alone is midnight; missing minutes
    and seconds are 0; 3 or 6 fraction digits are kept. Impossible dates such as 30 February
    and hours past 23 give null. Text without an offset costs one pattern match and one cast.
    """
    local = F.when(c.rlike(_LOCAL_PATTERN), c).when(c.rlike(_OFFSET_PATTERN), F.regexp_replace(c, _OFFSET_SUFFIX, ""))
    return local.try_cast("timestamp_ntz")


def is_timestamp(c: Column) -> Column:
    """True when the text passes the timestamp rule; null text fails."""
    return local_timestamp(c).isNotNull()


def _number(c: Column) -> tuple[Column, Column]:
    """The trimmed text and whether it is a finite decimal number (never null)."""
    t = strip(c)
    x = t.try_cast("double")
    finite = t.rlike(_NUMBER_PATTERN) & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return t, F.coalesce(finite, F.lit(False))


def _plain(c: Column) -> Column:
    return F.coalesce(c.rlike(_PLAIN_NUMBER), F.lit(False))


def is_amount(c: Column) -> Column:
    """Amount rule: after trimming, a finite decimal number that is >= 0. Null fails."""
    t, finite = _number(c)
    return _plain(c) | F.coalesce(finite & (t.try_cast("double") >= 0), F.lit(False))


def is_positive_number(c: Column) -> Column:
    """The amount rule with > 0 instead of >= 0 (quantities: '0.4' and '1.5' pass, '0' fails)."""
    t, finite = _number(c)
    return F.when(_plain(c), c.try_cast("double") > 0).otherwise(F.coalesce(finite & (t.try_cast("double") > 0), F.lit(False)))


def is_negative_number(c: Column) -> Column:
    """True when the trimmed text is a finite decimal number below 0."""
    t, finite = _number(c)
    return F.coalesce(finite & (t.try_cast("double") < 0), F.lit(False))


def money(c: Column) -> Column:
    """Number text rounded half up to 2 places as decimal(10,2); null when it does not fit."""
    return F.when(_plain(c), c).otherwise(strip(c)).try_cast("decimal(10,2)")


def whole_number(c: Column) -> Column:
    """Number text rounded half up to an integer, as int; null when it does not fit."""
    return F.when(_plain(c), c).otherwise(strip(c)).try_cast("decimal(10,0)").try_cast("int")


def money_out_of_range(c: Column) -> Column:
    """True when number text, rounded half up to cents, exceeds the largest decimal(10,2)."""
    t = strip(c)
    d = t.try_cast("decimal(38,2)")
    big = F.when(d.isNotNull(), d > F.lit(MAX_MONEY).cast("decimal(10,2)")).otherwise(
        F.abs(t.try_cast("double")) >= F.lit(1e8)
    )
    return ~_plain(c) & F.coalesce(big, F.lit(False))


def is_email(c: Column) -> Column:
    """Email shape: contains both '@' and '.', anywhere and in any order. Null fails."""
    return F.coalesce(c.contains("@") & c.contains("."), F.lit(False))


def is_one_of(c: Column, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; null fails."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def quoted_list(values: Sequence[str]) -> str:
    """Renders values as the bracketed, quoted list used in rule messages: ['a', 'b']."""
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def error_list(checks: Sequence[tuple[Column, str]]) -> Column:
    """Array of the messages whose check failed, in the given order (empty when all pass).

    Each check is (passes, message); ``passes`` must be a non-null boolean.
    """
    return F.array_compact(F.array(*[F.when(~ok, F.lit(msg)) for ok, msg in checks]))


def joined_messages(checks: Sequence[tuple[Column, str]]) -> Column:
    """The messages of ``error_list`` joined with '; ', empty when all pass. Each check is evaluated once, in generated code."""
    return F.concat_ws("; ", *[F.when(~ok, F.lit(msg)) for ok, msg in checks])


def joined_errors(errors: Column) -> Column:
    """Messages joined with '; ', or null when there is none."""
    return F.when(F.size(errors) > 0, F.array_join(errors, "; "))


def percent(part: Column, whole: Column, places: int = 2, precision: int = 10) -> Column:
    """100 * part / whole rounded half up to ``places`` decimals, exactly, in integer arithmetic.

    Both inputs are non-negative counts. A zero or null divisor gives null.
    """
    # round_half_up(10^(places+2) * part / whole) = floor((2 * 10^(places+2) * part + whole) / (2 * whole))
    num = part.cast("long") * F.lit(2 * 10 ** (places + 2)) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    quotient = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    value = quotient / F.lit(10**places).cast("decimal(38,0)")
    return F.when(whole > 0, value.cast(f"decimal({precision},{places})"))
