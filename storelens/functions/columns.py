"""Column expressions used by the table operators.

Every function here returns a native Spark ``Column`` (no Python UDF), so it
stays inside whole-stage code generation. All are safe with ANSI mode on: bad
text becomes NULL through ``try_*`` functions instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fill value for a change with no previous period; rendered as "-".
NO_PREVIOUS = 999.0

# Full English month names in calendar order, for ordering month selectors.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- time -------------------------------------------------------------------

def parse_event_time(c: str | Column) -> Column:
    """Event-time text ``yyyy-MM-dd HH:mm:ss`` (UTC) to TIMESTAMP; other text NULL."""
    return F.try_to_timestamp(col(c), F.lit(EVENT_TIME_FORMAT))


def format_event_time(c: str | Column) -> Column:
    """TIMESTAMP to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col(c), EVENT_TIME_FORMAT)


def shift_seconds(c: str | Column, seconds: str | Column | int) -> Column:
    """Add whole seconds to a time, dropping any fraction of a second first."""
    n = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", n, F.date_trunc("second", col(c)))


def future_cutoff(as_of: str, units: str) -> Column:
    """Latest event time accepted by a run at ``as_of``.

    ``seconds`` runs accept up to ``as_of``; any other unit accepts up to one
    day before it.
    """
    t = F.lit(as_of).cast("timestamp")
    return t if units == "seconds" else F.timestamp_add("DAY", F.lit(-1), t)


def date_parts(ts: str | Column) -> dict[str, Column]:
    """Calendar date, year and month of a time (UTC session)."""
    t = col(ts)
    return {"txn_date": F.to_date(t), "year": F.year(t), "month": F.month(t)}


def month_name(ts: str | Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(col(ts), "MMMM")


def day_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``; NULL for a NULL time."""
    return F.date_format(col(ts), "EEEE")


def month_number(name: str | Column) -> Column:
    """Full English month name to 1..12; NULL for any other text."""
    pairs = []
    for i, m in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), col(name))


# -- money and change -------------------------------------------------------

def revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the sale's unit price as BIGINT; NULL if either is NULL."""
    return col(quantity).cast("long") * col(unit_price).cast("long")


def state_code(location: str | Column) -> Column:
    """Text after the first comma up to the next comma, spaces trimmed.

    ``"Alder, CA"`` gives ``CA``; a location without a comma gives NULL.
    """
    return F.trim(F.get(F.split(col(location), ","), 1))


def round_even(c: str | Column) -> Column:
    """Round to a whole number, ties to even (12.5 -> 12, 13.5 -> 14)."""
    return F.bround(col(c), 0)


def relative_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous`` as a fraction; NULL if previous is NULL or 0."""
    cur, prev = col(current), col(previous)
    return F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double"))


def fill_missing(c: str | Column, value: float = NO_PREVIOUS) -> Column:
    return F.coalesce(col(c).cast("double"), F.lit(value))


def trend_label(change: str | Column, scale: float = 1.0) -> Column:
    """``-`` for 0 or the no-previous fill, else an arrow, |change| to 2 places and ``%``.

    The change is printed as given, so a rise of one half reads ``↑ 0.50%``;
    pass ``scale=100`` to print a true percentage. Rounding is ties-to-even on
    the binary value, like Python's ``format(v, ".2f")``.
    """
    c = col(change)
    text = F.call_function("format_number", F.abs(c) * F.lit(scale), F.lit("0.00"))
    arrow = F.when(c > 0, F.lit("↑ ")).otherwise(F.lit("↓ "))
    return (
        F.when(c.isNull() | (c == 0) | (c == NO_PREVIOUS), F.lit("-"))
        .otherwise(F.concat(arrow, text, F.lit("%")))
    )


def trend_class(change: str | Column) -> Column:
    """``green`` for a rise (not the fill), ``red`` for a fall, else ``white``."""
    c = col(change)
    return (
        F.when((c > 0) & (c != NO_PREVIOUS), F.lit("green"))
        .when(c < 0, F.lit("red"))
        .otherwise(F.lit("white"))
    )


# -- ids --------------------------------------------------------------------

def prefixed_id(prefix: str, n: str | Column) -> Column:
    """``prefix`` followed by an unpadded number, e.g. ``P100``."""
    return F.concat(F.lit(prefix), col(n).cast("string"))


def id_number(c: str | Column, prefix: str) -> Column:
    """The number N of an id that is exactly ``prefix`` then digits; else NULL."""
    s = col(c)
    digits = F.regexp_extract(s, rf"^{prefix}([0-9]+)\z", 1)
    return F.when(s.rlike(rf"^{prefix}[0-9]+\z"), digits.try_cast("long"))


# -- envelope pieces --------------------------------------------------------

def payload_text(fields: list[tuple[str, Column]]) -> Column:
    """``{k -> v, ...}`` map text of a record as UTF-8 bytes; NULL values read ``null``."""
    parts = [F.concat(F.lit(f"{k} -> "), F.coalesce(v, F.lit("null"))) for k, v in fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")).cast("binary")


def attribute_map(fields: list[tuple[str, Column]]) -> Column:
    """Attribute name -> one-element array of the value's UTF-8 bytes."""
    pairs = []
    for k, v in fields:
        pairs += [F.lit(k), F.array(v.cast("binary"))]
    return F.create_map(*pairs)


def attribute_text(attributes: str | Column, key: str) -> Column:
    """First value under an attribute as text; NULL if absent, empty or NULL."""
    return F.get(F.try_element_at(col(attributes), F.lit(key)), 0).cast("string")


def lenient_int(text: str | Column) -> Column:
    """Integer text to INT, keeping the integer part of ``-12.9``-style text.

    Anything other than an optional ``-``, digits and an optional ``.digits``
    gives NULL, as does a value outside the INT range.
    """
    s = col(text)
    whole = F.regexp_extract(s, r"^(-?[0-9]+)(\.[0-9]+)?\z", 1)
    return F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), whole.try_cast("int"))


def is_number_text(text: str | Column) -> Column:
    return col(text).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def json_row(columns: list[str]) -> Column:
    """A flat record as one JSON object, NULL fields written as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def arrival_folder(source_file: str | Column) -> Column:
    """The folder a file arrived in: feed, day and hour, or fewer if it lies less deep."""
    parts = F.split(col(source_file), "/")
    depth = F.greatest(F.lit(1), F.least(F.lit(3), F.size(parts) - 1))
    return F.array_join(F.slice(parts, F.lit(1), depth), "/")
