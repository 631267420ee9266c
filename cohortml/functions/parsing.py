"""Column expressions for the text rules of the raw extracts.

Every rule is a built-in Spark expression, so it runs inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text: yyyy-MM-ddTHH:mm:ss, then nothing, `Z`, or an offset of +HH, +HHMM or
# +HH:MM (or minus).
EVENT_TIME_SHAPE = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}(:?\d{2})?)?\z"
LOCAL_TIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")

# Numeric text after trimming surrounding spaces: optional sign, digits with an optional
# fraction or a fraction alone, optional exponent.
NUMERIC_SHAPE = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\z"

# Height units understood, with the divisor that gives metres.
HEIGHT_TO_METRES = {"cm": 100.0, "in": 39.370}
# Weight units understood, with the divisor that gives kilograms.
WEIGHT_TO_KG = {"kg": 1.0, "lbs": 2.20462262185}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(raw: str | Column) -> Column:
    """UTC instant of an event time text, or null when the text is invalid.

    Valid text names a real calendar date and time (``yyyy-MM-ddTHH:mm:ss``) followed by
    nothing (read as UTC), ``Z`` or an offset ``+HH``, ``+HHMM`` or ``+HH:MM`` (or minus),
    which is honoured in full. Anything else gives null: surrounding spaces, a space for
    ``T``, impossible dates such as 30 February, hour 25 or month 13.

    The shape is checked with a regular expression. What has it is cast, which is several times faster than
    parsing by a pattern and is as strict about dates, times and offsets.
    """
    raw = _col(raw)
    in_utc = F.when(F.length(raw) == LOCAL_TIME_LENGTH, F.lit("Z")).otherwise(F.lit(""))
    return F.when(raw.rlike(EVENT_TIME_SHAPE), F.concat(raw, in_utc).try_cast("timestamp"))


def is_numeric_text(raw: str | Column) -> Column:
    """Whether text is a plain decimal number once surrounding spaces are trimmed.

    ``NaN``, infinities, thousands separators, comparison signs, words, empty text and
    null are not numbers, nor is one too large for a double. The result is never null.
    """
    text = F.trim(_col(raw))
    finite = F.abs(text.try_cast("double")) < float("inf")
    return F.coalesce(text.rlike(NUMERIC_SHAPE) & finite, F.lit(False))


def numeric_value(raw: str | Column, invalid: str = "zero") -> Column:
    """The number in a text, with invalid text as 0.0 (``invalid="zero"``) or null."""
    if invalid not in ("zero", "null"):
        raise ValueError("invalid must be 'zero' or 'null'")
    raw = _col(raw)
    number = F.when(is_numeric_text(raw), F.trim(raw).try_cast("double"))
    return F.coalesce(number, F.lit(0.0)) if invalid == "zero" else number


def height_metres(height: Column, unit: str | Column) -> Column:
    """Height in metres; units other than exactly ``cm`` or ``in`` give 0.0."""
    unit = _col(unit)
    expr = None
    for name, divisor in HEIGHT_TO_METRES.items():
        expr = (F.when if expr is None else expr.when)(unit == name, height / divisor)
    return expr.otherwise(F.lit(0.0))


def weight_kg(weight: Column, unit: str | Column) -> Column:
    """Weight in kilograms; units other than exactly ``kg`` or ``lbs`` give 0.0."""
    unit = _col(unit)
    expr = None
    for name, divisor in WEIGHT_TO_KG.items():
        expr = (F.when if expr is None else expr.when)(unit == name, weight / divisor)
    return expr.otherwise(F.lit(0.0))


def body_mass_index(height_m: str | Column, weight_kg_: str | Column) -> Column:
    """weight / height^2, or 0.0 when the height is 0."""
    h, w = _col(height_m), _col(weight_kg_)
    return F.when(h != 0.0, w / (h * h)).otherwise(F.lit(0.0))
