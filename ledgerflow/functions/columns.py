"""Column expressions shared by every job.

All helpers return JVM-side ``Column`` expressions built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shape of a date string that may be parsed: four, two and two ASCII digits.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Canonical sales regions and channels.
CANONICAL_REGIONS = ("North", "South", "East", "West")
CANONICAL_CHANNELS = ("Online", "Store")

# English three-letter month names, January to December.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def col_of(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def named(name: str) -> Column:
    """The column called exactly ``name``, even when it holds dots, spaces or
    backticks (``F.col`` would read a dot as a struct field access)."""
    return F.col("`" + name.replace("`", "``") + "`")


def fresh_name(existing: list[str], base: str) -> str:
    """``base``, or ``base`` with a numeric suffix, not clashing with ``existing``."""
    name, n = base, 0
    while name in existing:
        n += 1
        name = f"{base}_{n}"
    return name


def revenue(price: ColumnOrName = "price", quantity: ColumnOrName = "quantity") -> Column:
    """``price * quantity`` widened to 64 bits first, so bulk lines never overflow."""
    return col_of(price).cast("long") * col_of(quantity).cast("long")


def strict_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd", shape: str = ISO_DATE_SHAPE) -> Column:
    """Parse a date only when the text has exactly the expected shape and is a real
    calendar date; everything else (padding, times, ``2023-3-5``, ``2023-02-30``) is null."""
    c = col_of(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """Exact ``num / den`` for integer-valued inputs, rounded half away from zero to
    ``places`` decimals, as a double. Null when ``den`` is null or zero.

    Works in 38-digit decimals with an exact integral division, so the result does
    not depend on floating-point error, however large the sums grow.
    """
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    scale = 10 ** places
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast("long")
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q / F.lit(scale))


def percent_half_up(part: ColumnOrName, whole: ColumnOrName, places: int) -> Column:
    """``part`` as an exact percentage of ``whole``; see :func:`ratio_half_up`. The
    product with 100 is a decimal, so 64-bit totals of any size are fine."""
    return ratio_half_up(col_of(part).cast("decimal(38,0)") * 100, whole, places)


def mean_half_up(c: ColumnOrName, places: int = 2) -> Column:
    """Aggregate: the mean of non-null integer values, rounded half-up exactly."""
    c = col_of(c)
    return ratio_half_up(F.sum(c), F.count(c), places)


# Characters stripped from both ends of a label: space, tab, CR, LF, no-break space.
LABEL_EDGE_CHARS = " \t\r\n\u00a0"


def trim_label(c: ColumnOrName) -> Column:
    """Strip spaces, tabs, CR, LF and no-break spaces from both ends."""
    return F.btrim(col_of(c), F.lit(LABEL_EDGE_CHARS))


def label_key(c: ColumnOrName) -> Column:
    """Case- and padding-insensitive matching key of a label."""
    return F.lower(trim_label(c))


def canonical_of(c: ColumnOrName, labels: tuple[str, ...]) -> Column:
    """The member of a fixed label list that ``c`` equals after trimming and ignoring
    case, or null."""
    key = label_key(c)
    expr = None
    for label in labels:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def normalize_label(c: ColumnOrName, keep: str = r"[^a-z\s]") -> Column:
    """Lower-case, trim spaces, delete every character matched by ``keep`` and
    capitalise each space-separated word (``HR`` -> ``Hr``, ``R&D 1`` -> ``Rd ``)."""
    return F.initcap(F.regexp_replace(F.trim(F.lower(col_of(c))), keep, ""))


def month_label(month: ColumnOrName) -> Column:
    """English three-letter month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), col_of(month).cast("int"))


def group_digits(digits: ColumnOrName, style: str) -> Column:
    """Insert commas into a string of digits: ``indian`` groups the last three digits
    and then pairs (4,18,000); ``western`` groups by threes (418,000)."""
    d = col_of(digits)
    if style == "indian":
        return F.regexp_replace(d, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    if style == "western":
        return F.regexp_replace(d, r"(\d)(?=(\d{3})+$)", "$1,")
    raise ValueError(f"unknown grouping style {style!r}")


def money_label(v: ColumnOrName, style: str, symbol: str = "₹") -> Column:
    """Display label of a whole-rupee amount in one of four styles.

    ``lakh``: |v| / 100000 to one decimal, then ``L`` (8.7L).
    ``thousands``: |v| / 1000 to one decimal with a trailing ``.0`` dropped, then ``K``.
    ``indian`` / ``western``: the integer with comma grouping.
    A minus sign precedes the symbol for negative amounts; null stays null.
    """
    v = col_of(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(v.cast("decimal(38,0)"))
    if style == "lakh":
        body = F.concat(ratio_half_up(mag, F.lit(100000), 1).cast("decimal(38,1)").cast("string"), F.lit("L"))
    elif style == "thousands":
        tenths = ratio_half_up(mag, F.lit(1000), 1).cast("decimal(38,1)").cast("string")
        body = F.concat(F.regexp_replace(tenths, r"\.0$", ""), F.lit("K"))
    elif style in ("indian", "western"):
        body = group_digits(mag.cast("string"), style)
    else:
        raise ValueError(f"unknown money style {style!r}")
    return F.when(v.isNotNull(), F.concat(sign, F.lit(symbol), body))
