"""Value rewrites and derived attributes used by cleaning and by the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store renames the cleaning step applies by exact match (old name -> campus name).
LOCATION_RENAMES = {
    "Hell's Kitchen": "East Campus",
    "Astoria": "West Campus",
    "Lower Manhattan": "Main Campus",
}

# Dollars to rand.
RAND_PER_DOLLAR = 15

# Size rule of the synthetic price bands: first case-sensitive substring match in the
# product detail, with the (low, high) dollar range it implies; anything else is 2-5.
PRICE_BANDS = [("Sm", 2.0, 3.0), ("Rg", 2.5, 4.0), ("Lg", 3.0, 5.0)]
DEFAULT_PRICE_BAND = (2.0, 5.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remap_values(c: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Exact-match rename through a map literal; other values (and NULL) pass through."""
    mapping = LOCATION_RENAMES if mapping is None else mapping
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def convert_currency(c: str | Column, rate: float = RAND_PER_DOLLAR) -> Column:
    """Price times the rate, rounded to cents half to even on the binary value of
    `price * rate * 100`, the way a float array rounds."""
    return F.rint(_col(c) * F.lit(rate) * F.lit(100)) / F.lit(100)


def composite_id(id_col: str | Column, date_col: str | Column) -> Column:
    """`<id>_<yyyyMMdd>`; NULL when the id or the date is NULL."""
    return F.concat(_col(id_col), F.lit("_"), F.date_format(_col(date_col), "yyyyMMdd"))


def total_amount(qty: str | Column = "transaction_qty", price: str | Column = "unit_price") -> Column:
    """Quantity times price, not rounded."""
    return _col(qty) * _col(price)


def price_band(detail: str | Column) -> tuple[Column, Column]:
    """(low, high) dollar range that a product detail implies under the size rule."""
    detail = _col(detail)
    low = high = None
    for token, lo, hi in PRICE_BANDS:
        cond = detail.contains(token)
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
        high = F.when(cond, F.lit(hi)) if high is None else high.when(cond, F.lit(hi))
    return low.otherwise(F.lit(DEFAULT_PRICE_BAND[0])), high.otherwise(F.lit(DEFAULT_PRICE_BAND[1]))


def date_parts(d: str | Column) -> dict[str, Column]:
    """Day of month, month number, year and full English weekday name."""
    d = _col(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.date_format(d, "EEEE"),
    }


def calendar_labels(d: str | Column) -> dict[str, Column]:
    """Full month name and quarter."""
    d = _col(d)
    return {"month_name": F.date_format(d, "MMMM"), "quarter": F.quarter(d)}


def time_parts(t: str | Column) -> dict[str, Column]:
    """Hour, minute and second of a padded `HH:mm:ss` text."""
    t = _col(t)
    return {
        "hour": F.substring(t, 1, 2).cast("int"),
        "minute": F.substring(t, 4, 2).cast("int"),
        "second": F.substring(t, 7, 2).cast("int"),
    }


def date_smart_key(d: str | Column) -> Column:
    """Integer `yyyyMMdd`."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def time_smart_key(t: str | Column) -> Column:
    """Integer `hour * 10000 + minute * 100 + second` of a padded `HH:mm:ss` text."""
    p = time_parts(t)
    return p["hour"] * 10000 + p["minute"] * 100 + p["second"]
