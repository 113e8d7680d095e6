"""Text rules of the address product, as column expressions."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def street_name(street_type, street) -> Column:
    """Street type and name joined by one space; NULL parts are skipped, '' when both are NULL.

    Empty strings are kept, so ('', 'Sol') gives ' Sol'.
    """
    return F.concat_ws(" ", _c(street_type), _c(street))


def is_zero_placeholder(code) -> Column:
    """True when the postcode is one or more '0' characters and nothing else; NULL stays NULL."""
    code = _c(code)
    return (F.length(code) > 0) & (F.translate(code, "0", "") == F.lit(""))


def postcode_class(code) -> Column:
    """'null', 'zero' (all-zero placeholder) or 'other'."""
    code = _c(code)
    return F.when(code.isNull(), F.lit("null")).when(is_zero_placeholder(code), F.lit("zero")).otherwise(F.lit("other"))


@F.arrow_udf(StringType())
def folded(names: pa.Array) -> pa.Array:
    """Text without case and accents: canonically decomposed, marks dropped."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")).casefold()
    return pa.array([None if n is None else plain(n) for n in names.to_pylist()], pa.string())


def natural_key(name) -> Column:
    """Sort key comparing digit runs by numeric value and other text by code point.

    Each run becomes one element: digit runs as a zero-padded string of their
    value prefixed by their length (so longer numbers sort later), text runs
    prefixed so that they sort after digits only where plain text would.
    Compare the resulting arrays element by element; ties fall back to the
    plain name.
    """
    name = _c(name)
    runs = F.regexp_extract_all(name, F.lit(r"(\d+|\D+)"), 1)

    def piece(r):
        digits = F.regexp_replace(r, r"^0+(?=\d)", "")
        return F.when(
            r.rlike(r"^\d"),
            F.concat(F.lit("0"), F.lpad(F.length(digits).cast("string"), 6, "0"), digits),
        ).otherwise(F.concat(F.lit("1"), r))

    return F.transform(runs, piece)
