"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName

# Unicode whitespace, plus the four ASCII separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN_COUNTRY = "Unknown"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, unlike the per-word `initcap`."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def country_or_unknown(country: ColumnOrName) -> Column:
    """Replace a null country with `UNKNOWN_COUNTRY`. Blank strings are left unchanged."""
    return F.coalesce(country, F.lit(UNKNOWN_COUNTRY))
