"""Reading JSON log records as text fields.

App log records arrive as one JSON object per message.  Every field is read
as text: strings as they are, numbers as their digits, nested values as JSON
text, null or absent as null.  A parse that leaves the corrupt-record column
set, or input that is not an object, marks the message as unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of the two log record kinds: launches (startup) and user actions (event).
LOG_KEYS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs", "evid", "pgid", "npgid", "itemid", "dt"]
STARTUP_ONLY_KEYS = ["ch", "vs"]
EVENT_ONLY_KEYS = ["evid", "pgid", "npgid", "itemid"]

CORRUPT_FIELD = "_corrupt"
# The first and the last millisecond that have a four-digit year.
FIRST_MILLIS = -62_135_596_800_000
LAST_MILLIS = 253_402_300_799_999

LOG_RECORD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in LOG_KEYS] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parse_object(value: Column, schema: T.StructType = LOG_RECORD_SCHEMA) -> Column:
    """Parse ``value`` with ``schema`` (whose last field collects corrupt input)."""
    return F.from_json(value, schema, _PARSE_OPTIONS)


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one well-formed JSON object and nothing else; one that repeats a key is not."""
    # The parser stops at the end of the first value.  A number that the text can't know of, found behind it, shows that nothing else stood there.
    mark = F.xxhash64(value)
    followed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark, F.lit("]"))), "$[1]", "bigint")
    return F.coalesce(value.rlike(r"^\s*\{") & (followed == mark), F.lit(False))


def integer_millis(text: Column) -> Column:
    """Epoch milliseconds from a JSON number or digit string, else null; so is a time outside the years 1 to 9999."""
    millis = text.try_cast("bigint")
    return F.when(text.rlike(r"^-?[0-9]+\z") & millis.between(FIRST_MILLIS, LAST_MILLIS), millis)
