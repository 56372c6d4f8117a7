"""Column expressions: every function takes and returns ``Column`` objects.

They compile to built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from starload.functions.text import (
    WHITESPACE_CLASS, as_text, blank_to_null, channel_label, clean_text,
    date_shape, format_timestamp, full_name, has_iso_date_prefix,
    normalize_guid, record_id, strip_whitespace,
)
from starload.functions.convert import to_bigint, to_timestamp_ntz
