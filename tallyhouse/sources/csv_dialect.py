"""CSV options for inputs and exports: a header row, quotes escaped by doubling, and nulls as unquoted empty fields."""

import uuid

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": True,
    # By default a quoted "" is read as null. A random sentinel prevents that, while unquoted empty fields stay null.
    "nullValue": uuid.uuid4().hex,
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Fail if the header order differs from the schema or a value cannot be parsed as its declared type.
    "enforceSchema": False,
    "mode": "FAILFAST",
}
