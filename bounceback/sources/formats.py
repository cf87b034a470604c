"""Reader and writer options for lossless round trips in each file format."""

_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved as part of the field.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _ISO_TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": _CSV_OPTIONS,
    "json": {"timestampNTZFormat": _ISO_TIMESTAMP_FORMAT, "ignoreNullFields": "false"},
}

READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    # Disable enforceSchema so a part file with a mismatched header fails instead of being misread.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {
        "timestampNTZFormat": _ISO_TIMESTAMP_FORMAT,
        "primitivesAsString": "true",
        "mode": "FAILFAST",
    },
}

FORMATS = tuple(WRITE_OPTIONS)
