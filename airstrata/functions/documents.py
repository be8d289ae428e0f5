"""Parsing and validation for JSON that has an unknown schema and may be malformed.

Spark's JSON functions stop after the first value and ignore trailing content. To detect this,
the text is wrapped in an array and followed by an end marker, which is the second element only
if the text is exactly one value. A *document* is the variant that holds this array.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.functions import ColumnOrName, to_column, let
from airstrata.functions.clock import ISO_FORMAT
from airstrata.functions.numbers import to_number

# Randomly generated per application so that stored text cannot spoof the marker.
END_MARKER = f"_end_{uuid.uuid4().hex}"

# Options that make `from_json` and the JSON reader reject non-standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
EMPTY_VALUE_PATTERN = (
    r'^\s*+(?:null|false|""|\[\s*+\]|\{\s*+\}|-?0(?:\.0++)?(?:[eE][+-]?\d++)?)\s*+\z'
)

# JSON token patterns. Validation replaces each string with U+0001 and every other value with 0.
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
WHITESPACE_PATTERN = r"[ \t\r\n]"
FLAT_CONTAINER_PATTERN = (
    r"\[(?:[0\x01](?:,[0\x01])*+)?\]|\{(?:\x01:[0\x01](?:,\x01:[0\x01])*+)?\}"
)
MAX_DEPTH = 10_000


def wrap_with_end_marker(text: ColumnOrName) -> Column:
    """Wrap `text` in a JSON array, followed by the end marker."""
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARKER}":true}}]'))


def parse_document(text: ColumnOrName) -> Column:
    """Parse text into a document. Check the result with `is_valid` before using it."""
    return F.try_parse_json(wrap_with_end_marker(text))


def is_valid(document: ColumnOrName) -> Column:
    """Check whether the document was parsed from exactly one JSON value. Never returns null."""
    return F.try_variant_get(document, f"$[1].{END_MARKER}", "variant").isNotNull()


def extract_value(
    document: ColumnOrName, path: str, data_type: str = "string"
) -> Column:
    """Extract the value at a path like `weather[0].description`. An empty path selects the root.

    Returns null if a path segment is missing or has the wrong type. When extracting as a string,
    JSON strings are unquoted, JSON null becomes null, and other values are returned as JSON text.
    """
    return F.try_variant_get(document, f"$[0].{path}" if path else "$[0]", data_type)


def extract_json(document: ColumnOrName, path: str) -> Column:
    """Extract the JSON text at a path. JSON null gives the string `null`; a missing key, null."""
    return F.to_json(extract_value(document, path, "variant"))


def is_json(text: ColumnOrName) -> Column:
    """Check whether text is exactly one JSON value, regardless of session config. Never null."""
    return F.when(is_valid(parse_document(text)), True).otherwise(
        matches_json_grammar(text)
    )


def matches_json_grammar(text: ColumnOrName) -> Column:
    """Validate like `is_json` using only regexes, which is slower but avoids Spark's parser limits.

    Spark's parser rejects strings over 20 million characters and nesting beyond 1,000 levels. This
    collapses the innermost arrays and objects until one value remains or nothing changes. Valid
    nesting beyond `MAX_DEPTH` raises an error.
    """

    def collapse_containers(acc: Column, _: Column) -> Column:
        next_acc = F.array(
            F.regexp_replace(acc[0], FLAT_CONTAINER_PATTERN, "0"), acc[0]
        )
        return F.when(acc[0] == acc[1], acc).otherwise(next_acc)

    def check_result(acc: Column) -> Column:
        depth_error = F.raise_error(f"JSON is nested deeper than {MAX_DEPTH} levels.")
        is_single_value = F.when(acc[0].isin("0", "\x01"), True)
        return is_single_value.when(acc[0] == acc[1], False).otherwise(depth_error)

    def validate_structure(tokens: Column) -> Column:
        depth = F.least(F.regexp_count(tokens, F.lit(r"[\]}]")), F.lit(MAX_DEPTH))
        initial = F.array(tokens, F.lit(""))
        return F.aggregate(
            F.sequence(F.lit(0), depth), initial, collapse_containers, check_result
        )

    tokens = F.regexp_replace(
        F.regexp_replace(text, STRING_PATTERN, "\x01"), SCALAR_PATTERN, "0"
    )
    is_well_formed = let(
        F.regexp_replace(tokens, f"{WHITESPACE_PATTERN}++", ""), validate_structure
    )
    return F.when(~to_column(text).contains("\x01"), is_well_formed).otherwise(False)


def split_json_array(text: ColumnOrName) -> Column:
    """Split a JSON array into the raw text of its elements, removing line breaks and indentation.

    Returns null unless the text is exactly one array. The body is split after every bracket and
    regrouped where brackets balance. Each segment holds any scalars, then at most one container.
    """

    def extract_elements(chunks: Column) -> Column:
        def find_chunks_ending_in(bracket: str, brace: str) -> Column:
            indices = F.sequence(F.lit(0), F.size(chunks) - 1)
            return F.filter(
                indices,
                lambda i: chunks[i].endswith(bracket) | chunks[i].endswith(brace),
            )

        def find_segment_ends(opens: Column) -> Column:
            closes = find_chunks_ending_in("]", "}")
            ends = F.filter(
                closes, lambda i, n: F.coalesce(F.get(opens, n + 1) > i, F.lit(True))
            )
            return F.concat(F.array(F.lit(-1)), ends, F.array(F.size(chunks) - 1))

        def split_segment(prev_end: Column, end: Column) -> Column:
            segment = F.array_join(
                F.slice(chunks, prev_end + 2, F.coalesce(end - prev_end, F.lit(0))), ""
            )
            return F.regexp_extract_all(
                segment, F.lit(rf"(?s)[\[{{].*|{STRING_PATTERN}|{SCALAR_PATTERN}"), 0
            )

        ends = let(find_chunks_ending_in("[", "{"), find_segment_ends)
        return F.flatten(
            let(ends, lambda e: F.zip_with(e, F.slice(e, 2, F.size(e)), split_segment))
        )

    body = F.regexp_extract(
        F.regexp_replace(text, rf"[\r\n]{WHITESPACE_PATTERN}*+", ""), r"(?s)\[(.*)\]", 1
    )
    chunks = F.regexp_extract_all(
        body, F.lit(rf'(?:[^\[\]{{}}"]++|{STRING_PATTERN})*+.?'), 0
    )
    return F.when(
        to_column(text).rlike(rf"^{WHITESPACE_PATTERN}*+\[") & is_json(text),
        let(chunks, extract_elements),
    )


def json_number(variant: ColumnOrName) -> Column:
    """Convert a finite JSON number to a double. Other values, even numeric strings, become null."""
    return to_number(F.to_json(variant))


def json_type(json_text: ColumnOrName) -> Column:
    """Return `object`, `array`, `string`, `number`, `boolean` or `null` for valid, trimmed JSON."""
    first_char = F.substring(json_text, 1, 1)
    type_map = F.create_map(
        *(F.lit(x) for pair in JSON_TYPE_BY_FIRST_CHAR.items() for x in pair)
    )
    return F.when(
        first_char.isNotNull(), F.coalesce(type_map[first_char], F.lit("number"))
    )


def is_empty_value(json_text: ColumnOrName) -> Column:
    """Check whether valid JSON is null, false, zero or an empty string, array or object."""
    return to_column(json_text).rlike(EMPTY_VALUE_PATTERN)


def json_object(fields: Column, **raw_fields: ColumnOrName) -> Column:
    """Serialize the struct `fields` as one JSON line, appending the valid JSON in `raw_fields`.

    Raw values are inserted without re-serializing to preserve the original text. Line breaks are
    safe to remove because valid JSON only has them between tokens.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT}
    parts = [F.regexp_replace(F.to_json(fields, options), r"\}\z", "")]
    for name, text in raw_fields.items():
        single_line = F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))
        parts += [F.lit(f',"{name}":'), F.btrim(single_line, F.lit(" \t"))]
    return F.concat(*parts, F.lit("}"))


def split_json_object(line: ColumnOrName, schema: StructType, raw_field: str) -> Column:
    """Parse a `json_object` line that has one raw field, preserving that field's stored text."""
    key = f',"{raw_field}":'

    def with_raw_field(prefix: Column, parsed: Column) -> Column:
        line_bytes = to_column(line).cast("binary")
        start = F.octet_length(prefix) + len(key) + 1
        raw_value = F.substr(line_bytes, start, F.length(line_bytes) - start)
        return parsed.withField(raw_field, raw_value.cast("string"))

    def parse_fields(prefix: Column) -> Column:
        return let(
            F.from_json(F.concat(prefix, F.lit("}")), schema),
            lambda p: with_raw_field(prefix, p),
        )

    return let(F.substring_index(line, key, 1), parse_fields)
