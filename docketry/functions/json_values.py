"""Strict JSON parsing and type checks on top of `from_json` and VARIANT.

These functions take and return SQL expression strings. They are applied to every field of a record, and Spark parses
one long expression far faster than it assembles the same tree from hundreds of Column calls.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql.types import ArrayType, DataType, StructType

from docketry.functions.values import literal
from docketry.schema import RECORD_FIELDS

# Randomly generated per process, so it can't collide with document content.
_SENTINEL = f"fence_{uuid4().hex}"

_NO_LIMIT = 2**31 - 1
# VARIANTs are built recursively, so nesting depth must be capped. Spark's key length limit is not configurable.
_MAX_VARIANT_DEPTH = 256
_MAX_KEY_BYTES = 10_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
# Matches a string (with its colon if it is a key), a bracket or comma, or the text between those tokens.
_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[\[\]{{}},]|[^"\[\]{{}},]++'
_DEPTH_CHANGE = (
    "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
)

# Captures plain text, valid surrogate pairs and other escapes up to the next unpaired surrogate escape.
_LONE_SURROGATE_PATTERN = (
    r"(?is)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+)\\ud[0-9a-f]{3}"
)


def decode_json_text(content: str, strict_utf8: bool = False) -> str:
    """Decode a file's bytes as UTF-8. Invalid bytes become U+FFFD, or make the result NULL if `strict_utf8` is set.

    Unpaired surrogate escapes also become U+FFFD, because one inside a key would corrupt a VARIANT.
    """
    raw = f"CAST({content} AS STRING)"
    text = f"{'try_validate_utf8' if strict_utf8 else 'make_valid_utf8'}({raw})"
    has_surrogates = rf"contains({raw}, r'\u') AND (contains({raw}, r'\ud') OR contains({raw}, r'\uD'))"
    return rf"if({has_surrogates}, regexp_replace({text}, r'{_LONE_SURROGATE_PATTERN}', r'$1\\ufffd'), {text})"


def may_contain_words(content: str, words: Sequence[str]) -> str:
    """Build a cheap prefilter that is false only if none of `words` can occur as a string in a file's JSON.

    A word of letters, digits and hyphens appears either verbatim or with at least one Unicode-escaped character.
    Each pattern is matched separately, because a search for a literal can skip ahead through the text.
    """
    if not all(re.fullmatch("[A-Za-z0-9-]+", word) for word in words):
        return "true"
    escapes = {rf"\\u{ord(character) >> 4:03}" for word in words for character in word}
    return " OR ".join(
        f"CAST({content} AS STRING) RLIKE r'{pattern}'"
        for pattern in [*words, *sorted(escapes)]
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_value(
    text: str, value_type: str, sentinel_check: str, max_depth: int
) -> str:
    """Parse `text` as exactly one JSON value, or return NULL.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed as
    the first element of an array, followed by a sentinel. If the sentinel is parsed as the second element, there
    was no trailing content. This takes only one parse per document.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    options = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{max_depth}',
        'columnNameOfCorruptRecord', 'malformed')"""
    parsed = f"from_json({wrapped}, '{_SENTINEL} ARRAY<{value_type}>, malformed STRING', {options})"
    has_sentinel = sentinel_check.format(f"get(parsed.{_SENTINEL}, 1)")
    return _let(
        "parsed",
        parsed,
        f"if(parsed.malformed IS NULL AND {has_sentinel}, get(parsed.{_SENTINEL}, 0), NULL)",
    )


def _tokenize(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"


def _extract_key(source: str) -> str:
    """Extract and decode the first JSON string in `source`."""
    return f"CAST(try_parse_json(regexp_extract({source}, r'(?s){_STRING_PATTERN}', 0)) AS STRING)"


_IS_LONG_KEY = f"""octet_length(token) > {_MAX_KEY_BYTES} AND startswith(token, '"') AND endswith(token, ':')"""
_KEY_PLACEHOLDER = f"'{_SENTINEL}' || sha2({_extract_key('token')}, 256)"


def _fit_to_parser_limits(text: str) -> str:
    """Rewrite a strict JSON object to fit the parser's depth and key length limits; return NULL for other input.

    Long keys are replaced with placeholders. The syntax is then validated by a parse that decodes nothing and so needs
    no depth limit. Finally, containers at the maximum depth are emptied, which preserves their ancestors' types.
    """
    shortened = f"""if({_IS_LONG_KEY}, coalesce('"' || {_KEY_PLACEHOLDER} || '":', token), token)"""
    parsed = _parse_single_value(
        "array_join(tokens, '')",
        f"STRUCT<{_SENTINEL}: BOOLEAN>",
        f"{{}}.{_SENTINEL}",
        _NO_LIMIT,
    )
    within_limit = f"seen.depth + least({_DEPTH_CHANGE}, 0) < {_MAX_VARIANT_DEPTH - 2}"
    pruned = f"""aggregate(tokens, named_struct('depth', 0, 'text', ''), (seen, token) -> named_struct(
        'depth', seen.depth + {_DEPTH_CHANGE}, 'text', if({within_limit}, seen.text || token, seen.text))).text"""
    return _let(
        "tokens",
        f"transform({_tokenize(text)}, token -> {shortened})",
        f"if({parsed} IS NULL, NULL, {pruned})",
    )


def _parse_document(text: str, value_type: str, sentinel_check: str) -> str:
    """Parse a document, retrying with rewritten text only if a parser limit may have caused the failure."""
    may_be_valid = rf"octet_length(source) > {_MAX_VARIANT_DEPTH} AND endswith(btrim(source, ' \t\r\n'), '}}')"
    attempt_text = f"CASE WHEN look = 1 THEN source WHEN {may_be_valid} THEN {_fit_to_parser_limits('source')} END"
    parsed = _parse_single_value(
        attempt_text, value_type, sentinel_check, _MAX_VARIANT_DEPTH
    )
    with_retry = f"aggregate(array(1, 2), CAST(NULL AS {value_type}), (found, look) -> coalesce(found, {parsed}))"
    return _let("source", text, with_retry)


def parse_record_fields(text: str) -> str:
    """Return a struct with one VARIANT per record field, or NULL unless `text` is a single strict JSON object.

    Other fields are checked for syntax but never decoded.
    """
    fields = ", ".join(f"{name}: VARIANT" for name in RECORD_FIELDS)
    return _parse_document(
        text, f"STRUCT<{fields}, {_SENTINEL}: BOOLEAN>", f"{{}}.{_SENTINEL}"
    )


def parse_all_fields(text: str) -> str:
    """Return a map of top-level keys to VARIANT values, or NULL unless `text` is a single strict JSON object."""
    fields = _as_map(
        _parse_document(
            text, "VARIANT", f"try_variant_get({{}}, '$.{_SENTINEL}', 'BOOLEAN')"
        )
    )
    original_key = _extract_key(
        f"filter({_tokenize(text)}, token -> {_IS_LONG_KEY} AND {_KEY_PLACEHOLDER} = name)[0]"
    )
    return f"transform_keys({fields}, (name, value) -> if(startswith(name, '{_SENTINEL}'), {original_key}, name))"


def drop_json_fields(text: str, names: Sequence[str]) -> str:
    """Drop the top-level fields `names` from the text of a valid JSON object, preserving the others verbatim."""
    is_delimiter = (
        "seen.depth = 1 AND token IN (',', '}') OR seen.depth = 0 AND token = '{'"
    )
    delimiter_positions = f"""aggregate(tokens, named_struct('place', 1, 'depth', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (seen, token) -> named_struct('place', seen.place + 1, 'depth', seen.depth + {_DEPTH_CHANGE},
            'cuts', if({is_delimiter}, concat(seen.cuts, array(seen.place)), seen.cuts))).cuts"""
    extract_member = (
        "(cut, n) -> array_join(slice(tokens, cuts[n] + 1, cut - cuts[n] - 1), '')"
    )
    member_texts = f"transform(slice(cuts, 2, size(cuts)), {extract_member})"
    members = _let(
        "tokens", _tokenize(text), _let("cuts", delimiter_positions, member_texts)
    )
    keys_to_drop = f"CAST(array({', '.join(map(literal, names))}) AS ARRAY<STRING>)"
    retained_members = f"filter({members}, member -> NOT array_contains({keys_to_drop}, {_extract_key('member')}))"
    return f"concat('{{', array_join({retained_members}, ','), '}}')"


def _as_map(value: str) -> str:
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def string_value(value: str) -> str:
    """Return a VARIANT's value if it is a JSON string, else NULL. A plain cast would also stringify numbers."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def json_type(value: str) -> str:
    """Return the JSON type of a VARIANT: string, number, boolean, array, object or null."""
    return f"""element_at(
        map('STRING', 'string', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number',
            'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object', 'VOID', 'null'),
        substring_index(substring_index(schema_of_variant({value}), '<', 1), '(', 1))"""


def _variant_signature(expected: DataType) -> str:
    """Return the `schema_of_variant` output for a value that matches the expected type exactly."""
    if isinstance(expected, ArrayType):
        return f"ARRAY<{_variant_signature(expected.elementType)}>"
    if isinstance(expected, StructType):
        fields = (
            f"{name}: {_variant_signature(expected[name].dataType)}"
            for name in sorted(expected.names)
        )
        return f"OBJECT<{', '.join(fields)}>"
    return "STRING"


def violates_type(value: str, expected: DataType) -> str:
    """Check whether a VARIANT, or any nested element or known field, is non-null and of the wrong type.

    Most values pass on their signature alone. Only containers with a different signature are checked recursively.
    """
    signature_differs = f"{value} IS NOT NULL AND schema_of_variant({value}) != '{_variant_signature(expected)}'"
    conditions = [signature_differs, f"NOT is_variant_null({value})"]
    # `exists` returns NULL if the value isn't the expected container type, which also counts as a violation.
    if isinstance(expected, ArrayType):
        item_invalid = violates_type("item", expected.elementType)
        conditions.append(
            f"exists(try_cast({value} AS ARRAY<VARIANT>), item -> {item_invalid}) IS NOT FALSE"
        )
    elif isinstance(expected, StructType):
        cases = " ".join(
            f"WHEN '{f.name}' THEN {violates_type('member.value', f.dataType)}"
            for f in expected
        )
        member_invalid = f"CASE member.key {cases} ELSE false END"
        conditions.append(
            f"exists(map_entries({_as_map(value)}), member -> {member_invalid}) IS NOT FALSE"
        )
    return f"({' AND '.join(conditions)})"
