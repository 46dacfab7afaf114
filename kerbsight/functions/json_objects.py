"""Strict parsing of selected fields from JSON objects with arbitrary other content."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON tokens (RFC 8259). The last alternative is a catch-all, so invalid characters aren't skipped.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_TOKEN = rf"{_STRING}|{_SCALAR}|[^ \t\n\r]"

# JSON grammar as a pushdown automaton transition table. Each entry maps the top stack symbol and
# the next token (s = string, v = other scalar) to the symbols that replace it, innermost first.
# Stack symbols: V = value; A/O = start of array/object content; a/o = array/object continuation;
# K = key; C = colon.
_GRAMMAR = "Vs= Vv= V[=A V{=O  A]= As=a Av=a A[=Aa A{=Oa  a,=Va a]=  O}= Os=C  Ks=C  C:=Vo  o,=K o}="

# Validates JSON token by token and returns only the requested fields. Non-string values become 0.
_FILTER_MEMBERS_SQL = """
aggregate(
    regexp_extract_all({text}, r'{token}', 0),
    named_struct('expected', 'V', 'name', '', 'kept', ''),
    (state, token) -> named_struct(
        'expected',
        try_element_at(
            str_to_map('{grammar}', ' +', '='),
            left(state.expected, 1) || CASE
                WHEN token LIKE '"_%' THEN 's'
                WHEN length(token) > 1 OR token BETWEEN '0' AND '9' THEN 'v'
                WHEN instr('[]{{}}:,', token) > 0 THEN token
            END
        ) || substr(state.expected, 2),
        'name',
        if(state.expected IN ('O', 'K'), CAST(try_parse_json(token) AS string), state.name),
        'kept',
        if(
            state.expected = 'Vo' AND state.name IN ({names}),
            concat(state.kept, ',"', state.name, '":', if(token LIKE '"%', token, '0')),
            state.kept
        )
    ),
    state -> if(state.expected = '', concat('{{', substr(state.kept, 2), '}}'), NULL)
)
"""


def parse_json_object(column_name: str, field_names: Collection[str]) -> Column:
    """Parse exactly one JSON object into a map covering at least `field_names`, or return null.

    Spark's parser handles most input, but rejects valid objects with very long numbers, keys or
    strings, deep nesting, or duplicate keys in a nested object. Rejected text enclosed in braces
    falls back to validation against the JSON grammar, which has none of these limits.
    """
    text = F.col(column_name)
    quoted_names = ", ".join(f"'{name}'" for name in field_names)
    filtered_json = F.expr(
        _FILTER_MEMBERS_SQL.format(
            text=column_name, token=_TOKEN, grammar=_GRAMMAR, names=quoted_names
        )
    )
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    has_outer_braces = trimmed.startswith("{") & trimmed.endswith("}")
    return F.coalesce(
        _parse_single_value(text),
        F.when(
            has_outer_braces, _extract_members(F.try_parse_json(filtered_json), "$")
        ),
    )


def _parse_single_value(text: Column) -> Column:
    """Parse a JSON object into a map, returning null if it has trailing content.

    Spark's parser ignores anything after the first value. To detect trailing content, wrap the text
    in an array followed by its MD5 digest, and check that the digest is the second element.
    """
    digest = F.md5(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(parsed_array, "$[1]", "string") == digest,
        _extract_members(parsed_array, "$[0]"),
    )


def _extract_members(variant: Column, path: str) -> Column:
    return F.try_variant_get(variant, path, "map<string, variant>")
