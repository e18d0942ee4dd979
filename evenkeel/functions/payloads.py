"""Parsing of JSON responses with varying schemas, using Spark's variant type.

Spark's parser rejects more than 1,000 levels of nesting. A document that deep is split into
shallower *parts*: a deeply nested array or object is extracted and replaced with a reference to
it. The document is valid if all its parts are.
"""

from evenkeel.functions import let

# Captures everything up to the next unquoted number, then that number. Skips over string literals.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# A cheap pre-check that lets most payloads skip the pattern above.
_MAY_HAVE_BARE_NUMBER = r":\s*+[-0-9]"
_THROUGH_NEXT_BRACKET = r'(?s)(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?)*+.?'
_MAX_PART_DEPTH = 200

JSON_OBJECT_TYPE = "MAP<STRING, VARIANT>"


def parse_json_object(text: str) -> str:
    """Parse ``text`` into a map of its members; null unless it is exactly one valid JSON object."""
    return let("parts", parse_json_parts(text), get_root_members("parts"))


def parse_json_parts(text: str) -> str:
    """Parse ``text`` into an array of parts, root last; a part is null unless it is exactly one valid value.

    Unquoted numbers are quoted first to preserve their formatting: the parser would turn ``42.0``
    into the integer 42. The parser also ignores trailing content after the first value, so each part
    is wrapped in an array whose second element must be a sentinel: the part's own MD5 hash, which
    the part cannot contain.
    """
    is_too_deep = f"""octet_length({text}) > {8 * _MAX_PART_DEPTH} AND {depth_upper_bound(text)} > {4 * _MAX_PART_DEPTH}
        AND try_parse_json(concat('[', {text}, ']')) IS NULL"""
    quoted = f"""IF(part RLIKE r'{_MAY_HAVE_BARE_NUMBER}', regexp_replace(part, r'{_BARE_NUMBER}', '$1"$2"'), part)"""
    wrapped = f"""try_parse_json(concat('[', {quoted}, ',"', mark, '"]'))"""
    validated = let(
        "framed",
        wrapped,
        "IF(try_variant_get(framed, '$[1]', 'string') = mark, framed, NULL)",
    )
    parts = f"IF({is_too_deep}, {_split_json_parts(text)}, array({text}))"
    return f"transform({parts}, part -> {let('mark', 'md5(part)', validated)})"


def get_root_members(parts: str) -> str:
    """Return the root members of a ``parse_json_parts`` result, or null if it is not a valid object."""
    root = f"try_variant_get(element_at({parts}, -1), '$[0]', '{JSON_OBJECT_TYPE}')"
    return f"IF(forall({parts}, part -> part IS NOT NULL), {root}, NULL)"


def reference_key(text: str) -> str:
    """Return the key of the single-member placeholder objects that reference parts of ``text``."""
    return f"md5({text})"


def resolve_reference(value: str, parts: str, key: str) -> str:
    """Return the part that the variant ``value`` references under its ``reference_key``, else ``value``."""
    part_index = f"try_variant_get({value}, concat('$.', {key}), 'int')"
    return f"coalesce(IF(size({parts}) > 1, variant_get(get({parts}, {part_index}), '$[0]'), NULL), {value})"


def depth_upper_bound(text: str) -> str:
    """Return an upper bound on the nesting depth of ``text``: its number of opening brackets."""
    return f"(octet_length({text}) - octet_length(replace(replace({text}, '['), '{{')))"


def get_member_text(members: str, name: str) -> str:
    """Return one member of a ``parse_json_object`` result as a string; null if absent or JSON null."""
    return f"try_cast({members}['{name}'] AS STRING)"


def get_member_records(members: str, name: str, fields: tuple[str, ...]) -> str:
    """Return a member holding an array of records, or a single record, as an array of string structs.

    Any other value gives an empty array, and an array element that is not an object becomes null.
    """
    value = f"{members}['{name}']"
    record_type = "STRUCT<" + ", ".join(f"{field}: STRING" for field in fields) + ">"
    return (
        f"IF(size(try_cast({value} AS {JSON_OBJECT_TYPE})) > 0, array(try_cast({value} AS {record_type})), "
        f"coalesce(try_cast({value} AS ARRAY<{record_type}>), array()))"
    )


def _split_json_parts(text: str) -> str:
    """Split ``text`` into parts in one pass over its brackets, keeping unfinished outer parts on a stack."""

    def state_struct(
        depth: str,
        current: str,
        stack: str = "cut.waiting",
        completed: str = "cut.done",
    ) -> str:
        return f"named_struct('depth', {depth}, 'head', {current}, 'waiting', {stack}, 'done', {completed})"

    is_opening = "right(stretch, 1) IN ('[', '{')"
    is_closing = "right(stretch, 1) IN (']', '}')"
    push_part = state_struct(
        "cut.depth + 1",
        "right(stretch, 1)",
        "array_append(cut.waiting, concat(cut.head, left(stretch, length(stretch) - 1)))",
    )
    pop_part = state_struct(
        "cut.depth - 1",
        f"""concat(element_at(cut.waiting, -1), '{{"', {reference_key(text)}, '":"', size(cut.done), '"}}')""",
        "slice(cut.waiting, 1, size(cut.waiting) - 1)",
        "array_append(cut.done, concat(cut.head, stretch))",
    )
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    return f"""aggregate(
        regexp_extract_all({text}, r'{_THROUGH_NEXT_BRACKET}', 0), {state_struct("0", "''", empty_array, empty_array)},
        (cut, stretch) -> CASE
            WHEN {is_opening} AND cut.depth = (size(cut.waiting) + 1) * {_MAX_PART_DEPTH} THEN {push_part}
            WHEN {is_closing} AND cut.depth > 1 AND cut.depth = size(cut.waiting) * {_MAX_PART_DEPTH} + 1 THEN {pop_part}
            ELSE {state_struct(f"cut.depth + int({is_opening}) - int({is_closing})", "concat(cut.head, stretch)")} END,
        cut -> concat(cut.done, cut.waiting, array(cut.head)))"""
