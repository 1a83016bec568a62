"""JSON order objects: splitting delivered text into objects and classifying them.

Delivered stream files hold JSON objects back to back, with or without line
breaks. Splitting and classification run as JVM regular expressions; objects
nested deeper than the bounded pattern are scanned token by token with a
higher-order function, still inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import JSON_SPACE, as_column

# A JSON string, escapes included (Java regex, possessive so it never backtracks).
_STRING = r'"(?:[^"\\]++|\\[\s\S])*+"'

# A flat object: no object or array outside strings.
FLAT_OBJECT = r"\{(?:[^{}\[\]" + '"' + r"]++|" + _STRING + r")*+\}"


def nested_object_pattern(depth: int) -> str:
    """An object whose braces nest at most `depth` levels, strings respected."""
    pattern = r'\{(?:[^{}"]++|' + _STRING + r")*+\}"
    for _ in range(depth - 1):
        pattern = r'\{(?:[^{}"]++|' + _STRING + "|" + pattern + r")*+\}"
    return pattern


# Deeper objects are split by the token scan.
NESTING_DEPTH = 32
OBJECT = nested_object_pattern(NESTING_DEPTH)

# What a body holds at its top level: objects, the rest of the text from a brace that the pattern cannot close, and other text.
PIECE = OBJECT + r"|\{[\s\S]*+|[^{]++"

_WS = "[" + JSON_SPACE.replace("\t", r"\t").replace("\n", r"\n").replace("\r", r"\r") + "]*"

# Order fields carried by the stream, in event order.
ORDER_FIELDS = (
    "order_id", "customer_id", "name", "item", "category", "amount", "city",
    "payment_method", "timestamp", "store_id", "restaurant",
)


def non_space_length(c: Column) -> Column:
    """Characters that are not JSON white space."""
    return F.length(F.translate(c, JSON_SPACE, ""))


def _open_braces(text: Column) -> Column:
    """For text that begins with a brace: 0 if only its last brace closes the first one, below 0 if an earlier one
    does, above 0 if none does."""
    braces = F.regexp_replace(text, _STRING + r'|"[\s\S]*+|[^{}"]++', "")
    return F.aggregate(F.split(F.substring(braces, 2, 2**31 - 1), ""), F.lit(1),
                       lambda d, c: F.when(c == "", d).when(d <= 0, -1).when(c == "{", d + 1).otherwise(d - 1))


def split_objects(body: str | Column) -> Column:
    """Top-level JSON objects of a text in order, as an array of (record, complete): by brace matching, where braces
    inside strings do not count. A cut-off last object, and other text up to the next object, are incomplete pieces;
    white space between pieces is left out. Null text gives null.

    The pattern passes over the text once. Only text that holds an object nested deeper than NESTING_DEPTH goes on to
    the token scan, from that object on."""
    found = F.regexp_extract_all(as_column(body), F.lit(PIECE), 0)
    last = F.try_element_at(found, F.lit(-1))
    left = last.startswith("{") & ~last.rlike("^" + OBJECT + "$")
    piece = lambda record, complete: F.struct(record.alias("record"), complete.alias("complete"))
    trimmed = F.filter(F.transform(found, lambda p: F.ltrim(p, F.lit(JSON_SPACE))), lambda p: p != "")
    whole = F.transform(trimmed, lambda p: piece(p, p.startswith("{")))
    before = F.slice(whole, F.lit(1), F.size(whole) - 1)
    return (F.when(~F.coalesce(left, F.lit(False)), whole)
            .when(_open_braces(last) <= 0, F.concat(before, scan_pieces(last)))
            .otherwise(F.concat(before, F.array(piece(last, F.lit(False))))))


# Tokens of JSON text, together covering every character: an escape pair, a
# lone backslash at the end, a run of ordinary characters, or one quote or brace.
TOKEN = r'\\[\s\S]|\\|[^{}"\\]++|["{}]'

_PIECES = "array<struct<s:int,e:int,complete:boolean>>"


def _piece(s: Column, e: Column, complete: bool) -> Column:
    return F.struct(s.alias("s"), e.alias("e"), F.lit(complete).alias("complete"))


def _state(depth, pos, start, stray, in_str, pieces) -> Column:
    return F.struct(depth.alias("depth"), pos.alias("pos"), start.alias("start"), stray.alias("stray"),
                    in_str.alias("in_str"), pieces.alias("pieces"))


def _step(state: Column, tok: Column) -> Column:
    """One token of the scan. Outside objects every character is plain text and
    a '{' opens an object; inside an object, quotes open and close strings
    (escape pairs never close one) and braces outside strings change the
    depth. Pieces are character offsets, end exclusive."""
    depth, pos, start, stray, in_str, pieces = (
        state[f] for f in ("depth", "pos", "start", "stray", "in_str", "pieces"))
    n = F.length(tok)
    after = pos + n
    escaped = (n == 2) & tok.startswith("\\")
    ch = F.when(escaped, F.substring(tok, 2, 1)).otherwise(tok)
    no = F.lit(False)

    # Outside objects: '{' (alone, or after a backslash) opens an object; all else is stray text.
    brace_at = F.when(escaped, pos + 1).otherwise(pos)
    stray_start = F.when(stray >= 0, stray).otherwise(pos)
    stray_end_closed = F.when(escaped, F.concat(pieces, F.array(_piece(stray_start, brace_at, False))))
    closed = F.coalesce(stray_end_closed,
                        F.when(stray >= 0, F.concat(pieces, F.array(_piece(stray, pos, False)))).otherwise(pieces))
    lead = n - F.length(F.ltrim(tok, F.lit(JSON_SPACE)))
    top = F.when(ch == "{", _state(F.lit(1), after, brace_at, F.lit(-1), no, closed)).otherwise(
        _state(depth, after, start, F.when((stray < 0) & (lead < n), pos + lead).otherwise(stray), no, pieces))

    # Inside an object.
    in_string = _state(depth, after, start, stray, ~(tok == '"'), pieces)
    delta = F.when(ch == "{", 1).when(ch == "}", -1).otherwise(0)
    done = (ch == "}") & (depth == 1)
    code = _state(depth + delta, after, F.when(done, F.lit(-1)).otherwise(start), stray, ch == '"',
                  F.when(done, F.concat(pieces, F.array(_piece(start, after, True)))).otherwise(pieces))
    return F.when(depth == 0, top).when(in_str, in_string).otherwise(code)


def _finish(state: Column) -> Column:
    """Closes a cut-off object or trailing stray text at the end of the text."""
    pos, pieces = state["pos"], state["pieces"]
    return (F.when(state["depth"] > 0, F.concat(pieces, F.array(_piece(state["start"], pos, False))))
            .when(state["stray"] >= 0, F.concat(pieces, F.array(_piece(state["stray"], pos, False))))
            .otherwise(pieces))


def scan_pieces(text: str | Column) -> Column:
    """Exact split of text into top-level JSON objects by brace matching (braces
    inside strings do not count): an array of (record, complete) with complete
    objects, a cut-off last object, and any other non-space text as one
    incomplete piece running to the next object or the end. Null text gives
    null; empty or blank text an empty array."""
    t = as_column(text)
    init = _state(F.lit(0), F.lit(0), F.lit(-1), F.lit(-1), F.lit(False), F.array().cast(_PIECES))
    spans = F.aggregate(F.regexp_extract_all(t, F.lit(TOKEN), 0), init, _step, _finish)
    return F.transform(spans, lambda p: F.struct(
        F.substring(t, p["s"] + 1, p["e"] - p["s"]).alias("record"), p["complete"].alias("complete")))


def shape(data: str | Column) -> Column:
    """'flat' for one complete object without object or array members, 'nested' for any other complete object, else
    'unparseable'. White space may surround the object."""
    d = as_column(data)
    whole = lambda pattern: d.rlike("^" + _WS + pattern + _WS + "$")
    # The parser takes text after an object; what the patterns leave over is either that or nested too deep for them.
    one = d.rlike(r"\}" + _WS + "$") & (_open_braces(F.ltrim(d, F.lit(JSON_SPACE))) == 0)
    return (F.when(F.try_parse_json(d).isNull() | ~d.rlike("^" + _WS + r"\{") | d.isNull(), "unparseable")
            .when(whole(FLAT_OBJECT), "flat")
            .when(whole(OBJECT) | one, "nested")
            .otherwise("unparseable"))


# A number that is a member of the outermost object, after all that lies between it and the one before. Members that
# are objects or arrays are passed over whole.
_INNER = r'[{\[](?:[^{}\[\]"]++|' + _STRING + r")*+[}\]]"
for _ in range(NESTING_DEPTH - 1):
    _INNER = r'[{\[](?:[^{}\[\]"]++|' + _STRING + "|" + _INNER + r")*+[}\]]"
_NUMBER_MEMBER = (r'\G((?:^\s*+\{)?+(?:[^-0-9"{\[]++|' + _STRING + "|" + _INNER + r")*+)(-?[0-9][-+.0-9eE]*+)")


def members(data: str | Column, fields: tuple[str, ...] = ORDER_FIELDS) -> Column:
    """Top-level members of a JSON object as a struct of text: escapes resolved, JSON null as null. Numbers are put in
    quotes before parsing, which would turn 12.50 into 12.5."""
    quoted = F.regexp_replace(as_column(data), _NUMBER_MEMBER, '$1"$2"')
    return F.from_json(quoted, ", ".join(f"`{f}` string" for f in fields))


def order_id_is_text(data: str | Column) -> Column:
    """True when the object's order_id member is a non-empty JSON string."""
    v = F.try_variant_get(F.try_parse_json(as_column(data)), "$.order_id", "variant")
    return F.coalesce(
        (F.schema_of_variant(v) == "STRING") & (F.variant_get(v, "$", "string") != ""),
        F.lit(False),
    )


# Strict JSON: the parser's extensions are off.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def typed_members(data: str | Column) -> Column:
    """Top-level members of a text that is one complete JSON object, as an array of (field, json_type) with escapes
    resolved; null for any other text. The type is string, number, boolean, object, array or null. Of a name that
    comes twice, the last member counts."""
    d = as_column(data)
    one = (d.rlike("^" + _WS + r"\{") & d.rlike(r"\}" + _WS + "$")
           & (_open_braces(F.ltrim(d, F.lit(JSON_SPACE))) == 0))
    found = F.map_entries(F.from_json(F.when(one, d), "map<string, variant>", _STRICT))
    names = F.transform(found, lambda m: m["key"])
    last = F.filter(found, lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    kind = lambda v: F.lower(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0))
    return F.transform(
        F.when(F.size(F.array_distinct(names)) == F.size(names), found).otherwise(last),
        lambda m: F.struct(m["key"].alias("field"), F.when(m["value"].isNull() | (kind(m["value"]) == "void"), "null")
                           .when(kind(m["value"]).isin("string", "boolean", "object", "array"), kind(m["value"]))
                           .otherwise("number").alias("json_type")))
