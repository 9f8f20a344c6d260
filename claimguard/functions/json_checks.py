"""JSON record checks against a topic contract, as column expressions.

Bodies are parsed once into a VARIANT (``try_parse_json``); field types come
from ``schema_of_variant`` so a JSON null (``VOID``), a number and a string are
told apart without any Python code. The checks: the body is one JSON object,
no field is missing, none is extra, none is JSON null, amounts are numbers and
every other field a string, enum values are exact, and times are ISO-8601.

The per-field checks are generated as one Spark SQL expression, so building
them costs a single call into the JVM however many fields the contracts have.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimguard.functions.times import parse_iso_time_sql
from claimguard.sources.contracts import Contract

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _lit(s: str) -> str:
    """A Spark SQL string literal (raw, so backslashes are kept as written)."""
    assert "'" not in s
    return f"r'{s}'"


def parse_body(text: Column) -> Column:
    """VARIANT of the JSON text; NULL when it is not exactly one JSON value (or repeats a key).

    The parser stops after the first value, so the text is parsed as the first
    of two list elements: anything behind the value then breaks the list or
    moves the closing element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _type_sql(doc: str, name: str) -> str:
    return f"schema_of_variant(try_variant_get({doc}, '$.{name}', 'variant'))"


def _is_number_sql(t: str) -> str:
    types = ", ".join(f"'{x}'" for x in NUMBER_TYPES)
    return f"({t} IN ({types}) OR startswith({t}, 'DECIMAL'))"


def _value_sql(doc: str, contract: Contract, name: str) -> str:
    t = _type_sql(doc, name)
    if name in contract.numbers:
        return f"CASE WHEN {_is_number_sql(t)} THEN try_variant_get({doc}, '$.{name}', 'double') END"
    return f"CASE WHEN {t} = 'STRING' THEN try_variant_get({doc}, '$.{name}', 'string') END"


def typed_payload_sql(doc: str, contract: Contract) -> str:
    parts = ", ".join(f"'{f}', {_value_sql(doc, contract, f)}" for f in contract.fields)
    return f"named_struct({parts})"


def typed_payload(doc_col: str, contract: Contract) -> Column:
    """Struct of the contract's fields in order, typed, NULL where absent or mistyped.

    ``doc_col`` names a column holding the parsed VARIANT.
    """
    return F.expr(typed_payload_sql(f"`{doc_col}`", contract))


def violations_sql(text: str, doc: str, contract: Contract) -> str:
    """SQL array of broken rules of an object body against ``contract``."""
    keys = f"json_object_keys({text})"
    expected = "array(" + ", ".join(f"'{f}'" for f in contract.fields) + ")"
    extra = f"array_except({keys}, {expected})"
    reasons = [f"CASE WHEN size({extra}) > 0 THEN concat('extra field: ', array_join({extra}, ',')) END"]
    for f in contract.fields:
        t = _type_sql(doc, f)
        type_ok = _is_number_sql(t) if f in contract.numbers else f"{t} = 'STRING'"
        value = f"try_variant_get({doc}, '$.{f}', 'string')"
        branches = [
            f"WHEN NOT array_contains({keys}, '{f}') THEN 'missing field: {f}'",
            f"WHEN {t} = 'VOID' THEN 'null field: {f}'",
            f"WHEN NOT ({type_ok}) THEN 'wrong type: {f}'",
        ]
        if f in contract.enums:
            allowed = ", ".join(f"'{x}'" for x in contract.enums[f])
            branches.append(f"WHEN NOT ({value} IN ({allowed})) THEN 'value not allowed: {f}'")
        if f in contract.times:
            branches.append(f"WHEN {parse_iso_time_sql(value)} IS NULL THEN 'not a date-time: {f}'")
        reasons.append("CASE " + " ".join(branches) + " END")
    return "array_compact(array(" + ", ".join(reasons) + "))"


def contract_reason(
    topic_col: str, text_col: str, doc_col: str, contracts: Iterable[Contract]
) -> Column:
    """NULL when the body is one JSON object meeting its topic's contract, else a reason.

    Arguments name columns: the topic, the JSON text (blanks around it allowed)
    and its parsed VARIANT. An unknown topic is a reject.
    """
    contracts = list(contracts)
    topic, text, doc = f"`{topic_col}`", f"`{text_col}`", f"`{doc_col}`"
    known = ", ".join(f"'{c.topic}'" for c in contracts)
    per_topic = " ".join(
        f"WHEN {topic} = '{c.topic}' THEN nullif(array_join({violations_sql(text, doc, c)}, '; '), '')"
        for c in contracts
    )
    sql = (
        f"CASE WHEN {topic} IS NULL OR NOT ({topic} IN ({known})) THEN 'unknown topic' "
        f"WHEN {doc} IS NULL THEN 'not valid JSON' "
        f"WHEN NOT coalesce(startswith(schema_of_variant({doc}), 'OBJECT<'), false) "
        f"THEN 'not a JSON object' "
        f"ELSE CASE {per_topic} END END"
    )
    return F.expr(sql)
