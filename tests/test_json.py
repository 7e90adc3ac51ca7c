"""Compare JSON parsing and value conversion with Python's standard library on fuzzed input."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from adledger.functions import json_values
from adledger.operators.json_objects import parse_fields
from tests.support import create_df, collect_sorted


def parse_json_texts(spark, texts):
    return parse_fields(
        create_df(spark, "n int, text string", enumerate(texts)), "text", ["a"]
    )


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_parses_valid_objects_and_rejects_malformed_json(spark):
    rng, texts = random.Random(1), []
    for _ in range(6000):
        chars = list(
            '{"a": [1.5e2, {"b": null}], "c": {"d": [-0, "x\\n\\u00e9"]}, "e": true}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                [*'{}[],:"\\ \t0.-ex/', ""]
            )
        texts.append("".join(chars))
    results = collect_sorted(
        parse_json_texts(spark, texts), "text", "fields IS NOT NULL"
    )
    assert [
        text for text, is_parsed in results if is_parsed != is_json_object(text)
    ] == []
    assert 500 < sum(is_parsed for _, is_parsed in results) < 5500


def test_rejects_injection_into_json_wrapper(spark):
    suffixes = [
        '],"x":[1',
        '],"ended":true} junk',
        ",{}",
        ',{}],"x":[{}',
        ",{}]} junk",
        "]}",
    ]
    texts = ['{"a": 1}' + suffix for suffix in suffixes]
    assert parse_json_texts(spark, texts).filter("fields IS NOT NULL").isEmpty()


def test_numbers_are_rounded_without_floating_point_precision_loss(spark):
    cases = {
        "1.00004999999999999999e0": (1, Decimal("1.0000")),
        "1.0000" + "4" + "9" * 40: (1, Decimal("1.0000")),
        "100005e-5": (1, Decimal("1.0001")),
        "0.99999999999999999999E0": (0, Decimal("1.0000")),
        "-1e-400": (0, None),
        "1e-400": (0, Decimal("0.0000")),
        "-0e5": (0, Decimal("0.0000")),
        "1e400": (None, None),
    }
    parsed = parse_json_texts(
        spark, [f'{{"b": "\\": 1e5", "a": {number}}}' for number in cases]
    )
    cast_exprs = (json_values.integer("fields.a"), json_values.amount("fields.a"))
    assert [row[1:] for row in collect_sorted(parsed, "n", *cast_exprs)] == list(
        cases.values()
    )


def as_integer(value: Decimal | str) -> int | None:
    if isinstance(value, str) and not re.fullmatch(" *[+-]?[0-9]+ *", value):
        return None
    return int(value) if abs(Decimal(value)) < 2**63 else None


def as_amount(value: Decimal | str) -> Decimal | None:
    try:
        number = Decimal(value)
        rounded = number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if number >= 0 and rounded < 10**8 else None


def test_number_and_numeric_string_parsing_matches_python(spark):
    rng, values = random.Random(2), []
    for _ in range(6000):
        parts = (
            ["", "", "", "-", "+", " "],
            ["", "0", "7", "12", "007", "99999999", "2147483648", "9" * 19],
            ["", "", ".", ".0", ".5", ".00005", ".00004999", ".99995", ".123456"],
            ["", "", "", "", "e", "e0", "e2", "E-3", "e+7", "e-12", "e40"],
            ["", "", "", "", " ", "x"],
        )
        number_text = "".join(map(rng.choice, parts))
        values += [f'"{number_text}"'] + [number_text] * is_json_object(
            f'{{"a": {number_text}}}'
        )
    parsed = parse_json_texts(spark, [f'{{"a": {value}}}' for value in values])
    cast_exprs = (json_values.integer("fields.a"), json_values.amount("fields.a"))
    mismatches = []
    for n, *results in collect_sorted(parsed, "n", *cast_exprs):
        value = json.loads(values[n], parse_float=Decimal, parse_int=Decimal)
        if results != [as_integer(value), as_amount(value)]:
            mismatches.append((values[n], *results))
    assert mismatches == []
