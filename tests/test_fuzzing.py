"""Fuzz tests comparing the JSON and LAS readers against pure Python on randomly mutated text."""

import json
import random
import re
from collections.abc import Iterator

import numpy as np

from sondeline.operators.las_data import data_lines, parse_samples
from sondeline.schema import MEASUREMENT_COLUMNS
from tests.builders import TWELVE_CURVE_VALUES, las_files, messages, values

JSON_TYPES = {
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _generate_mutations(text: str, fragments: list[str], count: int) -> Iterator[str]:
    rng = random.Random(6)
    for _ in range(count):
        tokens = re.findall(r"(?s)\w+|.", text)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(tokens))
            tokens[index : index + rng.choice([0, 1, 1, 2])] = [rng.choice(fragments)]
        yield "".join(tokens)


def _parse_json_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text, parse_int=float)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _float32_repr(number: object) -> str:
    with np.errstate(over="ignore"):
        return repr(
            float(np.float32(number)) + 0 if isinstance(number, float) else None
        )


def _parse_numbers(line: str) -> list[float]:
    try:
        return [float(token) for token in line.split()]
    except ValueError:
        return []


def test_las_parser_matches_python_reference(spark):
    fragments = [*" \t\r\n\x0b\x85\xa0\u2028\u200b#~.-+eE😀"]
    fragments += ["\r\n", "", "~A", "\n~A", "~a", "nan", "Inf"]
    texts = list(
        _generate_mutations(
            f"~V\n#c\n ~A x\n1 {TWELVE_CURVE_VALUES} 2\n\n3 {TWELVE_CURVE_VALUES} 4",
            fragments,
            5000,
        )
    )
    expected_lines, expected_samples = [], []
    for file_id, text in enumerate(texts, 1):
        lines = [line.strip() for line in re.split(r"\r\n|\r|\n", text)]
        section_starts = [
            index for index, line in enumerate(lines, 1) if line[:2] == "~A"
        ]
        content = [
            line
            for line in lines[min(section_starts, default=0) :]
            if line[:1] not in "#"
        ]
        for line_no, line in enumerate(content, 1):
            expected_lines.append((file_id, line_no, line))
            if len(numbers := _parse_numbers(line)) >= 14:
                expected_samples.append(repr((file_id, line_no, *numbers[:14])))

    lines_df = data_lines(las_files(spark, *texts))
    key_columns = ["file_id", "line_no"]
    assert values(lines_df, *key_columns, "line") == expected_lines
    samples = values(
        parse_samples(lines_df), *key_columns, *MEASUREMENT_COLUMNS, by=key_columns
    )
    assert list(map(repr, samples)) == expected_samples
