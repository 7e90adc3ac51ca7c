"""Extract JSON array elements verbatim.

Spark's JSON functions reserialize their output: keys are sorted or dropped, and numbers rounded.
The archive must preserve the source text, so elements are sliced directly from the input.
"""

import json
import re
import sys
from collections.abc import Iterator
from typing import TextIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE_SEPARATOR_RE = re.compile(r"[ \t\r\n,:]*")
_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")
_ARRAY_START_RE = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*+(\]|(?=.))")
_ELEMENT_END_RE = re.compile(r"[ \t\r\n]*([,\]])")


def source_elements(text: str, field: str) -> Column:
    """Return the raw elements of array ``field``, if present, from a well-formed JSON object."""

    @F.arrow_udf("array<string>")
    def extract_elements(documents: pa.Array) -> pa.Array:
        elements = [
            _extract_array_elements(doc.lstrip(), field)
            for doc in documents.to_pylist()
        ]
        return pa.array(elements, pa.list_(pa.string()))

    return extract_elements(F.expr(text))


def stream_array_elements(file: TextIO, chunk_size: int = 1 << 20) -> Iterator[str]:
    """Read a JSON array file in chunks and yield the raw text of each element.

    Raises ``ValueError`` unless the file contains exactly one complete array.
    """
    decoder = _make_decoder()
    buffer = ""
    pos = 0
    pattern = _ARRAY_START_RE
    while True:
        start = end = _WHITESPACE_RE.match(buffer, pos).end()
        try:
            if pattern is _ELEMENT_END_RE:
                _, end = decoder.raw_decode(buffer, start)
            delimiter = pattern.match(buffer, end)
        except ValueError:
            delimiter = None
        if not delimiter:
            if not (chunk := file.read(max(chunk_size, len(buffer) - pos))):
                raise ValueError("The array is damaged or cut off")
            buffer, pos = buffer[pos:] + chunk, 0
            continue
        if end > start:
            yield buffer[start:end]
        pos, pattern = delimiter.end(), _ELEMENT_END_RE
        if delimiter[1] == "]":
            break
    if not _WHITESPACE_RE.fullmatch(buffer[pos:] + file.read()):
        raise ValueError("Something follows the array")


def _make_decoder() -> json.JSONDecoder:
    # Keep numbers as strings. parse_constant=int rejects NaN and Infinity by raising ValueError.
    return json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=int)


def _extract_array_elements(text: str, field: str) -> list[str]:
    raw_values = _iter_raw_values(text)
    array = {json.loads(key): value for key, value in zip(raw_values, raw_values)}.get(
        field, ""
    )
    return list(_iter_raw_values(array)) if array.startswith("[") else []


def _iter_raw_values(container: str) -> Iterator[str]:
    # Yield an array's elements, or an object's alternating keys and values.
    decoder, end = _make_decoder(), 1
    while (
        container[start := _VALUE_SEPARATOR_RE.match(container, end).end()] not in "]}"
    ):
        _, end = decoder.raw_decode(container, start)
        yield container[start:end]
