"""Property-based tests for helpers that run on executors. These need no Spark session."""

import math
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from mapgrove.sources.shapefiles import iter_archive_records
from mapgrove.sources.sparse_text import parse_batch, to_matrix
from tests.builders import make_box_ring, make_shapefile_zip

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=150
)

# Use a small integer grid so that duplicate points and tied distances are common.
points = st.lists(st.tuples(*[st.integers(-6, 6)] * 3), min_size=1, max_size=40).map(
    lambda rows: np.array(rows, float)
)


def _reference_parse_line(line: str, width: int) -> tuple:
    def parse_float(text: str) -> float:
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
            else math.nan
        )

    tokens = [token for token in line.split(" ") if token]
    vector = [0.0] * width
    last_index = 0
    if not tokens or tokens[0].startswith("#"):
        return "skipped", None, vector
    if parse_float(tokens[0]) not in range(10):
        return "bad_label", None, vector
    for index, _, value in (token.partition(":") for token in tokens[1:]):
        if not (
            re.fullmatch("[0-9]+", index)
            and last_index < int(index) <= width
            and math.isfinite(parse_float(value))
        ):
            return "bad_pair", None, [0.0] * width
        last_index = int(index)
        vector[last_index - 1] = parse_float(value)
    return "ok", parse_float(tokens[0]), vector


# Most lines built from these fragments are intentionally malformed.
_pieces = st.sampled_from(
    [*"0159 .:+-e#\t\n", " 1:", " 2:7", " 5:.5", " 12:1e3", " 13:1", "e999", "é"]
)


@deterministic_settings
@given(
    st.lists(
        st.builds(
            str.__add__,
            st.sampled_from(["", "3", "3"]),
            st.lists(_pieces, max_size=5).map("".join),
        )
    )
)
def test_parse_batch_matches_line_by_line_reference(lines):
    parsed = parse_batch(pa.array(lines, pa.string()), width=12, classes=10)
    columns = (
        parsed["status"].to_pylist(),
        parsed["label"].to_pylist(),
        to_matrix(parsed["features"], 12).tolist(),
    )
    assert list(zip(*columns, strict=True)) == [
        _reference_parse_line(line, 12) for line in lines
    ]


_SHAPEFILE_ZIP = make_shapefile_zip(
    [
        ("01", "One", [make_box_ring(0, 0, 1, 1)]),
        ("02", "Two", [make_box_ring(2, 0, 3, 1)]),
    ]
)


def test_corrupt_archive_yields_all_records_or_single_error():
    expected = list(iter_archive_records(_SHAPEFILE_ZIP, "GEOID"))
    for offset, byte in enumerate(_SHAPEFILE_ZIP):
        flipped_zip = (
            _SHAPEFILE_ZIP[:offset]
            + bytes([byte ^ 0xFF])
            + _SHAPEFILE_ZIP[offset + 1 :]
        )
        for corrupt_zip in (flipped_zip, _SHAPEFILE_ZIP[:offset]):
            records = list(iter_archive_records(corrupt_zip, "GEOID"))
            assert records == expected or [list(row) for row in records] == [
                ["problem"]
            ]
