"""Test rebatching of Arrow record batches into blocks by text size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mapgrove.llm.texts import rebatch_by_bytes


def _make_record_batches(
    texts: list[str | None], batch_size: int
) -> list[pa.RecordBatch]:
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return table.to_batches(batch_size)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.integers(0, 3000).map("x".__mul__)),
    st.integers(1, 20),
    st.integers(300, 9000),
)
def test_blocks_preserve_rows_in_order_and_exceed_limit_by_at_most_one_text(
    texts, batch_size, byte_limit
):
    blocks = list(rebatch_by_bytes(_make_record_batches(texts, batch_size), byte_limit))
    assert [
        (row["doc_id"], row["text"]) for block in blocks for row in block.to_pylist()
    ] == list(enumerate(texts))
    for block in blocks:
        sizes = [len(text or "") for text in block["text"].to_pylist()]
        assert sum(sizes) - max(sizes) <= byte_limit


def test_coalesces_small_batches_into_full_blocks():
    assert [
        len(block)
        for block in rebatch_by_bytes(
            _make_record_batches(["x" * 1000] * 25, 1), 10_000
        )
    ] == [10, 10, 5]
