"""Each line gets its own keys, whatever other lines are in its batch."""

from __future__ import annotations

import pyarrow as pa
import pytest

from ledgerline.llm.line_shingles import keys_of


def _keys(rows: list[tuple[int, str]]) -> dict[int, set[int]]:
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["hash", "line"])
    found: dict[int, set[int]] = {}
    for out in keys_of(1, 8, 4)(iter([batch])):
        for own, key in zip(out.column(0).to_pylist(), out.column(1).to_pylist()):
            found.setdefault(own, set()).add(key)
    return found


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [2, 1, 0], [1, 2, 1, 0]])
def test_keys_belong_to_their_line(order):
    lines = ["the first line of them all", "another one, quite unlike it", "and a third to end with"]
    assert _keys([(i, lines[i]) for i in order]) == {i: _keys([(i, line)])[i] for i, line in enumerate(lines)}
