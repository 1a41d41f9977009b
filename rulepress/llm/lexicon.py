"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where all words using that arc share it, and equivalent
states are merged. Words therefore share suffixes as well as prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from rulepress.llm.batches import lengths_to_offsets, get_bytes_and_offsets, ranges

# End-of-word arc label; this byte never occurs in valid UTF-8.
_END_LABEL = 0xFF

_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile the transducer to an Arrow IPC file of arcs, sorted by ``key`` (256 * state + label).

    States are numbered in post-order, so the start state has the highest id.
    """
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(sorted_entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            output_prefix = commonprefix([ids for _, ids in arc_entries])
            target = (
                0
                if label == _END_LABEL
                else build_state(arc_entries, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(
        sorted(
            (word + bytes([_END_LABEL]), tuple(ids)) for word, ids in entries.items()
        ),
        0,
        0,
    )
    rows = [
        {"key": state_id << 8 | label, "target": target, "output": output}
        for arcs, state_id in state_ids.items()
        for label, target, output in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _SCHEMA) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, _SCHEMA))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that workers on the same host share one copy."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._keys[-1] >> 8) + 1 if arcs.num_rows else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids. Traversal is vectorized over words."""
        data, byte_offsets = get_bytes_and_offsets(words)
        labels = np.insert(data, byte_offsets[1:], _END_LABEL)
        lengths = np.diff(byte_offsets) + 1
        starts = lengths_to_offsets(lengths)[:-1]
        arcs = np.full(len(labels), -1)

        positions = starts if len(self._keys) else starts[:0]
        states = np.full(len(positions), self.n_states - 1)
        while len(positions):
            keys = states << 8 | labels[positions]
            arc_indices = np.searchsorted(self._keys, keys)
            has_arc = self._keys.take(arc_indices, mode="clip") == keys
            arcs[positions[has_arc]] = arc_indices[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[arc_indices[is_active]]

        is_known = arcs[starts + lengths - 1] >= 0
        outputs = self._outputs.take(arcs[ranges(starts[is_known], lengths[is_known])])
        offsets = outputs.offsets.take(lengths_to_offsets(lengths[is_known]))
        return is_known, pa.ListArray.from_arrays(offsets, outputs.values)
