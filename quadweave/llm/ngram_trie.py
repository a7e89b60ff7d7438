"""An Elias-Fano n-gram trie (Pibiri and Venturini 2017) stored in a memory-mapped file.

An n-gram is a path of ids. The first two ids are packed into one int64, called the pair, with the
first id in the high bits. On disk, ids use only as many bits as their values require.
"""

import typing
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from quadweave.llm.arrays import offsets_to_segment_ids, run_offsets, to_list_array
from quadweave.llm.elias_fano import EliasFano, PackedInts

ID_BITS = 31
ID_MASK = (1 << ID_BITS) - 1


class Level(NamedTuple):
    """The trie nodes at one depth, grouped by parent and then sorted by id.

    `pointers` holds the start offset of each parent's children. `ids` starts with 0 and offsets
    each id by the entry preceding its sibling group, so the whole level increases monotonically.
    """

    pointers: EliasFano
    ids: EliasFano
    values: PackedInts

    @classmethod
    def build(
        cls, parent_paths: np.ndarray, paths: np.ndarray, values: np.ndarray
    ) -> "Level":
        """Build a level. Both path arrays must be sorted, and each path must extend a parent path."""
        pointers = np.append(
            np.searchsorted(paths, parent_paths << ID_BITS), len(paths)
        )
        gaps = np.diff(paths, prepend=0)
        group_starts = run_offsets(paths >> ID_BITS)[:-1]
        gaps[group_starts] = (paths[group_starts] & ID_MASK) + 1
        ids = np.concatenate([[0], np.cumsum(gaps)])
        return cls(
            EliasFano.build(pointers), EliasFano.build(ids), PackedInts.build(values)
        )

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, id), or -1 if there is none.

        Consecutive identical parents are looked up only once.
        """
        offsets = run_offsets(parents)
        contexts = parents[offsets[:-1]]
        run_lengths = np.diff(offsets)
        begins = self.pointers.at(contexts)
        ends = self.pointers.at(contexts + 1)
        has_children = begins < ends
        query_indices = np.flatnonzero(np.repeat(has_children, run_lengths))
        run_lengths = run_lengths[has_children]
        bases = np.repeat(self.ids.at(begins[has_children]), run_lengths)
        positions, is_equal = self.ids.successors(bases + ids[query_indices] + 1)
        is_child = is_equal & (positions <= np.repeat(ends[has_children], run_lengths))
        nodes = np.full(len(parents), -1)
        nodes[query_indices[is_child]] = positions[is_child] - 1
        return nodes


def argsort_paths(pairs: np.ndarray, third_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort paths by pair and then by third id, which may be -1."""
    order = np.argsort(pairs)
    ranks = offsets_to_segment_ids(run_offsets(pairs[order]))
    return order[np.argsort(ranks * (ID_MASK + 2) + third_ids[order])]


def find_longest_matches(
    levels: Sequence[Level], pairs: np.ndarray, *remaining_ids: np.ndarray
) -> np.ndarray:
    """Return the value of each full-length path's deepest node, or 0. Sorted input is fastest."""
    values = np.zeros(len(pairs), np.int64)
    active_indices = np.arange(len(pairs))
    parents = np.zeros(len(pairs), np.int64)
    for ids, level in zip(
        [pairs >> ID_BITS, pairs & ID_MASK, *remaining_ids], levels, strict=True
    ):
        prefixes = parents << ID_BITS | ids[active_indices]
        offsets = run_offsets(prefixes)
        nodes = level.children(parents[offsets[:-1]], prefixes[offsets[:-1]] & ID_MASK)
        is_found = nodes >= 0
        run_lengths = np.diff(offsets)
        active_indices = active_indices[np.repeat(is_found, run_lengths)]
        parents = np.repeat(nodes[is_found], run_lengths[is_found])
        values[active_indices] = np.repeat(
            level.values.at(nodes[is_found]), run_lengths[is_found]
        )
    return values


def _flatten_arrays(component) -> Iterator[np.ndarray]:
    for field in component:
        yield from [field] if isinstance(field, np.ndarray) else _flatten_arrays(field)


def _unflatten_arrays(component_type: type, arrays: Iterator[np.ndarray]):
    if component_type is np.ndarray:
        return next(arrays)
    return component_type(
        *[
            _unflatten_arrays(field, arrays)
            for field in typing.get_type_hints(component_type).values()
        ]
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def write_trie(components: Sequence[tuple], uri: str) -> int:
    """Atomically write levels, or similar tuples of arrays, to an Arrow file and return its size."""
    filesystem, path = _resolve_filesystem(uri)
    batches = [
        pa.record_batch(
            {
                str(i): to_list_array(array, np.array([0, len(array)]))
                for i, array in enumerate(_flatten_arrays(component))
            }
        )
        for component in components
    ]
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batches[0].schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    filesystem.move(temp_path, path)
    return filesystem.get_file_info(path).size


def open_trie(uri: str, component_type: type = Level) -> list:
    """Memory-map a trie from a local or mounted path (zero-copy), or read it from remote storage."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        reader = pa.ipc.open_file(source.read_buffer())
    batches = map(reader.get_batch, range(reader.num_record_batches))
    return [
        _unflatten_arrays(
            component_type, (column.values.to_numpy() for column in batch.columns)
        )
        for batch in batches
    ]
