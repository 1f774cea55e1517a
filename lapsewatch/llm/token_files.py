"""The file format of a token store, as tasks and training loaders read and write it.

    store.json           id type and number of index parts; written last, so a store without it is unfinished
    shards/N.ids         raw little-endian ids of consecutive documents, with no header or separator
    index/N.mph          a 64-bit key count n, then n 32-bit pilots, then n ``ENTRY`` records in slot order
    catalog/             Parquet: where every stored document lies

A key's MD5 digest picks its index part and, through the part's minimal perfect hash, its entry. The entry's
fingerprint tells whether it really belongs to that key. One document thus takes four reads, whatever the store's size.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from lapsewatch.llm.perfect_hash import find_pilots, compute_bucket_ids, compute_slots

LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *[(name, "<i8") for name in LOCATION_FIELDS]]
)
_COUNT, _PILOT = np.dtype("<u8"), np.dtype("<i4")


def key_digests(keys: Iterable[int]) -> np.ndarray:
    """The MD5 digest of each key in decimal, as a row of two words."""
    digests = b"".join(
        hashlib.md5(b"%d" % key, usedforsecurity=False).digest() for key in keys
    )
    return np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2)


def _read_records(
    file: NativeFile, base: int, dtype: np.dtype, numbers: np.ndarray
) -> np.ndarray:
    """Records of an array that starts at byte ``base``, in one read from the first wanted to the last."""
    first = int(numbers.min())
    last = int(numbers.max())
    content = file.read_at(
        (last - first + 1) * dtype.itemsize, base + first * dtype.itemsize
    )
    return np.frombuffer(content, dtype)[numbers - first]


class TokenFiles:
    """The files of the store at ``path``, an absolute path or a URI that ``pyarrow.fs`` can open."""

    def __init__(self, path: str):
        self._system, self._root = FileSystem.from_uri(path)

    @cached_property
    def settings(self) -> dict:
        """``id_type`` and ``n_index_parts``."""
        with self._open("store.json") as file:
            return json.loads(file.read())

    def _open(self, name: str) -> NativeFile:
        return self._system.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def _create(self, name: str) -> Iterator[NativeFile]:
        """A file that gets its name only when it is whole. Every attempt of a task writes the same bytes."""
        folder, _, base = f"{self._root}/{name}".rpartition("/")
        draft = f"{folder}/.{base}.{uuid.uuid4().hex}"
        self._system.create_dir(folder)
        with self._system.open_output_stream(draft) as file:
            yield file
        self._system.move(draft, f"{folder}/{base}")

    def create_shard(self, shard: int):
        """A context that gives the open file of a new shard."""
        return self._create(f"shards/{shard:012d}.ids")

    def write_index_part(
        self, part: int, keys: list[int], places: dict[str, np.ndarray]
    ) -> None:
        """Index distinct keys, given the ``PLACE`` columns of their documents."""
        digests = key_digests(keys)
        pilots = find_pilots(digests)
        slots = compute_slots(
            digests, pilots[compute_bucket_ids(digests, len(keys))], len(keys)
        )
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        for name, values in {"fingerprint": digests[:, 1], **places}.items():
            entries[name][slots] = values
        with self._create(f"index/{part:06d}.mph") as file:
            file.write(
                np.array(len(keys), _COUNT).tobytes()
                + pilots.astype(_PILOT).tobytes()
                + entries.tobytes()
            )

    def finish(self, id_type: str, n_index_parts: int) -> None:
        """Mark the store as complete."""
        with self._create("store.json") as file:
            file.write(
                json.dumps(
                    {"id_type": id_type, "n_index_parts": n_index_parts}
                ).encode()
            )

    def locate(self, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are stored, and the ``ENTRY`` of each of those."""
        digests = key_digests(keys)
        parts = (digests[:, 0] >> np.uint64(32)) % np.uint64(
            self.settings["n_index_parts"]
        )
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        found = np.zeros(len(keys), bool)
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            with self._open(f"index/{part:06d}.mph") as file:
                n_keys = int(np.frombuffer(file.read_at(_COUNT.itemsize, 0), _COUNT)[0])
                if not n_keys:
                    continue
                pilots = _read_records(
                    file,
                    _COUNT.itemsize,
                    _PILOT,
                    compute_bucket_ids(digests[rows], n_keys),
                )
                base = _COUNT.itemsize + n_keys * _PILOT.itemsize
                entries[rows] = _read_records(
                    file,
                    base,
                    INDEX_ENTRY_DTYPE,
                    compute_slots(digests[rows], pilots, n_keys),
                )
            found[rows] = entries["fingerprint"][rows] == digests[rows, 1]
        return found, entries[found]

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """The ids of several stretches of one shard, end to end."""
        dtype = np.dtype(self.settings["id_type"])
        with self._open(f"shards/{shard:012d}.ids") as file:
            parts = [
                file.read_at(n * dtype.itemsize, offset * dtype.itemsize)
                for offset, n in zip(offsets, lengths)
            ]
        ids = np.frombuffer(b"".join(parts), dtype)
        if len(ids) != lengths.sum():
            raise OSError(f"shard {shard} of {self._root} is cut short")
        return ids

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None if the store has no such key."""
        _, entries = self.locate([key])
        return (
            self.read_ids(entries["shard"][0], entries["offset"], entries["n_tokens"])
            if len(entries)
            else None
        )
