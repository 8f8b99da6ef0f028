"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank within the file, and the rank is split into bytes, least
significant first. Level 0 holds every token's first byte, level 1 the second byte of those that
have one, and so on. A continuation bitmap per level marks the tokens with another byte; the number
of set bits before a token is its position in the next level. A rank directory of these counts
reduces that lookup to one small read.

All numbers are little-endian. The file layout is::

    header      "DAC1", then uint32 counts: documents, distinct ids, tokens in each of four levels
    doc_ids     int64 per document, 0 if null
    has_id      one byte per document
    offsets     uint32 start offset of each document's tokens, plus the final end offset
    ids         uint32 per frequency rank
    per level:  chunks (one byte per token), then, if any token continues, the bitmap (one bit per
                token, LSB first) and the directory (uint32 per 512 tokens: preceding set bits)
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from coverbook.llm.arrays import RaggedArray, lengths_to_offsets

_MAGIC = b"DAC1"
_LEVELS = 4
_HEADER = f"<4s{2 + _LEVELS}I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


def encode_shard(doc_ids: pa.Array, documents: RaggedArray) -> bytes:
    """Serialize the documents' token ids, of up to 32 bits each, as a shard file."""
    dict_encoded = pa.array(documents.values).dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    unique_ids = dict_encoded.dictionary.to_numpy()
    frequency_order = np.lexsort((unique_ids, -np.bincount(indices)))
    codes = np.argsort(frequency_order).astype(np.uint32)[indices]
    sections = [
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(doc_ids.is_valid()).astype(np.uint8),
        documents.offsets.astype("<u4"),
        unique_ids[frequency_order].astype("<u4"),
    ]
    level_sizes = []
    for _ in range(_LEVELS):
        level_sizes.append(len(codes))
        sections.append(codes.astype(np.uint8))
        has_next_byte = codes > 0xFF
        codes = codes[has_next_byte] >> 8
        if len(codes):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_BLOCK_BYTES].astype(
                    "<u4"
                ),
            ]
    header = struct.pack(_HEADER, _MAGIC, len(doc_ids), len(unique_ids), *level_sizes)
    return b"".join([header, *(section.tobytes() for section in sections)])


class Shard:
    """Random-access reader for a shard file that reads only the bytes each request needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, n_documents, n_unique_ids, *level_sizes = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        layout = [
            ("doc_ids", "<i8", n_documents),
            ("has_id", "u1", n_documents),
            ("offsets", "<u4", n_documents + 1),
            ("ids", "<u4", n_unique_ids),
        ]
        for level, (size, next_size) in enumerate(
            zip(level_sizes, [*level_sizes[1:], 0])
        ):
            layout.append((f"chunks{level}", "u1", size))
            if next_size:
                layout.append((f"bitmap{level}", "u1", -(-size // 8)))
                layout.append((f"directory{level}", "<u4", -(-size // _BLOCK_BITS)))
        self._sections, offset = {}, _HEADER_BYTES
        for name, dtype, count in layout:
            self._sections[name] = (offset, np.dtype(dtype), count)
            offset += np.dtype(dtype).itemsize * count
        if magic != _MAGIC or offset != file.size():
            raise ValueError("not a whole file of directly addressable codes")
        self.n_tokens = level_sizes[0]
        self._last_level = max(np.count_nonzero(level_sizes) - 1, 0)

    def _read(
        self, section: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        offset, dtype, size = self._sections[section]
        count = size - start if count is None else min(count, size - start)
        data = self._file.read_at(
            count * dtype.itemsize, offset + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype)

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order."""
        return pa.array(self._read("doc_ids"), mask=self._read("has_id") == 0)

    def documents(self) -> RaggedArray:
        """Decode all token ids, one row per document."""
        codes = self._read(f"chunks{self._last_level}").astype(np.uint32)
        for level in reversed(range(self._last_level)):
            high_bytes = codes
            codes = self._read(f"chunks{level}").astype(np.uint32)
            has_next_byte = np.unpackbits(
                self._read(f"bitmap{level}"), bitorder="little"
            ).view(bool)
            codes[np.flatnonzero(has_next_byte)] |= high_bytes << 8
        return RaggedArray(
            self._read("ids")[codes], self._read("offsets").astype(np.int64)
        )

    def token(self, position: int) -> int:
        """Decode only the token id at ``position``, using at most three small reads per level."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(f"no token at {position} among {self.n_tokens}")
        code = int(self._read("chunks0", position, 1)[0])
        for level in range(self._last_level):
            block, bit = divmod(position, _BLOCK_BITS)
            bitmap = self._read(f"bitmap{level}", block * _BLOCK_BYTES, _BLOCK_BYTES)
            bits = int.from_bytes(bitmap.tobytes(), "little")
            if not bits >> bit & 1:
                break
            block_rank = int(self._read(f"directory{level}", block, 1)[0])
            position = block_rank + (bits & (1 << bit) - 1).bit_count()
            code |= int(self._read(f"chunks{level + 1}", position, 1)[0]) << 8 * (
                level + 1
            )
        return int(self._read("ids", code, 1)[0])
