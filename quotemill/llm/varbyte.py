"""Vectorized Stream VByte coding (Lemire, Kurz and Rupp, 2018) for rows of integers.

Each value takes one to four little-endian data bytes. Its length is stored separately, as two bits
of a control byte shared by four values, so decoding uses a lookup table and never branches on the
data. Each row starts on a new control byte.
"""

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import lengths_to_offsets, pack_binary_column, concat_ranges

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables from a control byte to its four length codes and its 16-entry mask of stored bytes.
_CODES = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
_STORED_BYTES = np.arange(4) <= _CODES[:, :, None]


def encode_rows(
    values: np.ndarray, row_lengths: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode flattened ``values``, returning the control bytes and data bytes of each row."""
    values = values.astype("<u4", copy=False)
    length_codes = sum((values >= 256**size).view(np.uint8) for size in (1, 2, 3))
    is_value, control_offsets = _locate_control_slots(row_lengths)
    padded_codes = np.zeros(len(is_value), np.uint8)
    padded_codes[is_value] = length_codes
    control = sum(padded_codes[slot::4] << shift for slot, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8)[_stored_byte_mask(control, is_value)]
    data_offsets = lengths_to_offsets(length_codes + 1)[lengths_to_offsets(row_lengths)]
    return pack_binary_column(control, control_offsets), pack_binary_column(
        data, data_offsets
    )


def decode_rows(
    control: np.ndarray, data: np.ndarray, row_lengths: np.ndarray
) -> np.ndarray:
    """Decode the concatenated control and data bytes of consecutive rows into a flat array."""
    is_stored = _stored_byte_mask(control, _locate_control_slots(row_lengths)[0])
    values = np.zeros(len(is_stored), np.uint8)
    values[is_stored] = data
    return values.view("<u4")


def count_control_bytes(row_lengths: np.ndarray) -> np.ndarray:
    return (row_lengths + 3) // 4


def _locate_control_slots(row_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-padding two-bit slots, and each row's control byte offset."""
    offsets = lengths_to_offsets(count_control_bytes(row_lengths))
    is_value = np.ones(4 * offsets[-1], bool)
    is_value[concat_ranges(4 * offsets[:-1] + row_lengths, -row_lengths % 4)] = False
    return is_value, offsets


def _stored_byte_mask(control: np.ndarray, is_value: np.ndarray) -> np.ndarray:
    """Return a mask of which of each value's four bytes are stored in the data stream."""
    slot_masks = _STORED_BYTES.take(control, axis=0).reshape(-1).view(np.uint32)
    return slot_masks[is_value].view(bool)
