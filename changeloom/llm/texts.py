"""Small helpers for work on the UTF-8 bytes of texts inside Arrow batches."""

from __future__ import annotations

import pyarrow as pa

#: Maps A-Z to a-z and leaves every other byte as it is.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def lowered_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(ASCII_LOWER).split()
