"""Cache tokenization results per word, since words repeat far more often than whole texts."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from cartlode.llm.words import to_byte_buffer, from_byte_buffer

# These limits keep a cache below about 100 MB. Common words appear early, before it fills up.
_MAX_WORDS = 600_000
_MAX_WORD_BYTES = 24


class WordCache:
    """Applies `compute` to the words of each text, keeping results in a bounded cache.

    `find_boundaries` takes a byte array and returns a mask of the bytes before which a text can be
    split without changing the tokenization on either side.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
    ) -> None:
        self._cuts = find_boundaries
        self._compute = compute
        self._result_type = result_type
        self._known: dict[bytes, object] = {}

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-word results in order, and the offsets delimiting each text's results."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        encoded = from_byte_buffer(data, boundaries).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, words))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            cache_misses,
            self._compute([words[index].decode() for index in cache_misses]),
        ):
            results[index] = result
            if len(self._known) < _MAX_WORDS and len(words[index]) <= _MAX_WORD_BYTES:
                self._known[words[index]] = result
        ordered_results = pa.array(results, self._result_type).take(encoded.indices)
        return ordered_results, np.searchsorted(boundaries, offsets)
