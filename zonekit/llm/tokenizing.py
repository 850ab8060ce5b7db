"""Token ids from a tokenizer file of the ``tokenizers`` library."""

from collections.abc import Callable
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zonekit.llm.arrays import as_lists, offsets, split_words
from zonekit.llm.lexicon import WordEncoder

_WORDS_PER_CHUNK = 256


class FileTokenizer:
    """A tokenizer that travels to the tasks. It adds no special tokens, and never pads or cuts.

    Say ``drops_white_space`` of a tokenizer whose ids for a text are those of its words, one after
    the other. A task then has each distinct word encoded once, which is several times faster.
    """

    def __init__(self, path: str | Path, *, drops_white_space: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = drops_white_space
        self.largest_id = max(self._load().get_vocab().values())

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """A function from texts to their ids, for use within one task."""
        tokenizer = self._load()

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            encodings = (
                tokenizer.encode(x, add_special_tokens=False) for x in texts.to_pylist()
            )
            return pa.array(
                [np.array(x.ids, np.int32) for x in encodings], pa.list_(pa.int32())
            )

        def encode_words(words: pa.Array) -> pa.ListArray:
            # The library is faster on one text than on its words, and says where each token starts.
            bounds = offsets(pc.utf8_length(words).to_numpy() + 1)
            plain = words.to_numpy(zero_copy_only=False)
            ids = []
            starts = [bounds[:0]]
            for first in range(0, len(plain), _WORDS_PER_CHUNK):
                joined = " ".join(plain[first : first + _WORDS_PER_CHUNK])
                encoding = tokenizer.encode(joined, add_special_tokens=False)
                ids += encoding.ids
                own_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                starts.append(bounds[first] + own_starts)
            counts = np.diff(np.searchsorted(np.concatenate(starts), bounds))
            return as_lists(np.array(ids, np.int32), counts)

        if not self._by_word:
            return encode_texts
        by_word = WordEncoder(encode_words)
        return lambda texts: by_word(split_words(texts))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
