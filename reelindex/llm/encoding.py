"""Encode batches of texts as token ids with the ``tokenizers`` library, encoding each distinct word once.

The byte-level BPE split pattern always starts a new piece at a space followed by a visible character, and at
punctuation after a letter. Merges never cross pieces, so texts can be split into *words* at these boundaries, and
words starting with such a space can be concatenated, without changing the token ids.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from reelindex.llm.arrays import to_binary_array, to_list_array, counts_to_offsets
from reelindex.llm.texts import SPACE, Texts

# Maximum number of words in each task's token id cache. Frequent words appear early, so the first ones seen are kept.
REMEMBERED_WORDS = 400_000
_STRINGS_PER_CALL = 256
_WORDS_PER_STRING = 64
_PUNCTUATION = ".,\n"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check that texts can safely be split into words and that every byte maps to exactly one token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(" " + _PUNCTUATION)
            for token in added_tokens
        )
    )


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions that contain a space followed by a visible character."""
    next_bytes = data[positions + 1]
    return (
        (data[positions] == SPACE)
        & (next_bytes > SPACE)
        & ~np.isin(next_bytes, _SPACE_LEADS)
    )


def _word_offsets(texts: Texts) -> np.ndarray:
    data = texts.data[: texts.offsets[-1] + 1]
    is_boundary = np.logical_or.reduce([data == byte for byte in _PUNCTUATION.encode()])
    is_boundary[1:] &= (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    space_positions = np.flatnonzero(data == SPACE)
    is_boundary[space_positions] = _is_word_start(texts.data, space_positions)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch equivalent of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Falls back to encoding whole texts for tokenizers other than plain byte-level BPE.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_bpe(self._tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            id_lists = self._encode_each(to_binary_array(texts.data, texts.offsets))
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        word_offsets = _word_offsets(texts)
        id_lists = self._look_up(to_binary_array(texts.data, word_offsets))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            np.searchsorted(word_offsets, texts.offsets)
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode like ``_encode_each``, but concatenate words where safe to reduce per-string overhead."""
        word_texts = Texts.of(words)
        can_concat = _is_word_start(word_texts.data, word_texts.offsets[:-1]) & (
            np.diff(word_texts.offsets) > 1
        )
        concatenated = Texts.of(words.filter(can_concat))
        string_offsets = np.append(
            concatenated.offsets[:-1:_WORDS_PER_STRING], concatenated.offsets[-1]
        )
        ids = self._encode_each(
            to_binary_array(concatenated.data, string_offsets)
        ).values
        ids_by_word = to_list_array(
            ids,
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), concatenated.offsets
            ),
        )
        all_ids = pa.concat_arrays(
            [ids_by_word, self._encode_each(words.filter(~can_concat))]
        )
        return all_ids.take(
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(ids_by_word) + np.cumsum(~can_concat),
            )
            - 1
        )

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        """Return a list of token ids for each string."""
        strings = strings.cast(pa.large_string())
        ids = [np.empty(0, np.uint32)]
        counts = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.extend(map(len, id_lists))
        return to_list_array(np.concatenate(ids), counts_to_offsets(counts))
