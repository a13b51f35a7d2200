"""Load tokenizer files and build encoders that run on executors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from carestrata.llm.words import segment_sums, split_words

# An encoder returns the concatenated token IDs of all input texts and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1 << 20
_PUNCTUATION_AFTER_LETTER = "([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:;?@])"
_PROBE_TEXT = "It's  a\tprobe,\n\n of 12 34 white-space rules . \r\nCafé?! The end "


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so that executors don't need a local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{name} is neither a tokenizers .json file nor a sentencepiece .model file."
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a hash of the file contents and the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encoder(self, by_word: bool = False) -> Encoder:
        """Build an encoder that tokenizes texts without added special tokens, truncation or padding.

        ``by_word`` encodes each distinct word once, which is several times faster. It requires a ``.json``
        tokenizer that discards whitespace and splits letters from punctuation. This is checked on a probe text,
        and an incompatible tokenizer raises ValueError.
        """
        if self.library == "sentencepiece":
            if by_word:
                raise ValueError(
                    "A sentencepiece model encodes white space, so it can't encode word by word."
                )
            return _make_text_encoder(
                sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
            )
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoder = _make_text_encoder(
            lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        )
        if not by_word:
            return text_encoder
        word_encoder = _make_word_encoder(tokenizer, text_encoder)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(word_encoder(probe)[0], text_encoder(probe)[0]):
            raise ValueError(
                "This tokenizer encodes white space, so it can't encode word by word."
            )
        return word_encoder


def _concat_token_ids(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint32)


def _make_text_encoder(encode_text: Callable[[str], list[int]]) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(encode_text(text.as_py()), np.uint32) for text in texts]
        return _concat_token_ids(ids), np.fromiter(map(len, ids), np.int64)

    return encode


def _gather(
    ids: np.ndarray, counts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the token IDs and counts of the texts at ``indices`` from an encoder's output."""
    id_lists = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(counts, dtype=np.int64)), ids
    ).take(indices)
    return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()


def _make_deduplicating_encoder(encode_words: Encoder) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, ascii_only=True)
        ids, counts = _gather(*encode_words(words.distinct), words.indices)
        return ids, segment_sums(counts, words.per_text)

    return encode


class _CachingEncoder:
    """An encoder of distinct words that caches results across calls, resetting once it exceeds the size limit."""

    def __init__(self, encode_words: Encoder):
        self._encode_words = encode_words
        self._words = None

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None or len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._encoded = words, self._encode_words(words)
            return self._encoded
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._encoded = tuple(
            map(np.concatenate, zip(self._encoded, self._encode_words(cache_misses)))
        )
        return _gather(*self._encoded, cache_indices)


def _make_word_encoder(
    tokenizer: tokenizers.Tokenizer, text_encoder: Encoder
) -> Encoder:
    """Build an encoder that splits punctuation off distinct words, deduplicates the parts and batch-encodes them."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_word_end = np.zeros(tokenizer.get_vocab_size(), bool)
    is_word_end[
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def encode_batch(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            ids, _ = text_encoder(pa.array([" ".join(words.to_pylist())], pa.string()))
            word_ends = np.flatnonzero(is_word_end[ids])
            # Every word has at least one end-of-word token, so if the counts match, they mark the word boundaries.
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        return text_encoder(words)

    def encode_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        order = pc.array_sort_indices(pc.utf8_is_alpha(words)).to_numpy()
        batches = np.split(order, range(_WORDS_PER_CALL, len(order), _WORDS_PER_CALL))
        ids, counts = map(
            np.concatenate, zip(*(encode_batch(words.take(batch)) for batch in batches))
        )
        return _gather(ids, counts, np.argsort(order, kind="stable"))

    part_encoder = _make_deduplicating_encoder(_CachingEncoder(encode_parts))
    return _make_deduplicating_encoder(
        lambda words: part_encoder(
            pc.replace_substring_regex(words, _PUNCTUATION_AFTER_LETTER, r"\1 \2")
        )
    )
