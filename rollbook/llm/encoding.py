"""Fast encoding of texts to token ids, using per-word caching.

A tokenizer spends most of its time on normalization and pre-tokenization. If a probe text shows
that it handles each word independently, that work is done once per distinct character, and the
tokenizer model is called once per distinct word.
"""

import struct
import unicodedata
from string import punctuation

from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_MAX_CACHED_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 130
_PROBE_TEXT = " It's one,  Two?!\tTHREE\r\nfour\x0b5\x0cand ́e 67 ?! Größe. ΟΔΟΣ camelCase 漢字 \n"


class Encoder:
    """Produces the same ids as the tokenizer in ``tokenizer_json``, adding no special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordTokenCache(self._tokenizer)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._goes_by_word = (
            None not in (self._tokenizer.normalizer, self._tokenizer.pre_tokenizer)
            and all(
                token[0] in punctuation and token.split() == [token]
                for token in added_tokens
            )
            and self._by_word(_PROBE_TEXT.encode())
            == _encode_text(self._tokenizer, _PROBE_TEXT)
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if self._goes_by_word:
            return self._by_word(text)
        return _encode_text(self._tokenizer, text.decode(errors="replace"))

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))


class _WordTokenCache(dict):
    """Size-bounded cache that maps words to their token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _CharNormalizationMap(tokenizer)
        self._bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._bytes > _MAX_CACHED_BYTES:
            self.clear()
            self._bytes = 0
        text = word.decode(errors="replace")
        stripped = text.rstrip(punctuation)
        normalized = stripped.translate(self._spellings)
        if (
            not stripped
            or " " in normalized
            or not unicodedata.is_normalized("NFC", stripped)
        ):
            ids = _encode_text(self._tokenizer, text)
        elif n_trailing_punct := len(text) - len(stripped):
            ids = self[word[:-n_trailing_punct]] + self[word[-n_trailing_punct:]]
        else:
            ids = _pack_ids([token.id for token in self._model.tokenize(normalized)])
        self[word] = ids
        self._bytes += len(word) + len(ids) + _BYTES_PER_CACHE_ENTRY
        return ids


class _CharNormalizationMap(dict):
    """Maps a letter to its normalized mid-word form, and any other code point to a space."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(f"x{chr(code)}x")
        (piece, _), *extra_pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        is_word_char = (
            chr(code).isalpha() and not extra_pieces and piece[0] == piece[-1] == "x"
        )
        self[code] = piece[1:-1] if is_word_char else " "
        return self[code]


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
