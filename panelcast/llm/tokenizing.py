"""Encode text as token IDs using a Hugging Face `tokenizers` file.

Most words in a corpus are repeats. If a tokenizer is known to encode words independently, texts
are split at word boundaries and each distinct word is encoded only once. Any other tokenizer
receives whole texts. The token IDs are the same either way.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.arrays import build_binary_column, flatten_column, counts_to_offsets
from panelcast.llm.memo import ID_LIST_TYPE, PieceCache, concat_piece_ids

# Token ID columns are binary, with each ID packed as this type.
ID_TYPE = np.dtype("<u4")

# Normalizers that can be applied per word, as serialized in tokenizer files.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORDWISE_NORMALIZERS = [{"type": "NFC"}, _LOWERCASE_NORMALIZER, _WHITESPACE_NORMALIZER]
# The GPT-2 and CLIP pre-tokenizers. Both split at every offset from `_find_word_boundaries`.
_WORDWISE_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]
# Latin and Cyrillic letters. Both pre-tokenizers treat a run of these as a single pre-token.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ſА-я"
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    Special token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Load a local tokenizer file. Executors receive its content and need no access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @cached_property
    def largest_id(self) -> int:
        """The largest token ID that `encode` can return."""
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and each text's offset into it."""
        data, offsets = flatten_column(texts, np.uint8)
        boundaries = offsets
        if self._is_wordwise:
            data, boundaries = self._folded(data), _find_word_boundaries(data, offsets)
        pieces = build_binary_column(data, boundaries).dictionary_encode()
        piece_offsets = np.searchsorted(boundaries, offsets)
        token_ids = concat_piece_ids(
            self._memo.ids_of(pieces.dictionary), pieces.indices, piece_offsets
        )
        token_offsets = token_ids.offsets.to_numpy()
        terminated_ids = np.insert(
            token_ids.flatten().to_numpy().view(ID_TYPE), token_offsets[1:], self.end_id
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        config = json.loads(self.definition)
        return (
            all(step in _WORDWISE_NORMALIZERS for step in self._normalizers)
            and _pipeline_steps(config.get("pre_tokenizer"), "pretokenizers")
            in _WORDWISE_PRE_TOKENIZERS
            and all(token["special"] for token in config.get("added_tokens", []))
            and not config["model"].get("dropout")
        )

    @cached_property
    def _normalizers(self) -> list[dict]:
        return _pipeline_steps(
            json.loads(self.definition).get("normalizer"), "normalizers"
        )

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """Normalize newlines and case where the tokenizer would anyway, to increase cache hits."""
        if _WHITESPACE_NORMALIZER in self._normalizers:
            data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        if _LOWERCASE_NORMALIZER in self._normalizers:
            is_upper = (data >= ord("A")) & (data <= ord("Z"))
            # A combining mark may compose with only one case of the preceding letter.
            is_upper[:-1] &= data[1:] < 0x80
            data = data | is_upper.view(np.uint8) * np.uint8(0x20)
        return data

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(self._library_ids)

    def _library_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces with the tokenizer, batching alphabetic words to amortize call overhead."""
        texts = pieces.cast(pa.string())
        is_unbatched = np.ones(len(pieces), bool)
        batched_indices, token_ids = [], []
        for prefix in " \n" if self._is_wordwise else "":
            word_indices = np.flatnonzero(
                pc.match_substring_regex(texts, rf"\A{prefix}[{_LETTERS}]+\z")
            )
            batches = batched(texts.take(word_indices).to_pylist(), _WORDS_PER_CALL)
            pre_tokens_per_word = len(
                self._tokenizer.pre_tokenizer.pre_tokenize_str(f"{prefix}a")
            )
            token_ids += [
                self._ids_together(words, pre_tokens_per_word) for words in batches
            ]
            batched_indices.append(word_indices)
            is_unbatched[word_indices] = False
        token_ids.append(self._ids_one_by_one(texts.filter(is_unbatched).to_pylist()))
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.r_[*batched_indices, np.flatnonzero(is_unbatched)])
        )

    def _ids_together(
        self, words: Sequence[str], pre_tokens_per_word: int
    ) -> pa.ListArray:
        """Encode words as one text, falling back to separate encoding if the tokens don't align.

        Every word has at least `pre_tokens_per_word` pre-tokens, so the total reveals any extras.
        """
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        word_indices = np.array(encoding.word_ids, np.int32) // pre_tokens_per_word
        counts = np.bincount(word_indices)
        if len(counts) != len(words) or not counts.all():
            return self._ids_one_by_one(words)
        offsets = counts_to_offsets(counts).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def _ids_one_by_one(self, texts: Sequence[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = map(encode, batched(texts, _WORDS_PER_CALL))
        return pa.array(
            (encoding.ids for batch in batches for encoding in batch), ID_LIST_TYPE
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _pipeline_steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word ends before a space or line feed that follows a visible character, and before an ASCII
    digit or symbol from `!` to `@` that follows a letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & (after >= ord("!")) & (after <= ord("@"))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
