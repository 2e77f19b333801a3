"""Token counts and token ids, computed by batch encoding in Arrow UDFs.

Each task regroups its rows into batches of equal byte size. Texts are split at boundaries known not to affect
tokenization, so a text of any length reaches the tokenizer in small segments. Results are cached per task to avoid
re-encoding repeated segments. Counting returns only lengths, without copying token ids out of the tokenizer.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hazecast.functions.columns import ColumnOrName
from hazecast.llm import arrays
from hazecast.llm.batches import TextFunction, map_texts
from hazecast.llm.words import WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ENCODE_BATCH_SIZE = 2**12
# ASCII and Latin-1 letters. Each is normalized independently, and a run of them forms a single word.
_LATIN1_LETTERS = "".join(char for char in map(chr, range(256)) if char.isalpha())
_LATIN1_WORD = re.compile(f" ?[{_LATIN1_LETTERS}]+")
# Build a lookup table of bytes that never end a UTF-8 whitespace character. The highest such character is U+3000.
_WHITESPACE_END_BYTES = {
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
}
_NON_WHITESPACE_END_TABLE = bytes(
    byte not in _WHITESPACE_END_BYTES for byte in range(256)
)
# Pre-tokenizer regex used with end-of-word markers. Like the byte-level regex, it never spans a safe split point.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# SentencePiece's marker for the space before a word.
_WORD_MARK = "\u2581"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, including both ends, where splitting does not affect pre-tokenization.

    A split is safe between non-whitespace and a space or newline, between a letter and a comma or period, and between
    a single newline and a letter. An offset is treated as unsafe if its adjacent bytes are ambiguous.
    """
    is_letter = _is_ascii_letter(data)
    starts_letter = is_letter.copy()
    # Include the second byte of U+00C0 to U+00FF, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_non_space = is_letter | np.frombuffer(
        data.tobytes().translate(_NON_WHITESPACE_END_TABLE), bool
    )
    is_newline = data == ord("\n")
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = is_non_space[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_safe[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    is_safe[2:-1] |= is_non_space[:-2] & is_newline[1:-1] & starts_letter[2:]
    return is_safe


def _split_at_spaces(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on each space between two letters, dropping the space. SentencePiece restores it as a prefix."""
    is_letter = _is_ascii_letter(data)
    is_segment_start = np.zeros(len(data) + 1, bool)
    is_segment_start[text_offsets] = True
    space_offsets = (
        np.flatnonzero(is_letter[:-2] & (data[1:-1] == ord(" ")) & is_letter[2:]) + 1
    )
    space_offsets = space_offsets[
        ~is_segment_start[space_offsets] & ~is_segment_start[space_offsets + 1]
    ]
    is_segment_start[space_offsets + 1] = True
    split_offsets = np.sort(np.append(np.flatnonzero(is_segment_start), space_offsets))
    segments = (
        arrays.to_binary_array(data, split_offsets)
        .view(pa.string())
        .filter(is_segment_start[split_offsets[:-1]])
    )
    return segments, np.searchsorted(np.flatnonzero(is_segment_start), text_offsets)


def _merges_within_words(model_proto: bytes) -> bool:
    """Check that a SentencePiece model prefixes the first word like any other and has no piece spanning two words.

    Scores must also be integers, like merge ranks, because sums of fractional scores round differently in shorter texts.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_proto)
    ids = list(range(len(model)))
    return (
        "".join(model.encode("a b", out_type=str)) == f"{_WORD_MARK}a{_WORD_MARK}b"
        and model.piece_to_id(_WORD_MARK) != model.unk_id()
        and not any(
            _WORD_MARK in piece.lstrip(_WORD_MARK) or " " in piece
            for piece in model.id_to_piece(ids)
        )
        and all(score.is_integer() for score in model.get_score(ids))
    )


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _is_word_splitter(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True)
    return step == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }


def _supports_segmented_encoding(config: dict) -> bool:
    """Check that splitting a text at safe split points produces the same tokens as encoding it whole."""
    pre_tokenizers = _get_component_steps(config.get("pre_tokenizer"), "pretokenizers")
    added_tokens = config.get("added_tokens", [])
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(config.get("normalizer"), "normalizers")
        )
        and any(map(_is_word_splitter, pre_tokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(set(token["content"]) & set(" \n,.") for token in added_tokens)
    )


def _build_fast_path_encoder(
    tokenizer, model_only_tokenizer
) -> Callable[[list[str]], list]:
    """Build a batch encoder that skips pre-tokenization for Latin-1 words, where it would double the encoding cost."""

    def preprocess_char(char: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {
        ord(char): preprocess_char(char) for char in f" {_LATIN1_LETTERS}"
    }

    def encode(segments: list[str]) -> list:
        word_matches = list(map(_LATIN1_WORD.fullmatch, segments))
        fast_path = [
            segment.translate(translation_table)
            for segment, is_word in zip(segments, word_matches)
            if is_word
        ]
        slow_path = [
            segment for segment, is_word in zip(segments, word_matches) if not is_word
        ]
        fast_path = iter(
            model_only_tokenizer.encode_batch_fast(fast_path, add_special_tokens=False)
        )
        slow_path = iter(
            tokenizer.encode_batch_fast(slow_path, add_special_tokens=False)
        )
        return [next(fast_path if is_word else slow_path) for is_word in word_matches]

    return encode


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with each task so that executors need no local copy.

    Texts are split into segments only if the tokenizer is `splittable`; otherwise they are encoded whole.
    """

    content: bytes
    is_sentencepiece: bool
    splittable: bool

    @staticmethod
    def read(name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a `tokenizers` `.json` file or a SentencePiece `.model` file, from `$TOKENIZER_DIR` by default."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file.")
        content = path.read_bytes()
        if path.suffix == ".model":
            return TokenizerFile(content, True, _merges_within_words(content))
        return TokenizerFile(
            content, False, _supports_segmented_encoding(json.loads(content))
        )

    def _load(self) -> Callable[[list[str]], Sequence]:
        """Load the library's batch encoder with BOS/EOS tokens, truncation and padding disabled."""
        if self.is_sentencepiece:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda segments: processor.encode(segments, num_threads=1)

        from tokenizers import Tokenizer

        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.splittable:
            return lambda segments: tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        return _build_fast_path_encoder(tokenizer, Tokenizer(tokenizer.model))

    def _batch_encoder(self) -> Callable[[list[str]], Iterator]:
        encode = self._load()

        def encode_in_batches(segments: list[str]) -> Iterator:
            sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
            batch_slices = arrays.balanced_slices(sizes, _ENCODE_BATCH_SIZE)
            return chain.from_iterable(
                encode(segments[batch_slice]) for batch_slice in batch_slices
            )

        return encode_in_batches

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe split points, and return the segments and the offsets that group them by text."""
        if not self.splittable:
            return texts, np.arange(len(texts) + 1)
        data, text_offsets = arrays.flatten_bytes(texts)
        if self.is_sentencepiece:
            return _split_at_spaces(data, text_offsets)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return arrays.to_binary_array(data, split_offsets).view(
            pa.string()
        ), np.searchsorted(split_offsets, text_offsets)

    def counter(self) -> TextFunction:
        """Load the tokenizer and return a function that maps a batch of texts to token counts."""
        encode = self._batch_encoder()
        length_cache = WordCache(
            lambda segments: pa.array(np.fromiter(map(len, encode(segments)), np.int64))
        )

        def count(texts: pa.Array) -> pa.Array:
            segments, offsets = self.segments(texts)
            return pa.array(
                np.diff(
                    arrays.lengths_to_offsets(length_cache(segments).to_numpy())[
                        offsets
                    ]
                )
            )

        return count

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Load the tokenizer and return a function that maps a batch of texts to token ids and per-text offsets."""
        encode = self._batch_encoder()

        def encode_segments(segments: list[str]) -> pa.Array:
            ids = (
                encode(segments)
                if self.is_sentencepiece
                else (encoding.ids for encoding in encode(segments))
            )
            return pa.array(ids, pa.list_(pa.uint32()), size=len(segments))

        id_cache = WordCache(encode_segments)

        def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            segments, offsets = self.segments(texts)
            ids, segment_offsets = arrays.flatten_lists(id_cache(segments))
            return ids, segment_offsets[offsets]

        return encode_texts


def count_tokens(text: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Return the token count that the tokenizer's library produces for the full text, excluding BOS/EOS tokens.

    Null and empty texts have zero tokens, and texts are never truncated. Special token strings follow the library's
    default handling. The count depends only on the text, so duplicate rows get the same count.
    """
    return map_texts(text, tokenizer.counter, "long")
