"""Byte-level BPE for text of any length: recursively encode each half, then re-encode around the boundary."""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Byte-level pre-tokenization, applied before merging: contractions, letters, digits, other symbols and whitespace.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Text is split at the end of very long whitespace runs, where the lookahead above would overflow the stack.
LONG_WHITESPACE_CHARS = 50_000
AFTER_LONG_WHITESPACE = regex.compile(
    rf"(?=\p{{White_Space}}\P{{White_Space}})(?<=\p{{White_Space}}{{{LONG_WHITESPACE_CHARS}}})"
)
LEAF_CHARS = 8192
INITIAL_WINDOW_SIZE = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus the ids of the special tokens, which are recognised in any input text."""

    tokens: pa.BinaryArray
    special: dict[str, int]

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse a plain byte-level BPE ``tokenizer.json``, ignoring its truncation and padding settings."""
        spec = json.loads(content)
        _validate_byte_level_spec(spec)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # The file stores printable bytes as themselves and maps the rest to consecutive code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        regular_tokens = {
            text: token_id
            for text, token_id in spec["model"]["vocab"].items()
            if text not in special_tokens
        }
        tokens = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in regular_tokens.items()
        }
        tokens |= {token_id: text.encode() for text, token_id in special_tokens.items()}
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            special_tokens,
        )

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        if len(text) <= leaf_chars:
            return self._encode_directly(text)
        middle = len(text) // 2
        return self.join(
            self.encode(text[:middle], leaf_chars),
            self.encode(text[middle:], leaf_chars),
        )

    def join_all(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive text chunks into one, using a balanced tree reduction."""
        middle = len(chunks) // 2
        return (
            self.join(self.join_all(chunks[:middle]), self.join_all(chunks[middle:]))
            if middle
            else chunks[0]
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two adjacent texts into the encoding of their concatenation.

        A window of tokens around the boundary is re-encoded, and doubled until, on each side, its outer half is
        unchanged or it reaches the end of the input. This is sufficient because pre-tokenization depends on only a few
        characters of context, and a pre-token is correctly encoded if every pair of adjacent tokens in it is.
        """
        window_size = max(
            [INITIAL_WINDOW_SIZE, *(4 * len(text) for text in self.special)]
        )
        while True:
            start = max(len(left) - window_size, 0)
            end = min(window_size, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self._encode_directly(self._engine.decode(old_ids.tolist()))
            margin = window_size // 2
            left_is_stable = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_is_stable = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_is_stable and right_is_stable:
                return np.concatenate([left[:start], new_ids, right[end:]])
            window_size *= 2

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        token_bytes = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32),
            self.tokens.take(valid_ids).fill_null(b""),
        )
        return [
            data.decode(errors="replace")
            for data in pc.binary_join(token_bytes, b"").to_pylist()
        ]

    def _encode_directly(self, text: str) -> np.ndarray:
        splits = (
            [match.start() for match in AFTER_LONG_WHITESPACE.finditer(text)]
            if len(text) > LONG_WHITESPACE_CHARS
            else []
        )
        splits = [
            split
            for split in splits
            if not text.startswith(tuple(self.special), split + 1)
        ]
        chunks = (
            text[start:end] for start, end in zip([0, *splits], [*splits, len(text)])
        )
        encoded = [
            self._engine.encode_to_numpy(chunk, allowed_special="all")
            for chunk in chunks
        ]
        return np.concatenate(encoded).view(np.int32)

    def _continues_character(self, token_id: int) -> bool:
        return self.tokens[token_id].as_py()[0] & 0xC0 == 0x80

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.tokens.to_pylist())
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the tokenizer is not byte-level BPE")
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model["dropout"],
        model["end_of_word_suffix"],
    ]
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported_options):
        raise ValueError(
            "the tokenizer alters its text, so it cannot be encoded in parts"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
