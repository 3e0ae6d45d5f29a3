"""Split texts into pre-tokens, the spans a tokenizer never merges across, and count the tokens in each.

A text's token count is the sum over its pre-tokens, and a corpus has few distinct pre-tokens. Each vocabulary type
provides ``split`` to pre-tokenize a batch of texts, and ``count``, which delegates tokenization to its library.
"""

import json
import os
import re
from base64 import b64decode
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from yieldgap.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
)

UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
NUM_CODE_POINTS = 0x110000
# Contraction suffixes that the byte-level pattern keeps attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Pre-tokenization regex used by common byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_BOUNDARY_MARKER = "▁"

SplitResult = tuple[pa.Array, np.ndarray]


class JsonVocabulary:
    """A ``tokenizers`` JSON vocabulary that splits text with its own normalizer and pre-tokenizer.

    As in that library, an added token counts as a single token wherever it appears in a text.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on the text around them are not supported"
            )
        self.tokenizer = tokenizer
        self.added = {token.content for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.any_added = f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"

    def split(self, texts: pa.Array) -> SplitResult:
        """Return the flattened pre-tokens of all texts and the offsets that delimit each text."""
        return _split_texts(texts, self._cut)

    def count(self, pre_tokens: list[str]) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        return [
            1 if pre_token in self.added else len(tokenize(pre_token))
            for pre_token in pre_tokens
        ]

    def _cut(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pre_tokens = []
        for part in filter(None, re.split(self.any_added, text)):
            if part in self.added:
                pre_tokens.append(part)
            elif part := normalizer.normalize_str(part) if normalizer else part:
                pre_tokens += (
                    [token for token, _ in pre_tokenizer.pre_tokenize_str(part)]
                    if pre_tokenizer
                    else [part]
                )
        return pre_tokens


class ByteLevelVocabulary(JsonVocabulary):
    """A byte-level BPE vocabulary with vectorized pre-tokenization based on character classes.

    A pre-token is a contraction, whitespace, or a run of letters, numbers or symbols with an optional leading space.
    Character classes are determined by probing the tokenizer itself, which avoids mismatches between Unicode tables.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.classes = np.zeros(NUM_CODE_POINTS, np.uint8)
        self.ascii_classes = self._classes_of(np.arange(128)).tobytes().ljust(256)

    def split(self, texts: pa.Array) -> SplitResult:
        data, offsets = to_bytes_and_offsets(texts)
        raw = data.tobytes()
        classes = self._byte_classes(data, raw)
        added_spans = self._added_spans(raw, offsets)
        # Hard boundaries separate texts from each other and from added tokens, and mark both ends of the buffer.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans.ravel()] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(
            data,
            is_start,
            np.flatnonzero(
                (classes[:-1] == SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
            ),
        )
        _mark_contraction_boundaries(data, is_start, is_boundary)
        is_start[
            expand_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).view(pa.string()), np.searchsorted(
            starts, offsets
        )

    def count(self, pre_tokens: list[str]) -> list[int]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return list(
            map(
                len,
                self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False),
            )
        )

    def _byte_classes(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        classes = np.frombuffer(bytearray(raw).translate(self.ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = np.repeat(
            self._classes_of(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by whether they form one pre-token with a letter, digit or symbol, else as whitespace."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        for code_point in np.unique(
            code_points[self.classes[code_points] == UNKNOWN]
        ).tolist():
            matches = (
                kind
                for kind, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matches, SPACE)
        return self.classes[code_points]

    def _added_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        finditer = re.compile(self.any_added.encode()).finditer
        spans = [
            match.span()
            for start, stop in zip(offsets, offsets[1:])
            for match in finditer(raw, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


class SentencePieceVocabulary:
    """A SentencePiece model that adds a dummy whitespace prefix and has no pieces that cross word boundaries."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        if model.normalize("a") != f"{WORD_BOUNDARY_MARKER}a" or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                "models whose pieces do not begin afresh at each word are not supported"
            )
        self.model = model
        self.word = re.compile(f"{WORD_BOUNDARY_MARKER}+[^{WORD_BOUNDARY_MARKER}]*")

    def split(self, texts: pa.Array) -> SplitResult:
        return _split_texts(
            texts, lambda text: self.word.findall(self.model.normalize(text))
        )

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Count pieces after stripping the leading marker, which the model adds back. A lone marker is one piece."""
        return [
            len(pieces) or 1
            for pieces in self.model.encode(
                [token[1:] for token in pre_tokens], num_threads=1
            )
        ]


class TiktokenVocabulary:
    """A tiktoken vocabulary of merge ranks and a pre-tokenization regex. Special tokens are treated as plain text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.pattern = regex.compile(pattern)
        self.uncut = Encoding(
            "uncut", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def split(self, texts: pa.Array) -> SplitResult:
        return _split_texts(
            texts, lambda text: [match[0] for match in self.pattern.finditer(text)]
        )

    def count(self, pre_tokens: list[str]) -> list[int]:
        return [len(self.uncut.encode_ordinary(pre_token)) for pre_token in pre_tokens]


Vocabulary = JsonVocabulary | SentencePieceVocabulary | TiktokenVocabulary


def load_vocabulary(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken``, SentencePiece ``.model`` or ``tokenizers`` ``.json`` file.

    ``pattern`` applies only to ``.tiktoken`` files, which do not define their own pre-tokenization.
    """
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return TiktokenVocabulary(
            {b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )
    if path.endswith(".model"):
        return SentencePieceVocabulary(SentencePieceProcessor(model_file=path))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    return (
        ByteLevelVocabulary(tokenizer)
        if is_byte_level and tokenizer.normalizer is None
        else JsonVocabulary(tokenizer)
    )


def _split_texts(
    texts: pa.Array, pre_tokenize: Callable[[str], list[str]]
) -> SplitResult:
    pre_tokens = list(map(pre_tokenize, texts.cast(pa.string()).to_pylist()))
    return pa.array(chain.from_iterable(pre_tokens), pa.string()), lengths_to_offsets(
        list(map(len, pre_tokens))
    )


def _split_trailing_whitespace(
    data: np.ndarray, is_start: np.ndarray, last_byte_indices: np.ndarray
) -> None:
    """Start a pre-token at the last whitespace character before other text. If it is a space, attach that text."""
    is_start[last_byte_indices[data[last_byte_indices] == ord(" ")] + 1] = False
    while (is_continuation := data[last_byte_indices] >> 6 == 0b10).any():
        last_byte_indices = last_byte_indices - is_continuation
    is_start[last_byte_indices] = True


def _mark_contraction_boundaries(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Attach contraction suffixes to apostrophes that start a pre-token, and start a new pre-token after the suffix."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
