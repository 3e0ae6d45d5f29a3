"""Tokenize full texts into token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import batched, chain, product
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from yieldgap.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
)
from yieldgap.llm.bm25 import WordBoundaries
from yieldgap.llm.frames import share, text_or_empty

CHUNK_BYTES = 4 << 20
CACHED_WORDS = 2_000_000
WORDS_PER_CALL = 256
# Words of up to SHORT_BYTES are cached in a 32 MB hash table. Lookups run in batches that fit a core's CPU cache.
SHORT_BYTES = 16
SLOT_BITS = 20
WORDS_PER_STEP = 1 << 13
SLOT_DTYPE = np.dtype([("front", "<u8"), ("back", "<u8"), ("view", "V16")])
# An Arrow binary view inlines values up to this size after the length field. Longer values are stored by reference.
INLINE_BYTES = 12
VIEW_DTYPE = np.dtype(
    [("size", "<i4"), ("prefix", "<u4"), ("buffer", "<i4"), ("offset", "<i4")]
)
SHORT_MASKS = (np.tri(SHORT_BYTES + 1, SHORT_BYTES, -1, np.uint8) * 255).view("<u8")
HASH_FACTORS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32)
PROBE_TEXT = " Two  words,\tdon't\r\n\nstop... at 3.14;\x0bé\x0c(x.y)!? or:z ß, a1-b## "
# Latin-1 letters, which normalize the same way at any position in a word.
PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_PROBE_WORDS = ["Two", "wörds", "THE", PLAIN_LETTERS, *PLAIN_LETTERS]
# The non-ASCII letters all have the same UTF-8 lead byte.
LETTER_LEAD = 0xC3
LETTER_TAILS = [letter.encode()[1] for letter in PLAIN_LETTERS if not letter.isascii()]
# Never split on apostrophes, which start contractions, or on brackets and pipes, which delimit added tokens.
PUNCTUATION_MARKS = "".join(mark for mark in punctuation if mark not in "'<|>[]")
SPACE, LETTER, DIGIT, MARK, OTHER = CLASSES = range(5)
CHARS_BY_CLASS = {
    SPACE: whitespace,
    LETTER: PLAIN_LETTERS,
    DIGIT: digits,
    MARK: PUNCTUATION_MARKS,
}
CLASS_BY_BYTE = {
    ord(char): char_class
    for char_class, chars in CHARS_BY_CLASS.items()
    for char in chars
    if char.isascii()
}
BYTE_CLASSES = bytes(CLASS_BY_BYTE.get(byte, OTHER) for byte in range(256))
# Vocabulary markers for tokens that end a word, and for tokens that follow a space or newline.
WORD_END = "</w>"
WORD_STARTS = ("Ġ", "Ċ", "▁")
# Private-use code points starting here represent word-final letters.
FINAL_FORM_BASE_CODE_POINT = 0xE000


class Encoder:
    """Encodes texts to a tokenizer's ids, without adding special tokens, and appends ``end_id`` to each text.

    Many vocabularies drop whitespace and never merge letters with digits or punctuation. If a probe text confirms
    this, each distinct word is encoded once per worker and cached. Otherwise every text is encoded in full.
    """

    def __init__(self, vocabulary_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(*self.tokenizer.get_vocab().values(), end_id) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self.words = pa.array([b""])
        self.ids = pa.array([b""])
        self.directory = np.zeros(1, np.uint64)
        self.slots = None
        self.closes_word = self._ids_that(lambda token: token.endswith(WORD_END))
        forms = [
            self._as_the_model_sees(char) if char in PLAIN_LETTERS else ""
            for char in map(chr, range(256))
        ]
        final_forms = {
            letter: chr(code)
            for code, letter in enumerate(
                sorted(set("".join(forms))), FINAL_FORM_BASE_CODE_POINT
            )
        }
        forms += [form and form[:-1] + final_forms[form[-1]] for form in forms]
        self.spelling, self.bare = np.array(
            [form.encode() for form in forms]
        ), _build_final_form_tokenizer(self.tokenizer, final_forms)
        self.cuts = bytes(
            self._always_parts(*pair) for pair in product(CLASSES, CLASSES)
        ).ljust(256)
        probe_words = pa.array(PLAIN_PROBE_WORDS, pa.binary())
        self.has_shortcut = all(
            map(
                np.array_equal,
                self._encode_plain(probe_words),
                self._encode_whole(probe_words),
            )
        )
        self.ignores_case = all(
            self.spelling[ord(char)] == self.spelling[ord(char.lower())]
            for char in ascii_letters
        )
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([PROBE_TEXT + " ".join(added_tokens)], pa.binary())
        self.by_words = np.array_equal(
            self._encode_by_words(probe)[0], self._encode_whole(probe)[0]
        )

    def __getstate__(self) -> dict:
        return vars(self) | {"slots": None}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into a binary value of ``dtype`` integers."""
        ids, offsets = (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )
        return to_binary_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def word_edges(self) -> WordBoundaries:
        """Return which token ids start and end a word. If the vocabulary marks neither, every token is a word."""
        if self.closes_word.any():
            return WordBoundaries(
                np.zeros(self.n_ids, bool), self.closes_word, self.dtype
            )
        has_marker = self._ids_that(lambda token: token.startswith(WORD_STARTS))
        is_continuation = (
            self._ids_that(str.isalpha) & ~has_marker
            if has_marker.any()
            else has_marker
        )
        return WordBoundaries(~is_continuation, self.closes_word, self.dtype)

    def _ids_that(self, predicate: Callable[[str], bool]) -> np.ndarray:
        mask = np.zeros(self.n_ids, bool)
        mask[
            [
                token_id
                for token, token_id in self.tokenizer.get_vocab().items()
                if predicate(token)
            ]
        ] = True
        return mask

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _always_parts(self, before: int, after: int) -> bool:
        """Return whether the pre-tokenizer always splits between these classes. Words keep trailing whitespace."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if SPACE in (before, after):
            return after != SPACE
        if OTHER in (before, after) or pre_tokenizer is None:
            return False
        pairs = map("".join, product(CHARS_BY_CLASS[before], CHARS_BY_CLASS[after]))
        return all(len(pre_tokenizer.pre_tokenize_str(pair)) == 2 for pair in pairs)

    def _respelt(self, line: bytes) -> str:
        """Normalize words and remove spaces. Word-final letters use the forms in the second half of ``spelling``."""
        letters = np.frombuffer(line.decode().encode("latin-1") + b" ", np.uint8)
        forms = self.spelling.take(letters[:-1] + 256 * (letters[1:] == ord(" ")))
        return forms.tobytes().translate(None, b"\0").decode()

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of plain letters on the fast path: normalize by lookup, then run the BPE model in batches."""
        batches = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        batch_ids = (
            self.bare.encode_batch_fast([self._respelt(b" ".join(batch))])[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), self.dtype)
        return ids, np.append(0, np.flatnonzero(self.closes_word[ids]) + 1)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = batched(
            (text.decode(errors="replace") for text in texts.to_pylist()),
            WORDS_PER_CALL,
        )
        ids = [
            enc.ids
            for batch in batches
            for enc in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word via the hash table. Misses fall back to the word cache and, if short, are inserted."""
        self._make_room()
        data, word_offsets, first_word_indices = _split_words(texts, self.cuts)
        reader = _ShortWordReader(data)
        lengths = np.diff(word_offsets)
        views = np.empty(len(lengths), SLOT_DTYPE["view"])
        is_missing = lengths > SHORT_BYTES
        for start in range(0, len(lengths), WORDS_PER_STEP):
            batch = slice(start, start + WORDS_PER_STEP)
            slots, fronts, backs = reader.keys(word_offsets[:-1][batch], lengths[batch])
            candidates = self.slots.take(slots, mode="wrap")
            views[batch] = candidates["view"]
            is_missing[batch] |= (candidates["front"] != fronts) | (
                candidates["back"] != backs
            )

        misses = np.flatnonzero(is_missing)
        words = to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        entries = self._entries(
            pc.ascii_rtrim_whitespace(words.dictionary.view(pa.string())).view(
                pa.binary()
            )
        )
        views.put(
            misses,
            _build_binary_views(self.ids, entries).take(words.indices.to_numpy()),
        )
        short_misses = misses[lengths[misses] <= SHORT_BYTES]
        slots, *keys = reader.keys(word_offsets[short_misses], lengths[short_misses])
        self.slots.put(
            slots, np.rec.fromarrays([*keys, views.take(short_misses)], SLOT_DTYPE)
        )
        buffers = [None, pa.py_buffer(views.view(np.uint8)), self.ids.buffers()[2]]
        ids, offsets = to_bytes_and_offsets(
            pa.Array.from_buffers(pa.binary_view(), len(views), buffers)
        )
        return ids.view(self.dtype), offsets[first_word_indices] // self.dtype.itemsize

    def _make_room(self) -> None:
        """When the cache is full, evict all but its first half, which holds the frequent words."""
        if len(self.words) > CACHED_WORDS:
            n_retained = CACHED_WORDS // 2
            self.words, self.ids, self.slots = (
                self.words[:n_retained],
                self.ids[:n_retained],
                None,
            )
            self.directory = self.directory[
                self.directory.astype(np.uint32) < n_retained
            ]
        if self.slots is None:
            self.slots = np.zeros(1 << SLOT_BITS, SLOT_DTYPE)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any missing words.

        ``directory`` is a sorted array that packs each word's hash in the high bits and its index in the low bits.
        A hash collision re-encodes the word, so it affects performance but not correctness.
        """
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), f"^[{PLAIN_LETTERS}]+$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.has_shortcut
        if self.ignores_case:
            words = pc.if_else(
                is_plain,
                pc.ascii_lower(words.view(pa.string())).view(pa.binary()),
                words,
            )
        hashes = _hash_words(words) << 32
        entries = np.empty(len(words), np.uint32)
        order = np.argsort(hashes)
        entries[order] = self.directory.take(
            np.searchsorted(self.directory, hashes[order]), mode="clip"
        )
        misses = np.flatnonzero(pc.not_equal(self.words.take(entries), words))
        word_chunks = [self.words]
        id_chunks = [self.ids]
        is_plain = is_plain[misses]
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_whole),
        ):
            entries[indices] = sum(map(len, word_chunks)) + np.arange(len(indices))
            word_chunks.append(words.take(indices))
            id_chunks.append(to_binary_array(*encode(word_chunks[-1])))
        new_entries = np.sort(hashes[misses] | entries[misses])
        self.directory = np.insert(
            self.directory, np.searchsorted(self.directory, new_entries), new_entries
        )
        self.words, self.ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return entries


def tokenize(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id`` and the binary token ``ids`` for each row. Null or empty text yields only the end id."""
    shared_encoder = share(documents.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in rebatch_by_size(batches, "ids", CHUNK_BYTES):
            yield chunk.set_column(1, "ids", shared_encoder.value.encode(chunk["ids"]))

    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("ids"))
    return texts.mapInArrow(encode_batches, texts.schema)


class _ShortWordReader:
    """Reads words of up to :data:`SHORT_BYTES` as two integers. Spaces map to zero, so trailing spaces are ignored."""

    def __init__(self, data: np.ndarray):
        padded = np.pad(data ^ ord(" "), (0, SHORT_BYTES))
        self.from_each_byte = np.ndarray(
            len(data), f"V{SHORT_BYTES}", padded, strides=1
        )

    def keys(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash table slot and the front and back halves of its key."""
        halves = self.from_each_byte[starts].view("<u8").reshape(-1, 2)
        fronts, backs = (halves & SHORT_MASKS.take(lengths, axis=0, mode="clip")).T
        hashes = (
            fronts ^ (fronts >> 29) + backs * np.uint64(0xBF58476D1CE4E5B9)
        ) * np.uint64(0x94D049BB133111EB)
        return (hashes >> (64 - SLOT_BITS)).view(np.int64), fronts, backs


def _build_final_form_tokenizer(
    tokenizer: Tokenizer, final_forms: dict[str, str]
) -> Tokenizer:
    """Build a BPE-only tokenizer for the given letters, using word-final letter forms in place of :data:`WORD_END`.

    No merge extends past a word-final letter, so words can be concatenated without the cost of pre-tokenization.
    """
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    token_forms = {}
    for token in vocab:
        if (letters := token.removesuffix(WORD_END)) and final_forms.keys() >= set(
            letters
        ):
            token_forms[token] = (
                token if token == letters else letters[:-1] + final_forms[letters[-1]]
            )
    merges = [
        (token_forms[left], token_forms[right])
        for left, right in json.loads(tokenizer.to_str())["model"].get("merges", [])
        if token_forms.keys() >= {left, right, left + right}
    ]
    return Tokenizer(
        BPE({form: vocab[token] for token, form in token_forms.items()}, merges)
    )


def _split_words(
    texts: pa.Array, split_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, the word offsets and the index of each text's first word.

    ``split_table`` flags the pairs of character classes that form a word boundary.
    """
    data, offsets = to_bytes_and_offsets(texts)
    classes = np.frombuffer(
        bytearray(memoryview(data)).translate(BYTE_CLASSES), np.uint8
    )
    lead_positions = np.flatnonzero(data[:-1] == LETTER_LEAD)
    lead_positions = lead_positions[np.isin(data[lead_positions + 1], LETTER_TAILS)]
    classes[lead_positions] = classes[lead_positions + 1] = LETTER
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = np.frombuffer(
        bytearray(memoryview(classes[:-1] * len(CLASSES) + classes[1:])).translate(
            split_table
        ),
        bool,
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return data, starts, np.searchsorted(starts, offsets)


def _build_binary_views(values: pa.Array, indices: np.ndarray) -> np.ndarray:
    """Build :data:`VIEW_DTYPE` views of the values at ``indices``. They remain valid when more values are appended."""
    views = np.frombuffer(
        values.take(indices).cast(pa.binary_view()).buffers()[1],
        VIEW_DTYPE,
        len(indices),
    ).copy()
    is_out_of_line = views["size"] > INLINE_BYTES
    views["buffer"][is_out_of_line] = 0
    views["offset"][is_out_of_line] = np.frombuffer(values.buffers()[1], "<i4")[
        values.offset + indices[is_out_of_line]
    ]
    return views.view(SLOT_DTYPE["view"])


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word. The empty word hashes to zero."""
    data, offsets = to_bytes_and_offsets(words)
    positions = np.arange(len(data), dtype=np.uint32) - offsets[:-1].astype(
        np.uint32
    ).repeat(np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        HASH_FACTORS.take(positions & len(HASH_FACTORS) - 1) * data,
        dtype=np.uint32,
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets]).astype(np.uint64)
