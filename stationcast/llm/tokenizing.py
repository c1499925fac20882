"""Encode text using a Hugging Face ``tokenizers`` tokenizer file."""

import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationcast.llm.documents import chunked

# With this tokenizer pipeline, whitespace only separates words and each word is encoded independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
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
]
# Latin and Cyrillic letters that the pipeline only lowercases, plus trailing punctuation that it splits off.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]+)(?P<stops>[.,;:!?]*)$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_CHARS = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_SPLIT_BYTES = 2**20
_WORDS_PER_BATCH = 2**13


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[Sequence[bytes]], Iterator[bytes]]:
    """Build a function that encodes each UTF-8 text to token ids packed as little-endian 32-bit integers.

    No special tokens are added, and truncation and padding are disabled. If the pipeline guarantees
    identical ids, each distinct word is encoded only once per call, so pass texts in large batches.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_wordwise(tokenizer):
        return partial(_encode_by_word, tokenizer)
    return lambda texts: (
        _encode(tokenizer, text.decode(errors="replace")) for text in texts
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_by_word(tokenizer: Tokenizer, texts: Sequence[bytes]) -> Iterator[bytes]:
    """Encode plain words directly with the tokenizer's model, and all others with the full pipeline."""
    model_tokenize = tokenizer.model.tokenize

    def encode_letters(letters: str) -> bytes:
        byte_level_text = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_CHARS)
        )
        return pack_ids([token.id for token in model_tokenize(byte_level_text)])

    words, index_batches = _dictionary_encode_words(texts)
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    word_token_ids = pc.binary_join_element_wise(
        _encode_distinct_values(pc.utf8_lower(letters).fill_null(""), encode_letters),
        _encode_distinct_values(
            pc.coalesce(punctuation, words), partial(_encode, tokenizer)
        ),
        b"",
    )
    for batch in index_batches:
        yield from pc.binary_join(
            pa.ListArray.from_arrays(batch.offsets, word_token_ids.take(batch.values)),
            b"",
        ).to_pylist()


def _dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.Array, list[pa.ListArray]]:
    """Return the distinct words and, in small batches, each text as a list of dictionary indices."""
    strings = (text.decode(errors="replace") for text in texts)
    word_batches = [
        pc.ascii_split_whitespace(pa.array(chunk))
        for chunk in chunked(strings, _SPLIT_BYTES)
    ]
    encoded_chunks = (
        pa.chunked_array([batch.values for batch in word_batches])
        .dictionary_encode()
        .chunks
    )
    return encoded_chunks[-1].dictionary, [
        pa.ListArray.from_arrays(batch.offsets, chunk.indices)
        for batch, chunk in zip(word_batches, encoded_chunks)
    ]


def _encode_distinct_values(
    strings: pa.Array, encode: Callable[[str], bytes]
) -> pa.Array:
    dict_encoded = strings.dictionary_encode()
    starts = range(0, len(dict_encoded.dictionary), _WORDS_PER_BATCH)
    batches = (
        dict_encoded.dictionary.slice(start, _WORDS_PER_BATCH).to_numpy(
            zero_copy_only=False
        )
        for start in starts
    )
    return pa.concat_arrays(
        [pa.array(map(encode, batch), pa.binary()) for batch in batches]
    ).take(dict_encoded.indices)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    def get_steps(component, key: str) -> list | None:
        return (
            None if component is None else json.loads(component.__getstate__()).get(key)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _WORDWISE_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(re.fullmatch(r"<\S+>", token.content) for token in added_tokens)
    )
