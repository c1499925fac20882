"""Deduplicate repeated passages using sliding sentence spans and word windows.

Each span of consecutive sentences is hashed, and a single shuffle groups identical spans. Sentences
covered by any occurrence after the first are removed. Tasks deduplicate each batch locally and send
only one occurrence to the span's partition, so even a passage found in a third of all documents
does not become a hot key.

Unpunctuated text, such as a transcript, is split into sentences by winnowing (Schleimer, Wilkerson
and Aiken, 2003). Split points depend only on nearby words, so all copies of a passage share them.

A passage can also start or end mid-sentence, so repeated 51-word windows are removed too. Each window
selects one of its n-grams as an anchor, again by winnowing, and adjacent windows with the same anchor
are shuffled as one span. If that span is a duplicate, so are all its windows. Windows are compared
individually only where different spans share an anchor, such as at the ends of a passage.
"""

import re
import struct
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.documents import (
    limit_arrow_batch_size,
    pack_row_struct,
    chunked,
    document_key,
    unpack_row_struct,
    to_utf8_bytes,
)
from stationcast.operators.joins import prefilter_by_keys
from stationcast.sources.workspace import materialize

# Matches a newline, a full-width terminator, or a terminator before whitespace, plus trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""([.!?…。！？\n](?:(?<=[。！？\n])\s*|["')\]”’»]*+\s+))"""
)
_WORD_PATTERN = re.compile(r"\S+\s*")
_RUN_ON_WORDS, _WINNOWED_WORDS = 50, 8
_WINDOW_WORDS, _ANCHOR_WORDS = 51, 16
_PHRASE_WEIGHTS = np.cumprod(np.full(_ANCHOR_WORDS, 0x9E3779B97F4A7C15, np.uint64))
_BYTES_AT_ONCE, _BYTES_PER_WINDOW = 2**23, 64
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "in_words": pa.bool_(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.int64(),
        "is_repeat": pa.bool_(),
    }
)

# (in_words, start, stop, anchor, digest). Two spans are equal if their anchor and digest match.
_Span = tuple[bool, int, int, int, int]


@dataclass(frozen=True)
class SpanSettings:
    """Length settings for the spans starting at each sentence. Matching ignores case and spacing.

    A span covers ``sentences`` sentences and is extended as needed to reach ``min_words``, since a few
    short sentences can repeat by chance. Fewer sentences also form a span if they reach ``long_words``.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 40

    def __post_init__(self):
        if self.sentences < 1 or self.long_words < 1:
            raise ValueError("sentences and long_words must be positive")


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, each with its trailing whitespace. Leading whitespace is dropped.

    Runs of over 50 words without a terminator or newline are split into sentences of at most 8 words.
    """
    parts = _SENTENCE_END_PATTERN.split(text.lstrip())
    sentences = []
    for sentence in map(add, parts[::2], [*parts[1::2], ""]):
        if (
            len(sentence) > 2 * _RUN_ON_WORDS
            and len(sentence.split(maxsplit=_RUN_ON_WORDS)) > _RUN_ON_WORDS
        ):
            sentences += _split_by_winnowing(sentence)
        elif sentence:
            sentences.append(sentence)
    return sentences


def find_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return duplicate spans as a document ``key`` and a sentence range ``[start, stop)``.

    When ``in_words`` is true, the range indexes words instead. A row may represent several adjacent
    spans, and rows may overlap.
    """

    def extract_spans(text: str) -> Iterator[_Span]:
        return chain(_sentence_spans(text, settings), _anchored_spans(text))

    def estimate_window_bytes(ranges: Sequence[dict]) -> int:
        return _BYTES_PER_WINDOW * sum(
            len(_window_starts(word_range)) for word_range in ranges
        )

    limit_arrow_batch_size(docs)
    texts = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    matches = materialize(_find_span_matches(texts, extract_spans))
    partial_matches = matches.where("in_words AND NOT is_repeat")
    partial_matches = materialize(
        partial_matches.groupBy("key").agg(
            F.collect_set(F.struct("start", "stop")).alias("ranges")
        )
    )
    window_matches = _find_span_matches(
        prefilter_by_keys(texts, partial_matches, ["key"]).join(partial_matches, "key"),
        _windows,
        estimate_window_bytes,
    )
    return matches.unionByName(window_matches).where("is_repeat").drop("is_repeat")


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_sentences`` and ``removed_chars`` counts.

    The first occurrence by ``doc_id``, then position, is kept; duplicates within a text are removed too.
    Null ids sort last, and the text hash breaks ties. Rows with the same id and text are treated as one
    document and get the same result. Texts without duplicates, including null and empty ones, are
    unchanged, and a text may become empty. A partially removed sentence counts as removed.
    All rows and other columns are preserved, but existing columns with those two names are replaced.
    """

    @F.arrow_udf("text string, sentences int, chars int")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(text.as_py().decode(errors="replace"), doc_spans.as_py())
                if doc_spans.is_valid
                else (None, 0, 0)
            )
            for text, doc_spans in zip(texts, spans)
        ]
        return pa.array(
            results,
            pa.struct(
                {"text": pa.string(), "sentences": pa.int32(), "chars": pa.int32()}
            ),
        )

    repeated_spans = find_repeated_spans(docs, settings)
    spans_by_doc = repeated_spans.groupBy("key").agg(
        F.collect_set(F.struct("in_words", "start", "stop")).alias("spans")
    )
    docs_with_spans = pack_row_struct(docs, key=document_key()).join(
        spans_by_doc, "key", "left"
    )
    removal_results = docs_with_spans.withColumn(
        "cut",
        remove_spans_udf(
            F.when(F.col("spans").isNotNull(), to_utf8_bytes("row.text")), "spans"
        ),
    )
    cleaned = removal_results.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row"),
        F.col("cut.sentences").alias("removed_sentences"),
        F.col("cut.chars").alias("removed_chars"),
    )
    return unpack_row_struct(cleaned, "removed_sentences", "removed_chars")


def _find_span_matches(
    texts: DataFrame,
    extract_spans: Callable[..., Iterable[_Span]],
    estimate_extra_bytes: Callable[..., int] = lambda: 0,
) -> DataFrame:
    """Find duplicate spans (``is_repeat``) and spans that share an anchor with a different span.

    Any columns after ``key`` and ``text`` are passed to both callbacks.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for chunk in chunked(
            rows,
            _BYTES_AT_ONCE,
            lambda row: len(row[2]) + 100 + estimate_extra_bytes(*row[3:]),
        ):
            yield _collect_occurrences(chunk, extract_spans)

    spans = texts.select("key.*", *texts.columns[1:]).mapInArrow(
        emit_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    # Spans resolved within their batch have a null anchor and need no comparison, so partition them by document.
    spans = spans.withColumn(
        "document", F.when(F.isnull("anchor"), F.hash("doc_id", "text_hash"))
    )
    anchor_window = Window.partitionBy("anchor", "document")
    span_window = Window.partitionBy("anchor", "document", "digest")
    has_variants = F.min("digest").over(anchor_window) != F.max("digest").over(
        anchor_window
    )
    rank = F.rank().over(
        span_window.orderBy(F.asc_nulls_last("doc_id"), "text_hash", "start")
    )
    return (
        spans.withColumn("varies", has_variants)
        .withColumn(
            "is_repeat", F.col("is_repeat") | (F.isnotnull("anchor") & (rank > 1))
        )
        .where("is_repeat OR varies OR anchor IS NULL")
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "in_words",
            "start",
            "stop",
            "is_repeat",
        )
    )


def _collect_occurrences(
    docs: Sequence[tuple], extract_spans: Callable[..., Iterable[_Span]]
) -> pa.RecordBatch:
    """Return first span occurrences and merged duplicate ranges for ``(doc_id, text_hash, text, ...)`` rows."""
    seen, variant_counts, rows = set(), {}, []
    distinct_docs = {(doc[0] is None, doc[0] or 0, doc[1]): doc for doc in docs}
    for _, (doc_id, text_hash, text, *extra_args) in sorted(distinct_docs.items()):
        duplicate_runs = []
        for in_words, start, stop, anchor, digest in extract_spans(
            text.decode(errors="replace"), *extra_args
        ):
            if (span_key := (anchor << 64) + digest) not in seen:
                seen.add(span_key)
                # Two variants prove that an anchor's spans differ; the cap keeps common n-grams from becoming hot keys.
                variant_counts[anchor] = count = variant_counts.get(anchor, 0) + 1
                rows.append(
                    (
                        doc_id,
                        text_hash,
                        in_words,
                        start,
                        stop,
                        anchor if count <= 2 else None,
                        digest,
                        False,
                    )
                )
            elif (
                duplicate_runs
                and in_words == duplicate_runs[-1][0]
                and start <= duplicate_runs[-1][2]
            ):
                duplicate_runs[-1][2] = max(duplicate_runs[-1][2], stop)
            else:
                duplicate_runs.append([in_words, start, stop])
        rows += [(doc_id, text_hash, *run, None, None, True) for run in duplicate_runs]
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_OCCURRENCE_SCHEMA))
    )


def _split_by_winnowing(sentence: str) -> list[str]:
    """Split after every word that has the minimum hash in at least one sliding window."""
    words = _WORD_PATTERN.findall(sentence)
    hashes = np.array(
        [xxhash.xxh32_intdigest(word.rstrip().lower().encode()) for word in words]
    )
    min_offsets = sliding_window_view(hashes, _WINNOWED_WORDS).argmin(axis=1)
    split_points = np.union1d(
        np.arange(len(min_offsets)) + min_offsets + 1, [0, len(words)]
    )
    return [
        "".join(words[start:stop]) for start, stop in pairwise(split_points.tolist())
    ]


def _sentence_spans(text: str, settings: SpanSettings) -> Iterator[_Span]:
    sentences = [
        " ".join(sentence.split()).encode()
        for sentence in split_sentences(text.lower())
    ]
    word_offsets = list(
        accumulate((sentence.count(b" ") + 1 for sentence in sentences), initial=0)
    )
    for start, word_offset in enumerate(word_offsets[:-1]):
        stop = bisect_left(
            word_offsets, word_offset + settings.min_words, start + settings.sentences
        )
        if stop <= len(sentences):
            yield False, start, stop, *_hash_halves(b"\n".join(sentences[start:stop]))
        long_stop = bisect_left(word_offsets, word_offset + settings.long_words, start)
        if long_stop < stop and long_stop <= len(sentences):
            yield False, start, long_stop, *_hash_halves(
                b"\n".join(sentences[start:long_stop])
            )


def _anchored_spans(text: str) -> Iterator[_Span]:
    """Merge adjacent word windows that share an anchor (their first minimum-hash n-gram) into spans."""
    word_hashes = _word_hashes(text)
    if len(word_hashes) < _WINDOW_WORDS:
        return
    ngram_hashes = np.correlate(word_hashes, _PHRASE_WEIGHTS)
    # Pack the index into the low bits so that min also gives the position. argmin would copy every window.
    indexed_hashes = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    anchor_positions = (
        sliding_window_view(indexed_hashes, _WINDOW_WORDS - _ANCHOR_WORDS + 1)
        .min(axis=1)
        .astype(np.uint32)
    )
    starts = [
        0,
        *(np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1).tolist(),
    ]
    anchors = ngram_hashes[anchor_positions[starts]].view(np.int64).tolist()
    for (start, next_start), anchor in zip(
        pairwise([*starts, len(anchor_positions)]), anchors
    ):
        stop = next_start - 1 + _WINDOW_WORDS
        yield True, start, stop, anchor, _hash_halves(
            word_hashes[start:stop].tobytes()
        )[0]


def _windows(text: str, ranges: Sequence[dict]) -> Iterator[_Span]:
    """Yield each individual window within the given word ranges, in order."""
    word_hashes = _word_hashes(text)
    for start in sorted(chain.from_iterable(map(_window_starts, ranges))):
        stop = start + _WINDOW_WORDS
        yield True, start, stop, *_hash_halves(word_hashes[start:stop].tobytes())


def _window_starts(words: dict) -> range:
    return range(words["start"], words["stop"] - _WINDOW_WORDS + 1)


def _word_hashes(text: str) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )


def _hash_halves(data: bytes) -> tuple[int, int]:
    return struct.unpack(">qq", xxhash.xxh3_128_digest(data))


def _iter_sentence_fragments(
    text: str, spans: Sequence[dict]
) -> Iterator[tuple[int, str, bool]]:
    """Split sentences at word span boundaries and yield ``(sentence_index, fragment, is_covered)``."""
    covered_sentences = set()
    covered_words = set()
    word_offset = 0
    for span in spans:
        (covered_words if span["in_words"] else covered_sentences).update(
            range(span["start"], span["stop"])
        )
    for sentence_index, sentence in enumerate(split_sentences(text)):
        stop = word_offset + len(sentence.split())
        if sentence_index in covered_sentences or covered_words.isdisjoint(
            range(word_offset, stop)
        ):
            yield sentence_index, sentence, sentence_index in covered_sentences
        else:
            for is_covered, run in groupby(
                enumerate(_WORD_PATTERN.findall(sentence), word_offset),
                lambda item: item[0] in covered_words,
            ):
                yield sentence_index, "".join(word for _, word in run), is_covered
        # A full-width terminator can end a sentence in the middle of a whitespace-delimited word.
        word_offset = stop if sentence[-1].isspace() else stop - 1


def _remove_spans(text: str, spans: Sequence[dict]) -> tuple[str, int, int]:
    """Return the text with spans removed, the affected sentence count and the removed character count."""
    kept_fragments, affected_sentences = [], set()
    for sentence_index, fragment, is_covered in _iter_sentence_fragments(text, spans):
        if not is_covered:
            kept_fragments.append(fragment)
            continue
        affected_sentences.add(sentence_index)
        if kept_fragments and "\n" in fragment and "\n" not in kept_fragments[-1]:
            # Preserve the removed sentence's newline so that paragraphs do not merge.
            kept_fragments[-1] = (
                kept_fragments[-1].rstrip() + fragment[len(fragment.rstrip()) :]
            )
    cleaned = (
        text[: len(text) - len(text.lstrip())] + "".join(kept_fragments)
        if kept_fragments
        else ""
    )
    return cleaned, len(affected_sentences), len(text) - len(cleaned)
