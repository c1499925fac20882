"""Detect benchmark items in training documents using approximate substring matching.

An item allowed up to ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one
piece unchanged. Each exact hit on a piece is verified with Myers' bit-parallel edit distance: first
against the surrounding run of pieces that fits in a machine word, which cheaply rejects false positives
without losing matches (Navarro and Baeza-Yates, 1999), then against the full item.

The corpus is never shuffled. Items are sent to the executors in size-bounded blocks, one pass per block.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import (
    limit_arrow_batch_size,
    pack_row_struct,
    chunked,
    unpack_row_struct,
    to_utf8_bytes,
)
from stationcast.llm.offsets import with_offsets
from stationcast.sources.workspace import materialize

_MATCHES_TYPE = "array<struct<distance: int, item_id: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"distance": pa.int32(), "item_id": pa.int64()})
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_BITS = 64
_REDUCED_ALPHABET_SIZE = 128
_CHARS_PER_BATCH = 2**21
_HITS_PER_BATCH = 2**13


@dataclass(frozen=True)
class MatchSettings:
    """Settings for approximate matching. Case, ASCII punctuation and whitespace are always normalized.

    ``error_rate`` is the fraction of an item's characters that may be inserted, deleted or substituted.
    Items shorter than ``min_chars`` are skipped because they would match by chance. ``block_chars``
    limits the item text a task holds in memory and does not affect the result.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int = 2**22

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_chars < 1:
            raise ValueError("error_rate must be in [0, 1) and min_chars positive")


def with_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a ``matches`` column with the ``distance`` and ``item_id`` of every item found in the text.

    ``items`` must have ``item_id`` and ``text``. Matches are sorted by distance, the minimum edit distance
    between the item and any substring of the text, then by id. Rows are processed independently, so
    duplicates and null ids are safe. Null or empty texts and items never match, duplicate items count
    once, and an empty ``items`` yields empty arrays. Input columns are preserved, except that an
    existing ``matches`` is replaced.
    """
    limit_arrow_batch_size(docs)
    df = pack_row_struct(docs, matches=F.array().cast(_MATCHES_TYPE))
    for block_idx, block in enumerate(_iter_item_blocks(items, settings.block_chars)):
        if block_idx:
            df = materialize(df)
        df = df.withColumn(
            "matches",
            F.concat(
                "matches", _find_matches(block, settings, to_utf8_bytes("row.text"))
            ),
        )
    return unpack_row_struct(
        df.withColumn("matches", F.sort_array("matches")), "matches"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows in which ``with_matches`` finds any item, preserving all input columns."""
    matches_df = with_matches(
        pack_row_struct(docs, text=F.col("text")), items, settings
    )
    return unpack_row_struct(matches_df.filter(F.size("matches") == 0))


def normalize(text: bytes) -> str:
    """Decode and case-fold UTF-8 text, replace ASCII punctuation with spaces and collapse whitespace."""
    return " ".join(
        text.translate(_PUNCTUATION_TO_SPACE)
        .decode(errors="replace")
        .casefold()
        .split()
    )


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between an arbitrary-length pattern and any substring of ``text``."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    distances = _myers_distances(
        (char_masks[char] for char in text), 1 << len(pattern) - 1, len(pattern)
    )
    return min(distances, default=len(pattern))


def _myers_distances(eq_masks: Iterable, last_bit, distance) -> Iterator:
    """Yield the minimum edit distance of a substring ending at each text position (Myers, 1999).

    ``eq_masks`` has one bitmask per text character, marking the pattern positions equal to it. Arguments
    are integers for a single pattern, or arrays of machine words to vectorize over many patterns.
    """
    vertical_pos = all_bits = last_bit | (last_bit - 1)
    vertical_neg = 0
    for eq_mask in eq_masks:
        x_vertical = eq_mask | vertical_neg
        x_horizontal = (
            ((eq_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | eq_mask
        horizontal_pos = vertical_neg | ~(x_horizontal | vertical_pos)
        horizontal_neg = vertical_pos & x_horizontal
        distance = (
            distance
            + ((horizontal_pos & last_bit) != 0)
            - ((horizontal_neg & last_bit) != 0)
        )
        horizontal_pos = horizontal_pos << 1
        horizontal_neg = horizontal_neg << 1
        vertical_pos = (horizontal_neg | ~(x_vertical | horizontal_pos)) & all_bits
        vertical_neg = horizontal_pos & x_vertical
        yield distance


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield blocks of ``(item_id, text)`` tuples, each exceeding ``block_chars`` by at most one item."""
    items = items.select(
        F.col("item_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).distinct()
    items = items.withColumn("size", F.length("text") + 1)
    total_size = items.agg(F.sum("size")).first()[0] or 0
    if total_size > block_chars:
        items = materialize(with_offsets(items, ["item_id"], {"start": "size"}))
    else:
        items = items.withColumn("start", F.lit(0))
    for start in range(0, total_size, block_chars):
        block = items.filter(
            F.col("start").between(start, start + block_chars - 1)
        ).collect()
        if block:
            yield [(item.item_id, bytes(item.text)) for item in block]


def _find_matches(items: list[tuple], settings: MatchSettings, text: Column) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def find_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(items, settings)
        for texts in batches:
            chunks = chunked(
                (normalize(text.as_py()) for text in texts), _CHARS_PER_BATCH
            )
            yield pa.array(
                [matches for chunk in chunks for matches in matcher.matches(chunk)],
                _MATCHES_ARROW_TYPE,
            )

    return find_items(text)


class _Matcher:
    """An Aho-Corasick automaton over item pieces, with character bitmasks for each run of consecutive pieces."""

    _PIECE = np.dtype(
        [
            (name, np.int64)
            for name in ("item", "end", "run", "run_start", "length", "budget")
        ]
    )

    def __init__(self, items: Sequence[tuple], settings: MatchSettings):
        normalized_items = [(item_id, normalize(text)) for item_id, text in items]
        self.items = [
            (item_id, text, int(settings.error_rate * len(text)))
            for item_id, text in normalized_items
            if len(text) >= settings.min_chars
        ]
        pieces = []
        runs = []
        piece_ids_by_text = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self.items):
            bounds = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
            pieces_per_run = max(_WORD_BITS // max(np.diff(bounds)), 1)
            for run_pieces in np.array_split(
                range(max_edits + 1), max_edits // pieces_per_run + 1
            ):
                start = bounds[run_pieces[0]]
                run = text[start : bounds[run_pieces[-1] + 1]][:_WORD_BITS]
                for piece_idx in run_pieces:
                    piece_ids_by_text[
                        text[bounds[piece_idx] : bounds[piece_idx + 1]]
                    ].append(len(pieces))
                    pieces.append(
                        (
                            item_idx,
                            bounds[piece_idx + 1],
                            len(runs),
                            start,
                            len(run),
                            len(run_pieces) - 1,
                        )
                    )
                runs.append(run)
        self.pieces = np.array(pieces, self._PIECE)
        self.places = np.zeros((len(runs), _REDUCED_ALPHABET_SIZE), np.uint64)
        for char_masks, run in zip(self.places, runs):
            np.bitwise_or.at(
                char_masks,
                _reduce_alphabet(run),
                np.uint64(1) << np.arange(len(run), dtype=np.uint64),
            )
        self.automaton = ahocorasick.Automaton()
        for piece_text, piece_ids in piece_ids_by_text.items():
            self.automaton.add_word(piece_text, piece_ids)
        self.automaton.make_automaton()

    def matches(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the ``(distance, item_id)`` matches for each normalized text."""
        results = [[] for _ in texts]
        for (doc_idx, item_idx), windows in self._windows(texts).items():
            item_id, pattern, max_edits = self.items[item_idx]
            distance = min(
                substring_distance(pattern, texts[doc_idx][low:high])
                for low, high in windows
            )
            if distance <= max_edits:
                results[doc_idx].append((distance, item_id))
        return results

    def _windows(
        self, texts: Sequence[str]
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the windows around candidate hits, keyed by text and item index, with overlaps merged."""
        windows = defaultdict(list)
        if not self.items:
            return windows
        joined_text = "\n".join(texts)
        symbols = _reduce_alphabet(joined_text)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        hits = (
            (last + 1, piece_id)
            for last, piece_ids in self.automaton.iter(joined_text)
            for piece_id in piece_ids
        )
        for hit_batch in batched(hits, _HITS_PER_BATCH):
            hit_ends, piece_ids = np.array(hit_batch).T
            is_candidate = self._run_occurs(symbols, hit_ends, self.pieces[piece_ids])
            hit_ends = hit_ends[is_candidate]
            pieces = self.pieces[piece_ids[is_candidate]]
            doc_indices = np.searchsorted(text_starts, hit_ends) - 1
            item_starts = hit_ends - pieces["end"] - text_starts[doc_indices]
            for doc_idx, item_idx, start in zip(
                doc_indices.tolist(), pieces["item"].tolist(), item_starts.tolist()
            ):
                _, pattern, max_edits = self.items[item_idx]
                low = max(start - max_edits, 0)
                high = start + len(pattern) + max_edits
                spans = windows[doc_idx, item_idx]
                while spans and spans[-1][1] >= low:
                    previous = spans.pop()
                    low = min(low, previous[0])
                    high = max(high, previous[1])
                spans.append((low, high))
        return windows

    def _run_occurs(
        self, symbols: np.ndarray, hit_ends: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return whether each hit's run of ``n`` pieces matches the surrounding text with fewer than ``n`` edits."""
        lengths = pieces["length"]
        max_edits = pieces["budget"]
        run_ids = pieces["run"].copy()
        window_starts = hit_ends - pieces["end"] + pieces["run_start"] - max_edits
        offsets = range((lengths + 2 * max_edits).max())
        eq_masks = (
            self.places[run_ids, symbols.take(window_starts + offset, mode="clip")]
            for offset in offsets
        )
        last_bits = np.uint64(1) << (lengths - 1).astype(np.uint64)
        return (
            reduce(np.minimum, _myers_distances(eq_masks, last_bits, lengths))
            <= max_edits
        )


def _reduce_alphabet(text: str) -> np.ndarray:
    """Map characters to a smaller alphabet. Collisions can only decrease the edit distance."""
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4") & (_REDUCED_ALPHABET_SIZE - 1)
    ).astype(np.uint8)
