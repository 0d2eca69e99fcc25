"""Match cues (hashes of terms and their character n-grams) against successive slices of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quadrat.llm.arrays import (
    sizes_to_offsets,
    count_pairs,
    distinct,
    ranges,
    find_run_offsets,
)
from quadrat.llm.linear import SparseMatrix
from quadrat.llm.words import Words, feature_slots, split_terms

# Character n-grams let a cue match the inflections and compounds of a stem.
_NGRAM_SIZES = (5, 6, 7, 8)
# Within a text, a cue counts once per distinct term that contains it, up to this limit.
_MAX_HITS = 4
_MIN_INDEX_BITS = 19
# Each finder's cache uses about 32 MB. Evicted terms are simply looked up again.
_MEMORY_BITS = 20
_REMEMBERED_PLACES = 4_000_000


def extract_candidate_cues(terms: Words) -> np.ndarray:
    """Return the sorted, distinct hashes of all terms and their character n-grams."""
    return distinct(terms.character_grams(_NGRAM_SIZES, whole_words=True)[1])


class CueFinder:
    """Matches terms against the sorted ``cues``. Results are cached per term because most terms recur often."""

    def __init__(self, cues: np.ndarray):
        self.cues = cues
        self._index_bits = max(_MIN_INDEX_BITS, len(cues).bit_length() + 1)
        slots = feature_slots(cues, self._index_bits)
        run_starts = find_run_offsets(slots)[:-1]
        self._index = np.full(1 << self._index_bits, -1, np.int32)
        self._index[slots[run_starts]] = run_starts
        self._memory = np.zeros(
            1 << _MEMORY_BITS,
            [("term", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._forget()

    def hits(self, terms: Words) -> tuple[SparseMatrix, np.ndarray]:
        """Return a text-by-cue matrix of capped hit counts and the number of distinct terms per text."""
        rows, cue_counts, cue_indices = self._held(terms)
        hit_rows, hit_cues, hit_counts = count_pairs(
            np.repeat(rows, cue_counts), cue_indices
        )
        matrix = SparseMatrix(
            hit_rows,
            hit_cues,
            np.minimum(hit_counts, _MAX_HITS),
            (len(terms.counts), len(self.cues)),
        )
        return matrix, np.bincount(rows, minlength=len(terms.counts))

    def add_hits(
        self, totals: np.ndarray, texts: pa.Array, weights: np.ndarray
    ) -> None:
        """Add each cue's capped hit counts, weighted per text, to ``totals`` in place."""
        rows, cue_counts, cue_indices = self._held(split_terms(texts))
        cue_bits = len(self.cues).bit_length()
        dtype = np.uint32 if len(texts) << cue_bits < 2**32 else np.int64
        packed_pairs = np.repeat(
            rows.astype(dtype) << cue_bits, cue_counts
        ) | cue_indices.astype(dtype)
        packed_pairs.sort()
        within_limit = np.ones(len(packed_pairs), bool)
        within_limit[_MAX_HITS:] = packed_pairs[_MAX_HITS:] != packed_pairs[:-_MAX_HITS]
        hits_per_text = np.bincount(rows, cue_counts, len(texts)).astype(np.int64)
        np.add.at(
            totals,
            packed_pairs & (1 << cue_bits) - 1,
            np.repeat(weights, hits_per_text) * within_limit,
        )

    def _held(self, terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and cue count of each distinct (text, term) pair, and the flattened cue indices."""
        if self._filled > _REMEMBERED_PLACES:
            self._forget()
        hashes = terms.hashes()
        slots = feature_slots(hashes, _MEMORY_BITS)
        cached = self._memory.take(slots)
        misses = np.flatnonzero((cached["term"] != hashes) | (cached["count"] < 0))
        cue_indices, cue_counts = self._search(
            terms._replace(vocabulary=terms.vocabulary.take(misses)), hashes[misses]
        )
        offsets = self._filled + sizes_to_offsets(cue_counts)
        cached["term"][misses], cached["start"][misses], cached["count"][misses] = (
            hashes[misses],
            offsets[:-1],
            cue_counts,
        )
        self._memory.put(slots[misses], cached.take(misses))
        self._filled = offsets[-1]
        if self._filled > len(self._places):
            self._places = np.pad(self._places, (0, self._filled - len(self._places)))
        self._places[offsets[0] : self._filled] = cue_indices

        rows, term_indices, _ = terms.bags()
        entries = cached.take(term_indices)
        return (
            rows,
            entries["count"],
            self._places.take(ranges(entries["start"], entries["count"])),
        )

    def _search(
        self, terms: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the distinct cues in each vocabulary term, and the cue count per term."""
        term_indices, keys = terms.character_grams(_NGRAM_SIZES)
        term_indices = np.append(term_indices, np.arange(len(hashes), dtype=np.int32))
        keys = np.append(keys, hashes)
        # Probe linearly from the first cue with the same leading bits. Hashes are uniform, so few probes are needed.
        cue_indices = self._index.take(feature_slots(keys, self._index_bits))
        pending = np.flatnonzero(cue_indices >= 0)
        matches = [np.empty(0, np.int64)]
        while len(pending):
            term_indices = term_indices[pending]
            keys = keys[pending]
            cue_indices = cue_indices[pending]
            cues = self.cues.take(cue_indices)
            match_indices = np.flatnonzero(cues == keys)
            matches.append(
                term_indices[match_indices].astype(np.int64) << 32
                | cue_indices[match_indices]
            )
            cue_indices += 1
            pending = np.flatnonzero((cues < keys) & (cue_indices < len(self.cues)))
        packed_pairs = distinct(*matches)
        return packed_pairs.astype(np.int32), np.bincount(
            packed_pairs >> 32, minlength=len(hashes)
        )

    def _forget(self) -> None:
        self._memory["count"] = -1
        self._places, self._filled = np.empty(_REMEMBERED_PLACES, np.int32), 0
