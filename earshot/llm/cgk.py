"""An LSH index for finding passages within a small word-level edit distance of known items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence:
each step emits the symbol at a pointer, and a random bit derived from the step and the symbol
decides whether the pointer advances. Two walks misaligned by an edit soon resynchronise, so a small
edit distance maps to a small Hamming distance. Bit sampling then finds candidates: each hash table
is keyed by the symbols at random positions of one embedding, and tables are added until enough
edited items collide with their originals. Here the symbols are word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from earshot.kernels.arrays import spans
from earshot.llm.batches import offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Positions closer than this often hold the same word, which would make keys less selective.
SAMPLE_GAP = 4
# Number of randomly edited items used to estimate the recall of a size class.
NUM_TRIALS = 1000
# Samples from shorter items often cover a single word, which would cause too many false positives.
SAMPLED_WORDS = 5


@dataclass(frozen=True)
class SearchConfig:
    """Fuzzy search settings.

    A passage matches an item if their edit distance is at most ``edit_percent`` of the item's word
    count. ``recall`` is the target recall for passages with that many edits at random positions.
    Recall is higher with fewer edits, and exact copies are always found. More ``samples`` per table
    give fewer false positives but require more tables.
    """

    edit_percent: int = 20
    recall: float = 0.95
    samples: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall < 1 and self.samples > 0
        ):
            raise ValueError(
                "needs edit_percent below 50, recall below 1 and at least one sample"
            )

    def max_edits(self, size: int) -> int:
        return size * self.edit_percent // 100


@dataclass(frozen=True)
class SampledEmbedding:
    """A CGK embedding, defined by one hash function per step, and the positions sampled from it."""

    coins: np.ndarray
    places: Sequence[int]

    def advance(
        self, symbols: np.ndarray, pointers: np.ndarray, sample: int
    ) -> np.ndarray:
        """Advance the pointers from the previous sample, or from the start, to ``sample``."""
        for multiplier in self.coins[
            self.places[sample - 1] if sample else 0 : self.places[sample]
        ]:
            hashes = symbols.take(pointers, mode="clip")
            hashes *= multiplier
            pointers = pointers + (hashes.view(np.int64) < 0)
        return pointers

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the pointers and key prefixes after each sample, for walks from ``starts``."""
        pointers = starts
        keys = np.zeros(len(starts), np.uint64)
        for sample in range(len(self.places)):
            pointers = self.advance(symbols, pointers, sample)
            keys = _extend_hash(keys, symbols.take(pointers, mode="clip"))
            yield pointers, keys


class LshIndex:
    """An index of the items in one size class, keyed by one sampled embedding."""

    def __init__(
        self,
        embedding: SampledEmbedding,
        symbols,
        bounds: np.ndarray,
        items: np.ndarray,
    ):
        pointers, keys = zip(*embedding.keys(symbols, bounds[items]), strict=True)
        within_item = np.flatnonzero(pointers[-1] < bounds[items + 1])
        order = within_item[np.argsort(keys[-1][within_item])]
        self.sampling = embedding
        self.keys = keys[-1][order]
        self.items = items[order]
        self.leads = (pointers[0] - bounds[items])[order]
        self.shift = 64 - max(15, (32 * len(items)).bit_length())
        self.begins_key = np.zeros(2 ** (64 - self.shift), bool)
        self.begins_key[np.stack(keys)[:, order] >> self.shift] = True

    def collisions(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, anchor and start of each window that matches an item's key.

        The anchor is the position of the first sampled word. A window starts at every word, but
        windows with the same anchor continue identically, so one walk per word covers them all.
        A walk is pruned as soon as its key prefix cannot match an indexed key.
        """
        anchors = pointers = np.flatnonzero(self._may_match(symbols))
        keys = symbols[anchors]
        for sample in range(1, len(self.sampling.places)):
            pointers = self.sampling.advance(symbols, pointers, sample)
            keys = _extend_hash(keys, symbols.take(pointers, mode="clip"))
            active = np.flatnonzero(self._may_match(keys))
            anchors = anchors[active]
            pointers = pointers[active]
            keys = keys[active]
        run_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - run_starts
        entries = spans(run_starts, counts)
        anchors = np.repeat(anchors, counts)
        return self.items[entries], anchors, anchors - self.leads[entries]

    def _may_match(self, keys: np.ndarray) -> np.ndarray:
        return self.begins_key.take((keys >> self.shift).view(np.int64))


class ExactMatchIndex:
    """An index of items with exactly ``size`` words, keyed by a hash of all their words."""

    def __init__(self, size: int, symbols, bounds: np.ndarray, items: np.ndarray):
        self.size = size
        keys = self._window_keys(symbols)[bounds[items]]
        order = np.argsort(keys)
        self.keys, self.items = keys[order], items[order]

    def collisions(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Same as ``LshIndex.collisions``, with the window start as the anchor."""
        keys = self._window_keys(symbols)
        run_starts = np.searchsorted(self.keys, keys)
        starts = np.flatnonzero(self.keys.take(run_starts, mode="clip") == keys)
        counts = np.searchsorted(self.keys, keys[starts], "right") - run_starts[starts]
        entries = spans(run_starts[starts], counts)
        starts = np.repeat(starts, counts)
        return self.items[entries], starts, starts

    def _window_keys(self, symbols: np.ndarray) -> np.ndarray:
        keys = symbols
        for offset in range(1, self.size):
            keys = _extend_hash(keys[:-1], symbols[offset:])
        return keys


def build_indexes(
    items: Sequence[np.ndarray], config: SearchConfig
) -> list[LshIndex | ExactMatchIndex]:
    """Build indexes over non-empty items, bucketed into power-of-two size classes.

    Each class shares one window size. Short items that allow no edits use exact matching instead.
    """
    sizes = np.array(list(map(len, items)))
    symbols = np.concatenate(items)
    bounds = offsets(sizes)
    size_classes = 2 ** np.log2(sizes).astype(np.int64)
    is_exact = (sizes < SAMPLED_WORDS) & (config.max_edits(sizes) == 0)
    exact_indexes = [
        ExactMatchIndex(size, symbols, bounds, np.flatnonzero(sizes == size))
        for size in sorted(set(sizes[is_exact].tolist()))
    ]
    return exact_indexes + [
        LshIndex(
            embedding,
            symbols,
            bounds,
            np.flatnonzero(~is_exact & (size_classes == size)),
        )
        for size in sorted(set(size_classes[~is_exact].tolist()))
        for embedding in choose_embeddings(size, config)
    ]


def choose_embeddings(size: int, config: SearchConfig) -> list[SampledEmbedding]:
    """Draw embeddings for items of ``size`` to ``2 * size`` words until the target recall is met.

    A walk takes two steps per word on average. The first embedding takes no more steps than an item
    has words, so it never runs past the end of the item and every exact copy collides.
    """
    rng = np.random.default_rng([config.seed, size])
    originals = [
        _generate_random_symbols(rng, n)
        for n in rng.integers(size, 2 * size, NUM_TRIALS)
    ]
    edited = [
        _apply_random_edits(rng, item, config.max_edits(len(item)))
        for item in originals
    ]
    edited_symbols = np.concatenate(edited)
    symbols = np.concatenate(originals)
    bounds = offsets(list(map(len, originals)))
    embeddings, found = [], np.zeros(NUM_TRIALS, bool)
    while found.mean() < config.recall:
        steps = 2 * size if embeddings else size
        gaps = np.arange(config.samples) * min(SAMPLE_GAP, steps // config.samples)
        positions = np.sort(rng.integers(steps - gaps[-1], size=config.samples)) + gaps
        embeddings.append(
            SampledEmbedding(
                _generate_random_symbols(rng, steps) | 1, positions.tolist()
            )
        )
        index = LshIndex(embeddings[-1], symbols, bounds, np.arange(NUM_TRIALS))
        found[index.collisions(edited_symbols)[0]] = True
    return embeddings


def find_closest_passage(
    item: Sequence[int], window: Sequence[int]
) -> tuple[int, int, int]:
    """Return (exact edit distance, start, end) for the span of ``window`` closest to ``item``."""
    edits, end = _find_best_match_end(item, window)
    _, length = _find_best_match_end(item[::-1], window[:end][::-1])
    return edits, end - length, end


def _find_best_match_end(item: Sequence[int], window: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance and its earliest end, by Myers' bit-vector search (1999)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = 1 << len(item) - 1
    all_bits = (1 << len(item)) - 1
    vert_pos = all_bits
    vert_neg = 0
    distance = len(item)
    best = distance, 0
    for end, symbol in enumerate(window, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_bits
        vert_neg = horiz_pos << 1 & diag_zero & all_bits
        best = min(best, (distance, end))
    return best


def _extend_hash(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return keys * HASH_MULTIPLIER + symbols


def _generate_random_symbols(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(2**64, size=count, dtype=np.uint64)


def _apply_random_edits(
    rng: np.random.Generator, item: np.ndarray, num_edits: int
) -> np.ndarray:
    """Return ``item`` with ``num_edits`` random deletions, substitutions or insertions."""
    positions = rng.choice(len(item), num_edits, replace=False)
    repeats = np.ones(len(item), np.int64)
    repeats[positions] = rng.integers(3, size=num_edits)
    edited = np.repeat(item, repeats)
    changed = offsets(repeats)[positions[repeats[positions] > 0]]
    edited[changed] = _generate_random_symbols(rng, len(changed))
    return edited
