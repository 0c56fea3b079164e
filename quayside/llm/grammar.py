"""Re-Pair grammar compression of one shard of token IDs (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many pairs
at once, resolving overlaps in favour of the more frequent pair, so a shard needs few passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.tasks import lengths_to_offsets

MAX_RULES = 2**15

# Storing a rule costs as much as four symbols, so replacing a rarer pair would not save space.
_MIN_PAIR_COUNT = 5
_FIRST_PASS_RULES = 2048
_SYMBOLS_PER_CHECKPOINT = 1024
_CHECKPOINTS_PER_BATCH = 16
_MAX_NARROW_TERMINALS = 60_000

# Rule lookup uses Fibonacci hashing with one rule per slot. The multiplier is 2**64 divided by the golden ratio.
_SLOT_BITS = 18
_SLOT_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token IDs.

    Attributes:
        terminals: the distinct IDs; a symbol ``s < len(terminals)`` decodes to ``terminals[s]``.
        rules: the left and right symbols that each nonterminal expands to, flattened in symbol order.
        lengths: the number of IDs each rule expands to.
        symbols: the compressed sequence.
        marks: checkpoints holding the uncompressed offset of every 1,024th symbol.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the arrays as little-endian integers: 16-bit for symbols and rules if they fit, else 32-bit."""
        dtypes = _storage_dtypes(len(self.terminals))
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(cls, fields: dict[str, bytes]) -> Grammar:
        dtypes = _storage_dtypes(len(fields["terminals"]) // 4)
        return cls(
            **{
                name: np.frombuffer(fields[name], dtype)
                for name, dtype in dtypes.items()
            }
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the IDs at positions ``[start, stop)``, expanding only the symbols that overlap that range."""
        num_terminals = len(self.terminals)
        symbol_lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.lengths]
        )
        left_symbols = self.rules[0::2].astype(np.int64)
        right_symbols = self.rules[1::2].astype(np.int64)
        start_checkpoint, stop_checkpoint = np.searchsorted(
            self.marks, [start, stop], side="right"
        )

        ids = np.empty(stop - start, "<u4")
        for checkpoint in range(
            start_checkpoint - 1, stop_checkpoint, _CHECKPOINTS_PER_BATCH
        ):
            span = slice(
                checkpoint * _SYMBOLS_PER_CHECKPOINT,
                min(checkpoint + _CHECKPOINTS_PER_BATCH, stop_checkpoint)
                * _SYMBOLS_PER_CHECKPOINT,
            )
            symbols = self.symbols[span].astype(np.int64)
            offsets = lengths_to_offsets(symbol_lengths[symbols])[:-1] + (
                int(self.marks[checkpoint]) - start
            )
            while len(symbols):
                in_range = (offsets < len(ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                is_rule = symbols >= num_terminals
                terminal_indices = np.flatnonzero(in_range & ~is_rule)
                nonterminal_indices = np.flatnonzero(in_range & is_rule)
                ids[offsets[terminal_indices]] = self.terminals[
                    symbols[terminal_indices]
                ]
                rule_ids = symbols[nonterminal_indices] - num_terminals
                offsets = offsets[nonterminal_indices]
                symbols = np.concatenate(
                    [left_symbols[rule_ids], right_symbols[rule_ids]]
                )
                offsets = np.concatenate(
                    [offsets, offsets + symbol_lengths[symbols[: len(rule_ids)]]]
                )
        return ids


def compress(ids: np.ndarray, max_rules: int = MAX_RULES) -> Grammar:
    """Compress a non-empty sequence, stopping when no frequent pair remains or the rule limit is reached."""
    terminals = np.flatnonzero(np.bincount(ids))
    bits = 8 * np.dtype(_storage_dtypes(len(terminals))["symbols"]).itemsize
    max_rules = min(max_rules, 2**bits - len(terminals))
    # Pack each pair into one integer, with the left symbol in the high bits and the right symbol in the low bits.
    pair_dtype = np.dtype(f"u{bits // 4}")
    id_to_symbol = np.zeros(terminals[-1] + 1, pair_dtype)
    id_to_symbol[terminals] = np.arange(len(terminals))

    symbols = id_to_symbol.take(ids)
    rules = np.empty(0, pair_dtype)
    symbol_lengths = np.ones(len(terminals), np.int64)
    while len(rules) < max_rules:
        pairs = symbols[:-1] << bits | symbols[1:]
        new_rules = _select_frequent_pairs(
            pairs,
            rules,
            min(max(3 * len(rules), _FIRST_PASS_RULES), max_rules - len(rules)),
        )
        if not len(new_rules):
            break
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.concatenate(
            [
                symbol_lengths,
                symbol_lengths[new_rules >> bits]
                + symbol_lengths[new_rules & (2**bits - 1)],
            ]
        )
        symbols = _apply_rules(symbols, pairs, rules, first_symbol=len(terminals))

    unpacked_rules = np.column_stack([rules >> bits, rules & (2**bits - 1)]).ravel()
    checkpoints = lengths_to_offsets(
        np.add.reduceat(
            symbol_lengths.take(symbols),
            range(0, len(symbols), _SYMBOLS_PER_CHECKPOINT),
        )
    )[:-1]
    return Grammar(
        terminals,
        unpacked_rules,
        symbol_lengths[len(terminals) :],
        symbols,
        checkpoints,
    )


def _storage_dtypes(num_terminals: int) -> dict[str, str]:
    symbol_dtype = "<u2" if num_terminals <= _MAX_NARROW_TERMINALS else "<u4"
    return {
        "terminals": "<u4",
        "rules": symbol_dtype,
        "lengths": "<u4",
        "symbols": symbol_dtype,
        "marks": "<u4",
    }


def _select_frequent_pairs(
    pairs: np.ndarray, rules: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` frequent pairs whose hash slot is unused, most frequent first."""
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    frequent_pairs, excess_counts = np.unique(
        sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]],
        return_counts=True,
    )
    ranked = np.concatenate(
        [rules, frequent_pairs[np.argsort(-excess_counts, kind="stable")]]
    )
    first_in_slot = np.sort(np.unique(_hash_to_slots(ranked), return_index=True)[1])
    return ranked[first_in_slot[len(rules) : len(rules) + limit]]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * (_SLOT_MULTIPLIER >> (64 - bits)) >> (bits - _SLOT_BITS)


def _apply_rules(
    symbols: np.ndarray, pairs: np.ndarray, rules: np.ndarray, first_symbol: int
) -> np.ndarray:
    """Apply the rules in chunks so that all working arrays fit in the CPU cache."""
    table = np.zeros(2**_SLOT_BITS, np.min_scalar_type(len(rules)))
    table[_hash_to_slots(rules)] = np.arange(len(rules))
    chunk_size = _CHECKPOINTS_PER_BATCH * _SYMBOLS_PER_CHECKPOINT
    chunks = (
        (symbols[start : start + chunk_size], pairs[start : start + chunk_size - 1])
        for start in range(0, len(symbols), chunk_size)
    )
    return np.concatenate(
        [_apply_rules_to_chunk(*chunk, rules, table, first_symbol) for chunk in chunks]
    )


def _apply_rules_to_chunk(
    symbols: np.ndarray,
    pairs: np.ndarray,
    rules: np.ndarray,
    table: np.ndarray,
    first_symbol: int,
) -> np.ndarray:
    """Replace each pair whose rule has higher priority (a lower index) than those of both overlapping pairs."""
    rule_ids = table.take(_hash_to_slots(pairs)).astype(np.int32)
    should_replace = rules.take(rule_ids) == pairs
    # In a run of identical symbols, all pairs match the same rule; break ties in favour of even positions.
    priority = 2 * (len(rules) - rule_ids) * should_replace
    priority[::2] += 1
    should_replace[1:] &= priority[1:] > priority[:-1]
    should_replace[:-1] &= priority[:-1] > priority[1:]

    positions = np.flatnonzero(should_replace)
    replaced = symbols.copy()
    replaced[positions] = rule_ids[positions] + first_symbol
    return replaced.take(np.flatnonzero(np.concatenate([[True], ~should_replace])))
