"""Batch byte pair encoding (BPE) of words in a single trie traversal.

A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded on its
own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoding of a prefix is therefore that of a
shorter prefix plus one token, and exactly one of the tokens that are suffixes of the prefix is compatible. That last
token is the state of a trie node: it is computed once for all words sharing the prefix, in time independent of the
word's length.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

# Key under which a node stores the word that ends at that node.
_END_OF_WORD = -1
_BYTES = [bytes([value]) for value in range(256)]
_MAX_CACHED_PAIRS = 2**20


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of distinct words as nested dicts keyed by byte. A single-word branch stores the word as a leaf."""
    root = {}
    for word in words:
        node = root
        for depth, byte in enumerate(word, 1):
            child = node.get(byte)
            if child is None:
                node[byte] = word
                break
            if type(child) is bytes:
                child = node[byte] = {
                    child[depth] if depth < len(child) else _END_OF_WORD: child
                }
            node = child
        else:
            node[_END_OF_WORD] = word
    return root


class _MemoCache(dict):
    """A dict that computes and caches each value on first lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class TrieEncoder:
    """BPE encoder for the given token ids and merges, which must be ordered highest priority first."""

    def __init__(self, ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._never = len(merges)
        # Maps each reachable token to the merge that produces it, as (rank, left id, right id).
        self._origins = {ids[byte]: (-1, None, None) for byte in _BYTES}
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            if all(token_id in self._origins for token_id in pair) and self._stay_apart(
                *pair, rank
            ):
                self._origins.setdefault(ids[left + right], (rank, *pair))
        self._ids = {
            token: token_id
            for token, token_id in ids.items()
            if token_id in self._origins
        }
        self._lengths = {token_id: len(token) for token, token_id in self._ids.items()}
        self._beginnings = {
            token[:n] for token in self._ids for n in range(1, len(token) + 1)
        }
        self._fits_after = _MemoCache(
            lambda token: _MemoCache(partial(self._may_follow, token))
        )
        self._tails = _MemoCache(self._describe_tail)

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge before ``rank_limit`` crosses the tokens' boundary by undoing their merges, latest first."""
        while self._ranks.get((left, right), self._never) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary wins the tie.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _may_follow(self, token: int, prev_token: int | None) -> bool:
        return prev_token is None or self._stay_apart(prev_token, token, self._never)

    def _describe_tail(
        self, tail: bytes
    ) -> tuple[_MemoCache, list[tuple[int, int, _MemoCache]]]:
        """Return the byte transitions from ``tail``, and its suffix tokens as (id, length, compatibility cache)."""
        tokens = [
            self._ids[tail[start:]]
            for start in range(len(tail))
            if tail[start:] in self._ids
        ]
        return _MemoCache(partial(self._extend_tail, tail)), [
            (t, self._lengths[t], self._fits_after[t]) for t in tokens
        ]

    def _extend_tail(self, tail: bytes, byte: int) -> tuple:
        tail += _BYTES[byte]
        while tail not in self._beginnings:
            tail = tail[1:]
        return self._tails[tail]

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield (word, token ids) for each of the distinct words, in depth-first order.

        Each node passes its children its last token and its tail: its longest suffix that is a prefix of some token.
        """
        if sum(map(len, self._fits_after.values())) > _MAX_CACHED_PAIRS:
            for pair_cache in self._fits_after.values():
                pair_cache.clear()
        lengths, last_tokens = self._lengths, [None]
        stack = [(iter(_build_trie(words).items()), self._tails[b""][0])]
        while stack:
            (children, parent_transitions), depth = stack[-1], len(stack)
            for byte, child in children:
                del last_tokens[depth:]
                transitions = parent_transitions
                is_leaf = type(child) is bytes
                for next_byte in child[depth - 1 :] if is_leaf else (byte,):
                    transitions, suffix_tokens = transitions[next_byte]
                    for token, length, can_follow in suffix_tokens:
                        if can_follow[last_tokens[-length]]:
                            break
                    else:
                        raise ValueError(
                            "The merges are not in an order that BPE training can produce"
                        )
                    last_tokens.append(token)
                if not is_leaf:
                    stack.append((iter(child.items()), transitions))
                    break
                tokens, end = [], len(child)
                while end:
                    tokens.append(token := last_tokens[end])
                    end -= lengths[token]
                tokens.reverse()
                yield child, tokens
            else:
                stack.pop()
