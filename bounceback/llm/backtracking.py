"""Linear-time byte-pair encoding (BPE) of a single word, without replaying the merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's text on its own yields the same two tokens. The encoder greedily takes the
longest token compatible with the previous one and backtracks when there is none. Each prefix of a
word has exactly one valid encoding, so the search never advances to the same position twice. See
van Antwerpen and Neubeck, "So many tokens, so little time" (2024), and Berglund and van der Merwe,
"Formalizing BPE tokenization" (2023).
"""

from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# Code point offset that maps a character to a private-use plane to mark it as end-of-word.
_WORD_END_SHIFT = 0xF0000
_MAX_CACHED_PAIRS = 400_000
_UNMERGED = (-1, -1, -1)


class PairCompatibilityCache(dict):
    """Lazily populated cache of whether two token ids are compatible."""

    def __init__(self, ranks: dict[tuple[int, int], int]):
        super().__init__()
        self.ranks = ranks
        self.origins: dict[int, tuple[int, int, int]] = {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = compatible = self.stay_apart(*pair, until=float("inf"))
        return compatible

    def stay_apart(self, left: int, right: int, until: float) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. Equal ranks apply left to right.
        """
        while self.ranks.get((left, right), until) >= until:
            left_rank, _, left_tail = self.origins.get(left, _UNMERGED)
            right_rank, right_head, _ = self.origins.get(right, _UNMERGED)
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encoder for words over ``alphabet``, equivalent to applying ``merges`` in rank order.

    If ``word_suffix`` is set, the last character of a word maps to the token with that suffix.
    """

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Iterable[str],
        word_suffix: str = "",
    ):
        self._shift = _WORD_END_SHIFT if word_suffix else 0
        id_to_text = {}
        for char in alphabet:
            id_to_text[vocab[char]] = char
            id_to_text[vocab[char + word_suffix]] = self._spell(char)

        pairs = [(vocab[left], vocab[right]) for left, right in merges]
        self._compatible = cache = PairCompatibilityCache(
            {pair: rank for rank, pair in enumerate(pairs)}
        )
        used_ids = set()
        for rank, (left, right) in enumerate(pairs):
            used_ids.update((left, right))
            # Skip unreachable tokens: if BPE cannot produce one from its own text, it never will.
            if (
                left in id_to_text
                and right in id_to_text
                and cache.stay_apart(left, right, rank)
            ):
                token = vocab["".join(merges[rank])]
                if token in used_ids:
                    raise ValueError(
                        f"merge {rank} makes a token that an earlier merge needs"
                    )
                cache.origins[token] = (rank, left, right)
                id_to_text[token] = id_to_text[left] + id_to_text[right]

        token_ids = {text: token for token, text in id_to_text.items()}
        self._lengths = {token: len(text) for token, text in id_to_text.items()}
        self._next_shorter = {}
        for token, text in id_to_text.items():
            prefixes = (text[:length] for length in reversed(range(len(text))))
            self._next_shorter[token] = next(
                (token_ids[p] for p in prefixes if p in token_ids), -1
            )
        # The automaton reports match end positions, so match reversed text to get start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in id_to_text.items():
            self._automaton.add_word(text[::-1], token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token ids."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_matches: dict[int, int] = {}
        for end, token in self._automaton.iter(self._spell(word)[::-1]):
            longest_matches.setdefault(end + 1, token)

        ids: list[int] = []
        failed_positions = set()
        remaining = len(word)
        while remaining:
            token = longest_matches[remaining]
            while remaining - lengths[token] in failed_positions or (
                ids and not compatible[ids[-1], token]
            ):
                while next_shorter[token] < 0:
                    failed_positions.add(remaining)
                    token = ids.pop()
                    remaining += lengths[token]
                token = next_shorter[token]
            ids.append(token)
            remaining -= lengths[token]
        return ids

    def _spell(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)
