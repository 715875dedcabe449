"""A generalised word-level suffix automaton (Blumer et al., 1985) that accepts every substring of the indexed items."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple


class Matches(NamedTuple):
    """Overlap between a text and the indexed items.

    Attributes:
        longest: Length in words of the longest substring shared with any one item.
        occurrences: Start and exclusive end word positions of each window match.
        item_ids: IDs of the items that contain a matched window.
    """

    longest: int
    occurrences: list[tuple[int, int]]
    item_ids: set[str]


class SuffixAutomaton(NamedTuple):
    """A suffix automaton whose states are list indices. State 0 represents the empty string.

    Attributes:
        edges: Transitions of each state, mapping a word to the next state.
        links: Suffix link of each state, pointing to the state of its longest suffix that belongs to another state.
        lengths: Length in words of each state's longest substring.
        windows: Length and ID of each window that is a suffix of the state's longest substring.
        holders: IDs of the items that contain each window, indexed by window ID.
    """

    edges: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    windows: list[tuple[tuple[int, int], ...]]
    holders: list[set[str]]

    @classmethod
    def of(
        cls, items: Sequence[tuple[str, list[bytes]]], window_size: int
    ) -> "SuffixAutomaton":
        """Build an automaton from (ID, words) pairs. An item shorter than ``window_size`` words counts as one window."""
        automaton = cls([{}], [-1], [0], [], [])
        for _, words in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        automaton._mark_windows(items, window_size)
        return automaton

    def match(self, words: Sequence[bytes]) -> Matches:
        """Stream the words through the automaton, tracking the longest match ending at each position."""
        edges, links, lengths, windows, items_by_window = self
        state = match_length = longest = 0
        occurrences, matched_windows = [], set()
        for end, word in enumerate(words, 1):
            while (next_state := edges[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if next_state is None:
                continue
            state = next_state
            match_length += 1
            if match_length > longest:
                longest = match_length
            for length, window_id in windows[state]:
                if length <= match_length:
                    occurrences.append((end - length, end))
                    matched_windows.add(window_id)
        return Matches(
            longest,
            occurrences,
            set().union(*(items_by_window[window_id] for window_id in matched_windows)),
        )

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.edges[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _mark_windows(
        self, items: Sequence[tuple[str, list[bytes]]], window_size: int
    ) -> None:
        windows_by_state = defaultdict(dict)
        for item_id, words in items:
            state, length = 0, min(window_size, len(words))
            for end, word in enumerate(words, 1):
                state = self.edges[state][word]
                while self.lengths[self.links[state]] >= length:
                    state = self.links[state]
                if end >= length:
                    windows_by_state[state].setdefault(length, set()).add(item_id)

        self.windows.extend([()] * len(self.edges))
        for state in sorted(range(1, len(self.edges)), key=self.lengths.__getitem__):
            self.windows[state] = self.windows[self.links[state]]
            for length, item_ids in windows_by_state.get(state, {}).items():
                self.windows[state] += ((length, len(self.holders)),)
                self.holders.append(item_ids)
