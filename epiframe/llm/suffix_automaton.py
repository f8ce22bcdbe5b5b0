"""A suffix automaton over the words of several templates, and chains of the matches it finds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Every run of words that occurs in any template, in a number of states linear in their length.

    ``places[state]`` maps each template that holds the state's run to the place of the
    run's last word at its first occurrence there.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].setdefault(number, place)
        # A run occurs wherever a longer run that ends with it does.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            shorter = self.places[self.link[state]]
            for number, place in self.places[state].items():
                shorter[number] = min(place, shorter.get(number, place))

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run of ``last`` with one word more."""
        if word in self.moves[last]:
            return self._exactly(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exactly(state, word)
        return new

    def _exactly(self, state: int, word: bytes) -> int:
        """The state reached by ``word``, divided if it also stands for longer runs."""
        reached, length = self.moves[state][word], self.length[state] + 1
        if self.length[reached] == length:
            return reached
        part = self._state(length, self.link[reached], dict(self.moves[reached]))
        self.link[reached] = part
        while state >= 0 and self.moves[state].get(word) == reached:
            self.moves[state][word] = part
            state = self.link[state]
        return part

    def longest_matches(self, words: Sequence[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """End, length and state of each run of ``least`` words or more that can't be extended.

        The words are read once. At each, the state stands for the longest run ending there
        that occurs in a template.
        """
        moves, state, length = self.moves, 0, 0
        for i, word in enumerate(words):
            if word in moves[state]:
                state = moves[state][word]
                length += 1
                continue
            if length >= least:
                yield i - 1, length, state
            while state and word not in moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word in moves[state]:
                state = moves[state][word]
                length += 1
        if length >= least:
            yield len(words) - 1, length, state


def covered_spans(
    automaton: SuffixAutomaton, sizes: Sequence[int], words: Sequence[bytes], least: int, most_gap: int, share: float
) -> list[tuple[int, int, int, float]]:
    """Spans of ``words`` that hold at least ``share`` of a template: number, start, end, share.

    Matches of ``least`` words or more are chained where they follow each other in the text,
    at most ``most_gap`` words apart, and in the template. For every place of the template,
    the chain that covers most of it so far is kept, so the work for a match is bounded by the
    template's length. Of overlapping spans of a template, the one that covers most is returned.
    """
    chains: dict[int, dict[int, tuple[int, int, int]]] = {}
    found: dict[int, list[tuple[int, int, float]]] = {}
    for end, length, state in automaton.longest_matches(words, min(least, *sizes) if sizes else least):
        for number, place in automaton.places[state].items():
            if length < min(least, sizes[number]):
                continue
            start, before = end - length + 1, place - length
            ending = chains.setdefault(number, {})
            best = (length, start, end)
            for at, (covered, first, last) in list(ending.items()):
                if last < start - 1 - most_gap:
                    del ending[at]
                elif at < place and last < end:
                    best = max(best, (covered + min(place - max(at, before), end - last), first, end))
            if place not in ending or best[0] >= ending[place][0]:
                ending[place] = best
            if best[0] >= share * sizes[number]:
                _keep_widest(found.setdefault(number, []), best[1], end, best[0] / sizes[number])
    return sorted((number, a, b, s) for number, spans in found.items() for a, b, s in spans)


def _keep_widest(spans: list[tuple[int, int, float]], start: int, end: int, share: float) -> None:
    """Add a span, unless it overlaps the last one and covers less."""
    if spans and start <= spans[-1][1]:
        if share < spans[-1][2]:
            return
        spans.pop()
    spans.append((start, end, share))
