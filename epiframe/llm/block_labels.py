"""A linear-chain conditional random field that labels page blocks as main text or not."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from epiframe.llm.page_blocks import Block, Element


def form(block: Block) -> list[str]:
    """What the model sees of a block itself: its tag and its text's form."""
    return [
        f"tag {block.element.block_tag if block.element else ''}",
        f"words {min((block.text.count(' ') + 1).bit_length(), 7)}",
        f"linked {int(block.linked * 3)}",
        f"sentence {block.text[-1] in '.!?:;…。！？'}",
        "any",
    ]


def features(block: Block) -> list[str]:
    """All that the model sees of a block: its form, and the tags and class words above it."""
    found, element = form(block), block.element
    while element:
        found += element.told
        element = element.above
    return found


@dataclass
class BlockLabeller:
    """Weights for main text by feature, and for each pair of neighbouring labels."""

    weights: dict[str, float]
    moves: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a whole page, by the Viterbi algorithm."""
        if not blocks:
            return []
        (stay, enter), (leave, remain) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        above: dict[Element | None, float] = {None: 0.0}
        for i, block in enumerate(blocks):
            # What an element adds to a block's score is the same for all blocks below it.
            path, element = [], block.element
            while element not in above:
                path.append(element)
                element = element.above
            for inner in reversed(path):
                above[inner] = above[inner.above] + sum(self.weights.get(f, 0.0) for f in inner.told)
            score = above[block.element] + sum(self.weights.get(f, 0.0) for f in form(block))
            if i:
                back.append((main + leave > other + stay, main + remain > other + enter))
                other, main = max(other + stay, main + leave), max(other + enter, main + remain)
            main += score
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 200, decay: float = 2e-5) -> BlockLabeller:
    """Fit the model to labelled pages by gradient ascent on their log-likelihood.

    All pages are handled together, padded to the longest, so memory is bounded by the
    pages given; the rest of the corpus plays no part.
    """
    names: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    present, truth = np.zeros((len(pages), longest), bool), np.zeros((len(pages), longest), int)
    cells, columns = [], []
    for p, (blocks, labels) in enumerate(pages):
        present[p, : len(blocks)] = True
        truth[p, : len(blocks)] = labels
        for i, block in enumerate(blocks):
            found = [names.setdefault(f, len(names)) for f in features(block)]
            columns += found
            cells += [p * longest + i] * len(found)
    cells, columns = np.array(cells), np.array(columns)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    squares, move_squares = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    both = present[:, 1:]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (truth[:, :-1][both], truth[:, 1:][both]), 1)
    for _ in range(rounds):
        scores = np.zeros((len(pages), longest, 2))
        scores[..., 1] = np.bincount(cells, weights[columns], minlength=present.size).reshape(present.shape)
        main, expected_moves = _marginals(scores, moves, present)
        error = np.where(present, truth - main, 0.0).ravel()
        gradient = np.bincount(columns, error[cells], minlength=len(names)) / len(pages) - decay * weights
        move_gradient = (seen_moves - expected_moves) / len(pages)
        squares += gradient**2
        move_squares += move_gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
        moves += 0.5 * move_gradient / np.sqrt(move_squares)
    return BlockLabeller({name: float(weights[i]) for name, i in names.items()}, moves)


def _marginals(scores: np.ndarray, moves: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text per block, and expected label pairs, by forward-backward."""
    pages, longest, _ = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for i in range(1, longest):
        step = np.logaddexp.reduce(forward[:, i - 1, :, None] + moves, axis=1) + scores[:, i]
        forward[:, i] = np.where(present[:, i, None], step, forward[:, i - 1])
    for i in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
        backward[:, i] = np.where(present[:, i + 1, None], step, 0.0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
    after = (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
    pairs = np.exp(forward[:, :-1, :, None] + moves + after - total[:, None, None, None])
    return main, np.where(present[:, 1:, None, None], pairs, 0.0).sum(axis=(0, 1))
