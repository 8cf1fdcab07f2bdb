"""A minimal finite-state acceptor for a set of words, composed with a single-edit transducer to find similar words."""

from collections.abc import Iterable, Iterator
from os.path import commonprefix

# A state of the composition: (input acceptor state, whether the edit has been applied, output acceptor state).
State = tuple[int, bool, int]
# An arc of the composition: (input character, output characters, next state).
Arc = tuple[str, str, State]


class Acceptor:
    """The minimal deterministic automaton that accepts exactly the given words, which must be distinct and sorted.

    When a word diverges from the previous one, the states after their common prefix can no longer change, so each is
    merged with any equivalent state (Daciuk, Mihov, Watson and Watson, 2000). Arcs thus always lead to lower state ids.
    """

    def __init__(self, words: Iterable[str]):
        state_ids, path, previous_word = {}, [[False]], ""

        def register_state() -> int:
            return state_ids.setdefault(tuple(path.pop()), len(state_ids))

        def minimise_suffix(depth: int) -> None:
            for char in reversed(previous_word[depth:]):
                target = register_state()
                path[-1].append((char, target))

        for word in words:
            prefix_length = len(commonprefix([previous_word, word]))
            minimise_suffix(prefix_length)
            path.extend([False] for _ in word[prefix_length:])
            path[-1][0], previous_word = True, word
        minimise_suffix(0)
        self.start = register_state()
        self.is_final = [state[0] for state in state_ids]
        self.arcs = [dict(state[1:]) for state in state_ids]


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[str, str]]:
    """Yield word pairs one substitution or insertion apart, by composing acceptor, edit transducer and acceptor.

    Each pair is yielded once, with the shorter word first, or the lexicographically smaller one on a tie. Deletions are
    covered as reversed insertions. A character is only inserted before another one, so words need an end marker for
    trailing insertions to be found.
    """
    start = acceptor.start, False, acceptor.start
    arcs = _trim(acceptor, _compose(acceptor, start))
    stack = [("", "", start)] if start in arcs else []
    while stack:
        input_prefix, output_prefix, state = stack.pop()
        if _is_accepting(acceptor, state):
            yield input_prefix, output_prefix
        stack += [
            (input_prefix + char, output_prefix + output, target)
            for char, output, target in arcs[state]
        ]


def _compose(acceptor: Acceptor, start: State) -> dict[State, list[Arc]]:
    """Return the arcs of every state reachable from ``start``. Suffixes merged by the acceptor are compared once."""
    arcs, stack = {}, [start]
    while stack:
        if (state := stack.pop()) not in arcs:
            arcs[state] = outgoing = list(_transducer_arcs(acceptor, state))
            stack += [target for _, _, target in outgoing]
    return arcs


def _transducer_arcs(acceptor: Acceptor, state: State) -> Iterator[Arc]:
    """Yield arcs that copy a character or, if no edit was made yet, substitute a greater one or insert one before it."""
    input_state, is_edited, output_state = state
    input_arcs = acceptor.arcs[input_state]
    output_arcs = acceptor.arcs[output_state]
    for char in input_arcs.keys() & output_arcs.keys():
        yield char, char, (input_arcs[char], is_edited, output_arcs[char])
    if not is_edited:
        for char, input_target in input_arcs.items():
            for edit_char, output_target in output_arcs.items():
                if char < edit_char:
                    yield char, edit_char, (input_target, True, output_target)
                if char != edit_char and char in acceptor.arcs[output_target]:
                    yield char, edit_char + char, (
                        input_target,
                        True,
                        acceptor.arcs[output_target][char],
                    )


def _trim(acceptor: Acceptor, arcs: dict[State, list[Arc]]) -> dict[State, list[Arc]]:
    """Return only the states and arcs that can reach an accepting state."""
    trimmed = {}
    for state in sorted(arcs, key=lambda state: state[0]):
        live_arcs = [arc for arc in arcs[state] if arc[2] in trimmed]
        if live_arcs or _is_accepting(acceptor, state):
            trimmed[state] = live_arcs
    return trimmed


def _is_accepting(acceptor: Acceptor, state: State) -> bool:
    input_state, is_edited, output_state = state
    return (
        is_edited and acceptor.is_final[input_state] and acceptor.is_final[output_state]
    )
