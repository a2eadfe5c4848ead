"""A weighted finite-state grammar for detecting verbal attacks.

A clause is a sequence of word classes. Five small transducers rewrite it in order: insults and
threats are tagged as attacks, targeted attacks are upweighted, and negated or reported attacks are
downweighted. They compose into one deterministic transducer that scans a paragraph in a single
pass. Only quotation state carries across clause boundaries.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(16)
OTHER, FILLER, PAUSE, STOP, QUOTE, NEGATOR, REPORT, SPEAKER, TARGET, REFLEXIVE = (
    SYMBOLS[:10]
)
INSULT, BELITTLING, CURSE, HARM, INTENT, ATTACK = SYMBOLS[10:]

TARGETED_WEIGHT = 2.5
NEGATED_WEIGHT = 0.04
REPORTED_WEIGHT = 0.08
THREAT_WEIGHT = 1.5
# A target or negation applies to an attack if fewer than this many ordinary words separate them.
_TARGET_REACH, _NEGATION_REACH = 4, 3

# Transition function: (state, input symbol) -> (next state, output symbol, weight multiplier).
Step = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer stored as ``arcs[state][symbol]``, with start state 0."""

    arcs: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def build(cls, start: Hashable, step: Step) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` through ``step``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            transitions = [step(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in transitions:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], *rest) for next_state, *rest in transitions
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def step(state: tuple[int, int], symbol: int) -> tuple[Hashable, int, float]:
            self_state, intermediate, self_weight = self.arcs[state[0]][symbol]
            other_state, output, other_weight = other.arcs[state[1]][intermediate]
            return (self_state, other_state), output, self_weight * other_weight

        return self.build((0, 0), step)

    def attacks(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the position and weight of every attack in a paragraph."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output, weight = self.arcs[state][symbol]
            if output == ATTACK:
                yield position, weight


def attack_grammar() -> Transducer:
    """Compose the stages from :func:`build_stages` into a single transducer."""
    return reduce(Transducer.compose, build_stages())


def build_stages() -> tuple[Transducer, ...]:
    """Build the insult, threat, target, negation and reported speech stages, in execution order."""
    return (
        _build_clause_transducer(OTHER, _insult_step),
        _build_clause_transducer(PAUSE, _incitement_step).compose(
            _build_clause_transducer((False, 0, 0), _threat_step)
        ),
        _build_clause_transducer(0, _target_step),
        _build_clause_transducer((0, OTHER), _negation_step),
        Transducer.build((False, False, False), _reported_speech_step),
    )


def _build_clause_transducer(start: Hashable, step: Step) -> Transducer:
    """Build a transducer that resets to its start state at every clause boundary."""

    def step_with_reset(state: Hashable, symbol: int) -> tuple[Hashable, int, float]:
        return (start, STOP, 1.0) if symbol == STOP else step(state, symbol)

    return Transducer.build(start, step_with_reset)


def _insult_step(before: int, symbol: int) -> tuple[Hashable, int, float]:
    """Detect an insult, a belittling word right after a target, or a curse right before one."""
    if before == CURSE and symbol in (TARGET, REFLEXIVE):
        return TARGET, ATTACK, TARGETED_WEIGHT
    if symbol == INSULT or (before, symbol) == (TARGET, BELITTLING):
        return before, ATTACK, 1.0
    next_state = {TARGET: TARGET, CURSE: CURSE, FILLER: before}.get(symbol, OTHER)
    return next_state, OTHER if symbol in (BELITTLING, CURSE) else symbol, 1.0


def _incitement_step(before: int, symbol: int) -> tuple[Hashable, int, float]:
    """Detect a command to self-harm at the start of a clause or after a pause."""
    if (before, symbol) == (HARM, REFLEXIVE):
        return OTHER, ATTACK, THREAT_WEIGHT * TARGETED_WEIGHT
    transitions = {
        PAUSE: PAUSE,
        HARM: HARM if before == PAUSE else OTHER,
        FILLER: before,
    }
    return (
        transitions.get(symbol, OTHER),
        TARGET if symbol == REFLEXIVE else symbol,
        1.0,
    )


def _threat_step(
    state: tuple[bool, int, int], symbol: int
) -> tuple[Hashable, int, float]:
    """Intended harm with a target before it ("you should die") or after it ("I will hurt you")."""
    after_target, intent_left, harm_left = state
    if (symbol == HARM and intent_left and after_target) or (
        symbol == TARGET and harm_left
    ):
        # A target that completes a threat is consumed here, so apply its weight here too.
        return (
            (False, 0, 0),
            ATTACK,
            THREAT_WEIGHT * (TARGETED_WEIGHT if harm_left else 1.0),
        )
    transitions = {
        TARGET: (True, 2 if intent_left else 0, 0),
        INTENT: (after_target, 2, 0),
        HARM: (False, 0, 2 if intent_left else 0),
        OTHER: (False, max(0, intent_left - 1), max(0, harm_left - 1)),
    }
    return transitions.get(symbol, state), symbol, 1.0


def _target_step(left: int, symbol: int) -> tuple[Hashable, int, float]:
    """Upweight an attack that closely follows a target."""
    weight = TARGETED_WEIGHT if symbol == ATTACK and left else 1.0
    return (
        {TARGET: _TARGET_REACH, OTHER: max(0, left - 1)}.get(symbol, left),
        symbol,
        weight,
    )


def _negation_step(state: tuple[int, int], symbol: int) -> tuple[Hashable, int, float]:
    """Downweight an attack that closely follows a negator, unless a pause or new target intervenes.

    A target counts as new if an attack immediately follows it, as in "nobody likes you idiot".
    """
    left, before = state
    if (before, symbol) == (TARGET, ATTACK):
        left = 0
    weight = NEGATED_WEIGHT if symbol == ATTACK and left else 1.0
    left = {NEGATOR: _NEGATION_REACH, PAUSE: 0, OTHER: max(0, left - 1)}.get(
        symbol, left
    )
    is_tracked = symbol == INTENT or (symbol == TARGET and before != INTENT)
    return (left, symbol if is_tracked else OTHER), symbol, weight


def _reported_speech_step(
    state: tuple[bool, bool, bool], symbol: int
) -> tuple[Hashable, int, float]:
    """Downweight attacks after a reporting verb, until the quotation or unquoted clause ends.

    Speakers who report their own words are assumed to mean them, so those keep their full weight.
    """
    reported, quoted, after_speaker = state
    if symbol == QUOTE:
        reported = reported and not quoted
        quoted = not quoted
    reported &= quoted or symbol != STOP
    reported |= symbol == REPORT and not after_speaker
    after_speaker = symbol == SPEAKER
    weight = REPORTED_WEIGHT if symbol == ATTACK and reported else 1.0
    return (reported, quoted, after_speaker), symbol, weight
