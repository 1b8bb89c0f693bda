"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

The input is a paragraph encoded as a sequence of token roles. The insult and threat transducers rewrite what they
recognise to MATCH; the downstream target, negation and reported-speech transducers weight each match by its context.
An arc's weight is a product of named factors with learned values, and a clause's score is the sum of its matches. So
"you are an idiot" scores higher than "an idiot", which scores higher than "you are no idiot" and 'she wrote "idiot"'.

A clause boundary resets every context except a quotation, which lasts until its closing mark.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce

Role = IntEnum(
    "Role",
    "WORD INSULT HARM TARGET OBJECT OWNER NEGATION AFFIRMATION REPORT SPEAKER ASIDE JOINER"
    " OPEN CLOSE PAUSE COLON STOP MATCH",
    start=0,
)

# Words and punctuation for each role, in English, German, French and Spanish. Additional insults are learned.
VOCABULARY = {
    Role.INSULT: """
        asshole bastard bitch cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons
        pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard connasse crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    Role.HARM: """
        behead hurt kill murder shoot slaughter stab strangle torture
        erschieße erschießen töte töten umbringen
        égorger frapper tue tuer
        apuñalar golpear matar mataré mato""",
    Role.TARGET: "you yourself  dir du  toi tu  eres ti tú usted ustedes",
    # Object pronouns: targets that can precede their verb, as in "te tuer".
    Role.OBJECT: "dich euch  t' te vous",
    Role.OWNER: "your",
    Role.NEGATION: """
        aint arent cannot didnt doesnt dont isnt n't never no nobody not wasnt werent wouldnt
        kein keine keinen nicht nie niemals  aucun jamais n' ne pas  jamás nadie nunca""",
    Role.REPORT: """
        called claimed quoted reported said says tells testified told wrote
        behauptete nannte sagte schrieb  affirmé déclaré dit écrit  afirmó dijo escribió llamó""",
    Role.SPEAKER: "i we  ich wir  j' je nous  nosotros yo",
    # Words that make a reporting verb parenthetical, as in "as you said".
    Role.ASIDE: "as like  wie  comme  como",
    Role.JOINER: "and  und  et  y",
    Role.PAUSE: ", but aber sondern mais pero sino",
    Role.COLON: ":",
    Role.STOP: ". ! ? ; …",
}
# Negations and the following words that make them affirmative, as in "not only stupid", "no you are" and "aren't you".
AFFIRMING_BIGRAMS = {
    **dict.fromkeys(("aint", "arent", "didnt", "dont", "werent"), "you"),
    "n't": "only you",
    "no": "doubt wonder you  solo sólo",
    "not": "just merely only",
    "kein": "wunder",
    "nicht": "nur",
    "pas": "seulement",
}
# Titles whose trailing period does not end a sentence.
ABBREVIATIONS = dict.fromkeys(
    "dr mr mrs ms prof  fr hr  mlle mme  sr sra srta".split(), "."
)
# Groups of quotation marks that pair with each other. Context determines whether a mark opens or closes.
QUOTATION_MARKS = ('"“”„«»', "'‘‚‹›")

# Factor values before training.
PRIOR_FACTORS = {
    "insult": 1.0,
    "threat": 2.0,
    "aimed": 2.0,
    "negated": 0.1,
    "reported": 0.1,
}

# Maximum number of words between a harm verb and its target, a target and a match, and a negation and a match.
THREAT_GAP, TARGET_GAP, NEGATION_GAP = 2, 4, 3
# Maximum number of words between these roles and a reporting verb for the verb not to introduce reported speech.
REPORTING_CANCEL_GAPS = {Role.SPEAKER: 1, Role.ASIDE: 3}
BREAKS = (Role.PAUSE, Role.COLON, Role.STOP)
# Negation scope ends at a new subject, as in "if you don't I will", and at a target too far away to be the object of
# the negated verb, as in "don't be late you idiot".
NEGATION_CLOSERS = {
    **dict.fromkeys((*BREAKS, Role.CLOSE, Role.SPEAKER, Role.AFFIRMATION), 0),
    Role.TARGET: 2,
}
# Subject roles that end indirect speech and start the writer's own clause, keyed by the current speech state.
CLAUSE_SUBJECT_ROLES = {
    "pause": (Role.SPEAKER, Role.TARGET),
    "verb and pause": (Role.SPEAKER,),
    "joiner": (Role.SPEAKER,),
}

Factors = frozenset[str]
NEUTRAL: Factors = frozenset()


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: `step(state, role)` returns the next state, the output role and the arc's factors."""

    start: Hashable
    step: Callable[[Hashable, Role], tuple[Hashable, Role, Factors]]

    def compose(self, downstream: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into `downstream`. Weights are multiplied."""

        def step(state: tuple, role: Role) -> tuple[tuple, Role, Factors]:
            first_state, intermediate_role, first_factors = self.step(state[0], role)
            second_state, output_role, second_factors = downstream.step(
                state[1], intermediate_role
            )
            return (
                (first_state, second_state),
                output_role,
                first_factors | second_factors,
            )

        return Transducer((self.start, downstream.start), cache(step))


def _insult_step(state: None, role: Role) -> tuple[None, Role, Factors]:
    return (
        (state, Role.MATCH, frozenset({"insult"}))
        if role == Role.INSULT
        else (state, role, NEUTRAL)
    )


def _threat_step(state: tuple, role: Role) -> tuple[tuple, Role, Factors]:
    """A verb of harm close before a target or close after an object, so "you can kill the process" is no threat.

    What someone owns is threatened only in a sentence of "I" or "we", so "this will kill your process" is none either.
    The state is the role that is awaited, for how long, and whether the sentence has such a speaker. Objects and
    owners are passed on as targets.
    """
    expected_role, gap, has_speaker = state
    has_speaker = role == Role.SPEAKER or (has_speaker and role != Role.STOP)
    output_role = Role.TARGET if role in (Role.OBJECT, Role.OWNER) else role
    if output_role == expected_role and (has_speaker or role != Role.OWNER):
        return (None, 0, has_speaker), Role.MATCH, frozenset({"threat"})
    if role in (Role.HARM, Role.OBJECT):
        expected_role = Role.TARGET if role == Role.HARM else Role.HARM
        gap = THREAT_GAP
    else:
        expected_role, gap = (
            (expected_role, gap - 1) if gap and role not in BREAKS else (None, 0)
        )
    return (expected_role, gap, has_speaker), output_role, NEUTRAL


def _targeting_step(left: int, role: Role) -> tuple[int, Role, Factors]:
    """Weight a match that closely follows a target in its sentence. The state is the number of words left in scope."""
    factors = frozenset({"aimed"}) if left and role == Role.MATCH else NEUTRAL
    return (
        {Role.TARGET: TARGET_GAP + 1, Role.STOP: 0}.get(role, max(left - 1, 0)),
        role,
        factors,
    )


def _negation_step(left: int, role: Role) -> tuple[int, Role, Factors]:
    """Weight a match that closely follows a negation. The state is the number of words left in scope.

    A harm verb in scope extends the negation to its target, as in "never ever try to hurt you". A role in
    NEGATION_CLOSERS ends the scope early once its configured number of words has passed.
    """
    factors = frozenset({"negated"}) if left and role == Role.MATCH else NEUTRAL
    if role == Role.NEGATION:
        return NEGATION_GAP + 1, role, factors
    if not left or (
        role in NEGATION_CLOSERS and NEGATION_GAP + 1 - left >= NEGATION_CLOSERS[role]
    ):
        return 0, role, factors
    return THREAT_GAP + 1 if role == Role.HARM else left - 1, role, factors


def _reported_speech_step(
    state: tuple[str, int], role: Role
) -> tuple[tuple[str, int], Role, Factors]:
    """Weight a match inside quotation marks or after a reporting verb, except in cases such as "I said".

    The state is the speech state and the number of remaining words in which a reporting verb is ignored.
    """
    speech_state = _next_speech_state(*state, role)
    cancel_window = 0 if role in BREAKS else state[1]
    factors = (
        frozenset({"reported"})
        if role == Role.MATCH and speech_state != "own"
        else NEUTRAL
    )
    return (
        (speech_state, max(cancel_window - 1, REPORTING_CANCEL_GAPS.get(role, -1) + 1)),
        role,
        factors,
    )


def _next_speech_state(speech_state: str, cancel_window: int, role: Role) -> str:
    """Return the speech state after reading `role`.

    Indirect speech ends with its sentence, or where a pause followed by "I" or "you" starts the writer's own clause.
    Only "I" ends it if the pause directly follows the verb, as in "she said, you are ...", or after an "and" without
    a pause.
    """
    if role == Role.OPEN or (speech_state == "quoted" and role != Role.CLOSE):
        return "quoted"
    if role == Role.REPORT and (speech_state != "own" or not cancel_window):
        return "verb"
    if speech_state == "own" or role in (
        Role.CLOSE,
        Role.STOP,
        *CLAUSE_SUBJECT_ROLES.get(speech_state, ()),
    ):
        return "own"
    if role == Role.PAUSE:
        return "verb and pause" if speech_state == "verb" else "pause"
    if role == Role.JOINER:
        return "pause" if speech_state == "pause" else "joiner"
    return "indirect"


CASCADE = (
    Transducer(None, _insult_step),
    Transducer((None, 0, False), _threat_step),
    Transducer(0, _targeting_step),
    Transducer(0, _negation_step),
    Transducer(("own", 0), _reported_speech_step),
)


class CompiledTransducer:
    """A transition table of a transducer's reachable states. `patterns` lists the matching arcs' distinct weights."""

    def __init__(self, transducer: Transducer) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        transitions = []
        for state in states:
            transitions.append(
                [transducer.step(state, role) for role in Role if role != Role.MATCH]
            )
            for next_state, _, _ in transitions[-1]:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
        self.patterns = sorted(
            {factors for row in transitions for _, _, factors in row if factors},
            key=sorted,
        )
        self._arcs = [
            [
                (
                    state_ids[next_state],
                    self.patterns.index(factors) if factors else None,
                )
                for next_state, _, factors in row
            ]
            for row in transitions
        ]

    def matches(self, paragraph: list[int]) -> list[tuple[int, int]]:
        """Return the token position and pattern index of each match in a paragraph."""
        state, results = 0, []
        for position, role in enumerate(paragraph):
            state, pattern = self._arcs[state][role]
            if pattern is not None:
                results.append((position, pattern))
        return results


@cache
def clause_machine() -> CompiledTransducer:
    return CompiledTransducer(reduce(Transducer.compose, CASCADE))
