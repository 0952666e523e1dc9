"""Score text for abusive clauses using weighted finite-state transducers.

A lexicon maps each token in a clause to symbols, which are fed to five composed transducers. The
first two select an insult or threat as the clause head, the third checks for a target, and the last
two down-weight negation and reported speech. A clause's score is the sum of its path weights:
"you are an idiot" scores 1, "you stupid idiot" 2, and "you are not an idiot" or "kill the process"
close to 0.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

import ahocorasick

from tillwise.llm.transducers import Arc, Transducer

INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
FILLER = "filler"
OTHER = "other"
ABUSE, MENACE = HEADS = ("abuse", "menace")
ALPHABET = (
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    FILLER,
    OTHER,
    *HEADS,
)

# Common English, German, French and Spanish words, grouped by their role in a clause.
WORD_CLASSES = {
    HARM: """kill murder hurt stab shoot strangle beat punch torture
        töten umbringen erschießen verprügeln tuer frapper étrangler matar golpear apuñalar""",
    INTENT: "will ll shall gonna going should werde werden vais allons voy vamos",
    TARGET: """you your yourself yourselves he him she her they them
        du dich dir euch tu toi te vous tú eres usted ustedes""",
    NEGATION: "not never no nobody nicht nie kein keine pas jamais nunca",
    REPORT: """said says called calls wrote writes claimed told shouted quoted reported
        sagte nannte schrieb dit écrit traité dijo llamó escribió""",
    QUOTE: '" “ ” „ « »',
    FILLER: """a an such so very really ever be is are am was were re s m to
        ein eine bist ist un une es est una tan""",
}
# Common insults in the same languages, used as defaults unless labelled data overrides them.
SEED_INSULTS = """idiot idiots moron morons imbecile stupid dumb loser losers bastard scumbag jerk
    asshole dummkopf trottel arschloch crétin connard imbécile idiota imbécil estúpido""".split()
SEED_WEIGHT = 0.9

# Score multipliers for a missing target, missing intent, negation and reported speech.
UNAIMED_INSULT = 0.65
UNAIMED_THREAT = 0.05
UNDECLARED_THREAT = 0.6
DENIED = 0.1
REPORTED = 0.3

_CLAUSE = re.compile(r"[^.!?;\n]+(?:[.!?;]+[\"”»]?)?")
_TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")


def insult_transducer() -> Transducer:
    """Build a transducer that can tag any insult as the clause head."""

    def arcs(state, symbol):
        yield Arc(symbol, state)
        if symbol == INSULT:
            yield Arc(ABUSE, state)

    return Transducer(ALPHABET, None, arcs)


def threat_transducer() -> Transducer:
    """Build a transducer that can tag a harm verb as head, at full weight after an intent word."""

    def arcs(has_intent, symbol):
        yield Arc(symbol, has_intent or symbol == INTENT)
        if symbol == HARM:
            yield Arc(MENACE, has_intent, 1.0 if has_intent else UNDECLARED_THREAT)

    return Transducer(ALPHABET, False, arcs)


def target_transducer() -> Transducer:
    """Build a transducer that requires exactly one head and down-weights untargeted clauses."""

    def arcs(state, symbol):
        head, has_target = state
        if symbol not in HEADS:
            yield Arc(symbol, (head, has_target or symbol == TARGET))
        elif head is None:
            yield Arc(symbol, (symbol, has_target))

    def final_weight(state):
        head, has_target = state
        if head is None:
            return 0.0
        return (
            1.0 if has_target else UNAIMED_INSULT if head == ABUSE else UNAIMED_THREAT
        )

    return Transducer(ALPHABET, (None, False), arcs, final_weight)


def negation_transducer() -> Transducer:
    """Build a transducer that down-weights negated heads. OTHER or TARGET ends the negation."""

    def arcs(is_negated, symbol):
        next_negated = (
            symbol == NEGATION or is_negated and symbol not in (OTHER, TARGET)
        )
        yield Arc(
            symbol, next_negated, DENIED if is_negated and symbol in HEADS else 1.0
        )

    return Transducer(ALPHABET, False, arcs)


def reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights heads in quotes or anywhere after a reporting verb."""

    def arcs(state, symbol):
        weight = REPORTED if state != "own" and symbol in HEADS else 1.0
        if symbol == REPORT and state == "own":
            state = "reported"
        elif symbol == QUOTE and state != "reported":
            state = "quoted" if state == "own" else "own"
        yield Arc(symbol, state, weight)

    return Transducer(ALPHABET, "own", arcs)


def clause_grammar() -> Transducer:
    """Compose the five transducers into a single clause grammar."""
    cascade = (
        insult_transducer(),
        threat_transducer(),
        target_transducer(),
        negation_transducer(),
        reported_speech_transducer(),
    )
    return reduce(Transducer.compose, cascade)


def normalize_text(content: bytes) -> str:
    """Decode and lowercase ``content``, expanding negative contractions."""
    return (
        content.decode(errors="replace")
        .lower()
        .replace("n't", " not")
        .replace("n’t", " not")
    )


def tokenize(text: str) -> list[str]:
    """Split normalized text into alphabetic tokens and quotation marks."""
    return _TOKEN.findall(text)


class ClauseScorer:
    """Score clauses using the grammar and a lexicon of insult probabilities. Stems end in ``*``."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = clause_grammar()
        self._insults = dict(insults)
        self._stem_lengths = sorted(
            {len(e) - 1 for e in self._insults if e.endswith("*")}
        )
        self._classes = {
            w: name for name, words in WORD_CLASSES.items() for w in words.split()
        }
        # Prefilter: a clause with no candidate head has no accepting path and can be skipped.
        self._heads = ahocorasick.Automaton()
        for entry in [*self._insults, *WORD_CLASSES[HARM].split()]:
            self._heads.add_word(entry.rstrip("*"), 0)
        self._heads.make_automaton()

    def evidence(self, content: bytes) -> float:
        """Return the sum of all clause scores in ``content``."""
        return sum((score for _, score in self.matched_clauses(content)), 0.0)

    def matched_clauses(self, content: bytes) -> Iterator[tuple[str, float]]:
        """Yield ``(clause, score)`` for each normalized clause that the grammar accepts."""
        text = normalize_text(content)
        if not self._may_match(text):
            return
        for clause in filter(self._may_match, _CLAUSE.findall(text)):
            if score := self._grammar.weigh(map(self._readings, tokenize(clause))):
                yield clause.strip(), score

    def _may_match(self, text: str) -> bool:
        return any(self._heads.iter(text))

    def _readings(self, word: str) -> list[tuple[str, float]]:
        entries = [word, *(word[:length] + "*" for length in self._stem_lengths)]
        insult_prob = max(self._insults.get(entry, 0.0) for entry in entries)
        non_insult = (self._classes.get(word, OTHER), 1 - insult_prob)
        return [non_insult, (INSULT, insult_prob)] if insult_prob else [non_insult]
