"""Tests for the toxicity grammar and scorer training. All abusive sentences are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from funnelworks.llm.clauses import Clauses, Tokens
from funnelworks.llm.grammar import (
    CASCADE,
    PRIOR_FACTORS,
    VOCABULARY,
    Role,
    clause_machine,
)
from funnelworks.llm.toxicity import PRIOR_SLOPES, ToxicityScorer
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    collect_ids_and_texts,
    create_edge_case_documents,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an idiot.", [{"insult"}]),
        ("You are an IDIOT!", [{"insult", "aimed"}]),
        ("You are not an idiot.", [{"insult", "aimed", "negated"}]),
        ("You aren't stupid", [{"insult", "aimed", "negated"}]),
        ("Not clever, but stupid", [{"insult"}]),
        ("It was not you. Idiot.", [{"insult"}]),
        ("She said that the man was an idiot.", [{"insult", "reported"}]),
        ('The word "moron" is rude, loser', [{"insult", "reported"}, {"insult"}]),
        ("I will kill you", [{"threat"}]),
        ("I would never hurt you", [{"threat", "negated"}]),
        ("Kill the process and restart it", []),
        ("You can kill the process", []),
        ("I said you are an idiot", [{"insult", "aimed"}]),
        ("I know she said you are an idiot", [{"insult", "aimed", "reported"}]),
        ("Ich töte dich", [{"threat"}]),
        ("Je vais te tuer", [{"threat", "aimed"}]),
        ("Du bist kein Trottel", [{"insult", "aimed", "negated"}]),
        ("An idiotypic antibody", []),
        ("You don’t look stupid", [{"insult", "aimed", "negated"}]),
        ("Don is stupid", [{"insult"}]),
        ("Ce n'est qu'un crétin", [{"insult", "negated"}]),
        (
            "„Geh weg. Du Trottel!“ Du Dummkopf",
            [{"insult", "aimed", "reported"}, {"insult", "aimed"}],
        ),
        (
            "Il a crié « Pars. Connard ! » Quel salaud",
            [{"insult", "reported"}, {"insult"}],
        ),
        ("‘Go. It’s stupid,’ he wrote. Moron.", [{"insult", "reported"}, {"insult"}]),
        (
            """"The boys' word was 'idiot'. So stupid." Moron""",
            [*[{"insult", "reported"}] * 2, {"insult"}],
        ),
        ('A 5" nail, you idiot, not a 3" one', [{"insult", "aimed"}]),
        ('"Never closed. You idiot', [{"insult", "aimed"}]),
        ('"One paragraph\n \r\nYou idiot"', [{"insult", "aimed"}]),
        ('"No" idiot', [{"insult"}]),
        ("I will kill\n\nyou", []),
        ("She wrote: I will kill you", [{"threat", "reported"}]),
        ("She said he is a stupid, vain moron", [{"insult", "reported"}] * 2),
        ("She said hello, you moron", [{"insult", "aimed"}]),
        ("As the man said, you moron", [{"insult", "aimed"}]),
        ("She said it was late and I will kill you", [{"threat"}]),
        ("She said it was late, and you are an idiot", [{"insult", "aimed"}]),
        ("She said he was vain and stupid", [{"insult", "reported"}]),
        ("She said you are late and you are stupid", [{"insult", "aimed", "reported"}]),
        ("Sie sagte es sei spät und ich töte dich", [{"threat"}]),
        ("He told me you are an idiot", [{"insult", "aimed", "reported"}]),
        ("If you don't I'll kill you", [{"threat"}]),
        ("Don't be late you idiot", [{"insult", "aimed"}]),
        ("That doesn't make you stupid", [{"insult", "aimed", "negated"}]),
        ("I am not going to kill you", [{"threat", "negated"}]),
        ("This will kill your process", []),
        ("I will kill your family", [{"threat"}]),
        ("Your stupid plan", [{"insult", "aimed"}]),
        ("No you are an idiot", [{"insult", "aimed"}]),
        ("Aren't you an idiot?", [{"insult", "aimed"}]),
        ("No eres un idiota", [{"insult", "aimed", "negated"}]),
        ("He is not\nonly stupid", [{"insult"}]),
        ("He is not the only idiot", [{"insult", "negated"}]),
        ("Il n'est pas seulement crétin", [{"insult"}]),
        ("I would never ever try to hurt you", [{"threat", "negated"}]),
        ("I am not going to kill any of you", [{"threat", "negated"}]),
        ("Do not come here again or they kill you", [{"threat"}]),
        ("She said Mr. Brown is an idiot", [{"insult", "reported"}]),
        ("She said hello. Brown is an idiot", [{"insult"}]),
    ],
)
def test_clauses_match_expected_patterns_in_context(text, expected):
    counts = Clauses.of(
        Tokens.of(pa.array(["not you said", text, "you"])), ()
    ).matches.sum(0)
    assert +Counter(dict(zip(clause_machine().patterns, counts))) == Counter(
        map(frozenset, expected)
    )


def test_bigrams_do_not_cross_document_boundaries():
    texts = [
        "She said so, Dr",
        ". Idiot",
        "not",
        "only",
        "not\n",
        "only an idiot",
        "",
        "no",
    ]
    clauses = Clauses.of(Tokens.of(pa.array(texts)), ())
    assert clauses.owners.tolist() == [1, 5] and (
        clauses.ends - clauses.starts
    ).tolist() == [1, 3]


def test_composed_transducer_matches_sequential_cascade():
    rng, machine = random.Random(0), clause_machine()
    for _ in range(2000):
        clause = rng.choices([*[Role.WORD] * 4, *list(Role)[:-1]], k=15)
        tape, weights = list(clause), [frozenset()] * len(clause)
        for transducer in CASCADE:
            state = transducer.start
            for pos, role in enumerate(tape):
                state, tape[pos], factors = transducer.step(state, role)
                weights[pos] |= factors
        actual = {
            pos: machine.patterns[pattern_id]
            for pos, pattern_id in machine.matches(clause)
        }
        assert actual == {
            pos: factors for pos, factors in enumerate(weights) if factors
        }


def reference_score(text: str) -> float:
    """Compute the toxicity score by applying regexes to the context before each match. Assumes curly quotation marks."""
    role_to_symbol = dict(zip(Role, "wIHTOYN+RSAJ(),:.M"))
    word_to_symbol = {
        word: role_to_symbol[role]
        for role, role_words in VOCABULARY.items()
        for word in role_words.split()
    }
    evidence, word, non_target_word = 0, "[^,:.)S+]", "[^,:.)S+T]"
    for paragraph in re.split(r"\n\s*\n", text.lower()):
        tokens = re.findall(r"n't|\w+?(?=n't)|\w+|\S", paragraph)
        normalized = re.sub(
            r"n't(?= you\b)|(not|n't)(?= only\b)", "+", " ".join(tokens)
        ).replace("mr .", "mr point")
        tape = "".join(
            (word_to_symbol | {"“": "(", "”": ")", "+": "+"}).get(token, "w")
            for token in normalized.split()
        )
        tape = re.sub("S[^.]*", lambda m: m[0].replace("Y", "T"), tape)
        tape = re.sub(
            "H[^HO,:.]{0,2}?[TO]|O[^HO,:.]{0,2}H", lambda m: m[0][:-1] + "!", tape
        )
        tape = re.sub("[OY]", "T", tape)
        for match in re.finditer("[I!]", tape):
            prefix = tape[: match.start()]
            clause_start = max(
                [
                    0,
                    *(
                        m.end()
                        for m in re.finditer("[.)]|[,J](?=S)|(?<!R),J*(?=T)", prefix)
                    ),
                ]
            )
            verb_prefixes = [
                prefix[:pos]
                for pos in range(clause_start, len(prefix))
                if prefix[pos] == "R"
            ]
            contexts = {
                "insult" if match[0] == "I" else "threat": True,
                "aimed": re.search("T[^.]{0,4}$", prefix),
                "negated": re.search(
                    f"N{word}{{0,2}}{non_target_word}?(H{word}?{non_target_word}?)*$",
                    prefix,
                ),
                "reported": re.search(r"\([^)]*$", prefix)
                or any(
                    not re.search("(S[^,:.]?|A[^,:.]{0,3})$", verb_prefix)
                    for verb_prefix in verb_prefixes
                ),
            }
            evidence += math.prod(
                PRIOR_FACTORS[name] for name, applies in contexts.items() if applies
            )
    density = 100 * evidence / max(len(re.findall(r"n't|\w+?(?=n't)|\w+", text)), 50)
    logit = sum(
        slope * feature
        for slope, feature in zip(
            PRIOR_SLOPES, (1, math.log1p(evidence), math.log1p(density))
        )
    )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_regex_reference(spark):
    rng = random.Random(0)
    token_pool = [
        *"so it is idiot Moron kill you your te not isn't only Mr said I as and , but : . !".split(),
        "\nso",
    ]

    def generate_phrase() -> str:
        return " ".join(rng.choices(token_pool, k=rng.randrange(1, 12)))

    def generate_text() -> str:
        parts = (
            rng.choice(
                [
                    generate_phrase(),
                    generate_phrase(),
                    f"“so {generate_phrase()} it”",
                    "\n\n",
                ]
            )
            for _ in range(rng.randrange(16))
        )
        return " ".join(parts)

    rows = [(doc_id, generate_text()) for doc_id in range(2000)]
    scores = dict(
        ToxicityScorer()
        .score(documents(spark, rows))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}
    )


def test_classification_handles_quotes_line_breaks_and_contractions(spark):
    is_toxic = {
        "You are an idiot.": True,
        '"Fine." You are an idiot.': True,
        '"Hello!" I will kill you.': True,
        'She wrote: "Go away. You are an idiot."': False,
        "I will kill\nyou": True,
        "As you said, I will kill you": True,
        "I won you idiot": True,
        "I won't kill you": False,
    }
    rows = (
        ToxicityScorer()
        .score(documents(spark, list(enumerate(is_toxic))))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(is_toxic, (row.score >= 0.3 for row in rows))) == is_toxic


def test_flags_abuse_unless_negated_or_reported(spark):
    texts = ["Fine day. You are an idiot. Bye", "I will kill you"]
    texts += ["You are not an idiot", "He said you are an idiot", "Hi"]
    rows = (
        ToxicityScorer()
        .score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in rows] == [True, True, False, False, False]
    assert (rows[0].n_clauses, rows[0].worst_clause, rows[4].worst_clause) == (
        1,
        "you are an idiot .",
        None,
    )


def test_fit_learns_insult_stems_without_overfitting_to_duplicates(spark):
    def inject_insults(text: str, suffixes: list[str], seed: int) -> str:
        rng, tokens = random.Random(seed), text.split()
        for _ in range(3):
            tokens.insert(rng.randrange(len(tokens)), "grok" + rng.choice(suffixes))
        return " ".join(tokens)

    rows = [
        (
            n,
            (
                inject_insults(generate_prose(80, n), SYLLABLES[:10], n)
                if n % 8 == 0
                else generate_prose(80, n)
            ),
        )
        for n in range(800)
    ]
    duplicates = [(1000 + 8 * n, rows[0][1]) for n in range(20)]
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows + duplicates],
        LABELS_SCHEMA,
    )
    scorer = ToxicityScorer.fit(documents(spark, rows + duplicates), labels_df)
    assert scorer.insult_stems == ("grok",)

    holdout_rows = [
        (1, inject_insults(generate_prose(80, 5000), SYLLABLES[10:], 1)),
        (2, generate_prose(80, 0)),
        (3, LONG_TEXT + " grokzu" * 30),
    ]
    assert [
        row.doc_id
        for row in scorer.drop_toxic(documents(spark, holdout_rows), 0.3).collect()
    ] == [2]


def test_fit_learns_every_stem_in_large_insult_vocabulary(spark):
    insults = sorted(
        {
            "".join(random.Random(seed).choices("bcdfghjklmnpqrstvwxz", k=3))
            for seed in range(3000)
        }
    )
    rows = [
        (i, f"{insult} {' '.join(words(3, 0))}")
        for i, insult in enumerate(insults * 10)
    ]
    rows += [(-1 - i, f"and {' '.join(words(30, 0))}") for i in range(len(rows) // 4)]
    labels_df = documents(
        spark, [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    scorer = ToxicityScorer.fit(
        documents(spark, rows), labels_df, max_examples=len(rows)
    )
    assert len(insults) > 2000 and [stem[:3] for stem in scorer.insult_stems] == insults


def test_scorer_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = documents(
        spark,
        [(1, 1), (2, None), (4, 1), (4, 0), (None, 1), (3, 7), (99, 0), (2**63 - 1, 0)],
        LABELS_SCHEMA,
    )
    scorer = ToxicityScorer.fit(docs_df, labels_df)
    rows = scorer.score(docs_df).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.3 and row.n_clauses == 0 for row in rows)
    filtered_df = scorer.drop_toxic(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns and collect_ids_and_texts(
        filtered_df
    ) == Counter(EDGE_CASE_ROWS)
    assert scorer.score(documents(spark, [])).count() == 0
    untrained_scorer = ToxicityScorer.fit(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert (untrained_scorer.insult_stems, untrained_scorer.slopes) == (
        (),
        ToxicityScorer().slopes,
    )
