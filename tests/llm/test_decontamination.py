"""The benchmark questions in these tests are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from halfstar.llm import decontamination
from halfstar.llm.decontamination import drop_contaminated, flag_contamination
from halfstar.llm.jobs import contamination_report
from halfstar.llm.readings import NUMBER_WORDS, UNITS
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    collect_column_by_doc_id,
    create_docs_df,
    generate_text,
    read_rows,
)
from tests.support import assert_rows

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour at the market and gives {3} {4} to {1}. "
    "How much flour does {5} carry home after meeting {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 12, 5, "kilograms", "Alice"
)


def create_benchmark_df(spark, *items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def embed_in_filler_text(*passages):
    return [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
        for n, passage in enumerate(passages)
    ]


def tokenize_literal_and_template(text):
    """Tokenize ASCII text into literal and template sequences of ``(code, value)`` pairs."""
    literal, template, prev_code = [], [], None
    for token in re.findall(r'[A-Za-z]\w*|[0-9]+(?:[.,][0-9]+)*|[\n!"(),.:;?]', text):
        code = word = token.lower()
        if word[0].isdigit() or word in NUMBER_WORDS:
            code = "<number>"
        elif word in UNITS:
            code = "<unit>"
        elif token not in (word, token.upper()):
            code = "<name>"
        if word[0].isalnum():
            literal.append((word, word))
            run = template.pop()[1] if code == prev_code and code != word else ()
            template.append((code, (*run, word)))
        prev_code = code
    return {False: literal, True: template}


def reference_leaks(texts, items):
    """Yield each text's leaks under the default rules, checking every n-gram at every position."""
    item_groups = defaultdict(list)
    texts_by_ngram = defaultdict(set)
    for item_id, text in items:
        for is_template, tokens in tokenize_literal_and_template(text).items():
            codes, values = zip(*tokens, strict=True)
            slots = tuple(
                values.index(value) if "<" in code else None for code, value in tokens
            )
            if len(codes) >= (5 if is_template else 1):
                item_groups[is_template, codes, slots].append(item_id)
                for start in range(max(len(codes) - 7, 1)):
                    texts_by_ngram[is_template, codes[start : start + 8]].add(text)

    def compute_coverage(tokens, is_template, codes, slots):
        doc_codes = [code for code, _ in tokens]
        positions_by_offset = defaultdict(set)
        matched = set()
        matchable, boilerplate = set(), set()
        for start in range(max(len(codes) - 7, 1)):
            ngram = codes[start : start + 8]
            positions = set(range(start, start + len(ngram)))
            boilerplate |= (
                positions if len(texts_by_ngram[is_template, ngram]) > 3 else set()
            )
            if not is_template or sum("<" not in code for code in ngram) >= 3:
                matchable |= positions
                for i in range(len(doc_codes)):
                    if tuple(doc_codes[i : i + len(ngram)]) == ngram:
                        positions_by_offset[i - start] |= positions
        for offset, positions in positions_by_offset.items():
            bindings = {
                (slots[k], tokens[k + offset][1])
                for k in positions
                if slots[k] is not None
            }
            names = [value for slot, value in bindings if codes[slot] == "<name>"]
            if len(dict(bindings)) == len(bindings) and len(set(names)) == len(names):
                matched |= positions
        scored = matchable - boilerplate
        min_matches = min(13, math.ceil(round(0.7 * len(scored), 9)))
        scored, min_matches = (
            (scored, min_matches) if len(scored) >= 8 else (matchable, len(matchable))
        )
        return (
            len(matched & scored) / len(scored)
            if 0 < len(matched & scored) >= min_matches
            else None
        )

    for text in texts:
        leaks, doc_tokens = {}, tokenize_literal_and_template(text)
        for (is_template, *pattern), item_ids in item_groups.items():
            if coverage := compute_coverage(
                doc_tokens[is_template], is_template, *pattern
            ):
                key = min(item_ids), len(item_ids)
                leaks[key] = max(leaks.get(key, ()), (coverage, not is_template))
        yield sorted(
            (min_id, *best, n_items) for (min_id, n_items), best in leaks.items()
        )


@pytest.fixture
def n_hits(monkeypatch):
    """Record the number of matching n-grams in each search."""
    counts = []
    original_confirmed = decontamination._confirmed

    def confirmed_spy(hits_df):
        counts.append(hits_df.count())
        return original_confirmed(hits_df)

    monkeypatch.setattr(decontamination, "_confirmed", confirmed_spy)
    return counts


def test_leaks_match_reference_implementation(spark):
    def fill_slots(words):
        bindings = {
            slot: rng.choice(slot_values[slot[0]])
            for slot in words
            if slot[0] in slot_values
        }
        return " ".join(bindings.get(word, word) for word in words)

    def fill_and_perturb(words):
        words = fill_slots(words).split()
        words[rng.randrange(len(words))] = rng.choice(["Omar", "9", "aside", "miles,"])
        return " ".join(words[rng.choice([0, 0, 3, 9]) :])

    rng = random.Random(4)
    instruction = generate_text(1, 15).split()
    slot_values = {
        "#": ["3", "1,250", "twenty-five"],
        "@": ["Ann", "Bo", "Mary Lee"],
        "%": UNITS[:4],
    }
    words = [*generate_text(2, 30).split(), "#a", "#b", "@a", "@b", "%a", "."]
    templates = [
        instruction * (n % 3 == 0) + rng.choices(words, k=4 + n) for n in range(24)
    ]
    items = list(enumerate(map(fill_slots, templates + templates[10:13] * 5)))
    texts = [text for _, text in items] + [text.title() for _, text in items]
    texts = embed_in_filler_text(
        *texts,
        *map(fill_slots, templates * 2),
        *map(fill_and_perturb, templates * 3),
        fill_slots(instruction),
    )

    flagged_df = flag_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, *items)
    )
    expected = list(reference_leaks(texts, items))
    assert collect_column_by_doc_id(flagged_df, "leaks") == expected
    assert (
        expected.count([]) > 10
        and sum(not leak[2] for leaks in expected for leak in leaks) > 30
    )


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir
):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"\w+", (text or "").lower())))

    items = [normalize(text) for _, text in read_rows(corpus_dir, "benchmark") if text]
    texts = [(row[0], normalize(row[1])) for row in read_rows(corpus_dir)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_rows(
        contamination_report(spark, corpus_dir).select("doc_id", "contaminated"),
        expected,
    )
    assert sum(flag for _, flag in expected) > 2 and (None, True) in expected


def test_template_match_requires_consistent_slot_values(spark, no_broadcast):
    texts = embed_in_filler_text(
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.title(),
        "Question: "
        + QUESTION_TEMPLATE.format(
            "Mary Ann", "Bob", "twenty-five", 5, "kg", "Mary Ann"
        ),
        QUESTION_TEMPLATE.format("Chen", "Zoë", "1,250.5", "seven", "pounds", "Chen"),
        QUESTION_TEMPLATE.format("Chen", "Zoë", 30, 7, "pounds", "Omar"),
        QUESTION_TEMPLATE.format("Chen", "Chen", 30, 7, "pounds", "Chen"),
        "of flour at the market and gives 5 kilograms",
    )
    flagged_df = flag_contamination(
        create_docs_df(spark, texts),
        create_benchmark_df(spark, *[(4, ORIGINAL_QUESTION)] * 2),
    )
    verbatim = [(4, 1.0, True, 1)]
    templated = [(4, 1.0, False, 1)]
    assert (
        collect_column_by_doc_id(flagged_df, "leaks")
        == [verbatim] * 4 + [templated] * 2 + [[]] * 3
    )


def test_drops_long_excerpts_and_copies_with_insertions(spark):
    words = generate_text(77, 50).split()
    texts = embed_in_filler_text(
        " ".join(words[20:33]),
        " ".join([*words[:9], "aside", *words[9:18]]),
        " ".join(words[:12]),
    )
    cleaned_df = drop_contaminated(
        create_docs_df(spark, texts), create_benchmark_df(spark, (1, " ".join(words)))
    )
    assert collect_column_by_doc_id(cleaned_df, "text") == texts[2:]


def test_handles_short_numeric_and_cjk_items(spark):
    question = "小明买了{}个苹果，吃了两个，他还剩下多少个苹果？"
    items = [
        "who painted the horses",
        "yes or no",
        "Sum 1 2 3 4 5 6 7 8 9",
        question.format(12),
    ]
    contaminated = [
        *embed_in_filler_text(*items, f"请问{question.format(30)}谢谢"),
        "Why not?",
    ]
    clean = embed_in_filler_text(
        "Sum 9 8 7 6 5 4 3 2 1", "who painted the", "why not", "小明买了苹果"
    )
    items = create_benchmark_df(spark, *enumerate([*items, "why not"]))
    flagged_df = flag_contamination(create_docs_df(spark, contaminated + clean), items)
    assert collect_column_by_doc_id(flagged_df, "contaminated") == [True] * len(
        contaminated
    ) + [False] * len(clean)


def test_shared_instruction_produces_no_leaks_or_ngram_hits(spark, n_hits):
    instruction = generate_text(5, 17)
    questions = [f"q{n} {generate_text(900 + n, 19)}" for n in range(300)]
    items = [(n, f"{instruction} {question}") for n, question in enumerate(questions)]
    texts = embed_in_filler_text(items[7][1], questions[9], *[instruction] * 200)
    flagged_df = flag_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, *items)
    )
    assert collect_column_by_doc_id(flagged_df, "leaks") == [
        [(7, 1.0, True, 1)],
        [(9, 1.0, True, 1)],
        *[[]] * 200,
    ]
    assert n_hits == [2 * (20 + 13)]


def test_items_with_same_template_match_as_one_group(spark, no_broadcast, n_hits):
    items = [
        (n, QUESTION_TEMPLATE.format("Ann", "Bo", 100 + n, 5, "grams", "Ann"))
        for n in range(600)
    ]
    texts = embed_in_filler_text(
        items[3][1], ORIGINAL_QUESTION, "of flour at the market and gives 5 kilograms"
    )
    for n in (6, 600):
        flagged_df = flag_contamination(
            create_docs_df(spark, texts), create_benchmark_df(spark, *items[:n])
        )
        template_leak = 0, 1.0, False, n
        assert collect_column_by_doc_id(flagged_df, "leaks") == [
            [template_leak, (3, 1.0, True, 1)],
            [template_leak],
            [],
        ]
    assert n_hits[0] == n_hits[1]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        create_docs_df(spark, [ORIGINAL_QUESTION, None]), create_benchmark_df(spark)
    )
    assert collect_column_by_doc_id(flagged_df, "contaminated") == [False, False]
