"""The names in these tests are fictional."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from halfstar.llm.jobs import deduplicated_lines
from halfstar.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_TEXTS_SCHEMA,
    collect_column_by_doc_id,
    create_docs_df,
    generate_text,
    read_rows,
)
from tests.support import assert_rows

NAMES = "ada ben cleo dev eli fay".split()
TOWNS = "oslo lima rome kyiv doha bern".split()


def mask_line(line):
    def mask_token(token):
        is_variable = re.fullmatch("[!-~]{1,40}", token) and re.search("[0-9]", token)
        return "<*>" if is_variable else re.sub("[0-9]+", "<*>", token)

    tokens = tuple(map(mask_token, line.split()))
    return tokens if has_letter(tokens) else tuple(line.split())


def has_letter(tokens):
    return any(map(str.isalpha, "".join(tokens)))


def parse_leaf(counts):
    """Map each line to its cluster and per-line template, given the lines' document frequencies."""

    def sort_key(line):
        return int(math.log2(counts[line]) * 16), xxhash.xxh64_intdigest(
            " ".join(line), 42
        )

    support = Counter()
    votes = {}
    cluster_keys = {}
    parsed = {}
    for line in sorted(counts, key=sort_key):
        support.update(dict.fromkeys(enumerate(line), counts[line]))
        votes |= dict.fromkeys(enumerate(line), line)
    for line in counts:
        frequent = sorted(
            (f for f in enumerate(line) if support[f] >= 5), key=lambda f: -support[f]
        )
        if len(frequent) < (min_matches := math.ceil(round(0.7 * len(line), 9))):
            continue
        cluster_keys[line], parsed[line] = line, (line, line)
        if has_letter(token for _, token in frequent[:min_matches]):
            ((exemplar, n_votes),) = Counter(map(votes.get, frequent)).most_common(1)
            constants = {
                f
                for f in frequent
                if 2 * support[f] > support[frequent[min_matches - 1]]
            }
            template = tuple(f[1] if f in constants else "<*>" for f in enumerate(line))
            cluster_keys[line] = tuple(frequent[:min_matches])
            parsed[line] = exemplar if n_votes >= min_matches else line, template
    return {
        line: (cluster_keys.get(exemplar), template)
        for line, (exemplar, template) in parsed.items()
    }


def reference_templates(texts):
    """Yield ``(doc_id, number, template, n_documents)`` per recurring line, using default rules."""
    occurrences = defaultdict(set)
    doc_ids_by_leaf = defaultdict(set)
    leaves = defaultdict(dict)
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            occurrences[mask_line(line)].add((doc_id, line_number))
    paths = {
        t: [(len(t), t[:2]), (-len(t), t[2:5])][: 1 + (len(t) > 3)] for t in occurrences
    }
    for line, locations in occurrences.items():
        for leaf in paths[line]:
            doc_ids_by_leaf[leaf] |= {doc_id for doc_id, _ in locations}
    for line, locations in occurrences.items():
        for leaf in [leaf for leaf in paths[line] if len(doc_ids_by_leaf[leaf]) >= 5][
            :1
        ]:
            leaves[leaf][line] = len({doc_id for doc_id, _ in locations})

    for parsed in map(parse_leaf, leaves.values()):
        for cluster in {cluster for cluster, _ in parsed.values()} - {None}:
            members = {
                line: template
                for line, (key, template) in parsed.items()
                if key == cluster
            }
            _, template = max(
                (tokens.count("<*>"), " ".join(tokens)) for tokens in members.values()
            )
            cluster_locations = set().union(*map(occurrences.get, members))
            if (n_documents := len({doc_id for doc_id, _ in cluster_locations})) >= 5:
                yield from [
                    (*location, template, n_documents) for location in cluster_locations
                ]


def test_templates_match_reference_implementation(spark):
    def generate_line():
        words = rng.choice(base_lines).split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(replacements)
        return " ".join(words)

    rng = random.Random(5)
    base_lines = [generate_text(n, 3 + n % 9) for n in range(40)] + ["- - - - 1"]
    replacements = [*NAMES, *generate_text(0, 60).split(), "7", "v2.1", "第3章", "*"]
    texts = [
        f"{generate_line()}\n{generate_line()}\n{generate_text(100 + n, 12)}"
        for n in range(300)
    ]
    lines_df = find_recurring_lines(create_docs_df(spark, texts))
    expected = list(reference_templates(texts))
    assert_rows(
        lines_df.select("doc_id", "number", "template", "n_documents"), expected
    )
    assert 100 < len(expected) < 500


def test_keeps_unique_lines_with_bullets_and_numbers(spark):
    bullets = [
        f"• {words}{n}个人"
        for n, words in enumerate("今天 公园 学校 医院 车站 商店".split())
    ]
    prices = [f"- {n} {n + 1} {n + 2} {town}" for n, town in enumerate(TOWNS)]
    texts = [
        f"{bullet}\n{price}" for bullet, price in zip(bullets, prices, strict=True)
    ]
    cleaned_df = drop_recurring_lines(
        create_docs_df(spark, [f"{text}\n* * *" for text in texts])
    )
    assert collect_column_by_doc_id(cleaned_df, "text") == texts


def test_variable_first_token_uses_wildcard_branch(spark):
    suffix = "liked this post and shared it with friends"
    lines_df = find_recurring_lines(
        create_docs_df(spark, [f"{name} {suffix}" for name in NAMES])
    )
    assert_rows(lines_df.select("template"), [(f"<*> {suffix}",)] * len(NAMES))


def test_drops_lines_shared_by_at_least_five_distinct_texts(spark, corpus_dir):
    rows = [(row[0], row[1]) for row in read_rows(corpus_dir)]
    texts_by_line = defaultdict(set)
    for _, text in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            texts_by_line[line].add(text)

    min_ids = {
        text: i for i, text in sorted((r for r in rows if None not in r), reverse=True)
    }
    original_by_line = {
        line: min(texts, key=min_ids.get)
        for line, texts in texts_by_line.items()
        if len(texts) >= 5
    }

    def clean_text(text):
        lines = [] if text is None else text.split("\n")
        original_bytes = sum(
            len(line.encode()) for line in lines if original_by_line.get(line) == text
        )
        exempt_text = text if 2 * original_bytes > len((text or "").encode()) else None
        retained_lines = [
            line for line in lines if original_by_line.get(line) in (None, exempt_text)
        ]
        return (
            None if text is None else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    expected = [(doc_id, *clean_text(text)) for doc_id, text in rows]
    assert_rows(deduplicated_lines(spark, corpus_dir), expected)
    assert sum(row[-1] for row in expected) > 20


def test_variable_fields_become_wildcards(spark, no_broadcast):
    texts = [
        f"Posted by {name} in {town} under the usual terms\n{generate_text(n, 9)}\n Page {n}/40\tof  v{n}.2"
        for n, (name, town) in enumerate(
            (name, town) for name in NAMES for town in TOWNS
        )
    ]
    texts += ["Posted by hand, the letter took nine whole weeks", "1 2 3"]
    texts += [f"{n} {n + 1} {n + 2}" for n in range(10, 20)]
    lines_df = find_recurring_lines(create_docs_df(spark, texts))
    assert_rows(
        lines_df.groupBy("template", "number", "n_documents").count(),
        [
            ("Posted by <*> in <*> under the usual terms", 0, 36, 36),
            ("Page <*> of <*>", 2, 36, 36),
        ],
    )


def test_frequent_value_does_not_split_template(spark):
    texts = [
        f"session closed for user {name} by the gateway"
        for name in ["ada"] * 6 + NAMES[1:4]
    ]
    texts += ["session closed after a long and quiet night"] * 20
    docs_df = create_docs_df(
        spark, [f"{text}\n{generate_text(n, 9)}" for n, text in enumerate(texts)]
    )
    expected = [("session closed for user <*> by the gateway", 9), (texts[-1], 20)]
    assert_rows(find_recurring_lines(docs_df).groupBy("template").count(), expected)


def test_lines_edited_at_different_positions_share_template(spark):
    words = generate_text(1, 20).split()
    edited = [" ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(2, 20, 3)]
    rewritten = " ".join(words[:13] + ["other"] * 7)
    cleaned_df = drop_recurring_lines(create_docs_df(spark, [*edited, rewritten]))
    assert collect_column_by_doc_id(cleaned_df, "n_dropped") == [1] * len(edited) + [0]


def test_duplicate_texts_and_repeated_lines_within_a_text_count_once(spark):
    texts = ["same text\nagain"] * 9 + ["chorus line\n" * 9, "chorus line"]
    texts += [f"menu\n\n{name}\nmenu" for name in NAMES[:2]] + ["menu"]
    cleaned_df = drop_recurring_lines(
        create_docs_df(spark, texts), TemplateRules(min_documents=3)
    )
    assert collect_column_by_doc_id(cleaned_df, "text") == texts[:11] + [
        "\nada",
        "\nben",
        "",
    ]
    assert collect_column_by_doc_id(cleaned_df, "n_dropped") == [0] * 11 + [2, 2, 1]


def test_spare_originals_keeps_first_near_duplicate_but_drops_boilerplate(spark):
    shared_body = generate_text(1, 30)
    unique_body = generate_text(2, 30)
    rows = [
        (i, f"menu\n{shared_body}\n{name}")
        for i, name in [(None, "ada"), (9, "ben"), (4, "cleo")]
    ]
    docs_df = create_small_dataframe(
        spark,
        [*rows, (12, rows[2][1]), (1, f"menu\n{unique_body}")],
        DOCUMENT_TEXTS_SCHEMA,
    )
    cleaned_df = drop_recurring_lines(
        docs_df, TemplateRules(min_documents=3), spare_originals=True
    )
    expected = [
        (None, "ada"),
        (9, "ben"),
        *[(i, f"{shared_body}\ncleo") for i in (4, 12)],
        (1, unique_body),
    ]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_rejects_invalid_template_rules():
    with pytest.raises(ValueError, match="similarity"):
        TemplateRules(similarity=0)
