"""All addresses, numbers and handles in these tests are synthetic."""

import random
import re
from collections import defaultdict

from halfstar.llm import personal_data
from halfstar.llm.jobs import personal_data_report
from halfstar.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    collect_column_by_doc_id,
    create_docs_df,
    generate_text,
    read_rows,
    span_digest,
    write_corpus,
)
from tests.support import assert_rows


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


FORMATS = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), bool),
    "ip": (
        re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        re.compile(r"[0-9]([\x20-]?[0-9])+"),
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def discovered(result_df):
    spans_per_doc = collect_column_by_doc_id(result_df, "spans")
    return [
        [span.value for span in spans if span.kind == "identifier"]
        for spans in spans_per_doc
    ]


def test_seed_formats_match_brute_force(spark, corpus_dir, tmp_path):
    fragments = [
        *"1.@+- (😀",
        "0",
        "25",
        "256",
        ".7.",
        "4111",
        "4111 1111",
        "ab",
        "x.y",
        "@c.d",
    ]
    fragments += ["+49 30", "1111-1111", "10.0.0"]
    rng = random.Random(1)
    # The reference regexes take quadratic time on the longest character runs, which contain no matches.
    rows = [row for row in read_rows(corpus_dir) if row[0] != 12]
    rows += [(n, "".join(rng.choices(fragments, k=80))) for n in range(500)]
    report_df = personal_data_report(spark, write_corpus(tmp_path, rows))
    expected = [(row[0], *span_digest(row[1], FORMATS)) for row in rows]
    assert_rows(report_df.drop("spans"), expected)
    assert all(sum(row[column] > 0 for row in expected) > 10 for column in (1, 2, 3, 4))


def test_discovered_identifiers_bootstrap_new_patterns(spark, no_broadcast):
    handles = [f"user_{n}x" for n in range(4)]
    texts = [f"contact person{n}@example.org" for n in range(20)]
    texts += [f"contact {handle}" for handle in handles]
    texts += [f"ping {handle}" for handle in handles]
    texts += [
        "ping AB-12345-Z",
        "order 99887766",
        "order 11223344",
        "order 10.0.0.1",
        "no digits",
    ]
    docs = create_docs_df(spark, texts)

    one_hop = discovered(
        find_personal_data(docs, BootstrapConfig(min_confidence=0.8, decay=0.9))
    )
    assert one_hop == [[]] * 20 + [[handle] for handle in handles] * 2 + [[]] * 5

    two_hop_df = find_personal_data(docs, BootstrapConfig(min_confidence=0.6))
    assert discovered(two_hop_df) == one_hop[:-5] + [["AB-12345-Z"]] + [[]] * 4
    assert collect_column_by_doc_id(two_hop_df, "redacted")[-5:-1] == [
        "ping [identifier]",
        *texts[-4:-2],
        "order [ip]",
    ]


def test_duplicates_of_one_seed_do_not_create_a_pattern(spark):
    docs = create_docs_df(
        spark, ["write to one@example.org"] * 30 + ["write to box_12345"]
    )
    assert not any(discovered(find_personal_data(docs)))


def test_bootstrapping_propagates_across_five_hops(spark):
    levels = [[f"p{n}@example.org" for n in range(1200)]]
    levels += [[f"code{size}_{n}" for n in range(size)] for size in (256, 64, 16, 4, 1)]
    hops = zip("mail ping call page tell".split(), levels, levels[1:], strict=False)
    texts = [
        f"{prefix} {value}" for prefix, known, new in hops for value in known + new
    ]
    result_df = find_personal_data(
        create_docs_df(spark, texts), BootstrapConfig(2, 0.5, 0.99, tolerance=0.05)
    )
    assert {v for values in discovered(result_df) for v in values} == set().union(
        *levels[1:]
    )


def test_graph_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    config = BootstrapConfig(2, 0.5, 0.9, tolerance=0.01)
    values = [f"p{n}@example.org" for n in range(40)] + [
        f"code_{n}" for n in range(100, 160)
    ]
    texts = [
        f"{generate_text(rng.randrange(70), 1)} {rng.choice(values)}"
        for _ in range(300)
    ]
    mentions_df = personal_data._extract_mentions(create_docs_df(spark, texts))
    values_by_pattern, scores = defaultdict(set), {}
    for row in mentions_df.collect():
        scores |= {row.value: 1.0} if row.span.kind == "email" else {}
        for pattern in row.patterns:
            values_by_pattern[pattern].add(row.value)

    n_seeds, prev_scores = len(scores), {}
    while any(
        score - prev_scores.get(value, -1) > config.tolerance
        for value, score in scores.items()
    ):
        prev_scores = dict(scores)
        for matches in values_by_pattern.values():
            support = sum(prev_scores.get(value, 0) for value in matches)
            if support >= max(config.min_support, config.min_confidence * len(matches)):
                scores |= {
                    v: max(scores.get(v, 0), config.decay * support / len(matches))
                    for v in matches
                }
    scores_df = personal_data._score_values(mentions_df, config).table
    assert_rows(scores_df.select("value", "confidence"), scores.items())
    assert n_seeds + 10 < len(scores) < len(values)


def test_distinguishes_injected_identifiers_from_dates_and_order_numbers(spark):
    def generate_value(template):
        return template.format(
            *[rng.randrange(10 ** (k - 1), 10**k) for k in (2, 3, 4, 7)]
        )

    rng, expected, texts = random.Random(3), set(), []
    seed_formats = ["p{2}@example.org", "+49 {0} {3}"]
    unknown_formats = ["@fan_{2}", "({1}) {1}-{2}", "ID{3}X"]
    decoy_formats = ["20{0}-03-14", "ORD-{3}", "v{0}.{1}.{0}", "{3}"]
    pii_prefixes = ["reach me at", "my contact is", "please message", "you can call"]
    decoy_prefixes = [
        "the order number is",
        "it shipped on",
        "we upgraded to",
        "the total came to",
    ]
    for n in range(2000):
        is_unknown = rng.random() < 0.2
        identifier = generate_value(
            rng.choice(unknown_formats if is_unknown else seed_formats)
        )
        prefix = (
            rng.choice(pii_prefixes) if rng.random() < 0.95 else generate_text(-n, 3)
        )
        decoy_prefix = rng.choice(decoy_prefixes if n % 200 else pii_prefixes)
        decoy = generate_value(rng.choice(decoy_formats))
        texts.append(
            f"{generate_text(n, 9)} {prefix} {identifier} {generate_text(n + 1, 9)} {decoy_prefix} {decoy}"
        )
        expected |= {(n, identifier)} if is_unknown else set()

    identifiers_per_doc = discovered(find_personal_data(create_docs_df(spark, texts)))
    actual = {
        (n, identifier)
        for n, values in enumerate(identifiers_per_doc)
        for identifier in values
    }
    precision, recall = (
        len(actual & expected) / len(positives) for positives in (actual, expected)
    )
    assert precision > 0.95 and recall > 0.9
