import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import queries, skip_chain
from gatehouse.llm.pii import detect_pii, fit_entity_model, redact
from gatehouse.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from gatehouse.llm.pii_tokens import prior_weights
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    with_conflicting_columns,
)

# All names, addresses, numbers and credentials in this file are synthetic.
CARD = "4111 1111 1111 1111"
PHONE = "+1 (555) 010-9999"
FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "007",
    "256",
    "1.2.3.4",
    "é",
    "٣",
    CARD,
    PHONE,
]


def is_luhn_valid(digits):
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def reference_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *candidate.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for candidate in re.finditer(pattern, text)
        if is_valid(candidate[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_mentions(spark, texts, model):
    rows = collect_by_doc_id(detect_pii(create_documents_df(spark, texts), model))
    return [
        [(span.kind, text[span.start : span.end]) for span in rows[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_entity_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_linear_time_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "edges, tolerance",
    [([(0, 1), (1, 2), (1, 3)], 0.005), ([(0, 1), (1, 2), (2, 3), (0, 3)], 0.03)],
)
def test_message_passing_matches_exact_marginals(edges, tolerance):
    rng = np.random.default_rng(0)
    weights = skip_chain.Weights(
        rng.normal(size=(4, 3)), rng.uniform(0, 1.5, size=(2, 3))
    )
    edge_kinds = np.arange(len(edges)) % 2
    node_totals = np.zeros((4, 3))
    edge_totals = np.zeros((len(edges), 3))
    for labels in product(range(3), repeat=4):
        agreements = [
            (edge, labels[a])
            for edge, (a, b) in enumerate(edges)
            if labels[a] == labels[b]
        ]
        score = weights.unary[range(4), labels].sum() + sum(
            weights.agreement[edge_kinds[e], label] for e, label in agreements
        )
        node_totals[range(4), labels] += np.exp(score)
        for index in agreements:
            edge_totals[index] += np.exp(score)
    graph = skip_chain.Graph(
        4,
        np.arange(4),
        np.arange(4),
        np.ones(4),
        np.array(edges),
        edge_kinds,
        np.ones(len(edges)),
    )
    marginals = skip_chain.infer_marginals(graph, weights)
    assert np.allclose(
        np.vstack(marginals),
        np.vstack([node_totals, edge_totals]) / node_totals[0].sum(),
        atol=tolerance,
    )


def test_labels_propagate_to_distant_and_similar_mentions_only_within_document(
    spark, model
):
    filler = generate_text(1, 500)
    texts = [
        f"Okonkwo left. {filler} with Dr. Amara Okonkwo today. {filler}. "
        + "OKONKWO agreed. " * 40,
        f"Okonkwo left. {filler} near Lisbon.",
        f"ring {PHONE} or {filler} 555 010 9999 but not 555 010 1234",
        f'token = "9f8e7d6c5b4a" {filler} 9f8e7d6c5b4a and not 1a2b3c4d5e6f',
        f"ask Ingrid about it, {filler} ingrid@mail.example",
        f"Dear Mary Ann Smith, we met in {'New York, ' * 5}with Mary Ann Smith.",
    ]
    assert collect_pii_mentions(spark, texts, model) == [
        [("name", "Okonkwo"), ("name", "Amara Okonkwo"), *[("name", "OKONKWO")] * 40],
        [],
        [("phone", PHONE), ("phone", "555 010 9999")],
        [("secret", "9f8e7d6c5b4a")] * 2,
        [("name", "Ingrid"), ("email", "ingrid@mail.example")],
        [("name", "Mary Ann Smith")] * 2,
    ]
    model_without_skip_edges = model._replace(agreement=model.agreement * [[1], [0]])
    assert ("name", "OKONKWO") not in collect_pii_mentions(
        spark, texts[:1], model_without_skip_edges
    )[0]


def test_training_on_annotations_improves_held_out_accuracy(spark):
    def make_example(seed):
        prefix = f"{generate_text(seed, 8).capitalize()} "
        name = f"X{generate_text(-seed, 1)}"
        return f"{prefix}{name} {generate_text(seed + 999, 8)}.", [
            ("name", len(prefix), len(prefix) + len(name))
        ]

    schema = "text string, truth array<struct<kind: string, start: int, end: int>>"
    trained_model = fit_entity_model(
        create_small_dataframe(spark, map(make_example, range(200)), schema), "truth"
    )
    texts, annotations = zip(*map(make_example, range(200, 230)))
    expected = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, annotations)
    ]
    assert collect_pii_mentions(spark, texts, prior_weights()) == [[]] * 30
    assert collect_pii_mentions(spark, texts, trained_model) == expected


def test_redacts_edge_case_rows(spark, model):
    long_text = f"{'a' * 300_000} {'7' * 300_000} {'@' * 100_000} {'Ab ' * 20_000}"
    texts = [
        None,
        "",
        f"{long_text}a@b.c",
        "😀 1.2.3.4@b.c é",
        f"card {CARD}",
        f"card {CARD}",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 3, None, None]), "spans"
    )
    rows = redact(docs_df, model, "#").collect()
    assert {row.doc_id: row.text for row in rows} == {
        0: None,
        1: "",
        2: f"{long_text}#",
        3: "😀 # é",
        None: "card #",
    }
    assert (
        len(rows) == 6
        and preserves_conflicting_columns(rows)
        and {row.spans for row in rows} == {"spans"}
    )


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert detect_pii(docs_df, fit_entity_model(docs_df)).collect() == []


def test_query_detects_all_pattern_matches_and_credentials_with_few_false_positives(
    spark, sample_dir
):
    results_by_id = collect_by_doc_id(queries.pii_spans(spark, sample_dir))
    other_span_count = 0
    for row in read_table(sample_dir, "documents"):
        result, spans = results_by_id[row["doc_id"]], reference_pii_spans(row["text"])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            result[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        )
        expected_spans += [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', row["text"])
        ]
        assert set(expected_spans) <= set(result.spans.split(","))
        other_span_count += sum(
            span.startswith(("name", "account")) for span in result.spans.split(",")
        )
    assert other_span_count <= len(results_by_id) / 200
