import random
import zlib

import pytest

from gatehouse.llm import queries
from gatehouse.llm.deobfuscation import Decoder
from gatehouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    deobfuscate_texts,
    score_toxicity,
)
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    with_conflicting_columns,
)

# The toxic texts and their obfuscated variants are synthetic test data.
INSULTS = ("idiot", "stupid", "worthless", "loser")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "IDIO7": "idiot",
    "stuuuuupiiiid": "stupid",
    "stuppid": "stupid",
    "w0rthl3sssss": "worthless",
    "l o s e r": "loser",
    "i.d.i.o.t": "idiot",
    "s 7 u p 1 d": "stupid",
    "5-t-u-p-i-d": "stupid",
    "st*pid": "stupid",
    "worth_less": "worthless",
    "10ser": "loser",
}


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def surround_with_text(word, seed):
    return f"{generate_text(seed, 20)} {word} {generate_text(-seed - 1, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        surround_with_text(rng.choice(INSULTS) if i % 5 == 0 else "good", i)
        for i in range(500)
    ]
    return fit_toxicity(
        create_documents_df(spark, texts),
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(len(texts))]),
    )


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_decoder_restores_obfuscated_words(model, disguise):
    restored = Decoder(model.symbol_costs).restore(
        [b"", surround_with_text(disguise, 1).encode(), disguise.encode()]
    )
    assert restored == [
        b"",
        surround_with_text(OBFUSCATED_INSULTS[disguise], 1).encode(),
        OBFUSCATED_INSULTS[disguise].encode(),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "good",
        "idiot!!!",
        "(loser)",
        "bake 1350 limo 3.5 $40 1 2 3",
        "übermäßig 日本語",
        generate_text(9, 300),
    ],
)
def test_decoder_preserves_plain_text(model, text):
    assert Decoder(model.symbol_costs).restore([text.encode()]) == [text.encode()]


def test_drops_obfuscated_insults_and_keeps_clean_texts(spark, model):
    texts = [
        surround_with_text(word, 1000 + i)
        for i, word in enumerate([*OBFUSCATED_INSULTS, "g00d", "g o o d", "b4ke"])
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "predicted"
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.text for row in clean_df.collect()) == sorted(texts[-3:])
    assert collect_by_doc_id(deobfuscate_texts(docs_df, model))[
        0
    ].restored == surround_with_text("idiot", 1000)


def test_scores_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        generate_text(1, 100_000),
        "a1" * 20_000,
        "\0\n$ . -",
        "idiot",
        "idiot",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 3, 4, None, None]), "score"
    )
    rows = score_toxicity(docs_df, model).collect()
    assert {row.doc_id: row.predicted for row in rows} == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        None: 1,
    }
    assert (
        len(rows) == 7
        and preserves_conflicting_columns(rows)
        and all(0 < row.score < 1 for row in rows)
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(
            create_documents_df(
                spark,
                [generate_text(1, 50_000), f"{generate_text(1, 50_000)} 1d10t l0ser"],
            ),
            model,
        )
    )
    assert (scores[0].predicted, scores[1].predicted) == (0, 1)


@pytest.mark.parametrize("rows", [[], [(0, None), (None, 1), (99, 1), (1, 0), (1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, rows):
    docs_df = create_documents_df(spark, ["idiot", None])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, create_labels_df(spark, rows))
        ).count()
        == 2
    )


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    scores = collect_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row
        for row in read_table(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    toxic_predictions, clean_predictions = (
        [
            scores[row["doc_id"]].predicted
            for row in held_out_labels
            if row["toxic"] == label
        ]
        for label in (1, 0)
    )
    assert sum(toxic_predictions) >= 0.7 * len(toxic_predictions)
    assert sum(clean_predictions) <= 0.03 * len(clean_predictions)
