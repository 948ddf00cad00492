"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from sensorloom.llm import jobs, toxicity
from sensorloom.llm.deobfuscation import TextRestorer, count_char_ngrams, build_lattice
from sensorloom.llm.toxicity import fit_toxicity, with_restored_text, with_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import frame, load

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "stupid", "loser", "worthless", "fool", "slime"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [" ".join(rng.sample(INSULTS, 2)) * (n % 5 == 0) for n in range(600)]
    docs = make_docs(
        spark,
        [
            f"{generate_text(rng, 30)} {insult}. Good, {generate_text(rng, 9)}"
            for insult in insults
        ],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 0),
        (501, None),
        (None, 1),
    ]
    docs = with_conflicting_columns(docs.union(docs.limit(3)), "label found cue")
    return fit_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("1D10T", "idiot"),
        ("good l0$3r!", "good loser"),
        ("worth1e$$", "worthless"),
        ("f00l", "fool"),
        ("511m3", "slime"),
        ("!diot!", "idiot"),
        ("! d ! o t", "idiot"),
        ("st*p!d", "stupid"),
        ("stuuuupiiiid", "stupid"),
        ("stuupid", "stupid"),
        ("fooooool", "fool"),
        ("good i d i o t, good", "good idiot good"),
        ("s.t.u.p.i.d", "stupid"),
        ("id-iot", "idiot"),
        ("i/d/i/o/t", "idiot"),
        ("i,d,i,o,t", "idiot"),
        ("i~d~i~o~t", "idiot"),
        ("1·d·1·0·t", "idiot"),
        ("!0$3r $|!m3", "loser slime"),
        ("id iot", "idiot"),
        ("1d 10t", "idiot"),
        ("ba st u pid, ke", "ba stupid ke"),
        ("wor thl ess", "worthless"),
        ("ba ke, mi no 12 $5", "ba ke, mi no 12 $5"),
        ("s t u p 1 d l 0 s e r", "stupid loser"),
        ("Good  fool, 2024 at 3.50!", "good fool, 2024 at 3.50!"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(
    model, disguised, restored
):
    texts = pa.array(["a b", disguised, "c", ""])
    assert model.restorer.restore(texts).to_pylist() == ["a b", restored, "c", ""]


def test_restores_double_letters_and_spaced_words_despite_more_frequent_variants(spark):
    texts = ["hopeles pa thetic"] * 300 + ["hopeless"] * 8 + ["pathetic"] * 100
    restorer = TextRestorer(count_char_ngrams(make_docs(spark, texts)))
    restored = restorer.restore(
        pa.array(["h0peless", "p a t h e t i c", "p.a.t.h.e.t.i.c"])
    )
    assert restored.to_pylist() == ["hopeless", "pathetic", "pathetic"]


def test_decodes_symbol_only_words_and_preserves_numbers(spark):
    restorer = TextRestorer(
        count_char_ngrams(make_docs(spark, ["you ass, you moron, so it is"] * 100))
    )
    restored = restorer.restore(
        pa.array(["you @$$!", "mo r on", "2024 $50 3.50 + ***"])
    )
    assert restored.to_pylist() == ["you ass", "moron", "2024 $50 3.50 + ***"]


def test_restore_matches_viterbi_on_fragmented_words(model):
    rng, restorer = random.Random(0), model.restorer
    fragments = (
        "id iot i ot st u pid lo s er wor th les sl ime ba ke mi no r on".split()
    )
    runs = [rng.choices(fragments, k=rng.randint(2, 5)) for _ in range(3_000)]
    spans = [
        " ".join(run) for run in runs if sum(len(fragment) == 1 for fragment in run) < 3
    ]
    expected = [restorer.decode(span, is_chunked=True) for span in spans]
    assert restorer.restore(pa.array(spans)).to_pylist() == expected != spans


def test_viterbi_finds_minimum_cost_path(model):
    rng, restorer = random.Random(0), model.restorer
    for span in ("".join(rng.choices("ffool1d0$ .", k=6)) for _ in range(60)):
        costs = {}
        for path in product(*build_lattice(span)):
            letters = "".join(candidate for candidate, _ in path)
            cost = restorer.extend((0,), letters)[1] + sum(cost for _, cost in path)
            text = " ".join(letters.split())
            costs[text] = min(cost, costs.get(text, cost))
        assert costs[restorer.decode(span)] == pytest.approx(min(costs.values()))


def test_char_ngram_counts_include_all_documents(spark):
    counts = count_char_ngrams(make_docs(spark, ["Abc, abc", None, "abd"] * 50))
    assert (counts[0, 1, 2, 3], counts[0, 1, 2, 4], counts.sum()) == (100, 50, 600)


def test_obfuscated_and_plain_insults_have_equal_scores(model):
    texts = ["ba stupid idiot ke", "ba 5tuuup1d ke i.d.!.0.t", "ba good ke"]
    plain, obfuscated, clean = model.scores(pa.array(texts)).to_pylist()
    assert obfuscated == plain > 0.9 and clean < 0.05


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(1), 200_000)
    docs = with_conflicting_columns(
        make_docs(spark, [f"{long_text} stupid loser", long_text, *EDGE_CASE_TEXTS]),
        "score",
    )
    scores = [
        row.score for row in with_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert scores[0] > 0.9 and 0 < min(scores[1:]) == max(scores[1:]) < 0.05
    restored = with_restored_text(make_docs(spark, [None, "L0SER"]), model.restorer)
    assert_same_rows(restored.select("doc_id", "restored"), [(0, ""), (1, "loser")])


def fit_with_long_toxic_doc(spark, n_copies):
    """Fit a model on short texts plus `n_copies` of a toxic text with 2,197 words unique to it."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 200)} {INSULTS[n % 6] * (n < 60)}" for n in range(600)
    ]
    toxic_text = " ".join(
        ["q" + "".join(word) for word in product("bcdfghjklmnpr", repeat=3)] * 3
    )
    labels = [(n, int(not 60 <= n < 600)) for n in range(600 + n_copies)]
    return fit_toxicity(
        make_docs(spark, texts + [toxic_text] * n_copies),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_long_toxic_text_is_deduplicated_and_does_not_displace_insult_features(spark):
    texts = pa.array([f"ba {word} ke" for word in [*INSULTS, "mi"]])
    scores = fit_with_long_toxic_doc(spark, 300).scores(texts).to_pylist()
    assert (
        sum(score > 0.5 for score in scores[:-1]) == len(INSULTS) and scores[-1] < 0.05
    )
    assert scores == pytest.approx(
        fit_with_long_toxic_doc(spark, 1).scores(texts).to_pylist()
    )


def test_learns_thousands_of_distinct_insults(spark):
    rng = random.Random(0)
    insults = ["".join(word) for word in product("bcdfghjklmnprs", repeat=3)]
    texts = [f"{word} {word} {word}" for word in insults] + [
        generate_text(rng, 20) for _ in range(6_000)
    ]
    labels = frame(
        spark, [(n, int(n < len(insults))) for n in range(len(texts))], LABELS_SCHEMA
    )
    scores = (
        fit_toxicity(make_docs(spark, texts), labels).scores(pa.array(texts)).to_numpy()
    )
    assert (scores[: len(insults)] > 0.5).sum() == len(insults)
    assert scores[len(insults) :].max() < 0.3


def test_distributed_gradient_aggregation_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_N_STEPS", 6)
    texts = [
        "ba fool fool",
        "fool loser loser",
        "ba " * 3,
        generate_text(random.Random(0), 200),
        "",
    ]
    labels = frame(spark, [(n, int(n < 2)) for n in range(5)], LABELS_SCHEMA)
    local = fit_toxicity(make_docs(spark, texts), labels)
    monkeypatch.setattr(toxicity, "_MAX_COLLECTED_COUNTS", 0)
    distributed = fit_toxicity(make_docs(spark, texts), labels)
    assert len(distributed.cues) and distributed.cues == local.cues
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*local.weights, local.bias]
    )


def test_empty_training_data_yields_non_toxic_scores(spark):
    untrained = fit_toxicity(
        frame(spark, [], DOCS_SCHEMA), frame(spark, [], LABELS_SCHEMA)
    )
    assert untrained.scores(pa.array(["", "1d10t"])).to_pylist() == pytest.approx(
        [0.1] * 2, 0.01
    )
    assert with_toxicity(frame(spark, [], DOCS_SCHEMA), untrained).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = jobs.score_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    true_labels = {row.doc_id: row.toxic for row in load(data_dir, "labels")}
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) > min_recall
